from collections import Counter

from tests.brute_force.values import (
    PRODUCT_TYPES,
    key_by,
    first,
    group_by,
    convert_or_none,
)

COMPARED_FIELDS = sorted(set(PRODUCT_TYPES) - {"id"})


def flatten_records(files):
    return [record for file in files for record in file["records"]]


def get_valid_records(files):
    return [record for record in flatten_records(files) if not record["problems"]]


def get_accepted_records(files, group_key):
    rejected_keys = {file[group_key] for file in files if file["spoiled"]}
    return flatten_records(
        file for file in files if file[group_key] not in rejected_keys
    )


def find_new_records(existing_ids, records):
    return {
        key: record
        for key, record in first(records, "id").items()
        if key not in existing_ids
    }


def array_length(file):
    return None if file["elements"] is None else len(file["elements"])


def violations(files):
    for record in flatten_records(files):
        yield from (
            record | {"field": field, "problem": problem}
            for field, problem in record["problems"].items()
        )


def scan_product_files(shop):
    return [file | {"record_count": array_length(file)} for file in shop.product_files]


def check_product_records(shop):
    return violations(shop.product_files)


def check_category_records(shop):
    return violations(shop.taxonomy_files)


def snapshot_counts(shop):
    def distinct_values(elements, key, to_type):
        return {convert_or_none(element.get(key), to_type) for element in elements} - {
            None
        }

    for file in shop.taxonomy_files:
        objects = [
            element for element in file["elements"] or [] if isinstance(element, dict)
        ]
        leaves = [element for element in objects if element.get("is_leaf")]
        metrics = dict(
            visit_count=array_length(file),
            leaf_visits=len(leaves),
            category_count=len(distinct_values(objects, "id", "bigint")),
            leaf_count=len(distinct_values(leaves, "id", "bigint")),
            max_level=max(distinct_values(objects, "level", "int"), default=None),
        )
        readable = file["elements"] is not None
        yield file | {"readable": readable} | (
            metrics if readable else dict.fromkeys(metrics)
        )


def build_load_ledger(all_files, existing_ids, group_key):
    """Group files by `group_key` and yield each group's files with its load statistics."""
    inserted = Counter(
        map(
            key_by(group_key),
            find_new_records(
                existing_ids, get_accepted_records(all_files, group_key)
            ).values(),
        )
    )
    for key, files in group_by(all_files, group_key).items():
        records, accepted_records = flatten_records(files), get_accepted_records(
            files, group_key
        )
        already_stored = sum(
            record["id"] in existing_ids for record in accepted_records
        )
        stats = dict(
            accepted=not any(map(key_by("spoiled"), files)),
            record_count=len(records),
            bad_records=len(records) - len(get_valid_records(files)),
            already_stored=already_stored,
            inserted=inserted[key],
            duplicates=len(accepted_records) - already_stored - inserted[key],
        )
        yield files, stats | {group_key: key}


def category_load_ledger(shop):
    for (file,), stats in build_load_ledger(
        shop.taxonomy_files, shop.categories, "file_id"
    ):
        yield stats | {"accepted": stats["accepted"] and file["outcome"] != "bad_json"}


def product_load_ledger(shop):
    for files, stats in build_load_ledger(
        shop.product_files, shop.products, "batch_id"
    ):
        ignored, corrupt = key_by("ignored", "bad_json")(
            Counter(map(key_by("outcome"), files))
        )
        yield stats | dict(
            files_ignored=ignored,
            files_corrupt=corrupt,
            files_read=len(files) - ignored - corrupt,
        )


def conflicting_product_records(shop):
    for records in group_by(
        get_valid_records(shop.product_files), "batch_id", "id"
    ).values():
        if differing_fields := [
            name for name in COMPARED_FIELDS if len(group_by(records, name)) > 1
        ]:
            yield records[0] | dict(
                record_count=len(records),
                file_count=len(group_by(records, "file_id")),
                differing_fields=differing_fields,
                min_price=min(map(key_by("price"), records)),
                max_price=max(map(key_by("price"), records)),
            )


def ignored_product_changes(shop):
    for product_id, records in group_by(
        get_valid_records(shop.product_files), "id"
    ).items():
        latest = max(
            records,
            key=lambda record: (
                record["written_at"],
                record["file_id"],
                -record["pos"],
            ),
        )
        stored = shop.products.get(product_id, latest)
        if changed := [
            name for name in COMPARED_FIELDS if stored[name] != latest[name]
        ]:
            yield latest | dict(
                changed_fields=changed,
                stored_price=stored["price"],
                staged_price=latest["price"],
            )
