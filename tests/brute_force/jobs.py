from tests.brute_force.files import (
    get_accepted_records,
    array_length,
    find_new_records,
    get_valid_records,
)
from tests.brute_force.shop import to_loaded_rows, ok
from tests.brute_force.values import (
    CATEGORY_TYPES,
    PRODUCT_TYPES,
    key_by,
    first,
    group_by,
    last,
    convert_or_none,
)

SNAPSHOT_FIELDS = ("id", "name", "parent_id", "level", "is_leaf", "url_path")


def to_category_rows(records):
    return {key: record | {"category_id": key} for key, record in records.items()}


def build_taxonomy(shop):
    return shop.visits


def export_taxonomy_files(shop):
    for file_id, start in enumerate(range(0, len(shop.visits), 1000)):
        content = [
            [(name, visit[name]) for name in SNAPSHOT_FIELDS]
            for visit in shop.visits[start : start + 1000]
        ]
        file_name = f"taxonomy-{file_id:010d}.json"
        yield dict(
            file_id=file_id,
            file_name=file_name,
            record_count=len(content),
            content=content,
        )


def index_flat_categories(shop):
    types = dict(catid="bigint", name="string", image="string", aasd="string")
    for file in shop.files("flat_category_files", "file_id"):
        elements = file["elements"] or []
        if all(
            isinstance(element, dict) and types.keys() <= element.keys()
            for element in elements
        ):
            for pos, element in enumerate(elements):
                fields = {
                    name: convert_or_none(element[name], to_type)
                    for name, to_type in types.items()
                }
                yield file | fields | dict(pos=pos, record_count=len(elements))


def leaf_visit_ids(shop):
    elements = [
        element for file in shop.taxonomy_files for element in file["elements"] or []
    ]
    ids = [
        convert_or_none(e.get("id"), "bigint")
        for e in elements
        if isinstance(e, dict) and e.get("is_leaf")
    ]
    return [leaf_id for leaf_id in ids if leaf_id is not None]


def staged_rows(leaf_ids, first_pages):
    latest = last(first_pages, "category_id")
    return [
        row
        for leaf_id in sorted(set(leaf_ids) & latest.keys())
        for row in latest[leaf_id]["rows"]
    ]


def stage_leaf_products(shop):
    return staged_rows(leaf_visit_ids(shop), shop.first_pages)


def stage_first_leaves(shop):
    leaf_ids = leaf_visit_ids(shop)[:10]
    for row in staged_rows(leaf_ids, shop.first_pages):
        yield row | {"leaf_rank": leaf_ids.index(row["listing_category_id"]) + 1}


def export_listing_files(shop):
    for category_id, capture in last(ok(shop.first_pages), "category_id").items():
        content = [
            [(name, row[name]) for name in PRODUCT_TYPES] for row in capture["rows"]
        ]
        yield dict(
            listing_category_id=category_id,
            file_name=f"{category_id}.json",
            record_count=len(content),
            content=content,
        )


def restage_product_folder(shop):
    existing_files = last(
        sorted(shop.product_files, key=key_by("written_at", "file_id")),
        "listing_category_id",
    )
    latest_captures = last(ok(shop.first_pages), "category_id")
    for category_id in {*existing_files, *latest_captures} - {None}:
        file = existing_files.get(category_id, {})
        capture = latest_captures.get(category_id, {})
        yield dict(
            listing_category_id=category_id,
            action="kept" if not capture else "replaced" if file else "created",
            file_id=file.get("file_id"),
            response_id=capture.get("response_id"),
            record_count=len(capture["rows"]) if capture else array_length(file),
        )


def load_dim_category(shop):
    new_records = find_new_records(
        shop.categories, get_accepted_records(shop.taxonomy_files, "file_id")
    )
    return (shop.categories | to_category_rows(new_records)).values()


def load_products(shop):
    return (
        shop.products
        | find_new_records(
            shop.products, get_accepted_records(shop.product_files, "batch_id")
        )
    ).values()


def load_products_quarantine(shop):
    return find_new_records(
        shop.products, get_valid_records(shop.product_files)
    ).values()


def load_catalog_database(shop):
    for row in load_dim_category(shop):
        yield row | dict(table_name="dim_category", id=row["category_id"], price=None)
    for row in load_products(shop):
        yield row | dict(table_name="products", parent_id=row["category_id"])


def merged(target, source, fields):
    for key in {*target, *source}:
        if key in target and key in source:
            action = (
                "unchanged"
                if key_by(*fields)(target[key]) == key_by(*fields)(source[key])
                else "updated"
            )
        else:
            action = "unseen" if key in target else "inserted"
        yield (source.get(key) or target[key]) | {"action": action}


def upsert_products(shop):
    return merged(shop.products, last(shop.sightings, "id"), PRODUCT_TYPES)


def named(visits):
    return [visit for visit in visits if visit["name"] is not None]


def upsert_categories(shop):
    roots = {
        visit["id"]: shop.categories.get(visit["id"], visit)
        for visit in shop.visits
        if visit["level"] == 1
    }
    descendants = first(
        [visit for visit in named(shop.visits) if visit["level"] > 1], "id"
    )
    return merged(
        shop.categories,
        to_category_rows(roots | descendants),
        CATEGORY_TYPES.keys() - {"id"},
    )


def refresh_categories(shop):
    new_categories = to_category_rows(
        find_new_records(shop.categories, named(shop.visits))
    )
    return [
        row | {"is_new": key in new_categories}
        for key, row in (shop.categories | new_categories).items()
    ]


def refresh_catalog(shop):
    category_names = {
        row["category_id"]: row["name"] for row in refresh_categories(shop)
    }
    leaf_ids = [visit["id"] for visit in shop.visits if visit["is_leaf"]]
    new_products = find_new_records(
        shop.products, to_loaded_rows(staged_rows(leaf_ids, shop.first_pages))
    )
    for key, row in (shop.products | new_products).items():
        yield row | dict(
            is_new=key in new_products,
            category_name=category_names.get(row["category_id"]),
        )


def iter_runs(shop):
    """Yield the run number, visits, distinct leaf IDs and staged rows for each run."""
    for run_no in sorted(set(map(key_by("run_no"), shop.answers + shop.listings))):
        visits, _ = shop.walk(
            [capture for capture in shop.answers if capture["run_no"] == run_no]
        )
        leaf_ids = {visit["id"] for visit in visits if visit["is_leaf"]}
        pages = [capture for capture in shop.first_pages if capture["run_no"] == run_no]
        yield run_no, visits, leaf_ids, staged_rows(leaf_ids, pages)


def scheduled_database_refresh(shop):
    categories, products, files = dict(shop.categories), dict(shop.products), {}
    for run_no, visits, _, staged in iter_runs(shop):
        categories |= {
            key: row | {"run_no": run_no}
            for key, row in find_new_records(categories, named(visits)).items()
        }
        products |= find_new_records(products, to_loaded_rows(staged))
        rows_by_category = group_by(staged, "listing_category_id")
        files |= {
            key: {"run_no": run_no, "record_count": len(rows)}
            for key, rows in rows_by_category.items()
        }
    products = {
        key: row | {"parent_id": row["category_id"]} for key, row in products.items()
    }
    defaults = dict.fromkeys(["name", "parent_id", "price", "run_no", "record_count"])
    for kind, rows in (
        ("category", categories),
        ("product", products),
        ("file", files),
    ):
        yield from (
            defaults | row | {"kind": kind, "id": key} for key, row in rows.items()
        )


def scheduled_refresh(shop):
    category_ids = set(shop.categories)
    product_ids = set(shop.products)
    for run_no, visits, leaf_ids, staged in iter_runs(shop):
        new_categories = find_new_records(category_ids, named(visits))
        new_products = find_new_records(product_ids, to_loaded_rows(staged))
        category_ids.update(new_categories)
        product_ids.update(new_products)
        yield dict(
            run_no=run_no,
            visit_count=len(visits),
            leaf_count=len(leaf_ids),
            staged_rows=len(staged),
            categories_added=len(new_categories),
            products_added=len(new_products),
            category_total=len(category_ids),
            product_total=len(product_ids),
        )


def build_capture_reject(stage, capture):
    return dict(
        stage=stage,
        source_id=capture["response_id"],
        source_key=str(capture["category_id"]),
        reason=capture["outcome"],
        status=capture["status"],
        excerpt=capture["body"] and capture["body"][:200],
    )


def reject_report(shop):
    yield from (
        build_capture_reject("children", c)
        for c in shop.answers
        if c["outcome"] not in ("ok", "empty")
    )
    yield from (
        build_capture_reject("listing", c)
        for c in shop.listings
        if c["outcome"] != "ok"
    )
    for stage, files in dict(
        taxonomy_file=shop.taxonomy_files, product_file=shop.product_files
    ).items():
        for file in (
            file for file in files if file["outcome"] in ("bad_json", "not_array")
        ):
            yield dict(
                stage=stage,
                source_id=file["file_id"],
                source_key=file.get("file_name"),
                reason=file["outcome"],
                status=None,
                excerpt=file["content"] and file["content"][:200],
            )
