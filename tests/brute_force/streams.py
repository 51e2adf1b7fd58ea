from collections import Counter

from tests.brute_force.captures import get_all_captures
from tests.brute_force.files import get_accepted_records, find_new_records
from tests.brute_force.jobs import to_category_rows
from tests.brute_force.shop import ok
from tests.brute_force.values import key_by, first, group_by, last


def stream_load_products(shop):
    files_by_arrival = sorted(shop.product_files, key=key_by("file_id"))
    return (
        shop.products
        | find_new_records(
            shop.products, get_accepted_records(files_by_arrival, "file_id")
        )
    ).values()


def stream_load_categories(shop):
    return to_category_rows(
        find_new_records(
            shop.categories, get_accepted_records(shop.taxonomy_files, "file_id")
        )
    ).values()


def stream_stage_listings(shop):
    return [
        row
        for capture in last(ok(shop.first_pages), "category_id").values()
        for row in capture["rows"]
    ]


def stream_latest_offers(shop):
    for observations in group_by(shop.sightings, "id").values():
        yield observations[-1] | dict(
            first_seen_at=observations[0]["fetched_at"],
            last_seen_at=observations[-1]["fetched_at"],
            min_price=min(map(key_by("price"), observations)),
            max_price=max(map(key_by("price"), observations)),
        )


def stream_price_drops(shop):
    latest_by_id = {}
    for row in sorted(
        first(shop.sightings, "response_id", "id").values(), key=key_by("response_id")
    ):
        previous = latest_by_id.setdefault(row["id"], row)
        if row["fetched_at"] > previous["fetched_at"]:
            latest_by_id[row["id"]] = row
            if row["price"] < previous["price"]:
                yield row | dict(old_price=previous["price"], new_price=row["price"])


def stream_fetch_health(shop):
    hour_truncation = dict(minute=0, second=0, microsecond=0)
    hourly = [
        c | {"hour_start": c["fetched_at"].replace(**hour_truncation)}
        for c in get_all_captures(shop)
    ]
    for captures in group_by(hourly, "kind", "hour_start").values():
        status_counts = Counter(
            capture["status"] for capture in captures if capture["error"] is None
        )
        yield captures[0] | dict(
            capture_count=len(captures),
            ok_count=status_counts[200],
            throttled_count=status_counts[429],
            http_errors=status_counts.total() - status_counts[200] - status_counts[429],
            network_errors=len(captures) - status_counts.total(),
        )
