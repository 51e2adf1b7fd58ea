import math
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise, zip_longest

from tests.brute_force.shop import ok, succeeded
from tests.brute_force.values import (
    key_by,
    first,
    group_by,
    kind,
    last,
    convert_or_none,
    parse_json,
)


def extract_links(shop):
    return shop.links


def discover_roots(shop):
    links = group_by(shop.links, "id")
    for rank, root in enumerate(shop.roots, start=1):
        pages = group_by(links[root], "page_id")
        yield dict(
            id=root,
            name=f"ROOT_{root}",
            root_rank=rank,
            link_count=len(links[root]),
            page_count=len(pages),
        )


def children_outcomes(shop):
    return [
        capture | {"child_count": len(capture["children"])} for capture in shop.answers
    ]


def category_edges(shop):
    latest = last(shop.answers, "category_id")
    return [
        child | {"requested_id": parent}
        for parent, capture in latest.items()
        for child in capture["children"]
    ]


def listing_outcomes(shop):
    return [capture | {"item_count": len(capture["rows"])} for capture in shop.listings]


def flatten_listings(shop):
    return shop.flattened


def group_listing_pages(shop):
    pages = last(ok(shop.listings), "category_id", "run_no", "page_no").values()
    return group_by(
        sorted(pages, key=key_by("page_no")), "category_id", "run_no"
    ).values()


def first_listing_page(shop):
    for pages in group_listing_pages(shop):
        rows = [row for page in pages for row in page["rows"]]
        yield from (
            row | {"listing_rank": rank} for rank, row in enumerate(rows[:40], start=1)
        )


def page_one_shortfall(shop):
    for pages in group_listing_pages(shop):
        for first_page in (page for page in pages if page["page_no"] == 1):
            later_pages = [page for page in pages if page["page_no"] > 1]
            paging = parse_json(first_page["body"]).get("paging")
            total = (
                convert_or_none(paging.get("total"), "bigint")
                if isinstance(paging, dict)
                else None
            )
            missed_ids = {row["id"] for page in later_pages for row in page["rows"]} - {
                None,
                *map(key_by("id"), first_page["rows"]),
            }
            if missed_ids or (total or 0) > len(first_page["rows"]):
                yield first_page["rows"][0] | dict(
                    first_page_items=len(first_page["rows"]),
                    stated_total=total,
                    later_pages=len(later_pages),
                    missed_products=len(missed_ids),
                )


def pending_requests(shop):
    return find_unanswered_requests(
        shop, map(key_by("category_id", "is_leaf"), shop.categories.values())
    )


def find_unanswered_requests(shop, categories):
    captures = {
        "children": group_by(shop.answers, "category_id"),
        "listing": group_by(shop.first_pages, "category_id"),
    }
    paths = {
        "children": "categories?include=children&parent_id={}",
        "listing": "listings?limit=40&category={}&page=1",
    }
    for category_id, is_leaf in categories:
        endpoint = "listing" if is_leaf else "children"
        attempts = captures[endpoint].get(category_id, [])
        latest = (
            attempts[-1] if attempts else {"outcome": "missing", "fetched_at": None}
        )
        if latest["outcome"] in ("missing", "fetch_error", "http_status", "bad_json"):
            yield dict(
                category_id=category_id,
                kind=endpoint,
                url="https://shop.example/api/" + paths[endpoint].format(category_id),
                reason=latest["outcome"],
                attempts=len(attempts),
                last_fetched_at=latest["fetched_at"],
            )


def get_all_captures(shop):
    children = [
        capture | {"kind": "children", "page_no": None} for capture in shop.answers
    ]
    return children + [capture | {"kind": "listing"} for capture in shop.listings]


def crawl_run_health(shop):
    for (endpoint, run_no), captures in group_by(
        get_all_captures(shop), "kind", "run_no"
    ).items():
        requests = [
            list(map(succeeded, attempts))
            for attempts in group_by(captures, "category_id", "page_no").values()
        ]
        yield dict(
            kind=endpoint,
            run_no=run_no,
            capture_count=len(captures),
            request_count=len(requests),
            first_try_count=sum(attempts[0] for attempts in requests),
            recovered_count=sum(
                not attempts[0] and any(attempts) for attempts in requests
            ),
            lost_count=sum(not any(attempts) for attempts in requests),
            started_at=captures[0]["fetched_at"],
            ended_at=captures[-1]["fetched_at"],
            body_bytes=sum(
                len((capture["body"] or "").encode()) for capture in captures
            ),
        )


def stretches(rows, key):
    """Group consecutive rows with equal keys, pairing each group with the next one's start time (None for the last)."""
    groups = [list(group) for _, group in groupby(rows, key)]
    return zip_longest(groups, [group[0]["fetched_at"] for group in groups[1:]])


def failure_streaks(shop):
    for category_id, captures in group_by(shop.first_pages, "category_id").items():
        for streak, ended_at in stretches(captures, succeeded):
            if len(streak) > 1 and not succeeded(streak[0]):
                yield dict(
                    category_id=category_id,
                    first_response_id=streak[0]["response_id"],
                    failure_count=len(streak),
                    started_at=streak[0]["fetched_at"],
                    last_failed_at=streak[-1]["fetched_at"],
                    recovered_at=ended_at,
                )


def price_history(shop):
    for observations in group_by(shop.sightings, "id").values():
        for version_no, (rows, valid_to) in enumerate(
            stretches(observations, key_by("price")), start=1
        ):
            valid_from = rows[0]["fetched_at"]
            yield rows[0] | dict(
                version_no=version_no,
                valid_from=valid_from,
                valid_to=valid_to,
                sighting_count=len(rows),
            )


def payload_schema_drift(shop):
    items = [
        (c["run_no"], item)
        for c in shop.listings
        for item in c["items"]
        if isinstance(item, dict)
    ]
    items_per_run = Counter(run_no for run_no, _ in items)
    counts = Counter(
        (run_no, field, kind(value))
        for run_no, item in items
        for field, value in item.items()
    )
    for (run_no, field, json_kind), count in counts.items():
        yield dict(
            run_no=run_no,
            field=field,
            json_kind=json_kind,
            item_count=count,
            item_share=count / items_per_run[run_no],
            first_run_no=min(
                run for run in items_per_run if (run, field, json_kind) in counts
            ),
        )


def listing_category_mismatch(shop):
    parents = {
        category_id: row["parent_id"] for category_id, row in shop.categories.items()
    }
    for (listing, primary), rows in group_by(
        shop.sightings, "listing_category_id", "category_id"
    ).items():
        if listing == primary:
            continue
        if listing not in parents or primary not in parents:
            relation = "unknown"
        elif parents[listing] == primary or parents[primary] == listing:
            relation = "parent_child"
        else:
            relation = (
                "siblings"
                if parents[listing] is not None and parents[listing] == parents[primary]
                else "other"
            )
        yield dict(
            listing_category_id=listing,
            primary_category_id=primary,
            sighting_count=len(rows),
            product_count=len(group_by(rows, "id")),
            relation=relation,
        )


def pair_consecutive_runs(rows, key):
    """Pair each key's last row in a run with its last row in the next run containing that key."""
    for runs in group_by(
        sorted(last(rows, key, "run_no").values(), key=key_by("run_no")), key
    ).values():
        yield from pairwise(runs)


def taxonomy_changes(shop):
    changes = []
    usable_captures = [
        capture for capture in shop.answers if capture["outcome"] in ("ok", "empty")
    ]
    for before, after in pair_consecutive_runs(usable_captures, "category_id"):
        old_names, new_names = (
            {i: child["name"] for i, child in first(c["children"], "id").items()}
            for c in (before, after)
        )
        for child in {child for child, _ in old_names.items() ^ new_names.items()}:
            changes.append(
                dict(
                    requested_id=after["category_id"],
                    run_no=after["run_no"],
                    id=child,
                    previous_run_no=before["run_no"],
                    change=(
                        "added"
                        if child not in old_names
                        else "removed" if child not in new_names else "renamed"
                    ),
                    old_name=old_names.get(child),
                    new_name=new_names.get(child),
                )
            )
    move_types = {"added": "moved_in", "removed": "moved_out"}
    for rows in group_by(changes, "run_no", "id").values():
        is_move = set(move_types) <= set(map(key_by("change"), rows))
        yield from (
            (
                row | {"change": move_types.get(row["change"], "renamed")}
                if is_move
                else row
            )
            for row in rows
        )


def listing_rank_changes(shop):
    for before, after in pair_consecutive_runs(ok(shop.first_pages), "category_id"):
        old_ranks, new_ranks = (
            {i: row["pos"] + 1 for i, row in first(c["rows"], "id").items()}
            for c in (before, after)
        )
        for product_id in {*old_ranks, *new_ranks} - {None}:
            old_rank = old_ranks.get(product_id)
            new_rank = new_ranks.get(product_id)
            if old_rank and new_rank:
                movement = (
                    "same"
                    if new_rank == old_rank
                    else "up" if new_rank < old_rank else "down"
                )
            else:
                movement = "entered" if new_rank else "left"
            yield dict(
                listing_category_id=after["category_id"],
                run_no=after["run_no"],
                id=product_id,
                previous_run_no=before["run_no"],
                old_rank=old_rank,
                new_rank=new_rank,
                movement=movement,
            )


def units_sold_between_runs(shop):
    for before, after in pair_consecutive_runs(
        [row for row in shop.sightings if (row["quantity_sold"] or 0) > 0], "id"
    ):
        units = after["quantity_sold"] - before["quantity_sold"]
        days = (after["fetched_at"] - before["fetched_at"]) / timedelta(days=1)
        rate = units / days if days > 0 else None
        yield after | dict(
            previous_run_no=before["run_no"],
            units_sold=units,
            elapsed_days=days,
            units_per_day=rate,
        )


def category_price_index(shop):
    pairs = pair_consecutive_runs(
        [row for row in shop.sightings if row["price"] > 0], "id"
    )
    matched = [
        after | {"old": before["price"]}
        for before, after in pairs
        if after["run_no"] == before["run_no"] + 1
    ]
    for rows in group_by(matched, "category_id", "run_no").values():
        yield rows[0] | dict(
            matched_count=len(rows),
            raised_count=sum(row["price"] > row["old"] for row in rows),
            lowered_count=sum(row["price"] < row["old"] for row in rows),
            price_index=math.exp(
                sum(math.log(row["price"] / row["old"]) for row in rows) / len(rows)
            ),
        )


def stale_products(shop):
    latest_run_no = max(map(key_by("run_no"), shop.listings), default=None)
    checked_categories = {
        c["category_id"]
        for c in shop.first_pages
        if c["run_no"] == latest_run_no and c["outcome"] in ("ok", "empty")
    }
    rows_by_product = group_by(shop.flattened, "id")
    for product_id, product in shop.products.items():
        rows = rows_by_product.get(product_id, [])
        if latest_run_no not in map(key_by("run_no"), rows):
            yield product | dict(
                last_seen_run=max(map(key_by("run_no"), rows), default=None),
                last_seen_at=max(map(key_by("fetched_at"), rows), default=None),
                category_checked=product["category_id"] in checked_categories,
            )
