import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations

from tests.brute_force.categories import (
    category_breadcrumbs,
    find_reachable_nodes,
    collect_subtrees,
)
from tests.brute_force.values import PRODUCT_TYPES, key_by, first, group_by, words


def category_name(shop, category_id):
    return shop.categories.get(category_id, {}).get("name")


def group_priced_by_category(shop):
    priced = [
        row
        for row in shop.products.values()
        if row["category_id"] is not None and row["price"] > 0
    ]
    return group_by(sorted(priced, key=key_by("price")), "category_id")


def products_with_categories(shop):
    paths = first(category_breadcrumbs(shop), "category_id")
    for product in shop.products.values():
        path = paths.get(product["category_id"], {})
        yield product | dict(
            category_state=(
                "none"
                if product["category_id"] is None
                else path.get("chain_end", "unknown")
            ),
            category_name=category_name(shop, product["category_id"]),
            top_id=path.get("top_id"),
            breadcrumb=path.get("breadcrumb"),
        )


def best_sellers(shop):
    for category_id, _, products in collect_subtrees(shop):
        sold_products = [
            product for product in products if (product["quantity_sold"] or 0) > 0
        ]
        sold_products.sort(
            key=lambda product: (-product["quantity_sold"], product["id"])
        )
        for rank, product in enumerate(sold_products[:10], start=1):
            yield product | dict(category_id=category_id, sales_rank=rank)


def category_stats(shop):
    for category_id, rows in group_by(shop.products.values(), "category_id").items():
        prices = list(map(key_by("price"), rows))
        rated = [
            row
            for row in rows
            if row["rating_average"] is not None and (row["review_count"] or 0) > 0
        ]
        weighted_rating_sum = sum(
            row["rating_average"] * row["review_count"] for row in rated
        )
        yield dict(
            category_id=category_id,
            category_name=category_name(shop, category_id),
            product_count=len(rows),
            min_price=min(prices),
            max_price=max(prices),
            mean_price=float(statistics.mean(prices)),
            median_price=float(statistics.median(prices)),
            discounted_count=sum((row["discount_rate"] or 0) > 0 for row in rows),
            units_sold=sum(row["quantity_sold"] or 0 for row in rows),
            weighted_rating=(
                float(weighted_rating_sum / sum(map(key_by("review_count"), rated)))
                if rated
                else None
            ),
        )


def discount_audit(shop):
    for product in shop.products.values():
        pricing_values = key_by("price", "original_price", "discount_rate")(product)
        price, original_price, stated_rate = (
            Fraction(value or 0) for value in pricing_values
        )
        implied_rate = (
            100 * (original_price - price) / original_price
            if original_price > 0
            else None
        )
        issues = dict(
            bad_price=price <= 0,
            no_original_price=implied_rate is None and stated_rate > 0,
            above_original=implied_rate is not None and implied_rate < 0,
            rate_mismatch=implied_rate is not None
            and abs(implied_rate - stated_rate) > 1,
        )
        if issue := next(filter(issues.get, issues), None):
            yield product | dict(
                issue=issue,
                implied_rate=None if implied_rate is None else float(implied_rate),
            )


def price_outliers(shop):
    for rows in group_priced_by_category(shop).values():
        median = statistics.median_low(map(key_by("price"), rows))
        for row in rows:
            if (
                len(rows) >= 5
                and not Fraction(1, 10)
                <= Fraction(row["price"]) / Fraction(median)
                <= 10
            ):
                direction = "high" if row["price"] > median else "low"
                yield row | dict(
                    median_price=median, peer_count=len(rows), direction=direction
                )


def revenue_concentration(shop):
    sold_products = [
        row
        for row in shop.products.values()
        if row["price"] > 0 and (row["quantity_sold"] or 0) > 0
    ]
    rows = [
        dict(id=row["id"], revenue=row["price"] * row["quantity_sold"])
        for row in sold_products
    ]
    rows.sort(key=lambda row: (-row["revenue"], row["id"]))
    running_totals = list(accumulate(map(key_by("revenue"), rows)))
    for rank, (row, running_total) in enumerate(
        zip(rows, running_totals, strict=True), start=1
    ):
        yield row | dict(
            revenue_rank=rank,
            cumulative_share=float(running_total / running_totals[-1]),
        )


def product_column_profile(shop):
    for name, data_type in PRODUCT_TYPES.items():
        values = [
            product[name]
            for product in shop.products.values()
            if product[name] is not None
        ]
        numeric_values = [
            Decimal(len(value) if data_type == "string" else value) for value in values
        ]
        yield dict(
            column_name=name,
            row_count=len(shop.products),
            null_count=len(shop.products) - len(values),
            distinct_count=len(set(values)),
            blank_count=sum(
                not (value.strip(" ") if data_type == "string" else value)
                for value in values
            ),
            min_value=min(numeric_values, default=None),
            max_value=max(numeric_values, default=None),
        )


def product_families(shop):
    adjacency = defaultdict(set)
    for product_id, product in shop.products.items():
        for match_key in (
            (name, product[name]) for name in ("sku", "thumbnail_url") if product[name]
        ):
            adjacency[product_id].add(match_key)
            adjacency[match_key].add(product_id)
    unvisited = set(shop.products)
    while unvisited:
        family = {
            node
            for node in find_reachable_nodes(adjacency, unvisited.pop())
            if node in shop.products
        }
        unvisited -= family
        if len(family) > 1:
            cheapest_id = min(
                family, key=lambda member: (shop.products[member]["price"], member)
            )
            summary = dict(
                family_id=min(family), family_size=len(family), cheapest_id=cheapest_id
            )
            yield from (summary | {"id": member} for member in family)


def match_relisted_products(shop):
    tokenized = [
        row | {"words": words(row["name"])}
        for row in shop.products.values()
        if row["category_id"] is not None
    ]
    for category_id, rows in group_by(
        sorted(tokenized, key=key_by("id")), "category_id"
    ).items():
        for a, b in combinations(rows, 2):
            intersection_size = len(a["words"] & b["words"])
            union_size = len(a["words"]) + len(b["words"]) - intersection_size
            if intersection_size and 5 * intersection_size >= 4 * union_size:
                pair = dict(id_a=a["id"], id_b=b["id"], category_id=category_id)
                yield pair | dict(
                    similarity=intersection_size / union_size,
                    price_gap=b["price"] - a["price"],
                )
