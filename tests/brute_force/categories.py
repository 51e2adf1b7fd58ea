from collections import Counter, defaultdict
from decimal import Decimal

from tests.brute_force.captures import category_edges, find_unanswered_requests
from tests.brute_force.jobs import build_capture_reject, index_flat_categories
from tests.brute_force.values import key_by, group_by, last, convert_or_none


def infer_missing_categories(shop):
    items = (
        item
        for capture in shop.listings
        if capture["outcome"] == "ok"
        for item in capture["items"]
    )
    paths = (
        [
            convert_or_none(part, "bigint")
            for part in item.get("primary_category_path", "").split("/")
        ]
        for item in items
    )
    observation_counts, ancestors = Counter(), {}
    for path in (
        path for path in paths if None not in path and len(set(path)) == len(path)
    ):
        observation_counts.update(path)
        ancestors |= {
            node: path[:depth]
            for depth, node in enumerate(path)
            if depth or node not in ancestors
        }
    product_counts = Counter(row["category_id"] for row in shop.products.values())
    for node in ancestors.keys() - shop.categories.keys():
        yield dict(
            category_id=node,
            level=len(ancestors[node]) + 1,
            parent_id=next(reversed(ancestors[node]), None),
            stored_ancestor_id=next(
                (
                    ancestor
                    for ancestor in reversed(ancestors[node])
                    if ancestor in shop.categories
                ),
                None,
            ),
            sighting_count=observation_counts[node],
            product_count=product_counts[node],
        )


def crawl_rejects(shop):
    latest = last(shop.answers, "category_id")
    missing_capture = dict(response_id=None, outcome="missing", status=None, body=None)
    for category_id in {visit["id"] for visit in shop.visits if not visit["is_leaf"]}:
        capture = latest.get(
            category_id, missing_capture | {"category_id": category_id}
        )
        if capture["outcome"] not in ("ok", "empty"):
            yield build_capture_reject("children", capture)
    for parent, child in {
        (capture["category_id"], node["id"])
        for capture, node in shop.walk(shop.answers)[1]
    }:
        message = f"child {child} is already on the path"
        yield build_capture_reject("children", latest[parent]) | dict(
            reason="cycle", status=None, excerpt=message
        )


def crawl_frontier(shop):
    return find_unanswered_requests(
        shop, {(visit["id"], bool(visit["is_leaf"])) for visit in shop.visits}
    )


def taxonomy_preorder(shop):
    visit_numbers = {
        tuple(visit["visit_order"]): index for index, visit in enumerate(shop.visits)
    }
    subtree_ends = {
        order[:length]: index
        for order, index in visit_numbers.items()
        for length in range(1, len(order) + 1)
    }
    for visit, order in zip(shop.visits, visit_numbers, strict=True):
        parent = visit_numbers.get(order[:-1])
        yield visit | dict(
            visit_no=visit_numbers[order],
            parent_visit_no=parent,
            last_visit_no=subtree_ends[order],
        )


def repeated_visits(shop):
    for category_id, visits in group_by(shop.visits, "id").items():
        levels = [visit["level"] for visit in visits]
        if len(visits) > 1:
            yield dict(
                id=category_id,
                visit_count=len(visits),
                root_count=len({visit["visit_order"][0] for visit in visits}),
                first_name=visits[0]["name"],
                first_level=levels[0],
                min_level=min(levels),
                max_level=max(levels),
                placeholder=(
                    "first" if levels[0] == 1 else "later" if 1 in levels else "none"
                ),
            )


def unreached_categories(shop):
    visits = group_by(shop.visits, "id")
    latest = last(shop.answers, "category_id")
    product_counts = Counter(map(key_by("category_id"), shop.products.values()))
    for category_id in shop.categories.keys() - visits.keys():
        parent = shop.categories[category_id]["parent_id"]
        if parent not in visits:
            cause = "no_parent" if parent is None else "parent_unreached"
        elif all(map(key_by("is_leaf"), visits[parent])):
            cause = "parent_is_leaf"
        else:
            cause = (
                "dropped"
                if latest.get(parent, {}).get("outcome") in ("ok", "empty")
                else "parent_failed"
            )
        yield shop.categories[category_id] | dict(
            cause=cause, product_count=product_counts[category_id]
        )


def leaf_coverage(shop):
    latest = last(shop.first_pages, "category_id")
    leaves_by_root = {root: set() for root in shop.roots}
    for visit in filter(key_by("is_leaf"), shop.visits):
        leaves_by_root[visit["visit_order"][0]].add(visit["id"])
    for root, leaf_ids in leaves_by_root.items():
        captures = [latest[leaf] for leaf in leaf_ids if leaf in latest]
        outcomes = Counter(map(key_by("outcome"), captures))
        yield dict(
            root_id=root,
            leaf_count=len(leaf_ids),
            ok_leaves=outcomes["ok"],
            empty_leaves=outcomes["empty"],
            failed_leaves=len(captures) - outcomes["ok"] - outcomes["empty"],
            missing_leaves=len(leaf_ids) - len(captures),
            product_count=len(
                {row["id"] for capture in captures for row in capture["rows"]} - {None}
            ),
        )


def find_reachable_nodes(successors, start):
    """Return the nodes reachable from `start` by following one or more edges."""
    visited, frontier = set(), {start}
    while frontier:
        frontier = {
            successor for node in frontier for successor in successors.get(node, ())
        } - visited
        visited |= frontier
    return visited


def taxonomy_cycles(shop):
    edges_by_parent = group_by(
        [edge for edge in category_edges(shop) if not edge["is_leaf"]], "requested_id"
    )
    successors = {
        parent: set(map(key_by("id"), edges))
        for parent, edges in edges_by_parent.items()
    }
    reachable_from = {
        node: find_reachable_nodes(successors, node) for node in successors
    }
    for node, reachable in reachable_from.items():
        if component := [
            other for other in reachable if node in reachable_from.get(other, ())
        ]:
            yield dict(
                category_id=node, group_id=min(component), group_size=len(component)
            )


def category_breadcrumbs(shop):
    for category_id, (chain, chain_end) in shop.chains.items():
        path = chain[::-1]
        breadcrumb = " > ".join(shop.categories[node]["name"] for node in path)
        path_fields = dict(
            top_id=path[0], depth=len(path), path_ids=path, breadcrumb=breadcrumb
        )
        yield dict(category_id=category_id, chain_end=chain_end) | (
            dict.fromkeys(path_fields) if chain_end == "cycle" else path_fields
        )


def category_closure(shop):
    for category_id, (chain, _) in shop.chains.items():
        for distance, ancestor in enumerate(chain):
            yield dict(
                ancestor_id=ancestor, descendant_id=category_id, distance=distance
            )


def collect_subtrees(shop):
    """Yield each category's id, the number of categories in its subtree, and all products in that subtree."""
    products_by_category = group_by(shop.products.values(), "category_id")
    for ancestor, pairs in group_by(category_closure(shop), "ancestor_id").items():
        yield ancestor, len(pairs), [
            product
            for pair in pairs
            for product in products_by_category.get(pair["descendant_id"], [])
        ]


def subtree_product_rollup(shop):
    for category_id, category_count, products in collect_subtrees(shop):
        yield dict(
            category_id=category_id,
            category_count=category_count,
            direct_products=sum(
                product["category_id"] == category_id for product in products
            ),
            product_count=len(products),
            units_sold=sum(product["quantity_sold"] or 0 for product in products),
            revenue=sum(
                (
                    product["price"] * (product["quantity_sold"] or 0)
                    for product in products
                ),
                Decimal(0),
            ),
            min_price=min(map(key_by("price"), products), default=None),
            max_price=max(map(key_by("price"), products), default=None),
        )


def dimension_integrity(shop):
    children = defaultdict(set)
    for category_id, row in shop.categories.items():
        children[row["parent_id"]].add(category_id)
    for category_id, row in shop.categories.items():
        parent = shop.categories.get(row["parent_id"])
        child_ids = children[category_id] - {category_id}
        issues = dict(
            unknown_parent=row["parent_id"] is not None and not parent,
            own_parent=parent is row,
            missing_parent=row["parent_id"] is None and row["level"] != 1,
            wrong_level=parent
            and parent is not row
            and row["level"] != parent["level"] + 1,
            leaf_with_children=row["is_leaf"] and child_ids,
            childless_branch=not row["is_leaf"] and not child_ids,
            null_leaf_flag=row["is_leaf"] is None,
            placeholder_name=row["name"] == f"ROOT_{category_id}",
        )
        yield from (
            dict(category_id=category_id, issue=issue)
            for issue, applies in issues.items()
            if applies
        )


def reconcile_flat_categories(shop):
    latest_flat = last(
        sorted(index_flat_categories(shop), key=key_by("written_at", "file_id", "pos")),
        "catid",
    )
    for category_id in {*latest_flat, *shop.categories} - {None}:
        stored = shop.categories.get(category_id, {})
        flat = latest_flat.get(category_id, {})
        if not (stored and flat):
            state = "flat_only" if flat else "stored_only"
        elif stored["name"] == flat["name"]:
            state = "same"
        else:
            state = (
                "placeholder"
                if stored["name"] == f"ROOT_{category_id}"
                else "different"
            )
        yield dict(
            category_id=category_id,
            state=state,
            stored_name=stored.get("name"),
            flat_name=flat.get("name"),
            image=flat.get("image"),
        )
