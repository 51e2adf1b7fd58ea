"""In-memory model of a data directory, with its captured responses and files classified by outcome."""

import re
from functools import cached_property
from html.parser import HTMLParser

import pyarrow.parquet as pq

from tests.brute_force.values import (
    ABSENT,
    CATEGORY_TYPES,
    INVALID,
    PRODUCT_TYPES,
    key_by,
    convert,
    first,
    last,
    convert_or_none,
    parse_json,
)


class AnchorParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.hrefs = []
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "href" in dict(attrs):
            self.hrefs.append(dict(attrs)["href"] or "")


def succeeded(capture):
    return capture["error"] is None and capture["status"] == 200


def get_envelope_failure(capture, body):
    checks = {
        "fetch_error": capture["error"] is not None,
        "http_status": capture["status"] != 200,
        "bad_json": body is INVALID,
        "not_object": not isinstance(body, dict),
    }
    return next((name for name, failed in checks.items() if failed), None)


def classify_children_response(capture):
    body = parse_json(capture["body"])
    if failure := get_envelope_failure(capture, body):
        return failure, []
    data = body.get("data", [])
    if data in ([], {}, ""):
        return "empty", []
    if not isinstance(data, list):
        return "bad_data", []
    if not all(
        isinstance(c, dict)
        and "name" in c
        and convert_or_none(c.get("id"), "bigint") is not None
        for c in data
    ):
        return "bad_item", []
    return "ok", [
        {
            name: convert_or_none(child.get(name), CATEGORY_TYPES[name])
            for name in ("id", "name", "parent_id", "url_path")
        }
        | {
            "pos": pos,
            "is_leaf": (
                None
                if child.get("is_leaf", ABSENT) is None
                else bool(child.get("is_leaf"))
            ),
        }
        for pos, child in enumerate(data)
    ]


def classify_listing_response(capture):
    body = parse_json(capture["body"])
    if failure := get_envelope_failure(capture, body):
        return failure, []
    match body:
        case {"data": list(items)} | {"block": {"data": list(items)}}:
            outcome = (
                "empty"
                if not items
                else "ok" if all(map(is_sound_item, items)) else "bad_item"
            )
            return outcome, items
        case {"block": {"data": _}}:
            return "not_list", []
        case {"block": block} if not isinstance(block, dict):
            return "bad_block", []
    return "empty", []


def is_sound_item(item):
    return (
        isinstance(item, dict)
        and (
            isinstance(item.get("quantity_sold"), dict) or not item.get("quantity_sold")
        )
        and isinstance(item.get("primary_category_path", ""), str)
    )


def flatten(item):
    quantity_sold = item.get("quantity_sold")
    raw = item | {
        "quantity_sold": (
            quantity_sold["value"] if quantity_sold and "value" in quantity_sold else 0
        ),
        "category_id": item.get("primary_category_path", "").rpartition("/")[2],
    }
    values = {
        name: convert(raw.get(name), to_type) for name, to_type in PRODUCT_TYPES.items()
    }
    loadable = INVALID not in values.values() and None not in key_by(
        "id", "sku", "name", "price"
    )(values)
    fields = {
        name: None if value is INVALID else value for name, value in values.items()
    }
    return fields | {"category_id": raw["category_id"], "loadable": loadable}


def validate_record(element, schema, required_keys, non_null_fields):
    """Return the record's converted fields, with per-field validation errors under `problems`."""
    if not isinstance(element, dict):
        return {"problems": {"*": "not_object"}}
    values = {
        name: convert(element.get(name), to_type) for name, to_type in schema.items()
    }
    problems = {name: "bad_value" for name, value in values.items() if value is INVALID}
    problems |= {
        name: "null_required" for name in non_null_fields if values[name] is None
    }
    problems |= {name: "missing_key" for name in required_keys if name not in element}
    if "is_leaf" in schema and "is_leaf" not in element:
        values["is_leaf"] = False
    return values | {"problems": problems}


class Shop:
    """Lazily loaded input tables. Captures are deduplicated and sorted oldest first; files are in load order."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def captures(self, name):
        return sorted(
            first(self.table(name), "response_id").values(),
            key=key_by("fetched_at", "response_id"),
        )

    def files(self, name, *sort_columns):
        files = sorted(self.table(name), key=key_by(*sort_columns))
        for file in files:
            content = parse_json(file["content"])
            file["elements"] = content if isinstance(content, list) else None
            if isinstance(content, list):
                file["outcome"] = "ok" if content else "empty"
            else:
                file["outcome"] = "bad_json" if content is INVALID else "not_array"
        return files

    @cached_property
    def categories(self):
        return first(self.table("dim_category"), "category_id")

    @cached_property
    def products(self):
        return first(self.table("products"), "id")

    @cached_property
    def links(self):
        links = []
        for page in self.table("shop_pages"):
            for pos, href in enumerate(AnchorParser(page["html"]).hrefs):
                id_matches = re.findall("/c([0-9]+)", href)
                category_id = (
                    convert_or_none(id_matches[0], "bigint") if id_matches else None
                )
                links.append(
                    {
                        "page_id": page["page_id"],
                        "pos": pos,
                        "href": href,
                        "id": category_id,
                    }
                )
        return links

    @cached_property
    def roots(self):
        return sorted({link["id"] for link in self.links} - {None})

    @cached_property
    def answers(self):
        captures = self.captures("category_responses")
        for capture in captures:
            capture["outcome"], capture["children"] = classify_children_response(
                capture
            )
        return captures

    @cached_property
    def listings(self):
        captures = self.captures("listing_responses")
        for capture in captures:
            capture["outcome"], capture["items"] = classify_listing_response(capture)
            metadata = {
                name: capture[name]
                for name in ("response_id", "run_no", "page_no", "fetched_at")
            }
            metadata["listing_category_id"] = capture["category_id"]
            items = capture["items"] if capture["outcome"] == "ok" else []
            capture["rows"] = [
                metadata | {"pos": pos} | flatten(item)
                for pos, item in enumerate(items)
            ]
        return captures

    @cached_property
    def first_pages(self):
        return [capture for capture in self.listings if capture["page_no"] == 1]

    @cached_property
    def flattened(self):
        return [row for capture in self.listings for row in capture["rows"]]

    @cached_property
    def sightings(self):
        return to_loaded_rows(self.flattened)

    @cached_property
    def taxonomy_files(self):
        files = self.files("taxonomy_files", "file_id")
        return attach_records(
            files, CATEGORY_TYPES, ["id", "name"], ["id", "name", "level"]
        )

    @cached_property
    def product_files(self):
        files = self.files("product_files", "batch_id", "file_id")
        for file in files:
            id_match = re.fullmatch(r"(0|[1-9][0-9]*)\.json", file["file_name"])
            file["listing_category_id"] = id_match and convert_or_none(
                id_match[1], "bigint"
            )
            if "/" in file["file_name"] or not file["file_name"].endswith(".json"):
                file.update(outcome="ignored", elements=None)
        return attach_records(
            files, PRODUCT_TYPES, PRODUCT_TYPES, ["id", "sku", "name", "price"]
        )

    @cached_property
    def visits(self):
        return self.walk(self.answers)[0]

    def walk(self, responses):
        """Traverse the categories; return the pre-order visits and the (capture, child) edges skipped as cycles."""
        latest = last(responses, "category_id")
        defaults = {"parent_id": None, "url_path": None, "is_leaf": False}
        stack = [
            ({"id": root, "name": f"ROOT_{root}"} | defaults, [root], [])
            for root in reversed(self.roots)
        ]
        visits, cycles = [], []
        while stack:
            node, visit_order, ancestors = stack.pop()
            if not node["is_leaf"] and node["id"] in ancestors:
                cycles.append((latest[ancestors[-1]], node))
                continue
            visits.append(
                node | {"visit_order": visit_order, "level": len(visit_order)}
            )
            if not node["is_leaf"] and node["id"] in latest:
                children = reversed(latest[node["id"]]["children"])
                stack += [
                    (child, [*visit_order, child["pos"]], [*ancestors, node["id"]])
                    for child in children
                ]
        return visits, cycles

    @cached_property
    def chains(self):
        """Map each stored category to its ancestor chain (itself first) and end state: root, cycle or orphan."""
        chains = {}
        for category_id in self.categories:
            chain, node = {}, category_id
            while node in self.categories and node not in chain:
                chain[node] = None
                node = self.categories[node]["parent_id"]
            chains[category_id] = list(chain), (
                "root" if node is None else "cycle" if node in chain else "orphan"
            )
        return chains


def attach_records(files, *rules):
    for file in files:
        metadata = {
            name: file.get(name) for name in ("file_id", "batch_id", "written_at")
        }
        elements = enumerate(file["elements"] or [])
        file["records"] = [
            metadata | {"pos": pos} | validate_record(element, *rules)
            for pos, element in elements
        ]
        file["spoiled"] = file["outcome"] == "not_array" or any(
            record["problems"] for record in file["records"]
        )
    return files


def to_loaded_rows(flattened_rows):
    return [
        row | {"category_id": int(row["category_id"])}
        for row in flattened_rows
        if row["loadable"]
    ]


def ok(captures):
    return [capture for capture in captures if capture["outcome"] == "ok"]
