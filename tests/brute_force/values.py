"""Parse JSON values and convert them to column types."""

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

import regex

ABSENT = object()
INVALID = object()
EXACT_DECIMAL_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)

PRODUCT_TYPES = {
    "id": "bigint",
    "sku": "string",
    "name": "string",
    "price": "decimal",
    "original_price": "decimal",
    "discount_rate": "decimal",
    "rating_average": "decimal",
    "review_count": "int",
    "quantity_sold": "int",
    "thumbnail_url": "string",
    "url_path": "string",
    "category_id": "bigint",
}
CATEGORY_TYPES = {
    "id": "bigint",
    "name": "string",
    "level": "int",
    "parent_id": "bigint",
    "url_path": "string",
    "is_leaf": "boolean",
}


def parse_json(text):
    try:
        return json.loads(text or "", parse_float=Decimal)
    except ValueError:
        return INVALID


def kind(value):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return json_types.get(type(value), "number")


def convert(value, to_type):
    """Cast a JSON value to `to_type`, returning None for null and INVALID if the cast fails."""
    if value is None:
        return None
    if to_type == "boolean":
        return (
            value
            if isinstance(value, bool)
            else True if value == "true" else False if value == "false" else INVALID
        )
    if to_type == "string":
        text_by_type = {
            "string": value,
            "number": str(value),
            "boolean": str(value).lower(),
        }
        return text_by_type.get(kind(value), INVALID)
    pattern = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?" if to_type == "decimal" else r"\d+"
    if kind(value) != "number" and not (
        kind(value) == "string" and re.fullmatch(f" *[+-]?{pattern} *", value, re.A)
    ):
        return INVALID
    if to_type == "decimal":
        number = Decimal(value).quantize(Decimal("1e-6"), context=EXACT_DECIMAL_CONTEXT)
        return number if number.copy_abs() < 10**32 else INVALID
    number = int(Decimal(value).quantize(Decimal(1), context=EXACT_DECIMAL_CONTEXT))
    bound = 2**63 if to_type == "bigint" else 2**31
    return number if -bound <= number < bound else INVALID


def convert_or_none(value, to_type):
    converted = convert(value, to_type)
    return None if converted is INVALID else converted


def words(name):
    return frozenset(regex.findall(r"[\p{L}\p{M}\p{N}]+", name.lower()))


def key_by(*columns):
    """Return a key function that extracts a single column's value, or a tuple for multiple columns."""
    return (
        (lambda row: row[columns[0]])
        if len(columns) == 1
        else (lambda row: tuple(row[name] for name in columns))
    )


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[key_by(*columns)(row)].append(row)
    return dict(groups)


def first(rows, *columns):
    """Map each key to its first row in input order."""
    return {key: group[0] for key, group in group_by(rows, *columns).items()}


def last(rows, *columns):
    """Map each key to its last row in input order."""
    return {key: group[-1] for key, group in group_by(rows, *columns).items()}
