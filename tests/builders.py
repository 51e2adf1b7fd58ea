"""Builders for small test input rows. All values are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfloom.schemas import DECIMAL, INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    DECIMAL: pa.decimal128(38, 6),
}


def timestamp_at(minutes):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def serialize_payload(payload):
    """Serialize the payload as JSON, returning strings and None unchanged."""
    return (
        payload
        if payload is None or isinstance(payload, str)
        else json.dumps(payload, ensure_ascii=False)
    )


def make_page(page_id, *root_ids, html=None):
    html = html or "".join(f'<a href="/shelf/c{root}">x</a>' for root in root_ids)
    return dict(
        page_id=page_id,
        url="https://shop.example/",
        fetched_at=timestamp_at(0),
        html=html,
    )


def response(response_id, category_id, body, **overrides):
    """Build a successful response fetched `response_id` minutes after the base time. Wrap a list body in `data`."""
    row = dict(
        response_id=response_id,
        run_no=1,
        category_id=category_id,
        page_no=1,
        url="https://shop.example/api",
    )
    body = {"data": body} if isinstance(body, list) else body
    return (
        row
        | dict(
            fetched_at=timestamp_at(response_id),
            status=200,
            body=serialize_payload(body),
            error=None,
        )
        | overrides
    )


def child(category_id, is_leaf=False, **overrides):
    return (
        dict(id=category_id, name=f"Shelf {category_id}", is_leaf=is_leaf) | overrides
    )


def item(product_id, price=100, **overrides):
    base_fields = dict(
        id=product_id, sku=f"sku-{product_id}", name=f"Thing {product_id}"
    )
    return base_fields | dict(price=price, primary_category_path="1/11") | overrides


def category_record(category_id, **overrides):
    return (
        child(category_id, is_leaf=True, level=2, parent_id=1, url_path=None)
        | overrides
    )


def product_record(product_id, price=100, **overrides):
    base_fields = dict(
        id=product_id, sku=f"sku-{product_id}", name=f"Thing {product_id}"
    )
    return (
        dict.fromkeys(INPUT_TABLES["products"])
        | base_fields
        | dict(price=price, category_id="11")
        | overrides
    )


def stored_product(product_id, price=100, **overrides):
    return product_record(product_id, Decimal(price), category_id=11) | overrides


def file(file_id, content, **overrides):
    row = dict(
        file_id=file_id,
        batch_id=1,
        file_name=f"{file_id}.json",
        written_at=timestamp_at(file_id),
    )
    return row | dict(content=serialize_payload(content)) | overrides


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in INPUT_TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_data_folder(folder: Path, **tables) -> str:
    """Write every input table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
