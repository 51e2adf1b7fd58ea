"""Explicit schemas for every table the jobs read or write. Schemas are never inferred."""

from dataclasses import dataclass

Columns = dict[str, str]

DECIMAL = "decimal(38,6)"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def build_cast_exprs(columns: Columns) -> list[str]:
    """Build select expressions that cast each column to its declared type."""
    return [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns.items()
    ]


@dataclass(frozen=True)
class TargetSchema:
    """Schema of a target table, including its primary key and non-nullable columns."""

    name: str
    columns: Columns
    key: str
    required: tuple[str, ...]

    @property
    def attributes(self) -> list[str]:
        """Names of the non-key columns."""
        return [name for name in self.columns if name != self.key]


DIM_CATEGORY = TargetSchema(
    name="dim_category",
    columns={
        "category_id": "bigint",
        "name": "string",
        "level": "int",
        "parent_id": "bigint",
        "url_path": "string",
        "is_leaf": "boolean",
    },
    key="category_id",
    required=("category_id", "name", "level"),
)

PRODUCTS = TargetSchema(
    name="products",
    columns={
        "id": "bigint",
        "sku": "string",
        "name": "string",
        "price": DECIMAL,
        "original_price": DECIMAL,
        "discount_rate": DECIMAL,
        "rating_average": DECIMAL,
        "review_count": "int",
        "quantity_sold": "int",
        "thumbnail_url": "string",
        "url_path": "string",
        "category_id": "bigint",
    },
    key="id",
    required=("id", "sku", "name", "price"),
)

PAGES: Columns = {
    "page_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "html": "string",
}

CATEGORY_RESPONSES: Columns = {
    "response_id": "bigint",
    "run_no": "int",
    "category_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "status": "int",
    "body": "string",
    "error": "string",
}
LISTING_RESPONSES: Columns = CATEGORY_RESPONSES | {"page_no": "int"}

FILES: Columns = {"file_id": "bigint", "written_at": "timestamp", "content": "string"}
PRODUCT_FILES: Columns = FILES | {"batch_id": "bigint", "file_name": "string"}

INPUT_TABLES: dict[str, Columns] = {
    "shop_pages": PAGES,
    "category_responses": CATEGORY_RESPONSES,
    "listing_responses": LISTING_RESPONSES,
    "taxonomy_files": FILES,
    "product_files": PRODUCT_FILES,
    "flat_category_files": FILES,
    "dim_category": DIM_CATEGORY.columns,
    "products": PRODUCTS.columns,
}

# Record schemas for the three JSON file types. A staged product's category_id is still a string.
CATEGORY_RECORD: Columns = {
    "id": "bigint",
    "name": "string",
    "parent_id": "bigint",
    "level": "int",
    "is_leaf": "boolean",
    "url_path": "string",
}
PRODUCT_RECORD: Columns = PRODUCTS.columns | {"category_id": "string"}
FLAT_CATEGORY_RECORD: Columns = {
    "catid": "bigint",
    "name": "string",
    "image": "string",
    "aasd": "string",
}

# Provenance columns that file loads store alongside the target table's columns.
RECORD_ORIGIN: Columns = {"file_id": "bigint", "pos": "int"}

SNAPSHOT: Columns = (
    {"visit_order": "array<bigint>"} | CATEGORY_RECORD | {"response_id": "bigint"}
)

STAGED_CAPTURES: Columns = {
    "listing_category_id": "bigint",
    "response_id": "bigint",
    "fetched_at": "timestamp",
}

# Products with violations also store their JSON text in `record`, preserving values that failed to cast.
STAGED_PRODUCTS: Columns = (
    STAGED_CAPTURES
    | {"pos": "int"}
    | PRODUCT_RECORD
    | {"violations": "string", "record": "string"}
)

# One row per response, file or folder that a job rejected in full.
REJECTS: Columns = {
    "stage": "string",
    "source_id": "bigint",
    "source_key": "string",
    "reason": "string",
    "status": "int",
    "excerpt": "string",
}

# One row per quarantined record; source_id identifies the source file or response.
QUARANTINE: Columns = {
    "source_id": "bigint",
    "pos": "int",
    "violations": "string",
    "record": "string",
}
