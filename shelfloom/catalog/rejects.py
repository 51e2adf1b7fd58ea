"""Build reject rows that record which inputs were skipped and why, in a schema shared by all stages."""

from functools import reduce

from pyspark.sql import DataFrame

from shelfloom.catalog.children import parse_children
from shelfloom.catalog.listings import parse_listings
from shelfloom.catalog.records import UNREADABLE, parse_files
from shelfloom.functions.text import excerpt
from shelfloom.operators.skew import repartition_if_small
from shelfloom.schemas import REJECTS


def build_reject_rows(df: DataFrame, stage: str, **column_exprs: str) -> DataFrame:
    """Project `df` to the rejects schema using SQL expressions keyed by column name. Omitted columns are null."""
    column_exprs["stage"] = f"'{stage}'"
    return df.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in REJECTS.items()
        )
    )


def build_capture_rejects(
    df: DataFrame, stage: str, category_col: str = "category_id"
) -> DataFrame:
    """Build reject rows for requests. `df` must have `response_id`, `outcome`, `status` and `excerpt`."""
    return build_reject_rows(
        df,
        stage,
        source_id="response_id",
        source_key=category_col,
        reason="outcome",
        status="status",
        excerpt="excerpt",
    )


def build_file_rejects(df: DataFrame, stage: str) -> DataFrame:
    """Build reject rows for files. `df` must have `file_id`, `outcome` and `excerpt`; `file_name` is optional."""
    file_name_sql = "file_name" if "file_name" in df.columns else "NULL"
    return build_reject_rows(
        df,
        stage,
        source_id="file_id",
        source_key=file_name_sql,
        reason="outcome",
        excerpt="excerpt",
    )


def build_listing_rejects(responses: DataFrame) -> DataFrame:
    """Build a reject row for every listing capture that yields no products."""
    skipped = parse_listings(repartition_if_small(responses)).filter("outcome != 'ok'")
    return build_capture_rejects(
        skipped.withColumn("excerpt", excerpt("body")), "listing"
    ).distinct()


def build_reject_report(
    category_responses: DataFrame,
    listing_responses: DataFrame,
    taxonomy_files: DataFrame,
    product_files: DataFrame,
) -> DataFrame:
    """Report every unusable capture and unreadable file, whether or not a job processed it.

    A category response without children is valid, but a listing without products is a reject.
    """
    invalid_responses = parse_children(category_responses).filter(
        "outcome NOT IN ('ok', 'empty')"
    )
    files_by_stage = {
        "taxonomy_file": parse_files(taxonomy_files, "struct<>"),
        "product_file": parse_files(product_files, "struct<>", by_name=True),
    }
    stage_rejects = [
        build_capture_rejects(
            invalid_responses.withColumn("excerpt", excerpt("body")), "children"
        ).distinct(),
        build_listing_rejects(listing_responses),
        *(
            build_file_rejects(
                parsed.filter(UNREADABLE).withColumn("excerpt", excerpt("content")),
                stage,
            )
            for stage, parsed in files_by_stage.items()
        ),
    ]
    return reduce(DataFrame.union, stage_rejects)
