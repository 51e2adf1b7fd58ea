"""The staging folder: one file `<listing category id>.json` per category, each a JSON array of products."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfloom.catalog.listings import build_staged_files
from shelfloom.catalog.records import parse_staged_records
from shelfloom.functions.text import format_category_file_name, extract_file_category_id
from shelfloom.operators.lineage import materialize_measured
from shelfloom.schemas import STAGED_CAPTURES, STAGED_PRODUCTS, to_ddl
from shelfloom.sources.files import LISTED_FILES, list_files, with_content, write_files
from shelfloom.sources.filesystem import exists
from shelfloom.sources.tables import KeyedTable, WriteResult


@dataclass(frozen=True)
class StagingFolder:
    """Staged products as plain JSON files. The `captures` table only records each file's source capture."""

    spark: SparkSession
    path: str
    captures: KeyedTable

    def exists(self) -> bool:
        """Return whether a staging job has written here, even if it found no products."""
        return exists(self.spark, self.path) or self.captures.exists()

    def replace(self, products: DataFrame) -> WriteResult:
        """Overwrite the file of each category in `products`, leaving other files unchanged.

        Returns the products read back from the written files, and the file count.
        """
        write_files(build_staged_files(products), self.path)
        captures_result = self.captures.replace(
            products.filter("pos = 0").select(*STAGED_CAPTURES)
        )
        files_df = captures_result.rows.withColumn(
            "file_name", format_category_file_name("listing_category_id")
        )
        staged_df = parse_staged_records(
            with_content(files_df, captures_result.count, self.path)
        )
        return WriteResult(staged_df.select(*STAGED_PRODUCTS), captures_result.count)

    def files(self) -> DataFrame:
        """Return each category's `file_name` and `content`, with capture metadata where available."""
        if exists(self.spark, self.path):
            files_df = list_files(self.spark, self.path)
        else:
            files_df = self.spark.createDataFrame([], to_ddl(LISTED_FILES))
        category_id = extract_file_category_id("file_name", signed=True)
        category_files_df = files_df.filter(category_id.isNotNull()).withColumn(
            "listing_category_id", category_id
        )
        joined_df = category_files_df.join(
            self.captures.read(), "listing_category_id", "left"
        )
        joined_df, metrics = materialize_measured(joined_df, count=count("*"))
        return with_content(joined_df, metrics["count"])

    def read(self) -> DataFrame:
        """Read the products from all files, applying the same validation as a load."""
        return parse_staged_records(self.files()).select(*STAGED_PRODUCTS)
