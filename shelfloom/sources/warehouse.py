"""Warehouse layout: the root folder for all job output and the location of each table in it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfloom import schemas
from shelfloom.operators.lineage import new_scratch_path
from shelfloom.schemas import Columns, TargetSchema
from shelfloom.sources.database import Database, DatabaseTable
from shelfloom.sources.staging import StagingFolder
from shelfloom.sources.tables import KeyedTable, Table, LoadTarget, WriteResult


@dataclass(frozen=True)
class Warehouse:
    """A root folder on shared storage. If `database` is set, the two load targets are stored there instead."""

    spark: SparkSession
    root: str
    database: Database | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, database: Database | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's checkpoint directory for a trial run."""
        return cls(spark, new_scratch_path(spark, "warehouse"), database)

    def table(self, name: str, columns: Columns) -> Table:
        """Return the Parquet table with the given name."""
        return Table(self.spark, f"{self.root}/{name}", columns)

    def keyed_table(
        self, name: str, columns: Columns, key: Sequence[str]
    ) -> KeyedTable:
        """Return the Parquet table with the given name, supporting upserts by `key`."""
        return KeyedTable(self.spark, f"{self.root}/{name}", columns, key)

    def publish(self, name: str, df: DataFrame) -> WriteResult:
        """Write a DataFrame to the named table, overwriting any previous version."""
        return self.table(name, dict(df.dtypes)).overwrite(df)

    def target(self, schema: TargetSchema) -> LoadTarget:
        """Return the load target for `schema`: the category dimension or the product table."""
        if self.database:
            return DatabaseTable(self.database, schema, self.labelled_loads(schema))
        return self.table(schema.name, schema.columns)

    def labelled_loads(self, schema: TargetSchema) -> Table:
        """Return the table tracking the rows each labelled load inserted. For Parquet, this is the target itself."""
        return self.table(
            f"loads/{schema.name}" if self.database else schema.name, schema.columns
        )

    @property
    def snapshot(self) -> Table:
        """The category visits from the latest completed crawl."""
        return self.table("taxonomy", schemas.SNAPSHOT)

    @property
    def staging(self) -> StagingFolder:
        """The flattened products from each listing category's latest usable listing, one JSON file per category."""
        captures = self.keyed_table(
            "staged_captures", schemas.STAGED_CAPTURES, ["listing_category_id"]
        )
        return StagingFolder(self.spark, f"{self.root}/staged_products", captures)

    def snapshot_folder(self, label: str) -> str:
        """Return the folder where a refresh exports its snapshot as JSON files."""
        return f"{self.root}/snapshots/{label or 'latest'}"

    def rejects(self, job_name: str) -> Table:
        """Return the table of responses, files and folders rejected by a job."""
        return self.table(f"rejects/{job_name}", schemas.REJECTS)

    def quarantine(self, job_name: str) -> Table:
        """Return the table of records quarantined by a job."""
        return self.table(f"quarantine/{job_name}", schemas.QUARANTINE)

    def stream_checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job's progress and state."""
        return f"{self.root}/streams/{job_name}"
