"""Parquet tables with atomic writes.

Every write goes to a new numbered folder and is committed once Spark creates its `_SUCCESS` marker:

    products/write=00000001-full/
    products/write=00000002-append-run-1/

Written files are never modified or deleted. An interrupted job therefore leaves the table unchanged, a job
can read a table while writing its next version, and a DataFrame always reads the snapshot it was created from.
Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rank

from shelfloom.operators.lineage import write_measured
from shelfloom.schemas import Columns, build_cast_exprs, to_ddl
from shelfloom.sources.filesystem import find_paths

_FOLDER = re.compile(
    r"(?P<path>.*/write=(?P<number>\d+)-(?P<mode>[a-z]+)-?(?P<label>[^/]*))(/_SUCCESS)?"
)

# Number of replace writes a keyed table accumulates before it is compacted.
MAX_REPLACEMENTS = 16


class WriteResult(NamedTuple):
    """The rows persisted by a single write, and their count."""

    rows: DataFrame
    count: int


class LoadTarget(Protocol):
    """Interface for a load's target table, backed by either Parquet or a database."""

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, seeding it with `rows` if provided."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def append(self, rows: DataFrame, label: str = "") -> WriteResult:
        """Append rows whose keys are not already in the table."""


@dataclass(frozen=True)
class Table:
    """A table that supports appends and full overwrites."""

    spark: SparkSession
    path: str
    columns: Columns

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._finished())

    def read(self, extra: Columns | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist.

        A write may contain columns outside the table schema. Those listed in `extra` are also read, and are
        null for writes that lack them.
        """
        columns = self.columns | (extra or {})
        return self._scan(self._current_folders(), columns).select(*columns)

    def read_labelled(self) -> DataFrame:
        """Return the current rows, each with the `label` of the append that added it (null if unlabelled)."""
        label_expr = "nullif(regexp_extract(write, '-append-(.*)', 1), '') AS label"
        return self.read({"write": "string"}).selectExpr(*self.columns, label_expr)

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, seeding it with `rows` if provided."""
        if not self.exists():
            self.overwrite(self.read() if rows is None else rows)

    def overwrite(self, rows: DataFrame) -> WriteResult:
        """Overwrite the entire table with `rows`."""
        return self._write(rows, "full")

    def append(self, rows: DataFrame, label: str = "") -> WriteResult:
        """Append rows. Labelled appends are idempotent: reusing a label returns the original write's result."""
        for commit in self._finished() if label else ():
            if commit["label"] == label:
                existing_df = self.spark.read.schema(rows.schema).parquet(
                    commit["path"]
                )
                return WriteResult(existing_df, existing_df.count())
        return self._write(rows, f"append-{label}" if label else "append")

    def compact(self, extra: Columns | None = None) -> None:
        """Compact the table into a single write, preserving the `extra` columns. Many small writes slow down reads."""
        self.overwrite(self.read(extra))

    def obsolete_folders(self) -> list[str]:
        """List superseded and aborted write folders, for a retention policy to expire once no job reads them."""
        current = self._current_folders()
        all_folders = find_paths(self.spark, self.path, "write=*")
        return [
            folder
            for folder in all_folders
            if current and folder < current[-1] and folder not in current
        ]

    def _write(self, rows: DataFrame, suffix: str) -> WriteResult:
        rows = rows.selectExpr(
            *build_cast_exprs(self.columns),
            *(name for name in rows.columns if name not in self.columns),
        )
        version = 1 + max(
            (int(folder["number"]) for folder in self._folders("write=*")), default=0
        )
        written_df, metrics = write_measured(
            rows, f"{self.path}/write={version:08d}-{suffix}", count=F.count("*")
        )
        return WriteResult(written_df, metrics["count"])

    def _scan(self, folders: list[str], columns: Columns) -> DataFrame:
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
            return self.spark.range(0).filter("false").selectExpr(*null_exprs)
        reader = self.spark.read.schema(to_ddl(columns | {"write": "string"}))
        return reader.option("basePath", self.path).parquet(*folders)

    def _folders(self, pattern: str) -> list[re.Match]:
        return [
            folder
            for path in find_paths(self.spark, self.path, pattern)
            if (folder := _FOLDER.fullmatch(path))
        ]

    def _finished(self) -> list[re.Match]:
        return self._folders("write=*/_SUCCESS")

    def _current_folders(self) -> list[str]:
        """Return the folders of the latest committed full write and all later committed writes."""
        commits = self._finished()
        start = max(
            (index for index, folder in enumerate(commits) if folder["mode"] == "full"),
            default=0,
        )
        return [folder["path"] for folder in commits[start:]]


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table with upserts that atomically replace all rows for a key, leaving other keys unchanged.

    Incremental jobs use it as a changelog for their state: a key's current rows come from the latest write
    containing that key. Files are sorted by key, so a key lookup can skip unrelated Parquet pages.
    """

    key: Sequence[str]

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for `keys`, filtering out other keys before ranking the writes."""
        changelog_df = Table._scan(
            self, self._current_folders(), self.columns | {"write": "string"}
        )
        return self._newest(
            changelog_df.join(keys, list(self.key), "left_semi")
        ).select(*self.columns)

    def replace(self, rows: DataFrame) -> WriteResult:
        """Upsert `rows`, replacing all existing rows with the same keys."""
        result = self._write(rows, "replace")
        if len(self._current_folders()) > MAX_REPLACEMENTS:
            self.compact()
        return result

    def _write(self, rows: DataFrame, suffix: str) -> WriteResult:
        return super()._write(rows.sortWithinPartitions(*self.key), suffix)

    def _scan(self, folders: list[str], columns: Columns) -> DataFrame:
        rows = super()._scan(folders, columns)
        return rows if len(folders) < 2 else self._newest(rows)

    def _newest(self, rows: DataFrame) -> DataFrame:
        recency_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc("write")))
        return rows.withColumn("_age", recency_rank).filter("_age = 1")
