"""Incrementally discover and process new files in a folder.

Spark's file stream source ignores empty files and names starting with an underscore or a dot, so each run lists
the folder and anti-joins it against the known files. New files are assigned ids and recorded before any is
loaded, so a batch has the same files and ids when it is replayed after a restart.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfloom.operators.lineage import materialize_measured, scratch_scope
from shelfloom.operators.ordered import add_row_numbers
from shelfloom.sources.files import LISTED_FILES, list_files, with_content
from shelfloom.sources.tables import Table
from shelfloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WatchedFolder:
    """A folder whose files must appear atomically, with names never reused. Timestamps only determine their order."""

    path: str
    files_per_batch: int | None = None

    def drain(
        self,
        warehouse: Warehouse,
        job_name: str,
        process_batch: Callable[[DataFrame, int], int],
    ) -> int:
        """Call `process_batch` with each unprocessed batch, as `running.drain` does for a stream.

        Each batch has the same columns as `product_files`.
        """
        checkpoint_path = warehouse.stream_checkpoint(job_name)
        file_log = Table(
            warehouse.spark,
            f"{checkpoint_path}/arrivals",
            LISTED_FILES | {"file_id": "bigint"},
        )
        commit_log = Table(
            warehouse.spark, f"{checkpoint_path}/done", {"batch_id": "bigint"}
        )
        self._record_new_files(file_log)
        pending_df = file_log.read().filter(
            col("batch_id") > _get_column_max(commit_log, "batch_id")
        )
        total = 0
        for batch_id, file_count in sorted(
            pending_df.groupBy("batch_id").count().collect()
        ):
            with scratch_scope(warehouse.spark):
                total += process_batch(
                    with_content(
                        pending_df.filter(col("batch_id") == batch_id), file_count
                    ),
                    batch_id,
                )
            commit_log.overwrite(warehouse.spark.sql(f"SELECT {batch_id} AS batch_id"))
        return total

    def _record_new_files(self, file_log: Table) -> None:
        new_files_df = list_files(file_log.spark, self.path).join(
            file_log.read(), ["folder", "file_name"], "left_anti"
        )
        new_files_df, metrics = materialize_measured(new_files_df, count=count("*"))
        if metrics["count"]:
            batch_size = self.files_per_batch or metrics["count"]
            numbered_df = add_row_numbers(
                new_files_df, ["written_at", "file_name"], "place", start=0
            ).selectExpr(
                "* EXCEPT (batch_id, place)",
                f"place + {_get_column_max(file_log, 'file_id') + 1} AS file_id",
                f"place div {batch_size} + {_get_column_max(file_log, 'batch_id') + 1} AS batch_id",
            )
            file_log.append(numbered_df)


def _get_column_max(table: Table, column: str) -> int:
    return table.read().agg(F.max(column)).first()[0] or 0
