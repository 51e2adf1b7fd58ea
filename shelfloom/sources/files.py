"""Read raw files (saved pages and staged JSON arrays) into the input table schemas, and write them back.

Each file becomes one row holding its full text, so a corrupt file can be reported without failing the task.

Tasks list, read and write files through Arrow because Spark's reader skips empty files and names that start
with an underscore or a dot, and its writers cannot set output file names.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import encode, length, lit

from shelfloom.operators.lineage import materialize
from shelfloom.operators.ordered import add_row_numbers
from shelfloom.operators.skew import repartition_if_small
from shelfloom.schemas import Columns, to_ddl
from shelfloom.sources.filesystem import exists, to_absolute_uri

# Schema of a file listing; `folder` is a URI.
LISTED_FILES: Columns = {
    "batch_id": "bigint",
    "folder": "string",
    "file_name": "string",
    "written_at": "timestamp",
}

# Target number of files per task. Listing rows are tiny, so Spark would otherwise assign too many to one task.
FILES_PER_TASK = 2_000

# Read tasks flush a batch at this size to limit memory use, as each batch is copied several times on its way to Spark.
_BATCH_BYTES = 1 << 20
_CONTENT = "try_validate_utf8(string(bytes)) AS content"


def read_json_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the given files and folders (non-recursively) into the `product_files` schema.

    Each path gets its own `batch_id`, starting at 1. `file_id` is ordered by batch, name length and name, so
    numeric file names sort in numeric order. Files that are not valid UTF-8 have null content, and a missing
    path raises an error.
    """
    return _read_files_with_ids(spark, paths).selectExpr(
        "file_id", "batch_id", "file_name", "written_at", _CONTENT
    )


def read_saved_pages(spark: SparkSession, *paths: str) -> DataFrame:
    """Read saved HTML files, or folders of them, into the `shop_pages` schema."""
    return _read_files_with_ids(spark, paths).selectExpr(
        "file_id AS page_id",
        "file_name AS url",
        "written_at AS fetched_at",
        "make_valid_utf8(string(bytes)) AS html",
    )


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the files at the given paths (non-recursively) with the LISTED_FILES schema.

    Within a folder, names that start with an underscore or a dot are skipped unless they end in `.json`. This
    excludes marker files, checksums and files that are still being written.
    """
    if missing := [path for path in paths if not exists(spark, path)]:
        raise AnalysisException(f"[PATH_NOT_FOUND] Path does not exist: {missing[0]}")
    uris = [_to_arrow_uri(spark, path) for path in paths]

    def iter_files(batch_id: int) -> Iterator[dict]:
        uri = uris[batch_id - 1]
        filesystem, location = FileSystem.from_uri(uri)
        if (path_info := filesystem.get_file_info(location)).is_file:
            uri, matches = uri.rpartition("/")[0], [path_info]
        else:
            entries = (
                file
                for file in filesystem.get_file_info(FileSelector(location))
                if file.is_file
            )
            matches = (
                file
                for file in entries
                if file.base_name[0] not in "_." or file.base_name.endswith(".json")
            )
        for file in matches:
            yield {
                "batch_id": batch_id,
                "folder": uri,
                "file_name": file.base_name,
                "written_at": file.mtime,
            }

    def list_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for batch in batches
            for batch_id in batch["id"].to_pylist()
            for file in iter_files(batch_id)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk)) for chunk in batched(files, 10_000)
        )

    return spark.range(1, len(uris) + 1, numPartitions=len(uris)).mapInArrow(
        list_paths, to_ddl(LISTED_FILES)
    )


def with_content(files: DataFrame, count: int, folder: str | None = None) -> DataFrame:
    """Read each listed file into a `content` column.

    `count` is the approximate number of files. If `folder` is given, each `file_name` is resolved against it.
    """
    if folder:
        files = files.withColumn(
            "folder", lit(_to_arrow_uri(files.sparkSession, folder))
        )
    return _with_bytes(files, count).selectExpr("* EXCEPT (folder, bytes)", _CONTENT)


def write_files(files: DataFrame, folder: str, replace: bool = True) -> int:
    """Write each row's `content` to a UTF-8 file named `file_name` in `folder` and return the number written.

    Executors write each file to a hidden subfolder and then rename it, so a failed task leaves the existing file
    intact and retries are idempotent. Existing files are skipped if `replace` is false.
    """
    uri = _to_arrow_uri(files.sparkSession, folder)

    def write_file(
        filesystem: FileSystem,
        root: str,
        temp_path: str,
        file_name: str,
        content: bytes | None,
    ) -> bool:
        if "/" in file_name:
            raise ValueError(
                f"{file_name} is not the name of a file in the folder itself"
            )
        if not replace and filesystem.get_file_info(f"{root}/{file_name}").is_file:
            return False
        try:
            with filesystem.open_output_stream(temp_path) as file:
                file.write(content or b"")
            filesystem.move(temp_path, f"{root}/{file_name}")
        except BaseException:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise
        return True

    def write_partition(rows: Iterable[Row]) -> Iterator[int]:
        filesystem, root = FileSystem.from_uri(uri)
        # Creating a file locks its directory, so each task uses its own temp directory to avoid lock contention.
        temp_dir = f"{root}/.{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(temp_dir)
        try:
            written_count = sum(
                write_file(filesystem, root, f"{temp_dir}/draft", *row) for row in rows
            )
        finally:
            # A leftover hidden directory is harmless, so cleanup must not fail the task or mask its error.
            with suppress(Exception):
                filesystem.delete_dir(temp_dir)
        yield written_count

    # RDD rows reach Python a few megabytes at a time, whereas an Arrow batch would hold thousands of whole files.
    return (
        files.select("file_name", encode("content", "UTF-8"))
        .rdd.mapPartitions(write_partition)
        .sum()
    )


def _read_files_with_ids(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Assign file IDs and materialize the contents so that downstream steps do not reopen many small files."""
    files = materialize(list_files(spark, *paths))
    files_with_ids = materialize(
        add_row_numbers(
            files, ["batch_id", length("file_name"), "file_name"], "file_id"
        )
    )
    return materialize(_with_bytes(files_with_ids, files.count()))


def _with_bytes(files: DataFrame, count: int) -> DataFrame:
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem_cache = {}
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, file in enumerate(
                batch.select(["folder", "file_name"]).to_pylist(), start=1
            ):
                if file["folder"] not in filesystem_cache:
                    filesystem_cache[file["folder"]] = FileSystem.from_uri(
                        file["folder"]
                    )
                filesystem, root = filesystem_cache[file["folder"]]
                with filesystem.open_input_stream(
                    f"{root}/{file['file_name']}", compression=None
                ) as stream:
                    contents.append(stream.read())
                if (
                    buffered_bytes := buffered_bytes + len(contents[-1])
                ) >= _BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_partitions = count // FILES_PER_TASK
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        files.repartition(num_partitions)
        if num_partitions > parallelism
        else repartition_if_small(files)
    )
    return repartitioned.mapInArrow(
        read_partition, f"{files.schema.toDDL()}, bytes binary"
    )


def _to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a Hadoop path to an Arrow-compatible URI."""
    return re.sub(r"\As3[an]:", "s3:", to_absolute_uri(spark, location))
