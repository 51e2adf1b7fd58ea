"""Tests for table, file and database sources. The corrupt files and credentials are synthetic."""

import tracemalloc
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from shelfloom.schemas import DIM_CATEGORY, PRODUCTS
from shelfloom.sources import files, tables
from shelfloom.sources.database import Database, DatabaseTable, embedded_database
from shelfloom.sources.files import read_json_files, read_saved_pages, write_files
from tests.builders import stored_product
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values

COLUMNS = {"key": "bigint", "text": "string"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, "key bigint, text string")


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


class TestTable:
    def test_create_if_absent_skips_existing_table(self, warehouse, rows):
        table = warehouse.table("t", COLUMNS)
        assert (table.exists(), table.read().dtypes, table.read().count()) == (
            False,
            list(COLUMNS.items()),
            0,
        )
        table.create_if_absent(rows((1, "a")))
        table.create_if_absent(rows((2, "b")))
        assert collect_sorted_values(table.read(), "key") == [1]

    def test_failed_overwrite_leaves_table_unchanged(self, warehouse, rows):
        table = warehouse.table("t", COLUMNS)
        table.overwrite(rows((1, "a")))
        with pytest.raises(Exception, match="stop here"):
            table.overwrite(
                rows((2, "b"), (3, None)).selectExpr(
                    "key", "nvl(text, raise_error('stop here')) AS text"
                )
            )
        table.append(rows((4, "d")))
        assert collect_sorted_values(table.read(), "key") == [1, 4]

    def test_task_retry_does_not_duplicate_or_double_count_rows(self, spark, warehouse):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost after writing its rows")

        source_df = spark.range(1000, numPartitions=2).selectExpr(
            "id AS key", "string(id) AS text"
        )
        result = warehouse.table("t", COLUMNS).append(
            source_df.mapInArrow(fail_first_attempt, source_df.schema)
        )
        assert (result.count, collect_sorted_values(result.rows, "key")) == (
            1000,
            list(range(1000)),
        )

    def test_ignores_writes_without_success_marker(self, warehouse, rows):
        table = warehouse.table("t", COLUMNS)
        table.overwrite(rows((1, "a")))
        no_marker_writer = rows((2, "b")).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        no_marker_writer.parquet(f"{table.path}/write=00000002-full")
        table.append(rows((3, "c")))
        assert collect_sorted_values(table.read(), "key") == [1, 3]
        assert [Path(folder).name for folder in table.obsolete_folders()] == [
            "write=00000002-full"
        ]

    def test_overwrite_can_read_from_same_table(self, warehouse, rows):
        table = warehouse.table("t", COLUMNS)
        table.overwrite(rows((1, "a")))
        snapshot_df = table.read()
        table.overwrite(snapshot_df.selectExpr("key + 1 AS key", "text"))
        assert (
            collect_sorted_values(snapshot_df, "key"),
            collect_sorted_values(table.read(), "key"),
        ) == ([1], [2])
        assert [Path(folder).name for folder in table.obsolete_folders()] == [
            "write=00000001-full"
        ]

    def test_labelled_append_is_idempotent(self, warehouse, rows):
        table = warehouse.table("t", COLUMNS)
        table.append(rows((1, "a"), (2, "b")), label="run-1")
        assert table.append(rows(), label="run-1").count == 2
        assert table.append(rows((3, "c")), label="run--1").count == 1
        assert collect_sorted_values(table.read(), "key") == [1, 2, 3]

    def test_replace_preserves_existing_files_and_other_keys(self, warehouse, rows):
        table = warehouse.keyed_table("t", COLUMNS, ["key"])
        table.replace(rows((1, "a"), (1, "b"), (2, "c")))
        files_before = read_folder_contents(table.path)
        table.replace(rows((1, "d"), (3, None)))
        assert collect_sorted_values(table.read(), "key", "text") == [
            (1, "d"),
            (2, "c"),
            (3, None),
        ]
        assert files_before.items() <= read_folder_contents(table.path).items()

    def test_compacts_after_max_replacements(self, warehouse, rows, monkeypatch):
        monkeypatch.setattr(tables, "MAX_REPLACEMENTS", 2)
        table = warehouse.keyed_table("t", COLUMNS, ["key"])
        for key in range(3):
            table.replace(rows((key, "own"), (9, str(key))))
        assert collect_sorted_values(table.read(), "key", "text") == [
            (0, "own"),
            (1, "own"),
            (2, "own"),
            (9, "2"),
        ]
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


class TestFiles:
    def test_reads_every_top_level_file(self, spark, tmp_path):
        folder = tmp_path / "first batch"
        (folder / "old").mkdir(parents=True)
        contents = {
            "9.json": "[9]",
            "10.json": '["Đồ"]',
            "11.json": "",
            "_1 é.json": "[1]",
            "1 copy+%.json": "[2]",
        }
        for name, text in (contents | {"old/5.json": "[5]"}).items():
            (folder / name).write_text(text, encoding="utf-8")
        (tmp_path / "latin.json").write_bytes(b'["\xe9"]')
        files_df = read_json_files(spark, str(folder), str(tmp_path / "latin.json"))
        expected = [
            (file_id, 1, *entry)
            for file_id, entry in enumerate(contents.items(), start=1)
        ]
        expected.append((6, 2, "latin.json", None))
        assert (
            collect_sorted_values(
                files_df, "file_id", "batch_id", "file_name", "content"
            )
            == expected
        )

    def test_ignores_partition_style_subfolders(self, spark, tmp_path):
        (tmp_path / "day=1").mkdir()
        for name in ("1.json", "day=1/1.json", "day=1/2.json"):
            (tmp_path / name).write_text(name)
        assert collect_sorted_values(
            read_json_files(spark, str(tmp_path)), "file_name", "content"
        ) == [("1.json", "1.json")]

    def test_failed_write_task_preserves_existing_file(
        self, spark, tmp_path, monkeypatch
    ):
        class DiskFullFileSystem:
            def from_uri(self, uri):
                self.real, root = FileSystem.from_uri(uri)
                self.create_dir, self.delete_file = (
                    self.real.create_dir,
                    self.real.delete_file,
                )
                return self, root

            def open_output_stream(self, path):
                self.real.open_output_stream(path).close()
                raise OSError("no space left")

        (tmp_path / "1.json").write_text("[1]")
        monkeypatch.setattr(files, "FileSystem", DiskFullFileSystem())
        with pytest.raises(Exception, match="no space left"):
            write_files(
                spark.sql("SELECT '1.json' AS file_name, '[2]' AS content"),
                str(tmp_path),
            )
        assert read_folder_contents(tmp_path) == {tmp_path / "1.json": b"[1]"}

    def test_write_task_peak_memory_is_bounded(self, spark, tmp_path, monkeypatch):
        file_count = 3_000
        text = "Đồ" * 4_000
        peak_memory_file = tmp_path / "peak"

        class MemoryTrackingFileSystem:
            def from_uri(self, uri):
                self.real, root = FileSystem.from_uri(uri)
                self.create_dir, self.open_output_stream = (
                    self.real.create_dir,
                    self.real.open_output_stream,
                )
                tracemalloc.start()
                return self, root

            def move(self, temp_path, path):
                self.real.move(temp_path, path)
                if path.endswith(f"/{file_count}.json"):
                    peak_memory_file.write_text(str(tracemalloc.get_traced_memory()[1]))
                    tracemalloc.stop()

        monkeypatch.setattr(files, "FileSystem", MemoryTrackingFileSystem())
        ids_df = spark.range(1, file_count + 1, numPartitions=1)
        files_df = ids_df.selectExpr(
            "concat(id, '.json') AS file_name", f"concat(id, '{text}') AS content"
        )
        assert write_files(files_df, str(tmp_path / "out")) == file_count
        assert (tmp_path / "out" / "7.json").read_text(encoding="utf-8") == f"7{text}"
        assert int(peak_memory_file.read_text()) < file_count * len(text.encode()) / 4

    def test_write_tasks_use_separate_temp_folders_and_clean_up(
        self, spark, tmp_path, monkeypatch
    ):
        class PathRecordingFileSystem:
            def from_uri(self, uri):
                self.real, root = FileSystem.from_uri(uri)
                self.create_dir, self.delete_dir, self.move = (
                    self.real.create_dir,
                    self.real.delete_dir,
                    self.real.move,
                )
                return self, root

            def open_output_stream(self, path):
                stream = self.real.open_output_stream(path)
                stream.write(bytes(Path(path).parent))
                return stream

        monkeypatch.setattr(files, "FileSystem", PathRecordingFileSystem())
        files_df = spark.range(6, numPartitions=3).selectExpr(
            "concat(id, '.json') AS file_name", "'' AS content"
        )
        write_files(files_df, str(tmp_path))
        assert sorted(path.name for path in tmp_path.iterdir()) == [
            f"{i}.json" for i in range(6)
        ]
        assert len(set(read_folder_contents(tmp_path).values())) == 3

    def test_empty_folder_returns_no_rows_and_missing_folder_raises(
        self, spark, tmp_path
    ):
        assert read_json_files(spark, str(tmp_path)).isEmpty()
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read_json_files(spark, str(tmp_path / "missing"))

    def test_non_utf8_page_preserves_links(self, spark, tmp_path):
        (tmp_path / "home.html").write_bytes(b'caf\xe9 <a href="/c1">')
        assert collect_sorted_values(
            read_saved_pages(spark, str(tmp_path)), "html"
        ) == ['caf\ufffd <a href="/c1">']

    def test_overwrites_only_files_with_matching_names(self, spark, tmp_path):
        def write(*records):
            write_files(
                spark.createDataFrame(records, "file_name string, content string"),
                str(tmp_path / "out dir"),
            )

        write(("1.json", "a long first version"), ("2.json", "🎁"))
        write(("1.json", "Đồ"))
        on_disk = {
            path.name: data.decode()
            for path, data in read_folder_contents(tmp_path).items()
        }
        assert on_disk == {"1.json": "Đồ", "2.json": "🎁"}


class TestDatabase:
    @pytest.fixture
    def products(self, spark):
        with embedded_database(spark) as database:
            yield DatabaseTable(database, PRODUCTS)

    def test_round_trip_preserves_values(self, products, table):
        records = [
            stored_product(-(2**63), name="Đồ 🎁 " * 20_000, sku="", category_id=None),
            stored_product(
                2**63 - 1,
                price=Decimal("1234567890123456789012345.123456"),
                name=" padded ",
            ),
        ]
        products.create_if_absent(table("products", *records))
        assert_same_rows(collect_rows(products.read()), records, list(PRODUCTS.columns))

    def test_skewed_keys_are_read_in_balanced_partitions(self, products, table):
        ids = [-(2**63), *range(22), 2**63 - 1]
        products.create_if_absent(table("products", *map(stored_product, ids)))
        actual = collect_rows(
            products.read().selectExpr("id", "spark_partition_id() AS part")
        )
        assert sorted((row["part"], row["id"]) for row in actual) == [
            (i // 3, key) for i, key in enumerate(ids)
        ]

    def test_create_if_absent_resumes_interrupted_initial_load(self, products, table):
        products.create_if_absent(table("products", stored_product(1)))
        products.create_if_absent(
            table("products", stored_product(1, price=5), stored_product(2))
        )
        assert collect_sorted_values(products.read(), "id", "price") == [
            (1, 100),
            (2, 100),
        ]

    def test_append_tolerates_rows_committed_by_failed_task(self, products, table):
        products.create_if_absent(table("products", stored_product(2)))
        products.append(table("products", *map(stored_product, range(5))))
        assert collect_sorted_values(products.read(), "id") == list(range(5))

    def test_failed_append_inserts_no_rows_and_leaves_no_staging_table(
        self, products, table
    ):
        products.create_if_absent()
        partly_invalid_df = table(
            "products", *map(stored_product, range(40)), stored_product(40, sku=None)
        )
        with pytest.raises(Py4JJavaError):
            products.append(partly_invalid_df.repartition(4))
        assert products.read().isEmpty()
        tables_df = products.database.spark.read.jdbc(
            products.database.url, "sys.systables"
        ).filter("tabletype = 'T'")
        assert collect_sorted_values(tables_df, "tablename") == ["PRODUCTS"]

    def test_fill_tolerates_rows_committed_by_failed_task(self, products, table):
        products.create_if_absent(table("products", stored_product(2)))
        products._fill(table("products", *map(stored_product, range(5))))
        assert collect_sorted_values(products.read(), "id") == list(range(5))

    def test_enforces_not_null_constraints(self, products, table):
        products.create_if_absent()
        with pytest.raises(Py4JJavaError, match="cannot accept a NULL"):
            products.append(table("products", stored_product(1, sku=None)))

    def test_generates_postgres_ddl_and_omits_password_from_repr(self, spark):
        database = Database(
            spark,
            "jdbc:postgresql://db.example/shop?password=made-up",
            {"password": "made-up"},
        )
        assert "made-up" not in repr(database)
        assert DatabaseTable(database, DIM_CATEGORY).create_statement() == (
            "CREATE TABLE dim_category (category_id BIGINT NOT NULL, name TEXT NOT NULL, level INT NOT NULL, "
            "parent_id BIGINT, url_path TEXT, is_leaf BOOLEAN DEFAULT FALSE, PRIMARY KEY (category_id))"
        )
