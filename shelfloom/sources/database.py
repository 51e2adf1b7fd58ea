"""Read and load relational database tables through Spark's JDBC source and sink."""

import logging
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfloom.operators.lineage import materialize, materialize_measured
from shelfloom.schemas import DECIMAL, TargetSchema, build_cast_exprs
from shelfloom.sources.tables import Table, WriteResult

log = logging.getLogger(__name__)

# Spark-to-database type mappings, where the types differ. Derby's maximum decimal precision is 31.
POSTGRESQL_TYPES = {"string": "TEXT", DECIMAL: "NUMERIC(38,6)"}
DERBY_TYPES = {"string": "CLOB", DECIMAL: "DECIMAL(31,6)"}

# SQLSTATE codes for a primary key violation and for the exception Derby raises after a successful database drop.
SQLSTATE_DUPLICATE_KEY = "23505"
SQLSTATE_DATABASE_DROPPED = "08006"

MAX_INSERT_ATTEMPTS = 4

# Serializes changes to the database catalog, which could otherwise deadlock between concurrent loads.
_CATALOG_LOCK = threading.Lock()


@dataclass(frozen=True)
class Database:
    """Database connection settings. `properties` holds the user, password and any other JDBC options."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5_000
    # Cached read partition boundaries per table. Stale boundaries return the same rows, so they are computed once.
    key_cuts: dict[str, list[int]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def column_types(self) -> Mapping[str, str]:
        """Mapping from Spark types to this database's types, where they differ."""
        return DERBY_TYPES if self.url.startswith("jdbc:derby:") else POSTGRESQL_TYPES

    def connect(self) -> closing[JavaObject]:
        """Open a JDBC connection with Spark's connection factory, for statements that Spark cannot issue."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return closing(dialect.createConnectionFactory(options).apply(-1))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database in the driver JVM. No server or port is required.

    Executors in other processes cannot access it, so it is only suitable for test runs in local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "executors in other processes cannot see an embedded database; name one that they can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:catalog_{uuid.uuid4().hex}"
    with Database(spark, f"{url};create=true").connect():
        pass
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").connect()
        except Py4JJavaError as error:
            if SQLSTATE_DATABASE_DROPPED not in _get_sql_states(spark, error):
                raise


@dataclass(frozen=True)
class DatabaseTable:
    """A target table with enforced primary key and NOT NULL constraints. `journal` records labelled appends."""

    database: Database
    schema: TargetSchema
    journal: Table | None = None

    def create_if_absent(self, seed_df: DataFrame | None = None) -> None:
        """Create the table if needed and insert any missing seed rows, including after an interrupted run."""
        with _CATALOG_LOCK, self.database.connect() as connection:
            if is_new := not self._exists(connection):
                connection.createStatement().executeUpdate(self.create_statement())
        if seed_df is not None:
            self._fill(seed_df if is_new else materialize(self._lacking(seed_df)))

    def create_statement(self) -> str:
        """Build the table's DDL, since Spark's own CREATE TABLE cannot declare a primary key."""
        columns = [
            f"{name} {self.database.column_types.get(data_type, data_type.upper())}"
            + (" NOT NULL" if name in self.schema.required else "")
            + (" DEFAULT FALSE" if data_type == "boolean" else "")
            for name, data_type in self.schema.columns.items()
        ]
        return f"CREATE TABLE {self.schema.name} ({', '.join(columns)}, PRIMARY KEY ({self.schema.key}))"

    def read(self) -> DataFrame:
        """Read the table over parallel connections, partitioned into key ranges with similar row counts."""
        key = self.schema.key
        boundaries = self._key_cuts()
        lower_bounds = ["1 = 1", *(f"{key} >= {boundary}" for boundary in boundaries)]
        upper_bounds = [*(f"{key} < {boundary}" for boundary in boundaries), "1 = 1"]
        df = self.database.spark.read.jdbc(
            self.database.url,
            self.schema.name,
            predicates=[
                f"{lower} AND {upper}"
                for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
            ],
            properties={
                **self.database.properties,
                "fetchsize": str(self.database.batch_size),
            },
        )
        return df.selectExpr(*build_cast_exprs(self.schema.columns))

    def append(self, df: DataFrame, label: str = "") -> WriteResult:
        """Atomically insert the rows whose keys are not already in the table.

        Tasks write to a dedicated staging table, which a single statement copies into the target. A labelled
        append is written to the journal first, so a retry inserts and returns the same rows.
        """
        if label and self.journal:
            result = self.journal.append(df, label)
        else:
            df, metrics = materialize_measured(df, count=count("*"))
            result = WriteResult(df, metrics["count"])
        if result.count:
            name = self.schema.name
            key = self.schema.key
            columns = ", ".join(self.schema.columns)
            staging_name = f"{name}_incoming_{uuid.uuid4().hex}"
            staging_table = DatabaseTable(
                self.database, replace(self.schema, name=staging_name)
            )
            self._execute(staging_table.create_statement())
            try:
                staging_table._fill(result.rows)
                self._execute(
                    f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_name} offered "
                    f"WHERE NOT EXISTS (SELECT 1 FROM {name} held WHERE held.{key} = offered.{key})"
                )
            finally:
                self._execute(f"DROP TABLE {staging_name}")
        return result

    def _execute(self, statement: str) -> None:
        with _CATALOG_LOCK, self.database.connect() as connection:
            connection.createStatement().executeUpdate(statement)

    def _fill(self, df: DataFrame) -> None:
        """Insert rows with one transaction per task.

        If an executor is lost just after a commit, the retried task fails with a duplicate key error. The
        missing rows are then recomputed and inserted.
        """
        missing_df = df
        for attempt in range(1, MAX_INSERT_ATTEMPTS + 1):
            try:
                self._insert(missing_df)
                break
            except Py4JJavaError as error:
                if (
                    attempt == MAX_INSERT_ATTEMPTS
                    or SQLSTATE_DUPLICATE_KEY
                    not in _get_sql_states(self.database.spark, error)
                ):
                    raise
                log.warning(
                    "some rows are already in %s; inserting the rest", self.schema.name
                )
                missing_df = materialize(self._lacking(df))

    def _insert(self, df: DataFrame) -> None:
        options = {
            "numPartitions": str(self.database.connections),
            "batchsize": str(self.database.batch_size),
        }
        df.select(*self.schema.columns).write.jdbc(
            self.database.url,
            self.schema.name,
            mode="append",
            properties={**self.database.properties, **options},
        )

    def _key_cuts(self) -> list[int]:
        """Return the partition boundaries for a read. IDs are clustered, so equal-width ranges would be skewed."""
        name, key = self.schema.name, self.schema.key
        if boundaries := list(self.database.key_cuts.get(name, ())):
            return boundaries
        with self.database.connect() as connection:
            rows_per_partition = (
                _query_scalar(connection, f"SELECT COUNT(*) FROM {name}")
                // self.database.connections
            )
            while (
                rows_per_partition and len(boundaries) < self.database.connections - 1
            ):
                where_clause = f"WHERE {key} >= {boundaries[-1]}" if boundaries else ""
                offset_clause = f"ORDER BY {key} OFFSET {rows_per_partition} ROWS FETCH FIRST 1 ROW ONLY"
                boundaries.append(
                    _query_scalar(
                        connection,
                        f"SELECT {key} FROM {name} {where_clause} {offset_clause}",
                    )
                )
        self.database.key_cuts[name] = boundaries
        return boundaries

    def _lacking(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.read().select(self.schema.key), self.schema.key, "left_anti"
        )

    def _exists(self, connection: JavaObject) -> bool:
        metadata = connection.getMetaData()
        name = (
            self.schema.name.upper()
            if metadata.storesUpperCaseIdentifiers()
            else self.schema.name
        )
        return metadata.getTables(None, connection.getSchema(), name, None).next()


def _query_scalar(connection: JavaObject, query: str) -> int:
    result = connection.createStatement().executeQuery(query)
    result.next()
    return result.getLong(1)


def _get_sql_states(spark: SparkSession, error: Py4JJavaError) -> set[str]:
    """Return the SQLSTATE codes of a Java exception and its causes."""
    sql_exception_class = spark._jvm.java.lang.Class.forName("java.sql.SQLException")
    states, cause = set(), error.java_exception
    while cause is not None:
        if sql_exception_class.isInstance(cause):
            states.add(cause.getSQLState())
        cause = cause.getCause()
    return states
