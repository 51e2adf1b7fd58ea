"""Improve parallelism with skew-safe joins and repartitioning of small inputs."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from shelfloom.operators.lineage import materialize_measured

# Target number of rows per shard when salting a hot key.
ROWS_PER_SHARD = 5_000

# Use enough hash buckets to detect a hot key while it is still a small fraction of a shuffle partition.
BUCKETS_PER_PARTITION = 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored or materialized tables."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows, uncompressed, are within `spark.sql.autoBroadcastJoinThreshold`.

    Parquet can shrink a table a hundredfold, so one that looks small enough is measured before it counts.
    """
    threshold = _get_sql_conf(rows).autoBroadcastJoinThreshold()
    if estimate_size_bytes(rows) > threshold:
        return False
    row_sizes = rows.select(struct("*").alias("row")).select(
        _estimate_value_bytes(col("row"), rows.schema).alias("size")
    )
    return (row_sizes.coalesce(1).agg(F.sum("size")).first()[0] or 0) <= threshold


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return _get_sql_conf(rows).numShufflePartitions()


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged.

    Spark's minimum file split is a few megabytes, which for compressed JSON is a lot of parsing for one task.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or estimate_size_bytes(rows)
        >= num_cores * _get_sql_conf(rows).filesOpenCostInBytes()
    ):
        return rows
    return rows.repartition(num_cores) if len(rows.inputFiles()) < num_cores else rows


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per join key.

    A lookup table within `spark.sql.autoBroadcastJoinThreshold` is broadcast. Otherwise, each hot key's
    rows are salted into shards by the `salt_by` columns, and its lookup rows are replicated to every
    shard. Adaptive query execution does not handle skew when either side is an aggregate. Salting reads
    the key columns of `rows` twice, so materialize `rows` first if it is expensive to compute.

    `how` must be inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    on = list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)

    hot_keys = _find_hot_keys(rows, on, get_shuffle_partitions(rows))
    num_shards = coalesce("_shards", lit(1))

    def add_shard_counts(side: DataFrame) -> DataFrame:
        return side.join(broadcast(hot_keys), xxhash64(*on) == col("_key_hash"), "left")

    salted = add_shard_counts(rows).select(
        *rows.columns, pmod(F.hash(*salt_by), num_shards).alias("_shard")
    )
    replicated = add_shard_counts(lookup).select(
        *lookup.columns, explode(sequence(lit(0), num_shards - 1)).alias("_shard")
    )
    if (
        estimate_size_bytes(lookup)
        <= _get_sql_conf(lookup).autoBroadcastJoinThreshold()
    ):
        # Force a sort-merge join, or Spark would broadcast the lookup table based on its compressed size.
        replicated = replicated.hint("merge")
    return salted.join(replicated, [*on, "_shard"], how).drop("_shard")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_salt: str,
    right_salt: str,
) -> DataFrame:
    """Perform a many-to-many inner join in which a key may be skewed on both sides.

    Each hot key's output is split into a grid of tiles. Each side is salted along one axis by its salt column
    and replicated along the other. Tiny inputs can produce a large output, so the partition count is explicit
    instead of based on input size. The key columns of both sides are read twice.
    """
    num_partitions = get_shuffle_partitions(left)
    key_hash = xxhash64(*on).alias("_key_hash")
    tagged_keys = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    grid_sizes, metrics = materialize_measured(
        tagged_keys.groupBy("_key_hash")
        .agg(
            expr("double(count_if(is_left)) AS lefts"),
            expr("count_if(NOT is_left) AS rights"),
        )
        .filter(f"lefts * rights > {ROWS_PER_SHARD}")
        .orderBy(expr("lefts * rights").desc(), "_key_hash")
        .limit(4 * num_partitions)
        .selectExpr(
            "*",
            f"least(lefts * rights / {ROWS_PER_SHARD}, {8 * num_partitions}) AS tiles",
        )
        .selectExpr("*", "ceil(least(sqrt(tiles * lefts / rights), tiles)) AS _height")
        .selectExpr("_key_hash", "_height", "ceil(tiles / _height) AS _width"),
        count=count("*"),
    )
    # Size estimates ignore row fan-out, so use merge hints to stop Spark from broadcasting an exploded input.
    if not metrics["count"]:
        return left.hint("merge").join(right, list(on))

    def salt_and_replicate(
        side: DataFrame, salt_col: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        with_grid_sizes = side.join(
            broadcast(grid_sizes), xxhash64(*on) == col("_key_hash"), "left"
        )
        return with_grid_sizes.select(
            *side.columns,
            pmod(xxhash64(salt_col), coalesce(salt_axis, lit(1))).alias(salt_axis),
            explode(sequence(lit(0), coalesce(replica_axis, lit(1)) - 1)).alias(
                replica_axis
            ),
        ).repartition(num_partitions, *on, "_height", "_width")

    tiled_left = salt_and_replicate(left, left_salt, "_height", "_width")
    tiled_right = salt_and_replicate(right, right_salt, "_width", "_height")
    return (
        tiled_left.hint("merge")
        .join(tiled_right, [*on, "_height", "_width"])
        .drop("_height", "_width")
    )


def split_hot_keys(rows: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with hot keys and those that are safe to shuffle by key. No key appears in both.

    Rows are materialized and counted by hash bucket, so the number of counts is independent of key cardinality.
    All keys in a bucket are treated as hot if its row count exceeds twice the average plus `ROWS_PER_SHARD`.
    """
    rows, metrics = materialize_measured(rows, count=count("*"))
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(rows)
    bucket = pmod(xxhash64(*on), lit(num_buckets))
    bucket_counts = rows.groupBy(bucket.alias("bucket")).count()
    hot_buckets = bucket_counts.filter(
        col("count") > 2 * metrics["count"] // num_buckets + ROWS_PER_SHARD
    )
    is_hot = bucket.isin([row.bucket for row in hot_buckets.collect()])
    return rows.filter(is_hot), rows.filter(~is_hot)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as an 8-byte slot plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            data_bytes = octet_length(value)
        case VariantType():
            data_bytes = octet_length(to_json(value))
        case StructType(fields=fields):
            data_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in fields
                ),
                lit(0),
            )
        case ArrayType(elementType=item_type):
            data_bytes = aggregate(
                value,
                lit(0).cast("bigint"),
                lambda acc, item: acc + _estimate_value_bytes(item, item_type),
            )
        case MapType(keyType=key_type, valueType=item_type):
            data_bytes = _estimate_value_bytes(
                map_keys(value), ArrayType(key_type)
            ) + _estimate_value_bytes(map_values(value), ArrayType(item_type))
        case _:
            return lit(24 if isinstance(data_type, DecimalType) else 8)
    return zeroifnull(data_bytes.cast("bigint")) + 8


def _find_hot_keys(rows: DataFrame, on: list[str], num_partitions: int) -> DataFrame:
    """Return shard counts for at most `num_partitions` hot keys, which covers every key too large for one partition.

    Keys are identified by hash, so null keys are included and the result size is bounded.
    """
    return (
        rows.groupBy(xxhash64(*on).alias("_key_hash"))
        .count()
        .filter(f"count > {ROWS_PER_SHARD}")
        .orderBy(desc("count"), "_key_hash")
        .limit(num_partitions)
        .selectExpr(
            "_key_hash",
            f"int(least(ceil(count / {ROWS_PER_SHARD}), {4 * num_partitions})) AS _shards",
        )
    )


def _get_sql_conf(rows: DataFrame) -> JavaObject:
    """Return the session's JVM SQLConf, which exposes parsed byte sizes where `spark.conf` returns only strings."""
    return rows.sparkSession._jsparkSession.sessionState().conf()
