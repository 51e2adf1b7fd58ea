"""Mix sources to target weights using balanced sampling (the cube method).

If a source's target is 1.3 times its size, each document is included once, and again with probability 0.3.
Independent sampling would miss the target by many long documents. The cube method balances the sample so that
both the word count and the document count of each source match their expected values.

Each source is hash-partitioned into blocks that run the flight phase independently. The few undecided documents
are regrouped into fewer blocks each round, until one block per source remains for the landing phase.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfloom.llm.corpus import WORD, text_or_empty
from shelfloom.llm.cube import finalize_sample, run_flight_phase
from shelfloom.operators.lineage import materialize, materialize_measured
from shelfloom.operators.ordered import add_row_numbers
from shelfloom.operators.skew import skew_safe_join

# Approximate number of sampling units per block, and the maximum a block leaves undecided for the next round.
BLOCK_UNITS = 4_096
PASSED_UNITS = 128


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a source mix. Sizes are word counts.

    `weights` maps sources to weights; unlisted sources get 0. If it is a sequence, the weights are assigned
    round-robin to the sources in code point order, nulls last. The total budget, `share` times the corpus
    size, is allocated by weight. Each target is capped at `max_repeats` times its source's size, and the
    excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mix needs weights and a share of 0 or more, and max_repeats of 1 or more"
            )


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `size`, `source_size`, `target`, sampled words (`taken`), `copies` and `source`.

    The sample depends only on the rows and the seed, not on row order or partitioning. Null or empty text has
    size 0, long text is not truncated, and null is treated as a regular source. Rows with the same id
    (including null), source and size are all counted and share one sampling decision. Other columns are ignored.
    """
    rows = materialize(docs_df.select(_sampling_unit_key().alias("unit")))
    return rows.join(_sample_units(rows, config), "unit").selectExpr(
        "unit.doc_id",
        "unit.size",
        "source_size",
        "target",
        "copies * unit.size AS taken",
        "copies",
        "unit.source",
    )


def mix_sources(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus: each input row, with all its columns, repeated as often as `plan_mix` samples it."""
    keyed_df = docs_df.select(
        struct("*").alias("row"), _sampling_unit_key().alias("unit")
    )
    # Force a sort-merge join: the sample has a row per document but compresses so well that Spark might broadcast it.
    sampled_df = (
        _sample_units(materialize(keyed_df.select("unit")), config)
        .filter("copies > 0")
        .hint("merge")
    )
    return keyed_df.join(sampled_df, "unit").select(
        inline(array_repeat("row", col("copies").cast("int")))
    )


def compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count, computed from `source_size` and `weight`.

    Each iteration redistributes the remaining budget among uncapped sources, until no more sources hit their cap.
    """
    weight = col("weight")
    cap = config.max_repeats * col("source_size")
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        capped = allocation > cap
        aggs = (
            count_if(capped),
            F.sum("source_size"),
            F.sum(when(capped, cap)),
            F.sum(when(~capped, weight)),
        )
        num_capped, corpus_size, capped_words, uncapped_weight = sources_df.agg(
            *map(zeroifnull, aggs)
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(allocation, cap.cast("double"))
            )
        allocation = (
            weight * (config.share * corpus_size - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _sampling_unit_key() -> Column:
    """Build the sampling unit's key. Using a struct makes joins null-safe on its fields."""
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    return struct(
        "doc_id", col("source").cast("string").alias("source"), word_count.alias("size")
    )


def _sample_units(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled number of `copies` for each distinct `unit`, with its `source_size` and `target`."""
    stratum = struct("unit.source").alias("stratum")
    sources_df = rows.groupBy(stratum).agg(
        F.sum("unit.size").alias("source_size"),
        ceil(count("*") / BLOCK_UNITS).alias("blocks"),
    )
    sources_df = compute_source_targets(
        materialize(_with_weights(sources_df, config.weights)), config
    )
    units_df = (
        rows.groupBy("unit").agg(count("*").alias("documents")).select("*", stratum)
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    undecided_df = skew_safe_join(
        units_df, sources_df, ["stratum"], "inner", salt_by=["unit"]
    ).select(
        *"unit documents source_size target blocks".split(),
        xxhash64("unit", lit(config.seed)).alias("lot"),
        floor(sampling_rate).alias("certain"),
        (sampling_rate - floor(sampling_rate)).alias("chance"),
    )
    decided_dfs = []
    while True:
        blocks = undecided_df.groupBy(
            col("unit.source").alias("source"), pmod("lot", "blocks").alias("block")
        )
        updated_df, metrics = materialize_measured(
            blocks.applyInArrow(_run_block_flight_phase, undecided_df.schema),
            open=expr("count_if(chance NOT IN (0, 1))"),
        )
        decided_dfs.append(updated_df.filter("chance IN (0, 1)"))
        if not metrics["open"]:
            break
        next_num_blocks = ceil(col("blocks") * PASSED_UNITS / BLOCK_UNITS)
        undecided_df = updated_df.filter("chance NOT IN (0, 1)").withColumn(
            "blocks", next_num_blocks
        )
    copies_expr = "certain + bigint(chance) AS copies"
    return reduce(DataFrame.union, decided_dfs).selectExpr(
        "unit", "source_size", "target", copies_expr
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("stratum.source")
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    numbered_df = add_row_numbers(
        sources_df, [source.isNull(), source], "place", start=0
    )
    weight_array = lit([float(weight) for weight in weights])
    return numbered_df.withColumn(
        "weight", get(weight_array, (col("place") % len(weights)).cast("int"))
    )


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    sizes = block["unit"].combine_chunks().field("size").to_numpy()
    hashes = block["lot"].to_numpy()
    order = np.lexsort((hashes, -sizes))
    block, num_blocks = block.take(order), block["blocks"][0].as_py()
    doc_counts = block["documents"].to_numpy().astype(float)
    balancing_vars = np.column_stack([doc_counts, doc_counts * sizes[order]])
    rng = np.random.default_rng([abs(int(hashes.min())), num_blocks])
    inclusion_probs = run_flight_phase(
        block["chance"].to_numpy(), balancing_vars, PASSED_UNITS, rng
    )
    if num_blocks == 1:
        inclusion_probs = finalize_sample(inclusion_probs, balancing_vars, rng)
    return block.drop_columns("chance").append_column(
        "chance", pa.array(inclusion_probs)
    )
