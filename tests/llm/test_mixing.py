from collections import Counter
from random import Random

import numpy as np
import pytest

from shelfloom.llm import mixing, queries
from shelfloom.llm.cube import finalize_sample, run_flight_phase
from shelfloom.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, split_words

MIX = MixConfig((5, 2, 1))


def brute_force_targets(rows):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = source_sizes.total() - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source, allocation in allocations.items()
                if allocation > 3 * source_sizes[source]
            ]
        ):
            return source_sizes, targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_balanced(plan_rows, input_rows, words_off):
    source_sizes, targets = brute_force_targets(input_rows)
    expected_doc_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )
    assert (
        Counter((row["doc_id"], row["size"]) for row in plan_rows) == expected_doc_sizes
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        assert all(
            row["source_size"] == source_sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
            for row in source_rows
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, abs=words_off
        )
        assert sum(row["copies"] for row in source_rows) == pytest.approx(
            len(source_rows) * target / max(source_sizes[source], 1), abs=4
        )


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 6 + ["Zebra", "éa", "￿", "😀", None]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(4, 1)), rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += [(1_000 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        rows[0],
        (None, "no id", "hot"),
        (2_000, "a b", "A small"),
        (2_001, "", "empty"),
    ]


def test_blocked_skewed_source_meets_target_regardless_of_partitioning(
    spark, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", 96)
    monkeypatch.setattr(mixing, "PASSED_UNITS", 32)
    plan_df = plan_mix(frame(spark, rows), MIX)
    assert_balanced(collect_rows(plan_df), rows, words_off=40)
    repartitioned_plan_df = plan_mix(frame(spark, rows[::-1]).repartition(7), MIX)
    assert collect_sorted_values(
        repartitioned_plan_df, "doc_id", "copies"
    ) == collect_sorted_values(plan_df, "doc_id", "copies")


def test_mix_replicates_full_rows_according_to_plan(spark, rows):
    docs_df, expected = frame(spark, rows), Counter()
    for doc_id, copies in collect_sorted_values(
        plan_mix(docs_df, MIX), "doc_id", "copies"
    ):
        expected[doc_id] += copies
    mixed_df = mix_sources(docs_df, MIX)
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_values(mixed_df, "doc_id")) == +expected


def test_named_weights_exclude_unlisted_sources_and_long_texts_are_not_truncated(spark):
    docs_df = frame(
        spark, [(1, "w " * 1_000_000, None), (2, "w " * 1_000_000, "other")]
    )
    assert collect_sorted_values(
        plan_mix(docs_df, MixConfig({None: 1})), "doc_id", "taken"
    ) == [(1, 2_000_000), (2, 0)]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = np.repeat(np.arange(60.0, 0, -3), 3)
    balancing_vars = np.column_stack([np.ones(60), sizes])
    inclusion_probs = np.full(60, 0.3)
    trials = np.array(
        [
            run_flight_phase(inclusion_probs, balancing_vars, 2, rng)
            for _ in range(1_000)
        ]
    )
    assert np.allclose(trials @ balancing_vars, inclusion_probs @ balancing_vars)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2
    assert np.abs(trials.mean(axis=0) - 0.3).max() < 0.06


def test_equal_sizes_round_to_nearest_sample_count():
    assert (
        finalize_sample(
            np.full(50, 0.306), np.tile([1.0, 7.0], (50, 1)), np.random.default_rng(1)
        ).sum()
        == 15
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(plan_mix(frame(spark, []), MIX)) == []


def test_sample_data_meets_source_targets(spark, sample_dir, sample_docs):
    assert_balanced(
        collect_rows(queries.source_mix(spark, sample_dir)), sample_docs, words_off=200
    )
