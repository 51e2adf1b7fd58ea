from collections import Counter
from random import Random

import numpy as np
import pytest

from shelfloom.llm import chosen_path, jaccard, queries
from shelfloom.llm.chosen_path import ChosenPathSearch
from shelfloom.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    frame,
    generate_random_text,
    split_words,
)
from tests.llm.linked import brute_force_components


def assert_equals_brute_force(clusters_df, rows):
    tokenized_docs = [split_words(row[1]) for row in rows]
    shingle_sets = [
        {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_docs
    ]

    def is_similar(left, right):
        return 0 < 4 * len(left) <= 5 * len(right) and 9 * len(left & right) >= 4 * (
            len(left) + len(right)
        )

    expected = brute_force_components(
        [row[0] for row in rows],
        np.array(
            [
                [is_similar(left, right) for right in shingle_sets]
                for left in shingle_sets
            ]
        ),
    )
    assert Counter(
        collect_sorted_values(clusters_df, "doc_id", "n_links", "class_id")
    ) == Counter(expected)


def test_skewed_groups_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    for module, name, value in [
        (chosen_path, "SMALL_BUCKET", 6),
        (chosen_path, "TASK_BUCKET", 90),
        (chosen_path, "BATCH_SETS", 500),
        (chosen_path, "EXPECTED_DEPTH", 3),
        (jaccard, "BLOCK_SETS", 40),
    ]:
        monkeypatch.setattr(module, name, value)
    rng = Random(1)
    large_group_text = generate_random_text(rng, 200)
    small_group_text = generate_random_text(rng, 120)
    shared_prefix = generate_random_text(rng, 50)
    edit_chain = [generate_random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [replace_random_words(rng, large_group_text, n % 4) for n in range(200)] + [
        replace_random_words(rng, small_group_text, n % 3) for n in range(30)
    ]
    texts += (
        [f"{shared_prefix} {generate_random_text(rng, 5 + n)}" for n in range(150)]
        + edit_chain
        + [*EDGE_CASE_TEXTS] * 2
    )
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-3),
        (500, small_group_text),
        (500, small_group_text),
        (500, large_group_text),
        (None, large_group_text),
        (None, "alone"),
    ]
    assert_equals_brute_force(cluster_by_jaccard(frame(spark, rows)), rows)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, rows = Random(2), []
    for pair_index in range(600):
        words = generate_random_text(rng, 104).split()
        rows += [
            (2 * pair_index, " ".join(words)),
            (2 * pair_index + 1, " ".join(words[: 84 if pair_index < 500 else 83])),
        ]
    duplicate_cluster_ids = collect_sorted_values(
        cluster_by_jaccard(frame(spark, rows)).filter("NOT kept"), "class_id"
    )
    assert len(duplicate_cluster_ids) >= 497 and max(duplicate_cluster_ids) < 1_000


def test_dedup_keeps_one_full_row_per_cluster_and_compares_long_texts_in_full(
    spark, as_if_large
):
    rng = Random(3)
    long_text = generate_random_text(rng, 200_000)
    rows = [
        (2, long_text),
        (1, replace_random_words(rng, long_text, 50)),
        (3, f"{long_text} {generate_random_text(rng, 60_000)}"),
        (4, None),
        (5, None),
    ]
    docs_df = frame(
        spark,
        [*rows, (6, "twice", "a"), (6, "twice", "b"), (None, "twice"), (None, "once")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id") == [None, 1, 3, 4, 5, 6]


def test_runs_needed_increases_with_depth_and_recall():
    assert ChosenPathSearch(0.8, 0.9).runs_needed(1) == 2
    assert (
        2
        < ChosenPathSearch(0.8, 0.9).runs_needed(9)
        < ChosenPathSearch(0.8, 0.999).runs_needed(9)
    )
    assert ChosenPathSearch(1.0, 0.999).runs_needed(9) == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathSearch(0.8, 1.0)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_by_jaccard(frame(spark, []))) == []


def test_sample_data_matches_brute_force(spark, sample_dir, sample_docs):
    assert_equals_brute_force(queries.jaccard_join(spark, sample_dir), sample_docs)
