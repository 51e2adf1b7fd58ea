import hashlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm import queries, substrings
from shelfloom.llm.fm_index import FmIndex
from shelfloom.llm.substrings import remove_duplicate_substrings
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    frame,
    generate_random_text,
    split_words,
)

COLUMNS = ["doc_id", "n_words", "n_removed", "text"]


def brute_force(rows, window):
    seen_ngrams, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id] = dict(
            zip(
                COLUMNS,
                (doc_id, len(words), len(removed_positions), remaining_text),
                strict=True,
            )
        )
    return [results[row[0]] for row in rows]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.lists(st.integers(0, 5), max_size=60),
    st.integers(1, 7),
)
def test_matching_statistics_match_brute_force(text, query, depth):
    index, text = FmIndex(np.array([*text, 0]), depth), bytes(text)

    def get_longest_match_length(suffix, min_occurrences):
        sizes = range(1, min(depth, len(suffix.split(b"\0")[0])) + 1)
        counts = {
            size: sum(
                text.startswith(suffix[:size], start) for start in range(len(text))
            )
            for size in sizes
        }
        return max(
            (size for size, count in counts.items() if count >= min_occurrences),
            default=0,
        )

    lengths, _ = index.matching_statistics(np.array(query, int))
    assert lengths.tolist() == [
        get_longest_match_length(bytes(query[start:]), 1) for start in range(len(query))
    ]
    lengths, rows = index.matching_statistics(np.array(list(text), int), occurrences=2)
    assert lengths.tolist() == [
        get_longest_match_length(text[start:], 2) for start in range(len(text))
    ]
    full_match_starts = np.flatnonzero(lengths == depth)
    assert index.earliest(rows[full_match_starts]).tolist() == [
        text.find(text[start : start + depth]) for start in full_match_starts
    ]


@pytest.mark.parametrize("window", [1, 6, 20])
def test_frequent_passages_and_edge_cases_match_brute_force(
    spark, as_if_large, monkeypatch, window
):
    monkeypatch.setattr(substrings, "SHARD_WORDS", 1_000)
    monkeypatch.setattr(substrings, "HOME_WORDS", 150)
    monkeypatch.setattr(substrings, "SECTION_WINDOWS", 32)
    rng = Random(window)
    passage = generate_random_text(rng, 45)
    original = generate_random_text(rng, 150)
    texts = [
        f"{generate_random_text(rng, n % 30)}\n{passage}\t{generate_random_text(rng, n % 7)}"
        for n in range(60)
    ]
    texts += [replace_random_words(rng, original, n % 4) for n in range(40)] + [
        generate_random_text(rng, 300, 2) for _ in range(5)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 21,
        "p q r " * 8,
        " ".join(passage.split()[:19]),
        " ".join(passage.split()[3:23]),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-5),
        (200, unrelated_text := generate_random_text(rng, 50, 10**6)),
        (200, unrelated_text),
        (None, original),
    ]
    assert_same_rows(
        collect_rows(remove_duplicate_substrings(frame(spark, rows), window)),
        brute_force(rows, window),
        COLUMNS,
    )


def test_reports_removed_word_spans_for_very_long_text(spark):
    passage = generate_random_text(Random(1), 250_000)
    deduplicated_df = remove_duplicate_substrings(
        frame(spark, [(1, f"{passage} and {passage} end")])
    )
    assert collect_sorted_values(deduplicated_df, "removed", "text") == [
        ([{"start": 250_001, "stop": 500_001}], f"{passage} and end")
    ]


def test_removing_prefix_suffix_or_entire_text_leaves_no_extra_whitespace(spark):
    texts = [
        "a b c",
        " a b c\tlast\n",
        "first\r\na  b c",
        "a\nb\nc",
        "a b c é\x0b字 a b c",
        None,
    ]
    deduplicated_df = remove_duplicate_substrings(
        frame(spark, list(enumerate(texts))), window=3
    )
    expected = [
        (0, 3, "a b c"),
        (1, 4, "last"),
        (2, 4, "first"),
        (3, 3, ""),
        (4, 8, "é 字"),
        (5, 0, ""),
    ]
    assert (
        collect_sorted_values(deduplicated_df, "doc_id", "n_words", "text") == expected
    )


def test_distinct_texts_with_same_id_keep_shared_substring_once(spark):
    shared_text = generate_random_text(Random(2), 30)
    assert collect_sorted_values(
        remove_duplicate_substrings(
            frame(spark, [(1, f"a {shared_text}"), (1, f"b {shared_text}")])
        ),
        "n_removed",
    ) == [0, 30]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_duplicate_substrings(frame(spark, []))) == []


def test_sample_data_matches_brute_force(spark, sample_dir, sample_docs):
    expected = [
        row | {"kept_sha256": hashlib.sha256(row["text"].encode()).hexdigest()}
        for row in brute_force(sample_docs, 20)
    ]
    assert_same_rows(
        collect_rows(queries.substring_dedup(spark, sample_dir)),
        expected,
        [*COLUMNS[:3], "kept_sha256"],
    )
