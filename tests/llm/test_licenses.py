from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm import queries
from shelfloom.llm.license_templates import MIT_TEXT, default_templates
from shelfloom.llm.licenses import (
    TemplateIndex,
    align_template,
    scan_licenses,
    select_fingerprint_positions,
)
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    frame,
    generate_random_text,
)

# License notices that appear in the sample corpus.
SAMPLE_NOTICES = {
    "Apache-2.0": "apache license, version 2.0",
    "CC-BY-NC-4.0": "cc by-nc 4.0",
    "GPL-3.0": "gnu general public license, version 3",
    "LicenseRef-All-Rights-Reserved": "all rights reserved",
    "MIT": "the mit license",
}


def scan(*texts):
    return TemplateIndex(default_templates(), 0.7).scan(pa.array(texts)).to_pylist()


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=12)] * 2)
def test_full_band_alignment_matches_smith_waterman(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1))
    for i, template_word in enumerate(template):
        for j, text_word in enumerate(text):
            diagonal_score = scores[i, j] + (2 if template_word == text_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    alignment = align_template(
        np.array(template), np.array(text), -len(template), len(text)
    )
    assert alignment.score == scores.max()
    assert (
        not alignment.score
        or 0
        <= alignment.start
        < alignment.start + alignment.matched
        <= alignment.stop
        <= len(text)
    )


def test_winnowing_is_sparse_and_covers_every_window():
    positions = select_fingerprint_positions(
        np.random.default_rng(1).integers(2**60, size=1_000)
    )
    assert len(positions) < 500 and np.diff(positions).max() <= 4


def test_each_template_matches_only_its_own_license():
    templates = default_templates()
    results = scan(
        *(
            f"Intro words. {template_text.upper()} And more."
            for _, template_text in templates
        )
    )
    assert [
        [(match["license"], match["coverage"]) for match in matches]
        for matches in results
    ] == [[(name, 1.0)] for name, _ in templates]


def test_reports_coverage_for_edited_license_and_ignores_fragment():
    rng, words = Random(1), MIT_TEXT.split()
    edited_text = replace_random_words(
        rng,
        " ".join(words[:60] + ["some", "added", "words"] + words[60:100] + words[108:]),
        8,
    )
    (match,), fragment_matches = scan(f"é😀 {edited_text} tail", " ".join(words[:70]))
    assert (match["license"], match["start"], fragment_matches) == ("MIT", 3, [])
    assert 0.87 < match["coverage"] < 0.93


def test_reports_every_occurrence_with_code_point_offsets():
    text = "😀 “All rights\nreserved” © all rights reserved; GNU General Public License, version 1"
    assert [text[match["start"] : match["end"]] for match in scan(text)[0]] == [
        "All rights\nreserved",
        "all rights reserved",
    ]


def test_handles_edge_cases_long_texts_and_tied_templates(spark):
    long_text = f"{generate_random_text(Random(2), 500_000)} free to use"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, long_text),
        (None, "Free to use!"),
        (10, "free to use"),
        (10, "free to use"),
    ]
    scanned_df = scan_licenses(
        frame(spark, rows), [("First", "free to use"), ("Second", "free to use")]
    )
    expected_matches = [(9, ["First"]), (10, ["First"]), (10, ["First"])]
    assert collect_sorted_values(scanned_df, "doc_id", "licenses") == [
        (None, ["First"]),
        *((doc_id, []) for doc_id in range(6)),
        *expected_matches,
    ]


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([("Short", "two words")], 0.7)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(frame(spark, []))) == []


def test_sample_data_matches_substring_search(spark, sample_dir, sample_docs):
    def normalize(text):
        return " ".join(
            "".join(char if char.isalnum() else " " for char in text.lower()).split()
        )

    normalized_docs = [
        (doc_id, f" {normalize(text)} ") for doc_id, text, _ in sample_docs
    ]
    expected = [
        (
            doc_id,
            ",".join(
                name
                for name, notice in SAMPLE_NOTICES.items()
                if f" {normalize(notice)} " in text
            ),
        )
        for doc_id, text in normalized_docs
    ]
    assert (
        collect_sorted_values(
            queries.license_scan(spark, sample_dir), "doc_id", "licenses"
        )
        == expected
    )
