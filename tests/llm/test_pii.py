"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfloom.llm import queries
from shelfloom.llm.pii import bootstrap_pii_model, find_pii, find_line_spans, redact_pii
from shelfloom.llm.pii_examples import generate_synthetic_examples
from shelfloom.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from shelfloom.llm.semi_crf import Segment, SemiCrf, compute_log_likelihood_gradients
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpora import EDGE_CASE_TEXTS, frame

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é0",
    "1.2",
    ".255",
    ".256",
    ".0007",
    "b.c",
    "a@b",
    "4111 1111 1111 1111",
    "+1 ",
    "0000",
    "555-0100",
]
SEGMENT_BOUNDS = [
    (start, stop)
    for start in range(2, 7)
    for stop in range(start + 1, min(start + 3, 7) + 1)
]


def find_reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(char) for char in candidate[::-1] if char.isdigit()]
        luhn_sum = sum(
            digit if position % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for position, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        return {
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def enumerate_labellings(start=2):
    """Yield every combination of non-overlapping segments from SEGMENT_BOUNDS, each labelled with one of two kinds."""
    yield ()
    for segment_id, kind in product(range(len(SEGMENT_BOUNDS)), range(2)):
        if SEGMENT_BOUNDS[segment_id][0] >= start:
            yield from (
                ((segment_id, kind), *rest)
                for rest in enumerate_labellings(SEGMENT_BOUNDS[segment_id][1])
            )


def counts_of(labelling):
    segment_counts = np.zeros((len(SEGMENT_BOUNDS), 2))
    transition_counts = np.zeros((2, 2))
    for position, (segment_id, kind) in enumerate(labelling):
        segment_counts[segment_id, kind] = 1
        if (
            position
            and SEGMENT_BOUNDS[labelling[position - 1][0]][1]
            == SEGMENT_BOUNDS[segment_id][0]
        ):
            transition_counts[labelling[position - 1][1], kind] += 1
    return segment_counts, transition_counts


@pytest.fixture(scope="module")
def model(spark):
    return bootstrap_pii_model(frame(spark, []))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert list(find_pattern_spans(text)) == find_reference_spans(text)


@pytest.mark.parametrize("seed", range(8))
def test_decoding_and_gradients_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-1, 1.5, (len(SEGMENT_BOUNDS), 2))
    transitions = rng.normal(0, 1.5, (2, 2))
    labellings = list(enumerate_labellings())
    segment_counts, transition_counts = map(
        np.array, zip(*map(counts_of, labellings), strict=True)
    )
    total_scores = (segment_counts * scores).sum(axis=(1, 2)) + (
        transition_counts * transitions
    ).sum(axis=(1, 2))

    crf = SemiCrf(
        "ab",
        {segment_id: segment_id for segment_id in range(len(SEGMENT_BOUNDS))},
        scores,
        transitions,
    )
    decoded = crf.decode(
        Segment(*bounds, [segment_id])
        for segment_id, bounds in enumerate(SEGMENT_BOUNDS)
    )
    assert decoded == [
        (*SEGMENT_BOUNDS[segment_id], "ab"[kind])
        for segment_id, kind in labellings[total_scores.argmax()]
    ]

    gold_index = rng.integers(len(labellings))
    probabilities = np.exp(total_scores) / np.exp(total_scores).sum()
    labels = np.array(
        [
            (*bounds, dict(labellings[gold_index]).get(segment_id, -1))
            for segment_id, bounds in enumerate(SEGMENT_BOUNDS)
        ]
    )
    for gradients, counts in zip(
        compute_log_likelihood_gradients([labels], scores, transitions),
        (segment_counts, transition_counts),
        strict=True,
    ):
        assert np.allclose(
            gradients, counts[gold_index] - np.tensordot(probabilities, counts, 1)
        )


def test_precision_and_recall_on_held_out_lines(model):
    examples = generate_synthetic_examples(
        ["Words that training never saw, and more of them"], 1_000, seed=99
    )
    expected = {(text, span) for text, spans in examples for span in spans}
    predicted = {
        (text, span)
        for text, _ in examples
        for span in find_line_spans(text, model)
        if span.kind not in PATTERN_KINDS
    }
    assert len(expected & predicted) >= 0.93 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ask Dr. Velmora Quist about it.", [("name", "Velmora Quist")]),
        (
            "We met Maria Oltenbruck at 12 Larkfield Road today",
            [("name", "Maria Oltenbruck"), ("address", "12 Larkfield Road")],
        ),
        (f'then token = "{"0a1b" * 10}" was set', [("secret", "0a1b" * 10)]),
        (
            "Born on 02.03.1980, SSN 000-12-3456.",
            [("birthdate", "02.03.1980"), ("identity", "000-12-3456")],
        ),
        (
            "call (555) 555-0100 or a@b.example",
            [("telephone", "(555) 555-0100"), ("email", "a@b.example")],
        ),
        ("Licensed under the Apache License, Version 2.0.", []),
        ("This work is licensed under the GNU General Public License, version 3.", []),
        ("In 1999 some 250 people saw New Harbour, released 2020-01-02.", []),
    ],
)
def test_detects_span_boundaries_and_kinds_in_handwritten_examples(
    model, text, expected
):
    assert [
        (kind, text[start:end]) for kind, start, end in find_line_spans(text, model)
    ] == expected


def test_handles_edge_cases_and_very_long_texts(spark, model):
    long_text = f"{'a' * 1_000_000}@ {'1' * 500_000} {'word ' * 200_000}\n😀 a@b.cc"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, long_text),
        (8, "1.2.3.4@b.cc"),
        (8, "1.2.3.4@b.cc"),
        (None, "\n1.2.3.4"),
    ]
    actual = collect_sorted_values(
        find_pii(frame(spark, rows), model), "doc_id", "spans"
    )
    assert [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in actual
    ] == [
        (None, [("ip", 1, 8)]),
        *((doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))),
        (7, [("email", len(long_text) - 6, len(long_text))]),
        *[(8, [("email", 0, 12), ("ip", 0, 7)])] * 2,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    docs_df = frame(
        spark,
        enumerate([None, "", "é 1.2.3.4@b.cc,\nMr. Quillfeather said", "plain 42"]),
    )
    redacted = collect_sorted_values(
        docs_df.select("doc_id", redact_pii("text", model).alias("text")),
        "doc_id",
        "text",
    )
    assert redacted == list(
        enumerate([None, "", "é [EMAIL],\nMr. [NAME] said", "plain 42"])
    )


def test_empty_input_returns_no_rows(spark, model):
    assert collect_rows(find_pii(frame(spark, []), model)) == []


def test_sample_data_matches_reference_spans_and_model_adds_only_secrets(
    spark, sample_dir, sample_docs
):
    def serialize_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )

    expected = []
    for doc_id, text, _ in sample_docs:
        base_spans = find_reference_spans(text)
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'token = "(\w+)"', text)
        ]
        counts = [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialize_spans(base_spans).encode()).hexdigest(),
                serialize_spans(base_spans + secret_spans),
            )
        )
    actual_df = queries.pii_spans(spark, sample_dir)
    assert (
        collect_sorted_values(
            actual_df,
            "doc_id",
            "n_email",
            "n_ip",
            "n_card",
            "n_phone",
            "base_sha256",
            "spans",
        )
        == expected
    )
