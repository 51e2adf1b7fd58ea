"""Detect and redact PII using regexes and a semi-Markov conditional random field (CRF).

Regexes with validators detect emails, IP addresses, card numbers and international phone numbers. The CRF detects
entities that depend on word shape and context: names, street addresses, secrets, account numbers, local
phone numbers, identity numbers and birth dates. It scores whole candidate segments and predicts their
boundaries and kinds jointly. Entities never span a line break. No shuffle is required.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from shelfloom.llm.arrays import Pieces, map_texts, prefix_sums
from shelfloom.llm.pii_examples import generate_synthetic_examples, sample_contexts
from shelfloom.llm.pii_features import PII_PREFILTER, TokenizedLine
from shelfloom.llm.pii_patterns import Span, find_pattern_spans
from shelfloom.llm.semi_crf import Example, SemiCrf

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def fit_pii_model(
    labelled_lines: Iterable[tuple[str, Iterable[Span]]], max_examples: int = 3_000
) -> SemiCrf:
    """Train on at most `max_examples` short lines, each labelled with (kind, start, end) spans."""
    examples = []
    for text, spans in islice(labelled_lines, max_examples):
        line = TokenizedLine(text, find_pattern_spans(text))
        start_to_token, end_to_token = (
            {offset: i for i, offset in enumerate(offsets)}
            for offsets in (line.starts, line.ends)
        )
        labels = {
            (start_to_token[start], end_to_token[end] + 1): kind
            for kind, start, end in spans
            if start in start_to_token and end in end_to_token
        }
        examples.append((line, labels))
    kinds = sorted({kind for _, labels in examples for kind in labels.values()})
    if not kinds:
        raise ValueError("the examples hold no span that starts and ends with a token")
    return SemiCrf.fit(
        (Example(list(line.segments()), labels) for line, labels in examples), kinds
    )


def bootstrap_pii_model(docs_df: DataFrame, max_examples: int = 3_000) -> SemiCrf:
    """Train on `max_examples` synthetic lines, using context from at most that many unlabelled documents."""
    return fit_pii_model(
        generate_synthetic_examples(
            sample_contexts(docs_df, max_examples), max_examples
        ),
        max_examples,
    )


def find_pii(docs_df: DataFrame, model: SemiCrf) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, each a `kind` and a code point range [`start`, `end`).

    Spans are sorted by start, with ties ordered email, ip, card, phone. These four kinds may overlap each other,
    but model spans never overlap any span. Null or empty text has no spans, and long text is not truncated.
    Rows are processed independently, so null and duplicate ids are preserved. Other columns are ignored.
    """

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_text_spans(texts, model), _SPANS_TYPE)

    spans = map_texts(
        "text", find_batch_spans, "array<struct<kind string, start int, end int>>"
    )
    return docs_df.select("doc_id", spans.alias("spans"))


def redact_pii(text: Column | str, model: SemiCrf) -> Column:
    """Replace each span that `find_pii` detects with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. Null text and text without PII are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        indexed_spans = enumerate(_find_text_spans(texts, model))
        return pa.array(
            [
                "".join(_replace_spans(texts[i].as_py(), spans)) if spans else None
                for i, spans in indexed_spans
            ],
            pa.string(),
        )

    return coalesce(map_texts(text, redact_batch, "string"), text)


def find_line_spans(text: str, model: SemiCrf) -> list[Span]:
    """Return the PII spans in one line, sorted by start offset."""
    spans = list(find_pattern_spans(text))
    line = TokenizedLine(text, spans)
    predictions = model.decode(line.segments())
    spans += (
        Span(kind, line.starts[start], line.ends[stop - 1])
        for start, stop, kind in predictions
    )
    return sorted(spans, key=lambda span: span.start)


def _find_text_spans(texts: pa.Array, model: SemiCrf) -> list[list[Span]]:
    """Return each text's PII spans. Lines that fail PII_PREFILTER cannot contain any and are skipped."""
    lines = Pieces.of_lists(pc.split_pattern(texts, "\n"))
    text_indices = lines.owners()
    char_offsets = prefix_sums(pc.utf8_length(lines.values).to_numpy() + 1)
    spans_by_text = [[] for _ in range(len(texts))]
    for line_idx in pc.indices_nonzero(
        pc.match_substring_regex(lines.values, PII_PREFILTER.pattern)
    ).to_pylist():
        text_idx = text_indices[line_idx]
        line_offset = int(
            char_offsets[line_idx] - char_offsets[lines.offsets[text_idx]]
        )
        spans = find_line_spans(lines.values[line_idx].as_py(), model)
        spans_by_text[text_idx] += (
            Span(kind, start + line_offset, end + line_offset)
            for kind, start, end in spans
        )
    return spans_by_text


def _replace_spans(text: str, spans: list[Span]) -> Iterator[str]:
    cursor = 0
    for kind, start, end in spans:
        if start >= cursor:
            yield f"{text[cursor:start]}[{kind.upper()}]"
        cursor = max(cursor, end)
    yield text[cursor:]
