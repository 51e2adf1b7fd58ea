"""Detect license texts and notices in documents, reporting the span and coverage of each match.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) reduces each template to a few fingerprints, which are stored
in an inverted index serialized with the tasks. Every word trigram of a document is looked up in the index. Hits
for the same template along a diagonal form a candidate, and a banded local alignment around that diagonal
measures how much of the template is present. No shuffle is required.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelfloom.llm.arrays import (
    Pieces,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    prefix_sums,
    concat_ranges,
    find_runs,
)
from shelfloom.llm.license_templates import default_templates

FINGERPRINT_WORDS = 3
WINNOWING_WINDOW = 4
# Templates of up to this many words must match exactly, since a single word can distinguish two license names.
EXACT_WORDS = 12
# A candidate must hit at least this fraction of the fingerprints expected at the minimum coverage.
CANDIDATE_SHARE = 0.3
# Limit on the total word count of all templates, since the index is sent to every task.
MAX_TEMPLATE_WORDS = 2_000_000

# Alignment score for a matching word, and the penalty for a substitution, deletion or insertion.
MATCH_SCORE, EDIT_COST = 2, 1

_MATCH = pa.struct(
    {
        "license": pa.string(),
        "template": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "coverage": pa.float64(),
    }
)
_FILTER_SLOTS = 1 << 20


class Alignment(NamedTuple):
    """A local alignment over words [`start`, `stop`) of a text, of which `matched` match the template."""

    score: int
    matched: int
    start: int
    stop: int


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return each row's `doc_id`, distinct `licenses` in alphabetical order, and all `matches` in text order.

    `templates` are (license, text) pairs, with at least three words per text. Each match has a `license`, a
    `template` index, a [`start`, `end`) span in code points, and a `coverage`: the fraction of the template's
    words matched in order. Case and punctuation are ignored. When matches overlap, the highest-scoring
    alignment is kept, with ties broken by higher coverage and then by lower template index.

    Null and empty texts have no matches, and long texts are not truncated. Rows are processed independently,
    so null and duplicate ids pass through unchanged. Other columns are ignored.
    """
    index = TemplateIndex(
        default_templates() if templates is None else templates, min_coverage
    )
    return_type = "array<struct<license string, template int, start int, end int, coverage double>>"
    scanned_df = docs_df.select(
        "doc_id", map_texts("text", index.scan, return_type).alias("matches")
    )
    return scanned_df.selectExpr(
        "doc_id", "array_sort(array_distinct(matches.license)) AS licenses", "matches"
    )


class TemplateIndex:
    """An inverted index mapping each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        self._licenses = [license_id for license_id, _ in templates]
        words = _split_lowercase_words(
            _replace_punctuation(pa.array([text for _, text in templates], pa.string()))
        )
        lengths = np.diff(words.offsets)
        if (
            not templates
            or lengths.min() < FINGERPRINT_WORDS
            or lengths.sum() > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"templates need {FINGERPRINT_WORDS} words each and at most {MAX_TEMPLATE_WORDS} in all"
            )
        self._words = np.split(words.gram_hashes(1), words.offsets[1:-1])
        self._least_matched = np.maximum(
            np.ceil(min_coverage * lengths), np.minimum(lengths, EXACT_WORDS)
        )

        ngrams = words.gram_hashes(FINGERPRINT_WORDS)
        positions_by_template = [
            select_fingerprint_positions(hashes[: 1 - FINGERPRINT_WORDS])
            for hashes in np.split(ngrams, words.offsets[1:-1])
        ]
        counts = np.array([len(positions) for positions in positions_by_template])
        self._least_hits = np.where(
            lengths <= EXACT_WORDS,
            counts,
            np.ceil(CANDIDATE_SHARE * min_coverage * counts),
        )
        template_ids = np.repeat(np.arange(len(positions_by_template)), counts)
        positions = np.concatenate(positions_by_template)
        fingerprints = ngrams[words.offsets[template_ids] + positions]
        order = np.argsort(fingerprints)
        self._fingerprints = fingerprints[order]
        self._holders = template_ids[order]
        self._places = positions[order]
        self._maybe_known = np.zeros(_FILTER_SLOTS, bool)
        self._maybe_known[fingerprints % _FILTER_SLOTS] = True

    def scan(self, texts: pa.Array) -> pa.Array:
        cleaned_texts = _replace_punctuation(texts)
        words = _split_lowercase_words(cleaned_texts)
        hashes = words.gram_hashes(1)
        alignments_by_text = [[] for _ in range(len(texts))]
        for text_id, template_id, min_diag, max_diag in self._candidates(words):
            alignment = align_template(
                self._words[template_id],
                hashes[words.offsets[text_id] : words.offsets[text_id + 1]],
                min_diag,
                max_diag,
            )
            if alignment.matched >= self._least_matched[template_id]:
                alignments_by_text[text_id].append((alignment, template_id))
        matches = [
            self._best(alignments, texts[i], cleaned_texts[i]) if alignments else []
            for i, alignments in enumerate(alignments_by_text)
        ]
        return pa.array(matches, pa.list_(_MATCH))

    def _candidates(self, words: Pieces) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, template index, min diagonal, max diagonal) for each candidate alignment.

        A diagonal is a word's position in the text minus its position in the template.
        """
        ngrams, starts = words.gram_hashes(FINGERPRINT_WORDS), words.gram_starts(
            FINGERPRINT_WORDS
        )
        starts = starts[self._maybe_known[ngrams[starts] % _FILTER_SLOTS]]
        first, last = (
            np.searchsorted(self._fingerprints, ngrams[starts], side)
            for side in ("left", "right")
        )
        postings, starts = concat_ranges(first, last - first), np.repeat(
            starts, last - first
        )
        text_ids = np.searchsorted(words.offsets, starts, "right") - 1
        template_ids = self._holders[postings]
        diagonals = starts - words.offsets[text_ids] - self._places[postings]
        order = np.lexsort((diagonals, template_ids, text_ids))
        text_ids = text_ids[order]
        template_ids = template_ids[order]
        diagonals = diagonals[order]

        lengths = np.array([len(template) for template in self._words])[template_ids]
        max_gap = np.where(
            lengths <= EXACT_WORDS, 0, np.ceil(2 * np.sqrt(lengths)).astype(np.int64)
        )
        run_starts, hit_counts = find_runs(
            text_ids, template_ids, np.cumsum(np.diff(diagonals, prepend=0) > max_gap)
        )
        # Split runs of diagonals that are too wide to come from a single occurrence of the template.
        occurrence_ids = (diagonals - np.repeat(diagonals[run_starts], hit_counts)) // (
            lengths // 2 + 1
        )
        run_starts, hit_counts = find_runs(
            np.repeat(run_starts, hit_counts), occurrence_ids
        )
        has_min_hits = hit_counts >= self._least_hits[template_ids[run_starts]]
        for first, last in zip(
            run_starts[has_min_hits],
            (run_starts + hit_counts - 1)[has_min_hits],
            strict=True,
        ):
            margin = math.ceil(max_gap[first] / 2)
            yield text_ids[first], template_ids[first], diagonals[
                first
            ] - margin, diagonals[last] + margin

    def _best(
        self,
        alignments: list[tuple[Alignment, int]],
        text: pa.Scalar,
        cleaned_text: pa.Scalar,
    ) -> list[tuple]:
        """Greedily select the best non-overlapping alignments and return them as matches with code point offsets."""
        is_word_byte = np.frombuffer(cleaned_text.as_buffer(), np.uint8) != ord(" ")
        char_offsets = prefix_sums(
            (np.frombuffer(text.as_buffer(), np.uint8) & 0xC0) != 0x80
        )
        starts, ends = (
            char_offsets[
                np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
            ]
            .reshape(-1, 2)
            .T
        )
        is_covered = np.zeros(len(starts), bool)
        matches = []
        candidates = [
            (alignment, alignment.matched / len(self._words[template_id]), template_id)
            for alignment, template_id in alignments
        ]
        for alignment, coverage, template_id in sorted(
            candidates, key=lambda x: (-x[0].score, -x[1], x[2])
        ):
            if not is_covered[alignment.start : alignment.stop].any():
                is_covered[alignment.start : alignment.stop] = True
                span = starts[alignment.start], ends[alignment.stop - 1]
                matches.append(
                    (self._licenses[template_id], template_id, *span, coverage)
                )
        return sorted(matches, key=lambda match: match[2])


def select_fingerprint_positions(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window (winnowing)."""
    windows = sliding_window_view(hashes, min(WINNOWING_WINDOW, len(hashes)))
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


def align_template(
    template: np.ndarray, text: np.ndarray, min_diag: int, max_diag: int
) -> Alignment:
    """Return the best banded local alignment (Smith and Waterman, 1981) within diagonals `min_diag` to `max_diag`.

    Cell (i, d) of the band pairs template word i with text word i + min_diag + d. Moving down one row therefore
    consumes a word from both sequences, while moving right consumes a word from the text only.
    """
    band_width = max_diag - min_diag + 1
    positions = np.arange(min_diag, max_diag + len(template))
    in_bounds = sliding_window_view(
        (positions >= 0) & (positions < len(text)), band_width
    )
    match_mask = in_bounds & (
        sliding_window_view(text.take(positions, mode="clip"), band_width)
        == template[:, None]
    )
    scores = np.zeros((len(template) + 1, band_width + 1), np.int32)
    gap_costs = EDIT_COST * np.arange(band_width)
    for row, is_match in enumerate(match_mask):
        prev_row = scores[row]
        best = np.maximum(
            prev_row[:-1] + np.where(is_match, MATCH_SCORE, -EDIT_COST),
            prev_row[1:] - EDIT_COST,
        ).clip(0)
        scores[row + 1, :-1] = np.maximum.accumulate(best + gap_costs) - gap_costs

    row, column = divmod(int(scores.argmax()), band_width + 1)
    score = int(scores[row, column])
    num_matched = 0
    stop = row + min_diag + column
    while scores[row, column] > 0:
        is_match = match_mask[row - 1, column]
        if scores[row, column] == scores[row - 1, column] + (
            MATCH_SCORE if is_match else -EDIT_COST
        ):
            row = row - 1
            num_matched = num_matched + int(is_match)
        elif scores[row, column] == scores[row - 1, column + 1] - EDIT_COST:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(score, num_matched, row + min_diag + column, stop)


def _replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace each byte of punctuation (ASCII, Latin-1 and U+2000 to U+2FFF) with a space."""
    data, offsets = flatten_bytes(texts)
    translation_table = bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
    )
    cleaned_bytes = np.frombuffer(
        bytearray(data).translate(translation_table), np.uint8
    )
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        cleaned_bytes[
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)
        ] = ord(" ")
    return unflatten_bytes(cleaned_bytes, offsets).view(pa.large_string())


def _split_lowercase_words(cleaned_texts: pa.Array) -> Pieces:
    return Pieces.words(pc.utf8_lower(cleaned_texts))
