"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

No merge can cross a byte pair that does not occur in any vocabulary token. Texts are split at these forced
boundaries and at the pre-tokenizer's boundaries. The fragments are short and highly repetitive, so each task
deduplicates them, applies vectorized merges, and concatenates the resulting ids. No shuffle is needed.
"""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from shelfloom.llm.arrays import (
    Pieces,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    prefix_sums,
    find_runs,
    make_struct_array,
)

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# One sample of each pre-tokenizer character class: letter, digit, other symbol and whitespace.
_CLASS_SAMPLES = "a0!\t"
_WHITE_SPACE, _UNSEEN = 3, 4
_NO_MERGE = np.iinfo(np.int32).max


class ByteBpe:
    """A byte-level BPE tokenizer whose `encode` and `decode` are column functions.

    `path` is a `tokenizers` file on the driver and defaults to `byte_bpe_50k.json` in the TOKENIZER_DIR
    directory. Raises ValueError if the file uses unsupported options.
    Truncation and padding are never applied, and no special tokens are added.
    """

    def __init__(self, path: str | None = None):
        with open(
            path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8"
        ) as file:
            config = json.load(file)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        remapped = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        char_to_byte = {chr(b): b for b in PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(remapped)
        }
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }

        self._joinable = np.zeros((256, 256), bool)
        for pair in {
            pair
            for token in tokens.values()
            for pair in zip(token, token[1:], strict=False)
        }:
            self._joinable[pair] = True
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._merges = _MergeTable(config["model"]["merges"], vocab)
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_pattern = re.compile(
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        tokens |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array; added tokens map to their own ids."""
        return map_texts(text, self.encode_texts, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return self.decode_ids(id_lists)

        return arrow_udf(decode_ids, "string")(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """Return a struct of `token_ids` and their `decoded` text, computed in a single Python UDF."""

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return make_struct_array(token_ids=ids, decoded=self.decode_ids(ids))

        return map_texts(text, round_trip, "token_ids array<int>, decoded string")

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        fragments = self.fragments(texts)
        distinct, inverse_indices = fragments.distinct()
        data, offsets = flatten_bytes(distinct)
        merged = self._merges.apply(self._byte_ids[data], offsets)
        added_indices = (
            pc.index_in(distinct, pa.array(list(self._added), pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )
        lookup = pa.concat_arrays(
            [
                merged,
                pa.array(
                    [[token_id] for token_id in self._added.values()], merged.type
                ),
            ]
        )
        lookup_indices = np.where(
            added_indices < 0, np.arange(len(distinct)), len(distinct) + added_indices
        )
        ids = Pieces.of_lists(lookup.take(lookup_indices[inverse_indices]))
        return pa.ListArray.from_arrays(ids.offsets[fragments.offsets], ids.values)

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        pieces = Pieces.of_lists(id_lists)
        unknown_id = len(self._tokens) - 1
        ids = pieces.values.fill_null(-1).to_numpy()
        data, offsets = flatten_bytes(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        encoded = unflatten_bytes(data, offsets[pieces.offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )

    def fragments(self, texts: pa.Array) -> Pieces:
        """Split each text into byte fragments that can be encoded independently."""
        data, offsets = flatten_bytes(texts)
        joined_text = data.tobytes().decode()
        byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        text_starts = np.searchsorted(byte_offsets, offsets)
        added_spans = [
            match.span()
            for start, end in zip(text_starts, text_starts[1:], strict=False)
            for match in self._added_pattern.finditer(joined_text, start, end)
        ]
        boundaries = np.zeros(len(joined_text) + 1, bool)
        boundaries[text_starts] = boundaries[np.array(added_spans, np.int64)] = True

        splits = np.zeros(len(data) + 1, bool)
        splits[1:-1] = ~self._joinable[data[:-1], data[1:]]
        splits[
            byte_offsets[
                self._pretoken_cuts(
                    np.frombuffer(joined_text.encode("utf-32-le"), np.uint32),
                    boundaries,
                )
            ]
        ] = True
        for start, end in added_spans:
            splits[byte_offsets[start] + 1 : byte_offsets[end]] = False
        starts = np.flatnonzero(splits)
        return Pieces(unflatten_bytes(data, starts), np.searchsorted(starts, offsets))

    def _pretoken_cuts(
        self, code_points: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pre-token starts. `boundaries` marks the starts and ends of texts and added tokens.

        A pre-token is a run of one character class. The last character of a whitespace run is split off if
        more text follows. If that character is a plain space, it is prepended to the next pre-token.
        """
        classes = self._classify(code_points)
        is_whitespace = classes == _WHITE_SPACE
        splits = boundaries.copy()
        splits[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        splits[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~boundaries[1:-1]
        apostrophes = np.flatnonzero((code_points == ord("'")) & splits[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~boundaries[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            splits[matches + 1], splits[matches + len(suffix) + 1] = False, True
        return splits

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with cached calls to `tokenizers`, which uses its own Unicode version."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[self._classes[code_points] == _UNSEEN]):
            self._classes[code] = [
                len(pre_tokenize(sample + chr(code))) for sample in _CLASS_SAMPLES
            ].index(1)
        return self._classes[code_points]


def encode_documents(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each document in full and return its `doc_id`, `token_ids` and the text `decoded` from them.

    Null or empty text has no ids and decodes to an empty string. When merges of the same rank overlap, the
    leftmost is applied. Rows are processed independently, so null and duplicate document ids are preserved.
    Other columns are ignored.
    """
    return docs_df.select(
        "doc_id", tokenizer.encode_and_decode("text").alias("coded")
    ).select("doc_id", "coded.*")


class _MergeTable:
    """A lookup table of ranked BPE merges, vectorized across fragments."""

    def __init__(self, merges: list[str | list[str]], vocab: dict[str, int]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        id_triples = [
            [vocab[token] for token in (left, right, left + right)]
            for left, right in pairs
        ]
        left, right, self._results = np.array(id_triples, np.int64).reshape(-1, 3).T
        rank_by_token_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_token_id[self._results] = ranks = np.arange(len(pairs))
        if np.any(np.maximum(rank_by_token_id[left], rank_by_token_id[right]) >= ranks):
            raise ValueError("a merge must come after those that make its two parts")
        keys = left << 32 | right
        self._ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each fragment's token ids. Every iteration applies the lowest-ranked merge in each fragment."""
        fragment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        positions = np.arange(len(symbols))
        ranks = self._ranks_at(positions, symbols, fragment_ids)
        token_ids = np.full(len(symbols), -1, np.int32)
        while len(symbols):
            starts, sizes = find_runs(fragment_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            token_ids[positions[~is_active]] = symbols[~is_active]
            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            starts, sizes = find_runs(merge_indices - np.arange(len(merge_indices)))
            merge_indices = merge_indices[
                (merge_indices - np.repeat(merge_indices[starts], sizes)) % 2 == 0
            ]
            symbols[merge_indices], is_active[merge_indices + 1] = (
                self._results[ranks[merge_indices]],
                False,
            )

            keep = np.flatnonzero(is_active)
            symbols = symbols[keep]
            fragment_ids = fragment_ids[keep]
            positions = positions[keep]
            ranks = ranks[keep]
            merged = np.searchsorted(keep, merge_indices)
            stale_indices = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[stale_indices] = self._ranks_at(stale_indices, symbols, fragment_ids)
        return pa.ListArray.from_arrays(
            prefix_sums(token_ids >= 0)[offsets], token_ids[token_ids >= 0]
        )

    def _ranks_at(
        self, left: np.ndarray, symbols: np.ndarray, fragment_ids: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging the symbol at each index in `left` with the next symbol in its fragment."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        key_indices = np.searchsorted(self._keys, keys)
        can_merge = (
            (self._keys[key_indices] == keys)
            & (right > left)
            & (fragment_ids[right] == fragment_ids[left])
        )
        return np.where(can_merge, self._ranks[key_indices], _NO_MERGE)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
