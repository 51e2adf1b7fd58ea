"""Vectorized text processing on flat Arrow and NumPy arrays, in slices of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfloom.llm.corpus import text_or_empty

# Bytes of text a task processes at a time, to bound memory use. A single longer text is processed whole.
SLICE_BYTES = 2 << 20


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of a text column, treating null as empty. `func` must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, size in iter_text_slices(batch):
                yield func(batch.slice(start, size))

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in every filter and field that uses its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        text_or_empty(text)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (start, size) pairs that split the texts into slices of roughly SLICE_BYTES."""
    return zip(
        *find_runs(prefix_sums(pc.binary_length(texts).to_numpy())[1:] // SLICE_BYTES),
        strict=True
    )


@dataclass(frozen=True)
class Pieces:
    """Flattened tokens (words, lines, etc.) from multiple texts. The tokens of text i start at `offsets[i]`."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Pieces":
        return cls(
            lists.flatten(),
            prefix_sums(pc.list_value_length(lists).fill_null(0).to_numpy()),
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        """Split texts on ASCII whitespace, dropping empty tokens."""
        tokens = cls.of_lists(pc.ascii_split_whitespace(texts))
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_nonempty), prefix_sums(is_nonempty)[tokens.offsets]
        )

    def owners(self) -> np.ndarray:
        """Return the index of each token's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.diff(prefix_sums(token_values)[self.offsets])

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the distinct values and each token's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def gram_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start indices of n-grams that do not cross a text boundary."""
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.flatnonzero(
            np.arange(ngram_size, len(self.values) + ngram_size) <= text_ends
        )

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Compute a 64-bit hash of the n-gram starting at each token. Only hashes at `gram_starts` are valid."""
        vocabulary, token_ids = self.distinct()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )[token_ids]
        ngram_hashes = hashes.copy()
        for shift in range(1, ngram_size):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes[:-shift] += hashes[shift:]
        return mix64(ngram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def prefix_sums(values: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = prefix_sums(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as one flat byte array, along with the offsets of their boundaries."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild an Arrow binary array from the output of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
