"""A word-level FM-index over a single shard, with vectorized search.

Words are encoded as positive integers, and 0 terminates a passage. Match lengths are capped at a fixed `depth`,
so suffixes are sorted by their first `depth` words and then by position. The first row of a full-depth match is
therefore its earliest occurrence.

The index stores neither the text nor its suffix array. It holds the Burrows-Wheeler transform in a wavelet tree,
the longest common prefix (LCP) array in a range-minimum tree, and one sampled position per repeated phrase.
"""

import numpy as np

from shelfloom.llm.arrays import prefix_sums

# Approximate number of lanes (chunks) that a query is split into for vectorized search.
LANES = 4_096


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = prefix_sums(np.bitwise_count(self._words)).astype(np.int32)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout, with one bit vector per symbol bit, least significant first."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level) & 1 == 1
            self._levels.append((BitVector(bits), len(bits) - np.count_nonzero(bits)))
            symbols = symbols[np.argsort(bits, kind="stable")]

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of all smaller symbols plus equal symbols before each position."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            num_ones = bits.ones_before(positions)
            positions = np.where(
                (symbols >> level) & 1, num_zeros + num_ones, positions - num_ones
            )
        return np.where(symbols >> len(self._levels), 0, positions)


class RangeMinTree:
    """A segment tree that finds the nearest value below a bound in logarithmic time. Such a value must exist."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << len(values).bit_length()
        levels = [np.pad(values, (0, self._leaves - len(values)))]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
        self._nodes = np.concatenate([levels[0], *levels])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._nodes[self._leaves + positions]

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Locate the first value below the bound from each position (inclusive), going right (step 1) or left (-1)."""
        nodes = self._leaves + positions
        near_side = int(step < 0)
        to_descend = active = np.flatnonzero(self._nodes[nodes] >= bounds)
        while len(active):
            neighbors = nodes[active] + step
            nodes[active] = neighbors = np.where(
                neighbors & 1 == near_side, neighbors >> 1, neighbors
            )
            active = active[self._nodes[neighbors] >= bounds[active]]
        while len(to_descend := to_descend[nodes[to_descend] < self._leaves]):
            near_child = 2 * nodes[to_descend] + near_side
            nodes[to_descend] = np.where(
                self._nodes[near_child] < bounds[to_descend], near_child, near_child ^ 1
            )
        return nodes - self._leaves


class FmIndex:
    """An FM-index over a 0-terminated text, supporting matches of up to `depth` words."""

    def __init__(self, text: np.ndarray, depth: int):
        self._size, self._depth = len(text), depth
        ranks = _compute_prefix_ranks(text, depth)
        suffix_array = np.sort(ranks << 32 | np.arange(len(text))) & 0xFFFFFFFF
        lcp = _compute_lcp_array(text, suffix_array, ranks[suffix_array], depth)
        is_repeat_start = (lcp[:-1] < depth) & (lcp[1:] == depth)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = RangeMinTree(lcp)
        self._sampled = BitVector(is_repeat_start)
        self._samples = suffix_array[is_repeat_start].astype(np.int32)

    def matching_statistics(
        self, query: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first suffix array row of the longest match starting at each query position.

        A match must occur at least `occurrences` times; pass 2 if the query is part of the indexed text. Each lane
        runs a backward search, extending its match by one word if possible and otherwise truncating it from the
        right until the suffix array interval grows (Ohlebusch, Gog and Kügel, 2010).
        """
        lengths = np.zeros(len(query), np.int32)
        first_rows = np.zeros(len(query), np.int64)
        stride = max(len(query) // LANES, self._depth)
        lane_starts = np.arange(0, len(query), stride)
        positions = np.minimum(lane_starts + stride + self._depth - 1, len(query)) - 1
        match_len = np.zeros(len(positions), np.int64)
        intervals = np.tile([[0], [self._size]], len(positions))
        while len(positions):
            symbols = query[positions]
            extended = self._transform.sorted_places(symbols, intervals)
            can_extend = (extended[1] - extended[0] >= occurrences) & (symbols > 0)
            is_lane_match = can_extend & (positions < lane_starts + stride)
            lengths[positions[is_lane_match]], first_rows[positions[is_lane_match]] = (
                match_len[is_lane_match] + 1,
                extended[0, is_lane_match],
            )

            positions = positions - (can_extend | (match_len == 0))
            fallback_len = np.where(
                symbols > 0, self._common[intervals].max(axis=0).clip(0), 0
            )
            match_len = np.where(
                can_extend, np.minimum(match_len + 1, self._depth - 1), fallback_len
            )
            intervals = self._widen(
                np.where(can_extend, extended, intervals), match_len
            )
            active = positions >= lane_starts
            lane_starts = lane_starts[active]
            positions = positions[active]
            match_len = match_len[active]
            intervals = intervals[:, active]
        return lengths, first_rows

    def earliest(self, first_rows: np.ndarray) -> np.ndarray:
        """Return the earliest text position of each match. Matches must be full-depth and occur at least twice."""
        return self._samples[self._sampled.ones_before(first_rows)]

    def _widen(self, intervals: np.ndarray, prefix_len: np.ndarray) -> np.ndarray:
        """Expand each suffix array interval to all rows that share its first `prefix_len` words."""
        low, high = np.where(prefix_len > 0, intervals, [[0], [self._size]])
        return np.stack(
            [
                self._common.nearest_below(low, prefix_len, -1),
                self._common.nearest_below(high, prefix_len, 1),
            ]
        )


def _compute_prefix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank suffixes by their first `depth` words. Each pass packs as many ranks as fit into a 63-bit sort key."""
    ranks, prefix_len = text.astype(np.int64), 1
    while prefix_len < depth:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        next_len = min(depth, prefix_len * (63 // rank_bits))
        padded = np.pad(ranks, (0, next_len))
        sort_keys = np.zeros(len(text), np.int64)
        for offset in [
            *range(0, next_len - prefix_len, prefix_len),
            next_len - prefix_len,
        ]:
            sort_keys = sort_keys << rank_bits | padded[offset : offset + len(text)]
        ranks = np.unique(sort_keys, return_inverse=True)[1]
        prefix_len = next_len
    return ranks


def _compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with the previous row, capped at `depth`, with -1 sentinels at both ends."""
    lcp = np.full(len(text) + 1, depth, np.min_scalar_type(-depth - 1))
    padded = np.pad(text, (0, depth))
    lcp[[0, -1]] = -1
    rows = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
    for length in range(depth):
        lcp[rows] = length
        rows = rows[
            padded[suffix_array[rows] + length]
            == padded[suffix_array[rows - 1] + length]
        ]
    return lcp
