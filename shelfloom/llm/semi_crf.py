"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments of tokens.

A labelling selects non-overlapping segments and assigns each a label (its kind). Its score is the sum of every
segment's feature weights for that label, plus a transition weight for each pair of directly adjacent segments.
Tokens outside any segment contribute zero.
"""

from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

EPOCHS = 5
BATCH_EXAMPLES = 32
LEARNING_RATE = 0.3
WEIGHT_DECAY = 1e-3

_LOG_ZERO = -1e30
_SEGMENT_BATCH_SIZE = 4_096


class Segment(NamedTuple):
    """The token span [`start`, `stop`) and its features. All segments have the same number of features."""

    start: int
    stop: int
    features: Sequence[Hashable]


class Example(NamedTuple):
    """The candidate segments of one sequence, and its gold labels keyed by (start, stop)."""

    segments: list[Segment]
    truth: dict[tuple[int, int], str]


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF model. `weights[rows[feature]]` holds a feature's weight per label; row 0 is for unknown features."""

    kinds: Sequence[str]
    rows: dict[Hashable, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Iterable[Example], kinds: Sequence[str], seed: int = 0
    ) -> "SemiCrf":
        """Maximise the conditional likelihood with AdaGrad. Gold segments that are not candidates are ignored."""
        vocab = {}
        kind_ids = {kind: i for i, kind in enumerate(kinds)}
        encoded = []
        for segments, gold in examples:
            if segments:
                labels = [
                    (start, stop, kind_ids.get(gold.get((start, stop)), -1))
                    for start, stop, _ in segments
                ]
                features = [
                    [vocab.setdefault(name, len(vocab) + 1) for name in names]
                    for _, _, names in segments
                ]
                encoded.append((np.array(labels), np.array(features, np.int32)))
        model = cls(
            kinds,
            vocab,
            np.zeros((len(vocab) + 1, len(kinds))),
            np.zeros((len(kinds), len(kinds))),
        )
        weight_sq_sum = np.full_like(model.weights, 1e-8)
        transition_sq_sum = np.full_like(model.transitions, 1e-8)
        rng = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            for batch in batched(rng.permutation(len(encoded)), BATCH_EXAMPLES):
                features = np.concatenate([encoded[i][1] for i in batch])
                score_grads, transition_grads = compute_log_likelihood_gradients(
                    [encoded[i][0] for i in batch],
                    model.weights[features].sum(axis=1),
                    model.transitions,
                )
                active_ids, inverse = np.unique(features, return_inverse=True)
                kind_grads = [
                    np.bincount(inverse.ravel(), np.repeat(grad, features.shape[1]))
                    for grad in score_grads.T
                ]
                weight_grads = (
                    np.column_stack(kind_grads)
                    - WEIGHT_DECAY * model.weights[active_ids]
                )
                weight_sq_sum[active_ids] += weight_grads**2
                transition_sq_sum += transition_grads**2
                model.weights[active_ids] += (
                    LEARNING_RATE * weight_grads / np.sqrt(weight_sq_sum[active_ids])
                )
                model.transitions[:] += (
                    LEARNING_RATE * transition_grads / np.sqrt(transition_sq_sum)
                )
        return model

    def decode(self, segments: Iterable[Segment]) -> list[tuple[int, int, str]]:
        """Return the highest-scoring labelling as (start, stop, kind) tuples, using Viterbi over segment boundaries.

        A segment whose score is not positive even with the best transitions cannot improve a labelling, so it is
        pruned first. Ties go to the labelling found first.
        """
        max_gain = self.transitions.max(axis=0).clip(0) + self.transitions.max(
            axis=1
        ).clip(0)
        candidates = []
        for batch in batched(segments, _SEGMENT_BATCH_SIZE):
            scores = self.weights[
                [[self.rows.get(name, 0) for name in names] for _, _, names in batch]
            ].sum(axis=1)
            for i, kind in np.argwhere(scores + max_gain > 0).tolist():
                candidates.append(
                    (batch[i].stop, batch[i].start, kind, scores[i, kind])
                )

        # A labelling is stored as (score, path), where path is a linked list of its segments in reverse order.
        best = (0.0, None)
        best_before = {}
        best_ending_at = {}
        events = [
            *((start, start, -1, 0.0) for _, start, _, _ in candidates),
            *candidates,
        ]
        for stop, start, kind, score in sorted(
            events, key=lambda event: (event[0], event[2] >= 0)
        ):
            if kind < 0:
                best_before[start] = best
                continue
            adjacent = best_ending_at.get(start, {}).items()
            prefixes = [
                best_before[start],
                *(
                    (total + self.transitions[prev, kind], path)
                    for prev, (total, path) in adjacent
                ),
            ]
            total, path = max(prefixes, key=lambda prefix: prefix[0])
            extended = (total + score, ((start, stop, self.kinds[kind]), path))
            by_kind = best_ending_at.setdefault(stop, {})
            if kind not in by_kind or extended[0] > by_kind[kind][0]:
                by_kind[kind] = extended
            if extended[0] > best[0]:
                best = extended
        decoded, path = [], best[1]
        while path:
            segment, path = path
            decoded.append(segment)
        return decoded[::-1]


def compute_log_likelihood_gradients(
    labels: Sequence[np.ndarray], scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients with respect to the per-label segment scores and the transition weights.

    `labels` holds one array per sequence, with a (start, stop, gold label) row per segment (-1 for no label).
    Each gradient is the observed count minus the expected count from the forward-backward algorithm.
    """
    seq_ids = np.repeat(np.arange(len(labels)), [len(seq) for seq in labels])
    starts, stops = np.concatenate([seq[:, :2] - seq[:, 0].min() for seq in labels]).T
    gold = np.concatenate([seq[:, 2] for seq in labels])[:, None] == np.arange(
        len(transitions)
    )
    seq_len = stops.max()
    max_span = (stops - starts).max()
    shape = (seq_len + max_span + 1, len(labels), len(transitions))
    by_stop, by_start = np.full((2, seq_len + 1, max_span, *shape[1:]), _LOG_ZERO)
    by_stop[stops, stops - starts - 1, seq_ids] = by_start[
        starts, stops - starts - 1, seq_ids
    ] = scores

    # Forward pass: the log weight of the prefix up to each position, given that a segment of each label ends or starts there.
    alpha_end = np.full(shape, _LOG_ZERO)
    alpha_start = np.zeros(shape)
    outside = np.zeros((len(labels), 1))
    for pos in range(1, seq_len + 1):
        outside = np.logaddexp(outside, _logsumexp(alpha_end[pos - 1], 1)[:, None])
        alpha_end[pos] = _logsumexp(
            alpha_start[pos - 1 - np.arange(max_span)] + by_stop[pos], 0
        )
        alpha_start[pos] = np.logaddexp(
            outside, _logsumexp(alpha_end[pos][:, :, None] + transitions, 1)
        )
    log_z = np.logaddexp(outside, _logsumexp(alpha_end[seq_len], 1)[:, None])

    # Backward pass: the same for the suffix from each position.
    beta_end = np.zeros(shape)
    beta_start = np.full(shape, _LOG_ZERO)
    outside = np.zeros((len(labels), 1))
    for pos in range(seq_len - 1, -1, -1):
        beta_start[pos] = _logsumexp(
            by_start[pos] + beta_end[pos + 1 : pos + 1 + max_span], 0
        )
        beta_end[pos] = np.logaddexp(
            outside, _logsumexp(transitions + beta_start[pos][:, None, :], 2)
        )
        outside = np.logaddexp(outside, _logsumexp(beta_start[pos], 1)[:, None])

    marginals = np.exp(
        alpha_start[starts, seq_ids]
        + scores
        + beta_end[stops, seq_ids]
        - log_z[seq_ids]
    )
    expected_transitions = np.exp(
        (alpha_end - log_z)[..., None] + transitions + beta_start[..., None, :]
    ).sum(axis=(0, 1))
    gold_ends, gold_starts = np.zeros((2, *shape))
    segments, kinds = np.nonzero(gold)
    gold_ends[stops[segments], seq_ids[segments], kinds] = gold_starts[
        starts[segments], seq_ids[segments], kinds
    ] = 1
    return (
        gold - marginals,
        np.einsum("psa,psb->ab", gold_ends, gold_starts) - expected_transitions,
    )


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return (
        max_value
        + np.log(np.exp((values - max_value).clip(-50)).sum(axis=axis, keepdims=True))
    ).squeeze(axis)
