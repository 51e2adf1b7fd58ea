"""The cube method of balanced sampling (Deville and Tillé, 2004), applied to the units of one block.

Each unit has an inclusion probability in `probs` and a row of two `totals`: its document and word counts.
The flight phase randomly updates the probabilities, only in directions that preserve both expected totals,
until nearly all are 0 or 1. Each step preserves every unit's inclusion probability in expectation. Units
are expected in descending order of size.
"""

from itertools import product

import numpy as np

# Maximum number of units for which the landing phase enumerates every outcome.
LANDING_UNITS = 8
# Penalty per extra or missing document. Balance error is measured in multiples of the mean words per document.
DOCUMENT_COST = 0.05
# A very large document can push the landing error over this tolerance. The final flight is then retried,
# up to the attempt limit.
BALANCE_TOLERANCE = 0.2
FINAL_FLIGHT_ATTEMPTS = 16

_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, totals: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most `max_undecided` units, updating disjoint triples of similar size at each step.

    With two constraints, a triple has one feasible direction: the cross product of its totals.
    """
    probs = probs.copy()
    while len(units := _find_undecided_units(probs)) > max(max_undecided, 2):
        triples = units[len(units) % 3 :].reshape(-1, 3)
        doc_counts = totals[triples, 0]
        word_counts = totals[triples, 1]
        directions = np.cross(doc_counts, word_counts)
        is_collinear = ~directions.any(axis=1)
        directions[is_collinear] = doc_counts[is_collinear][:, [1, 0, 2]] * [1, -1, 0]
        probs[triples] = _take_random_step(probs[triples], directions, rng)
    return probs


def finalize_sample(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide the few remaining units, prioritizing balance over their exact inclusion probabilities."""
    outcomes = []
    while len(outcomes) < FINAL_FLIGHT_ATTEMPTS:
        outcomes.append(
            _run_landing_phase(_run_flight_largest_first(probs, totals, rng), totals)
        )
        if (
            _compute_balance_error((outcomes[-1] - probs) @ totals, totals)
            <= BALANCE_TOLERANCE
        ):
            break
    return min(
        outcomes,
        key=lambda outcome: _compute_balance_error((outcome - probs) @ totals, totals),
    )


def _run_flight_largest_first(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but LANDING_UNITS units, so that those left for the landing phase tend to be small.

    Each step follows the axis of the largest movable unit, projected onto the null space of the totals.
    """
    probs = probs.copy()
    while len(units := _find_undecided_units(probs)) > LANDING_UNITS:
        stddev = np.sqrt(probs[units] * (1 - probs[units]))
        basis, _ = np.linalg.qr(totals[units] * stddev[:, None])
        largest = np.argmax((basis**2).sum(axis=1) < 1 - _TOLERANCE)
        direction = stddev * ((units == units[largest]) - basis @ basis[largest])
        probs[units] = _take_random_step(probs[None, units], direction[None], rng)[0]
    return probs


def _run_landing_phase(probs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Round the undecided units to the 0/1 outcome that best matches the expected totals."""
    units = _find_undecided_units(probs)
    selection = probs.copy()
    outcomes = np.array(list(product((0.0, 1.0), repeat=len(units))))
    selection[units] = outcomes[
        np.argmin(
            _compute_balance_error((outcomes - probs[units]) @ totals[units], totals)
        )
    ]
    return selection


def _compute_balance_error(errors: np.ndarray, totals: np.ndarray) -> np.ndarray:
    n_docs, n_words = totals.sum(axis=0)
    return np.abs(errors) @ [DOCUMENT_COST, n_docs / max(n_words, 1)]


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Take a zero-mean random step along or against each row's direction, until a probability reaches 0 or 1."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    step = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + step[:, None] * directions
    return np.where(
        np.abs(updated - np.rint(updated)) < _TOLERANCE,
        np.abs(np.rint(updated)),
        updated,
    )


def _find_undecided_units(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))
