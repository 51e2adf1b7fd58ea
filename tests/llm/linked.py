"""Brute-force reference implementation of connected components."""

import numpy as np


def brute_force_components(
    ids: list[int | None], adjacency: np.ndarray
) -> list[tuple[int | None, int, int | None]]:
    """Return each row's ID, its degree and the minimum ID in its connected component."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    labels = np.array([np.inf if row_id is None else row_id for row_id in ids], float)
    while not np.array_equal(
        labels,
        new_labels := np.minimum(
            labels, np.where(adjacency, labels, np.inf).min(axis=1)
        ),
    ):
        labels = new_labels
    component_ids = [None if np.isinf(row_id) else int(row_id) for row_id in labels]
    return list(zip(ids, adjacency.sum(axis=1).tolist(), component_ids, strict=True))
