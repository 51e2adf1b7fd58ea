"""Binary codes and hash tables for unit vectors, using iterative quantization (ITQ; Gong and Lazebnik, 2011).

Vectors are centered and projected onto their principal components. A learned rotation then aligns them as
closely as possible with the vertices of a hypercube, which spreads the variance evenly and balances the sign
bits. Each code concatenates the bits from several randomly initialized rotations.

Each hash table is keyed by a substring of the code. The number of tables is calibrated empirically: each
sample vector is rotated to the cosine similarity threshold to create a synthetic neighbor, and tables are
added until enough neighbors share a key with their original to reach the target recall.
"""

import math
from dataclasses import dataclass

import numpy as np

CODE_BITS = 256
MAX_AXES = 64
ROTATION_STEPS = 20

# Target bucket size, used to choose a key length within the KEY_BITS bounds.
VECTORS_PER_BUCKET = 64
KEY_BITS = (8, 48)
MAX_TABLES = 256


@dataclass(frozen=True)
class CodeBook:
    """ITQ encoder, with `masks` selecting each hash table's key bits and the Hamming `radius` for candidates."""

    centre: np.ndarray
    projection: np.ndarray
    masks: np.ndarray
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        corpus_size: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "CodeBook":
        """Fit on a sample of unit vectors, targeting `recall` for pairs with cosine similarity `threshold`."""
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        centered = sample - mean
        components = np.linalg.eigh(centered.T @ centered)[1][:, -MAX_AXES:]
        rotations = [
            learn_rotation(centered @ components, rng)
            for _ in range(math.ceil(CODE_BITS / components.shape[1]))
        ]
        projection = (components @ np.hstack(rotations))[:, :CODE_BITS]

        originals = sample[np.arange(max(len(sample), 2_000)) % len(sample)]
        neighbors = _rotate_to_cosine(originals, threshold, rng)
        xor_codes = _pack_bits((originals - mean) @ projection > 0) ^ _pack_bits(
            (neighbors - mean) @ projection > 0
        )
        distances = np.bitwise_count(xor_codes).sum(axis=1)
        radius = int(np.quantile(distances, 1 - (1 - recall) / 4, method="higher"))
        target_key_bits = int(
            np.clip(math.log2(corpus_size / VECTORS_PER_BUCKET), *KEY_BITS)
        )
        for key_bits in range(target_key_bits, 0, -1):
            masks = _build_substring_masks(key_bits, rng)
            first_match = np.where(
                distances <= radius,
                find_first_shared_table(xor_codes, masks),
                len(masks),
            )
            if (
                last_table_idx := int(np.quantile(first_match, recall, method="higher"))
            ) < len(masks):
                return cls(mean, projection, masks[: last_table_idx + 1], radius)
        return cls(mean, projection, _pack_bits(np.zeros((1, CODE_BITS), bool)), radius)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors as binary codes, with one row of 64-bit words per vector."""
        return _pack_bits((vectors - self.centre) @ self.projection > 0)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantization with orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))[0]
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def find_first_shared_table(xor_codes: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return the index of the first table where each XORed code pair shares a key, or `len(masks)` if none."""
    first_match = np.full(len(xor_codes), len(masks))
    unmatched = np.arange(len(xor_codes))
    for table_idx, mask in enumerate(masks):
        key_differs = (xor_codes[unmatched] & mask).any(axis=1)
        first_match[unmatched[~key_differs]], unmatched = (
            table_idx,
            unmatched[key_differs],
        )
    return first_match


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by arccos(`cosine`) toward a random sample, so it moves in a direction where the data varies."""
    targets = rng.permutation(vectors) + 1e-3 * rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        targets - (targets * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return l2_normalize(cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal)


def _build_substring_masks(key_bits: int, rng: np.random.Generator) -> np.ndarray:
    """Build masks by splitting successive random permutations of the code bits into disjoint substrings."""
    masks_per_perm = CODE_BITS // key_bits
    assignments = [
        rng.permutation(CODE_BITS) // key_bits
        for _ in range(math.ceil(MAX_TABLES / masks_per_perm))
    ]
    return _pack_bits(
        np.array(
            [
                assignment == i
                for assignment in assignments
                for i in range(masks_per_perm)
            ]
        )
    )[:MAX_TABLES]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
