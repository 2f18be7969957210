"""Shingling, min-max hash signatures with LSH banding, and exact matching within a block.

Under a random permutation, two sets have the same maximum with the same probability as the same
minimum: their Jaccard similarity. Keeping both halves the number of permutations a signature needs,
and because the two collisions are negatively correlated the estimate has lower variance (Ji et al.,
"Min-Max Hash for Jaccard Similarity", 2013).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from crowdside.llm.words import GOLDEN_RATIO_64, mix64, hash_ngrams, tokenize_texts

_BAND_ROWS = 6
_CHUNK_SIZE = 2048


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    for words in tokenize_texts(texts):
        hashes, counts = hash_ngrams(words, shingle_words)
        for shingles in np.split(hashes, np.cumsum(counts)[:-1]):
            shingles.sort()
            is_first = np.ones(len(shingles), bool)
            is_first[1:] = shingles[1:] != shingles[:-1]
            yield shingles[is_first]


class MinMaxHasher:
    """LSH hasher with enough bands for a false-negative rate of ``miss_rate`` at ``similarity``.

    The minima of six permutations form one band and their maxima another.
    """

    def __init__(self, similarity: float, miss_rate: float):
        if not 0 < miss_rate < 1:
            raise ValueError("miss_rate must be between 0 and 1")
        band_collision_prob = min(similarity**_BAND_ROWS, 0.99)
        n_permutations = _BAND_ROWS * math.ceil(
            math.log(miss_rate) / math.log(1 - band_collision_prob) / 2
        )
        seeds = mix64(
            np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )[:, None]
        self._factors = seeds.astype(np.uint32) | np.uint32(1)
        self._offsets = (seeds >> np.uint64(32)).astype(np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a non-empty set's minimum under each permutation, followed by the maxima."""
        items = shingles.astype(np.uint32)
        minima = np.uint32(2**32 - 1)
        maxima = np.uint32(0)
        for start in range(0, len(items), _CHUNK_SIZE):
            permuted = self._factors * items[start : start + _CHUNK_SIZE]
            permuted += self._offsets
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    @staticmethod
    def bands(signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit key for each band of each row of ``signatures``."""
        indexed_values = signatures | np.arange(
            signatures.shape[1], dtype=np.uint64
        ) << np.uint64(32)
        return (
            mix64(indexed_values)
            .reshape(len(signatures), -1, _BAND_ROWS)
            .sum(axis=2)
            .view(np.int64)
        )


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes as a matrix product; only off-diagonal entries are valid."""
    items = np.concatenate(sets)
    order = np.argsort(items)
    items = items[order]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_duplicate = np.append(False, items[1:] == items[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    item_ids = np.cumsum(~is_duplicate[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)), int)
    chunk_bounds = np.flatnonzero(np.diff(item_ids // _CHUNK_SIZE)) + 1
    for rows, columns in zip(
        np.split(set_ids, chunk_bounds), np.split(item_ids % _CHUNK_SIZE, chunk_bounds)
    ):
        incidence = np.zeros((len(sets), columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        intersection_sizes += (incidence @ incidence.T).astype(int)
    return intersection_sizes


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
