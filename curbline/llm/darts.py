"""DartMinHash: weighted MinHash signatures of sparse sets (Christiani, 2020).

Each element has a weight-by-rank plane of pseudorandom points ("darts") positioned by hashing. A
dart hits a set if its weight is below the element's weight in that set. The probability that two
sets share their minimum-rank dart equals their weighted Jaccard similarity. One pass of about
``k ln k`` darts fills all ``k`` coordinates of a signature, whereas classic schemes hash every
element ``k`` times.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from curbline.llm.arrays import concat_ranges, run_lengths, run_offsets, splitmix64

# The plane is tiled by regions of area 1, so the dart count per region is Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_REGIONS_PER_BATCH = 2**15
_FIELD_BITS = 21


@dataclass(frozen=True)
class WeightedSets:
    """Sets stored as flat arrays of hashed ``elements`` and positive ``weights``, with ``sizes``."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The index of the set that each element belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, indices: np.ndarray) -> WeightedSets:
        """Return the sets at the given indices."""
        element_idx = concat_ranges(
            run_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return WeightedSets(
            self.elements[element_idx], self.weights[element_idx], self.sizes[indices]
        )


def compute_minhash_signatures(sets: WeightedSets, signature_length: int) -> np.ndarray:
    """Return the minimum-rank dart per signature coordinate for each set. Sets must be non-empty.

    A set with an unfilled coordinate is retried with twice the rank limit. Dart positions are
    deterministic, so the result does not depend on the limit.
    """
    signatures = np.zeros((len(sets.sizes), signature_length), np.uint64)
    pending_idx = np.arange(len(sets.sizes))
    expected_hits = signature_length * (math.log(signature_length) + 2)
    while len(pending_idx):
        batch_ids = (
            np.cumsum(sets.sizes[pending_idx] + expected_hits) // _REGIONS_PER_BATCH
        )
        for set_idx in np.split(pending_idx, run_offsets(run_lengths(batch_ids))[1:-1]):
            signatures[set_idx] = _find_min_rank_darts(
                sets.take(set_idx), signature_length, expected_hits
            )
        pending_idx = pending_idx[~signatures[pending_idx].all(axis=1)]
        expected_hits = 2 * expected_hits
    return signatures


def _find_min_rank_darts(
    sets: WeightedSets, signature_length: int, expected_hits: float
) -> np.ndarray:
    """Return each coordinate's minimum-rank dart, or 0, from about ``expected_hits`` per set."""
    set_idx = sets.owner
    rank_limit = (expected_hits / np.bincount(set_idx, sets.weights))[set_idx]

    # Strip s starts at weight 2^s - 1 and has height 2^s; each of its regions spans 2^-s in rank.
    strip_counts = np.ceil(np.log2(sets.weights + 1.0)).astype(np.int64)
    element_idx = np.repeat(np.arange(len(strip_counts)), strip_counts)
    height = 1 << concat_ranges(0, strip_counts)
    region_counts = np.ceil(rank_limit[element_idx] * height).astype(np.int64)
    strip_idx = np.repeat(np.arange(len(region_counts)), region_counts)
    region_offset = concat_ranges(0, region_counts)
    strip_hash = splitmix64(sets.elements[element_idx] ^ splitmix64(height))
    region_hash = splitmix64(strip_hash[strip_idx] + region_offset.view(np.uint64))

    dart_counts = np.searchsorted(_POISSON_CDF, _hash_to_unit_interval(region_hash, 0))
    region_idx = np.repeat(np.arange(len(dart_counts)), dart_counts)
    dart_hash = splitmix64(
        region_hash[region_idx] + concat_ranges(0, dart_counts).view(np.uint64)
    )
    element_idx = element_idx[strip_idx[region_idx]]
    height = height[strip_idx[region_idx]]
    rank = (region_offset[region_idx] + _hash_to_unit_interval(dart_hash, 0)) / height
    weight = height * (1 + _hash_to_unit_interval(dart_hash, 1)) - 1
    hit_idx = np.flatnonzero(
        (weight < sets.weights[element_idx]) & (rank < rank_limit[element_idx])
    )

    dart_hash = dart_hash[hit_idx]
    rank = rank[hit_idx]
    slot = set_idx[element_idx[hit_idx]] * signature_length + (
        _hash_to_unit_interval(dart_hash, 2) * signature_length
    ).astype(np.int64)
    min_rank = np.full(len(sets.sizes) * signature_length, np.inf)
    np.minimum.at(min_rank, slot, rank)
    is_min_rank = rank == min_rank[slot]
    signatures = np.zeros(len(min_rank), np.uint64)
    signatures[slot[is_min_rank]] = dart_hash[is_min_rank] | np.uint64(1)
    return signatures.reshape(-1, signature_length)


def _hash_to_unit_interval(hashes: np.ndarray, field_idx: int) -> np.ndarray:
    """Map hashes to ``[0, 1)``, using one of three bit fields as the most significant bits."""
    mantissa = (hashes << np.uint64(field_idx * _FIELD_BITS)) >> np.uint64(11)
    return mantissa.view(np.int64) * 2.0**-53
