"""Lossless candidate filters for the set-similarity join between lines.

Prefix filter. With words ordered from rare to common, a similar line can be missing only a few of
a line's words, so the two prefixes must share a word (Xiao, Wang, Lin and Yu, 2008). In a large
corpus even rare words have long posting lists, so the filter is applied to word pairs: words are
hashed into classes, and the prefix is extended until two shared words must fall in the same class
(Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016). Each such pair is a *signature*.

Positional and length filter. Before their first shared signature, two lines share at most one word
per class. This gives each line an upper bound on the overlap (the ``reach`` column), and both
bounds must be high enough to meet the threshold for the two set sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from curbline.llm.arrays import (
    concat_ranges,
    run_lengths,
    run_offsets,
    splitmix64,
    is_run_start,
)
from curbline.llm.batches import hash_words

# Word frequencies are counted in a fixed number of hash buckets. Any word ordering gives the same
# matches, so bucket collisions only affect performance.
NUM_COUNT_BUCKETS = 2**20
BITMAP_LONGS = 8

Numbers = TypeVar("Numbers", int, np.ndarray, Column)


@dataclass(frozen=True)
class WordSets:
    """Distinct word hashes per line, concatenated in ``words``, with each set's size in ``sizes``."""

    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array, log_counts: np.ndarray | None = None) -> WordSets:
        """Build each line's word set, ordered rarest first if per-bucket ``log_counts`` are given."""
        words, words_per_line = hash_words(lines)
        rank = words
        if log_counts is not None:
            rank = (
                log_counts.take(get_count_bucket(words)).astype(np.uint64) << 58
                | words >> 6
            )
        # Order all sets in one sort, keyed by line index followed by as many rank bits as fit.
        line_idx = np.repeat(np.arange(len(lines)), words_per_line)
        line_bits = len(lines).bit_length()
        words = words.take(
            np.argsort(line_idx.view(np.uint64) << 64 - line_bits | rank >> line_bits)
        )
        is_distinct = is_run_start(words) | is_run_start(line_idx)
        return cls(
            words[is_distinct], np.bincount(line_idx[is_distinct], minlength=len(lines))
        )

    def keys(self) -> np.ndarray:
        """Return an order-independent 64-bit hash of each set."""
        return self._sums(self.words)

    def checksums(self) -> np.ndarray:
        """Return a second hash of each set, independent of :meth:`keys`."""
        return self._sums(splitmix64(self.words))

    def bitmaps(self) -> np.ndarray:
        """Return an XOR bitmap of each set.

        Each word flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
        number of words in which the sets differ.
        """
        bit_idx = (self.words >> np.uint64(40)).view(np.int64) % (64 * BITMAP_LONGS)
        line_idx = np.repeat(np.arange(len(self.sizes)), self.sizes)
        bitmaps = np.zeros(len(self.sizes) * BITMAP_LONGS, np.int64)
        np.bitwise_xor.at(
            bitmaps, line_idx * BITMAP_LONGS + bit_idx // 64, 1 << bit_idx % 64
        )
        return bitmaps.reshape(-1, BITMAP_LONGS)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(self.sizes), np.uint64)
        is_nonempty = self.sizes > 0
        result[is_nonempty] = np.add.reduceat(
            values, run_offsets(self.sizes)[:-1][is_nonempty]
        )
        return result.view(np.int64)


def get_count_bucket(word_hashes: np.ndarray) -> np.ndarray:
    """Return the count bucket index for each word hash."""
    return word_hashes.view(np.int64) & (NUM_COUNT_BUCKETS - 1)


def log_scale_counts(counts: np.ndarray) -> np.ndarray:
    """Map each bucket's count to a logarithmic scale from 0 to 63."""
    return (63 * np.log1p(counts) / np.log(counts.max() + 2)).astype(np.uint8)


def meets_jaccard_threshold(
    overlap: Numbers, size: Numbers, other_size: Numbers, threshold: Fraction
) -> Numbers:
    """Check whether two sets sharing ``overlap`` words meet the Jaccard similarity threshold."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def compute_signatures(
    word_sets: WordSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signature hashes, with the source set index and overlap upper bound of each.

    ``threshold`` must exceed 0.5. Any two distinct sets that meet it share a signature at which
    both overlap bounds pass the filter. Longer lines use more word classes, which keeps the number
    of signatures proportional to line length. A set that could match one in the next lower size
    tier also emits signatures for that tier.
    """
    min_overlap = -(-word_sets.sizes * threshold.numerator // threshold.denominator)
    class_counts = _get_word_class_counts(word_sets.sizes)
    min_class_counts = _get_word_class_counts(min_overlap)
    eligible_idx = np.flatnonzero(
        meets_jaccard_threshold(
            word_sets.sizes, word_sets.sizes, word_sets.sizes + 1, threshold
        )
    )
    cross_tier_idx = np.flatnonzero(min_class_counts < class_counts)
    line_idx = np.concatenate([eligible_idx, cross_tier_idx])
    num_classes = np.concatenate(
        [class_counts[eligible_idx], min_class_counts[cross_tier_idx]]
    )
    max_missing = (word_sets.sizes - min_overlap)[line_idx]

    prefix_lengths = np.minimum(
        max_missing + 1 + num_classes, word_sets.sizes[line_idx]
    )
    prefix_idx = np.repeat(np.arange(len(line_idx)), prefix_lengths)
    words = word_sets.words[
        concat_ranges(run_offsets(word_sets.sizes)[line_idx], prefix_lengths)
    ]
    word_class = (words >> np.uint64(32)).view(np.int64) % num_classes[prefix_idx]
    sorted_keys = np.sort(
        (run_offsets(num_classes)[prefix_idx] + word_class) << 32
        | np.arange(len(words))
    )
    order = sorted_keys & 0xFFFFFFFF
    rank_in_class = concat_ranges(0, run_lengths(sorted_keys >> 32))

    # Until a signature is shared, each repeat of a class implies one more word missing from the overlap.
    repeats_class = np.empty(len(words), np.int64)
    repeats_class[order] = rank_in_class > 0
    num_missing = np.cumsum(repeats_class) - repeats_class
    num_missing -= num_missing[run_offsets(prefix_lengths)[:-1]][prefix_idx]

    pair_counts = rank_in_class * (num_missing <= max_missing[prefix_idx])[order]
    second_idx = np.repeat(order, pair_counts)
    first_idx = order[concat_ranges(np.arange(len(order)) - pair_counts, pair_counts)]
    source_idx = line_idx[prefix_idx[second_idx]]
    tier_salt = num_classes[prefix_idx[second_idx]].view(np.uint64)
    hashes = splitmix64(words[first_idx] + tier_salt) ^ words[second_idx]
    return hashes, source_idx, word_sets.sizes[source_idx] - num_missing[second_idx]


def _get_word_class_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of word classes per set: 1 below 9 words, 3 below 27, 9 below 81, etc."""
    return 3 ** np.searchsorted(3 ** np.arange(2, 21), sizes, side="right")
