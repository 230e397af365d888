"""Inverted index of line signatures, pruned to the entries that may have a match.

There is roughly one signature per three words, and nearly all are unique. Entries are therefore
shuffled as packed binary blocks, and only the few that pass the filters are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from curbline.llm.arrays import concat_ranges, run_lengths, run_offsets, is_run_start
from curbline.llm.batches import Batches, slice_batches, split_lines
from curbline.llm.line_signatures import (
    WordSets,
    log_scale_counts,
    compute_signatures,
    meets_jaccard_threshold,
)

# In memory, an entry is a row of four integers. Serialized, it takes half the space. The upper
# 32 bits of the signature are the shard id, so they are not stored per entry.
_ENTRY_DTYPE = np.dtype(
    [("signature", "<u4"), ("set_key", "<i8"), ("size", "<u2"), ("reach", "<u2")]
)
# Cap on "size" and "reach". Clamping only makes the filter more permissive for very long lines.
_MAX_SET_SIZE = 2**16 - 1
_ENTRIES_PER_SHARD = 2**19
_HOT_SIGNATURE_THRESHOLD = 32


def find_candidate_entries(
    texts: DataFrame,
    bucket_counts: np.ndarray,
    threshold: Fraction,
    entries_per_shard: int = _ENTRIES_PER_SHARD,
) -> DataFrame:
    """Return candidate ``(signature, set_key, size, reach)`` entries covering all similar lines.

    ``bucket_counts`` holds the number of lines per word bucket. An entry is pruned only if it fails
    the positional and length filter against every other entry with its signature. Hot signatures
    pass unfiltered and are never collected in one task, which avoids skew: each task sends the
    shard just enough entries to identify the signature as hot, and the overflow bypasses the shard.
    """
    num_shards = max(
        math.ceil(bucket_counts.sum() * 2 * (1 - threshold) / entries_per_shard), 1
    )
    log_counts = log_scale_counts(bucket_counts)

    def build_blocks(batches: Batches) -> Batches:
        entry_arrays = (
            _entries(batch["text"], log_counts, threshold, num_shards)
            for batch in slice_batches(batches)
        )
        for entries in _buffer_arrays(entry_arrays, entries_per_shard):
            retained, overflow = _split_hot_signatures(entries)
            yield _serialize_blocks(retained, bypass=0)
            yield _serialize_blocks(
                overflow, bypass=TaskContext.get().partitionId() + 1
            )

    def filter_shard(key: tuple[pa.Scalar, ...], blocks: Batches) -> Batches:
        retained = np.empty((0, len(_ENTRY_DTYPE)), np.int64)
        shard = key[0].as_py()
        for entries in _buffer_arrays(
            (_deserialize_blocks(batch, shard) for batch in blocks), entries_per_shard
        ):
            retained, overflow = _split_hot_signatures(
                np.concatenate([retained, entries])
            )
            yield _entries_to_record_batch(overflow)
        yield _entries_to_record_batch(retained[_may_have_match(retained, threshold)])

    return (
        texts.select("text")
        .mapInArrow(build_blocks, "shard long, bypass long, entries binary")
        .groupBy("shard", "bypass")
        .applyInArrow(
            filter_shard, "signature long, set_key long, size long, reach long"
        )
    )


def _entries(
    texts: pa.Array, log_counts: np.ndarray, threshold: Fraction, num_shards: int
) -> np.ndarray:
    word_sets = WordSets.of(split_lines(texts)[0].unique(), log_counts)
    hashes, line_idx, max_overlap = compute_signatures(word_sets, threshold)
    signature = (hashes % np.uint64(num_shards << 32)).view(np.int64)
    size, max_overlap = np.minimum(
        [word_sets.sizes[line_idx], max_overlap], _MAX_SET_SIZE
    )
    return np.stack([signature, word_sets.keys()[line_idx], size, max_overlap], axis=1)


def _buffer_arrays(arrays: Iterable[np.ndarray], min_rows: int) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= min_rows:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _split_hot_signatures(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate entries, then split them into retained and overflow arrays.

    A signature is split only if both parts have enough entries to still count as hot.
    """
    entries = entries.take(np.argsort(entries[:, 0].copy()), axis=0)
    repeats_signature = ~is_run_start(entries[:, 0])
    shared_idx = np.flatnonzero(repeats_signature | np.roll(repeats_signature, -1))
    # Only the few entries that share a signature can be duplicates or belong to a hot signature.
    shared_entries = entries.take(shared_idx, axis=0)
    entries[shared_idx] = shared_entries = shared_entries.take(
        np.lexsort((shared_entries[:, 1], shared_entries[:, 0])), axis=0
    )
    distinct_idx = np.flatnonzero(
        np.any([is_run_start(column) for column in shared_entries.T], axis=0)
    )
    group_sizes = run_lengths(shared_entries[distinct_idx, 0])
    should_split = group_sizes >= 2 * _HOT_SIGNATURE_THRESHOLD
    overflow_idx = concat_ranges(
        run_offsets(group_sizes)[:-1][should_split] + _HOT_SIGNATURE_THRESHOLD,
        group_sizes[should_split] - _HOT_SIGNATURE_THRESHOLD,
    )

    is_retained = np.ones(len(entries), bool)
    is_retained[np.delete(shared_idx, np.delete(distinct_idx, overflow_idx))] = False
    return (
        entries.compress(is_retained, axis=0),
        shared_entries[distinct_idx[overflow_idx]],
    )


def _may_have_match(entries: np.ndarray, threshold: Fraction) -> np.ndarray:
    signature, _, size, max_overlap = entries.T
    group_sizes = run_lengths(signature)
    is_candidate = np.repeat(group_sizes >= _HOT_SIGNATURE_THRESHOLD, group_sizes)
    group_end = np.repeat(np.cumsum(group_sizes), group_sizes)
    left = np.flatnonzero(~is_candidate)
    for offset in range(1, _HOT_SIGNATURE_THRESHOLD):
        left = left[left + offset < group_end[left]]
        right = left + offset
        may_match = meets_jaccard_threshold(
            np.minimum(max_overlap[left], max_overlap[right]),
            size[left],
            size[right],
            threshold,
        )
        is_candidate[left[may_match]] = is_candidate[right[may_match]] = True
    return is_candidate


def _serialize_blocks(entries: np.ndarray, bypass: int) -> pa.RecordBatch:
    shard = entries[:, 0] >> 32
    packed = np.rec.fromarrays(entries.T, _ENTRY_DTYPE)
    block_sizes = run_lengths(shard)
    offsets = (run_offsets(block_sizes) * _ENTRY_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
    return pa.record_batch(
        {
            "shard": shard[is_run_start(shard)],
            "bypass": np.full(len(block_sizes), bypass),
            "entries": pa.Array.from_buffers(pa.binary(), len(block_sizes), buffers),
        }
    )


def _deserialize_blocks(blocks: pa.RecordBatch, shard: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(blocks["entries"].to_pylist()), _ENTRY_DTYPE)
    entries = np.stack(
        [packed[name] for name in _ENTRY_DTYPE.names], axis=1, dtype=np.int64
    )
    entries[:, 0] |= shard << 32
    return entries


def _entries_to_record_batch(entries: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(entries.T), names=_ENTRY_DTYPE.names)
