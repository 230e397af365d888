"""Helpers for processing Arrow batches of whole texts within a task, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from curbline.llm.arrays import concat_ranges, run_lengths, run_offsets, splitmix64

# Intermediate arrays use tens of bytes of memory per byte of text.
_SLICE_BYTES = 2**21
_ROW_OVERHEAD_BYTES = 256
_LENGTH_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

Batches = Iterator[pa.RecordBatch]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about 2 MiB, not counting each one's first text. Texts are not split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    boundaries = run_offsets(run_lengths(np.cumsum(sizes) // _SLICE_BYTES)).tolist()
    return map(slice, boundaries, boundaries[1:])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, producing one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(text)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, in order, and the word count of each text.

    Reads words directly from the byte buffer, eight bytes at a time, which is several times faster
    than :class:`EncodedWords` when the words themselves are not needed.
    """
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
        return splitmix64(
            (uint64_view[offsets] << excess_bits)
            + remaining_bytes.view(np.uint64) * _LENGTH_HASH_MULTIPLIER
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    hashes[long_word_idx] = splitmix64(hashes[long_word_idx])
    text_ends = run_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    return hashes, np.diff(np.searchsorted(starts, text_ends))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ``\\n`` only and return all lines, in order, and each text's line count."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return lines.flatten(), lines.value_lengths().to_numpy()


@dataclass(frozen=True)
class EncodedWords:
    """The dictionary-encoded words of a batch of texts, in order.

    For each word, ``code`` is its index in ``vocabulary`` and ``owner`` is the index of its text.
    ``counts`` holds the word count of each text.
    """

    vocabulary: pa.Array
    code: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.fill_null(""))
        )
        words = token_lists.flatten()
        text_idx = pc.list_parent_indices(token_lists).to_numpy()
        if not (is_nonempty := pc.binary_length(words).to_numpy() > 0).all():
            words = words.filter(is_nonempty)
            text_idx = text_idx[is_nonempty]
        encoded = words.dictionary_encode()
        counts = np.bincount(text_idx, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_idx, counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_texts(self.vocabulary)[self.code]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of each ``width``-word n-gram within a text."""
        num_windows = max(len(self.code) - width + 1, 0)
        ngram_hashes = self.hashes[:num_windows]
        for offset in range(1, width):
            ngram_hashes = (
                splitmix64(ngram_hashes) ^ self.hashes[offset : offset + num_windows]
            )
        starts = np.flatnonzero(self.owner[:num_windows] == self.owner[width - 1 :])
        return starts, ngram_hashes[starts]
