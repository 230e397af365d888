"""Pack tokenized documents into training sequences using first-fit decreasing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from curbline.llm.batches import Batches, slice_batches
from curbline.llm.tokenizing import TextEncoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, copy long"
)
_PIECES_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary()), ("copy", pa.int64())]
)
_LENGTH_DESC_SORT_KEYS = [
    ("length", "descending"),
    *((name, "ascending") for name in ("doc_id", "start", "copy", "ids")),
]
_ROW_OVERHEAD_BYTES = 64
_SEQUENCE_BITS = 32


class CapacityTree:
    """A tournament tree over bins. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits in, and return the bin index and item offset."""
        free_capacity, node = self._room, 1
        if free_capacity[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (free_capacity[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_capacity[node]
        free_capacity[node] -= size
        while node := node // 2:
            free_capacity[node] = max(
                free_capacity[2 * node], free_capacity[2 * node + 1]
            )
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Place items in the given order and return the bin index and offset of each."""
    tree = CapacityTree(len(sizes), capacity)
    return [tree.place(size) for size in sizes]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
    group_bytes: int = 8 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences.

    Only documents longer than a sequence are split, into full sequences and one remainder. The
    pieces are hash-partitioned into groups of about ``group_bytes`` of text, regardless of skew in
    sources, duplicates or lengths. Each group is packed independently, longest piece first.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, the ``ids`` as little-endian unsigned 32-bit integers, ``sequence_id`` (unique
    but not consecutive) and ``offset``. Use :func:`assemble_sequences` to concatenate the pieces.

    A null or empty text becomes the single token ``end_id``. Every row is packed, including
    duplicates and rows with a null ``doc_id``. Length ties are broken by ``doc_id``, so the output
    is deterministic. Other columns are ignored, and empty input produces an empty result.
    """
    texts = docs.select("doc_id", "text")
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES
    num_groups = math.ceil((texts.agg(F.sum(row_bytes)).first()[0] or 1) / group_bytes)

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        pieces = pieces.drop_columns("group").sort_by(_LENGTH_DESC_SORT_KEYS)
        bins, offsets = zip(
            *first_fit(pieces["length"].to_pylist(), sequence_length), strict=True
        )
        first_id = key[0].as_py() << _SEQUENCE_BITS
        pieces = pieces.append_column(
            "sequence_id", [[first_id + bin_index for bin_index in bins]]
        )
        return pieces.append_column("offset", [offsets])

    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    piece_hash = xxhash64(lit(seed), "doc_id", "start", "copy", "ids")
    return (
        _tokenize_and_split(texts, tokenizer_json, end_id, sequence_length)
        .withColumn("group", pmod(piece_hash, lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECES_SCHEMA}, sequence_id long, offset long")
        .drop("copy")
    )


def _tokenize_and_split(
    texts: DataFrame, tokenizer_json: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text and split it into pieces of at most ``max_length`` tokens.

    ``copy`` numbers identical pieces within a task and acts as a salt to spread them across groups.
    """

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = TextEncoder(tokenizer_json)
        copy_counts = Counter()
        for batch in slice_batches(batches):
            pieces = []
            encoded = encoder.encode(batch["text"])
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                token_bytes = tokens + end_id.to_bytes(4, "little")
                num_tokens = len(tokens) // 4 + 1
                for start in range(0, num_tokens, max_length):
                    ids = token_bytes[4 * start : 4 * (start + max_length)]
                    piece_key = doc_id, start, num_tokens, xxhash.xxh3_64_intdigest(ids)
                    pieces.append(
                        (
                            doc_id,
                            start,
                            len(ids) // 4,
                            num_tokens,
                            ids,
                            copy_counts[piece_key],
                        )
                    )
                    copy_counts[piece_key] += 1
            yield pa.record_batch(
                list(zip(*pieces, strict=True)), schema=_PIECES_ARROW_SCHEMA
            )

    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence: its padded ``ids`` and its pieces' ``offsets`` and ``doc_ids``.

    ``length`` is the token count before padding. The offsets mark where attention should reset.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    )
