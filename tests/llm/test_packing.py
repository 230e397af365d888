"""Tests for sequence packing against the reference tokenizer and a naive first-fit algorithm."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbline.llm import queries, recipe
from curbline.llm.packing import assemble_sequences, first_fit, pack_documents
from curbline.llm.tokenizing import TextEncoder
from tests.llm.support import create_df, edge_case_documents, read_table_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(recipe.get_tokenizer_path())


def expected_pieces(tokenizer, rows, sequence_length):
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), sequence_length):
            piece = ids[start : start + sequence_length]
            yield doc_id, start, len(piece), piece.tobytes(), len(ids)


def filled_sequences(pieces):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return sequence_lengths


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert first_fit(sizes, 20) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_distinct_words_matches_reference_tokenizer(name):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = TextEncoder(reference.to_str())
    rng = random.Random(0)
    fragments = [*"aeΣİß'.7 \t\n\x0b\x1c\x85  ́​😀東", "'s", "the", "<|endoftext|>"]
    fragments += [*map(chr, range(0x20, 0x100)), *" " * 80]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
        ]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        encoded = encoder.encode(pa.array(texts))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_query_packs_every_token_once_with_low_padding(spark, sample, tokenizer):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample, "documents")
    ]
    pieces = queries.packed_pieces(spark, sample).collect()
    expected = [
        (*span, zlib.crc32(ids), doc_tokens)
        for *span, ids, doc_tokens in expected_pieces(tokenizer, rows, 4096)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sequence_lengths = filled_sequences(pieces)
    assert max(sequence_lengths.values()) == 4096
    assert sum(sequence_lengths.values()) > 0.99 * 4096 * len(sequence_lengths)


def test_assembles_sequences_from_edge_cases_across_many_groups(spark, tokenizer):
    rows = edge_case_documents() + [(50, "the same row again " * 20)] * 600
    docs_df = create_df(spark, rows, partitions=1)
    packed_df = pack_documents(
        docs_df, recipe.get_tokenizer_path(), 2, 512, group_bytes=200_000
    )
    pieces = packed_df.collect()
    actual = [
        (row.doc_id, row.start, row.length, row.ids, row.doc_tokens) for row in pieces
    ]
    assert_same_rows(actual, expected_pieces(tokenizer, rows, 512))
    assert max(filled_sequences(pieces).values()) == 512
    copies_per_group = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 50
    )
    assert max(copies_per_group.values()) < 150

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 512).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.length :].tolist() == [7] * (
            512 - row.length
        )


def test_arrow_batch_size_is_limited(spark):
    session = spark.newSession()
    recipe.limit_arrow_batch_size(session)
    texts_df = session.range(0, 3000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(row.size for row in batch_sizes_df.collect()) < 5 * 2**20


def test_empty_input(spark):
    assert recipe.pack_with_checksums(create_df(spark, [])).collect() == []
