"""Tests for language identification, including a byte CNN gradient check and held-out accuracy."""

import random
import zlib
from dataclasses import astuple

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbline.llm import byte_cnn, queries
from curbline.llm.language import LanguageModel, filter_by_language_score
from tests.llm.support import (
    to_arrow_table,
    assert_conflicting_columns_preserved,
    create_df,
    edge_case_documents,
    read_table_rows,
)

# Two synthetic languages that use the same letters and differ only in letter order.
SYLLABLES = {"aa": ["ka", "ro", "mi"], "bb": ["ak", "or", "im"]}


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, lang, 30), lang)
        for n, lang in enumerate(["aa"] * 300 + ["bb"] * 30)
    ]
    rows += [(None, None, "cc"), (1, "12 34", "cc"), (2, "karo", None)]
    return LanguageModel.fit(create_df(spark, rows), sample_rows=90, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = astuple(byte_cnn.ByteCNN.random(3, rng))
    network = byte_cnn.ByteCNN(*(w.astype(float) for w in weights))
    windows = rng.integers(256, size=(4, 128), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(4), labels]).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        base_loss = compute_loss()
        delta = rng.normal(0, 1e-8, weight.shape)
        weight += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        weight -= delta


def test_windows_cover_all_ngrams_without_crossing_text_boundaries():
    rng = random.Random(0)
    texts = [bytes(rng.choices(range(33, 256), k=size)) for size in range(400)]
    windows, text_indices = byte_cnn.split_into_windows(texts)
    for text_index, text in enumerate(texts):
        text_windows = [
            window.tobytes().strip(b" \0")
            for window in windows[text_indices == text_index]
        ]
        assert all(window in text for window in text_windows)
        assert all(
            any(text[pos : pos + 5] in window for window in text_windows)
            for pos in range(len(text))
        )


def test_predict_and_filter_handle_edge_cases_and_score_full_text(spark, model):
    rng = random.Random(1)
    mostly_bb_text = (
        f"{generate_text(rng, 'aa', 3000)} {generate_text(rng, 'bb', 7000)}"
    )
    docs_df = create_df(
        spark,
        [*edge_case_documents(), (20, mostly_bb_text), (21, "12, 34!"), (22, "KAROMI")],
    )
    rows = model.predict(docs_df).collect()
    assert model.languages == ("aa", "bb")
    assert len(rows) == len(edge_case_documents()) + 3
    assert_conflicting_columns_preserved(rows, replaced=["lang_pred", "score"])
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert predictions[20] == ("bb", pytest.approx(0.7, abs=0.02))

    filtered = filter_by_language_score(
        docs_df.where("doc_id >= 20"), model, min_score=0.8
    ).collect()
    assert [(row.doc_id, row.lang) for row in filtered] == [(22, "aa")]
    assert_conflicting_columns_preserved(filtered)


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    docs_df = create_df(spark, [(1, "karomi"), (2, "akorim")])
    assert sorted(loaded_model.predict(docs_df).collect()) == sorted(
        model.predict(docs_df).collect()
    )


def test_query_accuracy_on_held_out_documents(spark, sample, tmp_path):
    docs = read_table_rows(sample, "documents")
    held_out_ids = {
        row["doc_id"] for row in docs if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    }
    masked_rows = [
        (
            row["doc_id"],
            row["text"],
            "hidden" if row["doc_id"] in held_out_ids else row["lang"],
        )
        for row in docs
    ]
    pq.write_table(to_arrow_table(masked_rows), tmp_path / "documents.parquet")
    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    held_out_docs = [row for row in docs if row["doc_id"] in held_out_ids]
    is_correct = [
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out_docs
    ]
    assert np.mean(is_correct) > 0.98


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = LanguageModel.fit(create_df(spark, []))
    assert untrained_model.predict(create_df(spark, [])).collect() == []
    (row,) = untrained_model.predict(create_df(spark, [(1, "words")])).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
