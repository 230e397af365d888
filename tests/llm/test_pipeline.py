"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from curbline.sources.workspace import materialize
from tests.llm.support import (
    to_arrow_table,
    assert_conflicting_columns_preserved,
    create_df,
    edge_case_documents,
    read_table_rows,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, data_root):
    clean_rows = [
        tuple(row.values())[:4]
        for row in read_table_rows(data_root / "sf0.001", "documents")
    ]
    original = max(clean_rows[:20], key=lambda row: len(set(row[1].split("\n"))))
    _, text, lang, source = original
    injected_texts = {
        1000: "123 456",
        1001: text,
        1002: " ".join(split_words(text)),
        1003: f"{text.splitlines()[1]}\nthe one line that is its own",
    }
    rows = clean_rows + [
        (doc_id, text, lang, source) for doc_id, text in injected_texts.items()
    ]
    docs_df = create_df(spark, rows).withColumn("n_chars", length("text").cast("long"))
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["language_id"].keys() == {row[0] for row in rows} - {1000}
    assert id_counts["line_dedup"].keys() & injected_texts == {1002, 1003}
    (trimmed,) = [row for row in results["line_dedup"] if row.doc_id == 1003]
    assert (trimmed.text, trimmed.n_chars) == ("the one line that is its own", 28)
    assert id_counts["line_dedup"].keys() - id_counts["near_dedup"].keys() == {1002}

    word_counts = {
        name: sum(len(split_words(row.text)) for row in results[name])
        for name in ("near_dedup", "mixing")
    }
    assert 1.45 < word_counts["mixing"] / word_counts["near_dedup"] < 1.55
    assert set(results["mixing"]) <= set(results["near_dedup"])
    assert max(id_counts["mixing"].values()) == 2
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == id_counts["mixing"]
    )


def test_every_stage_handles_edge_cases(spark):
    docs_df = create_df(spark, edge_case_documents())
    results = {
        name: stage(spark, docs_df, "").collect()
        for name, stage in corpus_pipeline.STAGES
    }
    assert sum(row.start == 0 for row in results.pop("packing")) == len(
        edge_case_documents()
    )
    for rows in results.values():
        assert_conflicting_columns_preserved(rows)
    blank_counts = {
        name: sum(not split_words(row.text) for row in rows)
        for name, rows in results.items()
    }
    assert blank_counts == {
        "language_id": 0,
        "line_dedup": 4,
        "near_dedup": 1,
        "mixing": 0,
    }


def test_empty_input(spark, tmp_path):
    pq.write_table(to_arrow_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
