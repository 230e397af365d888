"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input schema, including any extra columns. Texts are never truncated, and
empty input produces empty output. See each operator's docstring for how null ids, ties and
duplicate rows are ordered.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from curbline.llm import recipe
from curbline.llm.columns import wrap_in_struct
from curbline.llm.language import LanguageModel, filter_by_language_score
from curbline.llm.line_dedup import remove_repeated_lines
from curbline.llm.mixing import mix_documents
from curbline.llm.near_dedup import drop_near_duplicates
from curbline.llm.packing import assemble_sequences
from curbline.session import build_session
from curbline.sources.tables import read_table
from curbline.sources.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep high-confidence predictions.

    ``lang`` is overwritten with the prediction, even where it was null. Documents whose text is
    null or has no letters are dropped. The result is empty if no document is labelled.
    """
    recipe.limit_arrow_batch_size(spark)
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed. Null and empty texts pass through, and duplicate rows get the same
    result.
    """
    recipe.limit_arrow_batch_size(spark)
    deduped_df = remove_repeated_lines(
        wrap_in_struct(docs).select("row", "row.doc_id", "row.text")
    )
    filtered_df = deduped_df.where(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return filtered_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of near-duplicate, identical or blank documents."""
    recipe.limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents in curriculum order, each at most twice, dropping those with no words."""
    return mix_documents(docs, recipe.CURRICULUM)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return segments with ids and positions."""
    return recipe.pack_with_checksums(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Process a data directory's documents and write training sequences to a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    segments = run(build_session(), args.data_dir)
    assemble_sequences(segments, recipe.END_ID, recipe.SEQUENCE_LENGTH).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
