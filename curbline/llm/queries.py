"""Queries that run the corpus operators on the tables in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from curbline.llm import recipe
from curbline.llm.archive_reader import read_index, read_records, resolve_revisits
from curbline.llm.archive_writer import write_packages
from curbline.llm.exact_dedup import find_exact_duplicates
from curbline.llm.language import LanguageModel
from curbline.llm.line_dedup import remove_repeated_lines
from curbline.llm.mixing import plan_mix
from curbline.llm.near_dedup import find_near_duplicates
from curbline.llm.quality import evaluate_quality
from curbline.llm.toxicity import SEED_WEIGHTS, ToxicityLexicon
from curbline.sources.tables import read_table
from curbline.sources.workspace import scratch_path

# DuckDB SQL for the two queries expressible in SQL, written independently of the Spark code.
_SQL_DIR = resources.files("curbline.llm") / "sql"
EXACT_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "exact_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
ARCHIVED_PAGES_SQL = (_SQL_DIR / "archived_pages.sql").read_text(encoding="utf-8")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    recipe.limit_arrow_batch_size(spark)
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its near-duplicate class."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with a third of the labels held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = recipe.is_in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = ToxicityLexicon(SEED_WEIGHTS).fit(docs, labels).score(docs)
    predicted = (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "matches",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document the curriculum samples, and at which points in training."""
    return plan_mix(read_table(spark, data_dir, "documents"), recipe.CURRICULUM)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to ZIP-packaged web archives, read them back, and return record metadata."""
    archive_dir = scratch_path(spark, "archives")
    write_packages(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    payload_metadata = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = (
        read_records(read_index(spark, archive_dir))
        .withColumns(payload_metadata)
        .drop("payload")
    )
    return resolve_revisits(records, *payload_metadata).select(
        "page_id", *payload_metadata, "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a fifth of documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = recipe.is_in_fold(0, 5)
    predictions = LanguageModel.fit(docs.where(~held_out)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's feature counts and whether it passes its group's quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))
