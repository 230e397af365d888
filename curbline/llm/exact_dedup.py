"""Exact deduplication by merging sorted runs of text digests in binomial trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from curbline.llm.columns import nulls_last_key, text_or_empty
from curbline.llm.selection import filter_kept_documents
from curbline.operators.joins import lookup_join
from curbline.sources.tables import repartition_by_keys
from curbline.sources.workspace import materialize_with_stats

# "witness" is a second, independent hash, so a digest collision does not merge different texts.
_DEDUP_KEYS = ("digest", "witness")


def normalize_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # The pattern skips single spaces, which account for nearly all whitespace runs.
    return regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the smallest id in the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalized text. Texts can be any length;
    they are read once and never shuffled.

    Null text is treated as empty, and a null ``doc_id`` sorts last. Exactly one row per group is
    kept, even with duplicate rows or ids. Other columns are ignored, and empty input produces an
    empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = docs.select("doc_id", normalize_whitespace(text_or_empty()).alias("text"))
    fingerprints = materialize_with_stats(
        texts.select(
            unhex(sha2("text", 256)).alias("digest"),
            xxhash64(octet_length("text"), "text").alias("witness"),
            nulls_last_key(col("doc_id"))
            .withField("copy", monotonically_increasing_id())
            .alias("member"),
            spark_partition_id().alias("run"),
        ),
        last_run=F.max("run"),
    )
    entries = fingerprints.rows.select(
        *_DEDUP_KEYS, "run", col("member").alias("smallest"), lit(1).alias("group_size")
    )
    merged = merge_runs(entries, (fingerprints.figures["last_run"] or 0) + 1, fan_in)
    duplicate_groups = materialize_with_stats(merged.where(col("group_size") > 1))

    canonical_member = coalesce("smallest", "member")
    return lookup_join(fingerprints.rows, duplicate_groups, _DEDUP_KEYS).select(
        col("member.value").alias("doc_id"),
        canonical_member["value"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_member["copy"] == col("member.copy")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns."""
    digest = sha2(normalize_whitespace(text_or_empty("row.text")), 256)
    join_keys = {"doc_id": col("row.doc_id"), "text_sha256": digest}
    return filter_kept_documents(
        docs, join_keys, lambda: find_exact_duplicates(docs, fan_in)
    )


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge runs of ``(digest, witness, smallest, group_size)``, numbered by ``run``, into one.

    Each round merges ``fan_in`` adjacent runs and splits their digest range into ``fan_in``
    subranges. This forms one binomial tree per range, so the work per task stays constant and no
    single root holds all digests. Each input run contributes a digest to a merge at most once,
    regardless of how many duplicates the text has.
    """
    digest_prefix = conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("long")
    entries = _reduce_by_key(entries, "run")
    num_ranges = 1
    while num_ranges < runs:
        num_ranges *= fan_in
        partition_keys = {
            "run": floor(col("run") / fan_in),
            "range": shiftright(digest_prefix * num_ranges, 32),
        }
        repartitioned = repartition_by_keys(
            entries.withColumns(partition_keys), *partition_keys
        )
        entries = _reduce_by_key(repartitioned, *partition_keys)
    return entries.drop("run", "range")


def _reduce_by_key(entries: DataFrame, *run_keys: str) -> DataFrame:
    """Aggregate entries with the same ``digest`` and ``witness`` within each run.

    Spark uses sort-based aggregation for ``min`` over structs, so runs are streamed and stay sorted.
    """
    return entries.groupBy(*run_keys, *_DEDUP_KEYS).agg(
        F.min("smallest").alias("smallest"), F.sum("group_size").alias("group_size")
    )
