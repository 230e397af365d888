"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbline.llm.arrays import concat_ranges
from curbline.llm.batches import Batches, map_text_batches, slice_batches, split_lines
from curbline.llm.columns import wrap_in_struct
from curbline.llm.line_index import find_candidate_entries
from curbline.llm.line_signatures import (
    BITMAP_LONGS,
    NUM_COUNT_BUCKETS,
    WordSets,
    get_count_bucket,
    meets_jaccard_threshold,
)
from curbline.operators.columns import union_all
from curbline.operators.joins import lookup_join, salted_join
from curbline.operators.ranking import assign_ordered_ids
from curbline.sources.workspace import (
    materialize,
    materialize_with_stats,
    materialize_and_clean_up,
)

_DOCUMENT_KEYS = ("doc_id", "text_hash")
_WORD_SET_KEYS = ("set_key", "checksum")
_MEMBER_COLUMNS = ("line", "size", "reach")
# Each row holds either one line's keys or one task's partial counts for a block of word buckets.
_LINE_STATS_SCHEMA = pa.schema(
    dict.fromkeys((*_DOCUMENT_KEYS, "line_no", *_WORD_SET_KEYS, "block"), pa.int64())
    | {"counts": pa.binary()}
)
_NUM_COUNT_BLOCKS = 256
_ROUND_GROWTH_FACTOR = 64.0


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line that is similar to an earlier one, ordered by ``doc_id`` and line number.

    Two lines are similar if the Jaccard similarity of their word sets is at least ``threshold``.
    The input is scanned four times, so it should be a materialized table.

    Returns each row with its cleaned ``text`` and the zero-based line numbers in ``removed_lines``.
    Words are split on ASCII whitespace and compared without normalization. The result equals an
    all-pairs comparison: the filters have no false negatives, and texts and lines can be any length.

    Null or empty texts and lines with no words are unchanged. A null ``doc_id`` sorts last, and
    different texts with the same id are ordered by hash. Duplicate rows are treated as one document
    and get the same result. Other columns are preserved, except that an existing ``removed_lines``
    column is overwritten. Empty input produces an empty result.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    keyed = wrap_in_struct(docs).select(
        "row", "row.doc_id", xxhash64("row.text").alias("text_hash")
    )
    texts = keyed.select(*_DOCUMENT_KEYS, "row.text")
    removals = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_lines_to_remove(
            texts, Fraction(threshold).limit_denominator(10**4)
        ),
    )

    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    deduped_text = when(
        F.size(removed_lines) > 0, _drop_lines(col("lines"), removed_lines)
    )
    cleaned_row = col("row").withField("text", deduped_text.otherwise(col("row.text")))
    return (
        lookup_join(keyed, removals, _DOCUMENT_KEYS)
        .withColumn("lines", when(F.size(removed_lines) > 0, split("row.text", "\n")))
        .select(cleaned_row.withField("removed_lines", removed_lines).alias("row"))
        .select("row.*")
    )


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    remaining_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), line_numbers
    )
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")


def _find_lines_to_remove(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``removed_lines`` for each document that has lines to remove.

    Lines with identical word sets are deduplicated by grouping, so only the first occurrence enters
    the similarity join.
    """
    all_lines, bucket_counts = _compute_line_stats(texts)
    entries = materialize(find_candidate_entries(texts, bucket_counts, threshold))
    duplicate_sets = materialize_with_stats(
        all_lines.groupBy(*_WORD_SET_KEYS)
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    lines = lookup_join(all_lines, duplicate_sets, _WORD_SET_KEYS)
    is_first = col("place") == coalesce("first", "place")

    candidate_keys = materialize_with_stats(entries.select("set_key").distinct())
    candidates = lookup_join(
        lines.where(is_first), candidate_keys, ["set_key"], "left_semi", all_lines
    )
    candidates = materialize(candidates.select("set_key", "place"))
    candidates = assign_ordered_ids(candidates, ["place"], "line")
    postings = lookup_join(
        entries, candidates.select("set_key", "line"), ["set_key"], "inner"
    )
    matched = _find_near_duplicate_lines(
        postings.drop("set_key"),
        _fetch_candidate_lines(texts, candidates.rows),
        threshold,
    )
    near_duplicates = candidates.rows.join(matched, "line", "left_semi")
    return (
        lines.where(~is_first)
        .select("place.*")
        .unionByName(near_duplicates.select("place.*"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_set(col("line_no").cast("int"))).alias("removed_lines"))
    )


def _compute_line_stats(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Compute each line's ``place`` and word set keys, and line counts per word bucket, in one pass."""

    def build_batch(
        num_rows: int, **columns: pa.Array | np.ndarray | list
    ) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _LINE_STATS_SCHEMA
        ]
        return pa.record_batch(arrays, schema=_LINE_STATS_SCHEMA)

    def compute_partition_stats(batches: Batches) -> Batches:
        local_counts = np.zeros(NUM_COUNT_BUCKETS, np.int64)
        for batch in slice_batches(batches):
            lines, line_counts = split_lines(batch["text"])
            word_sets, doc_idx = WordSets.of(lines), np.repeat(
                np.arange(len(batch)), line_counts
            )
            np.add.at(local_counts, get_count_bucket(word_sets.words), 1)
            yield build_batch(
                len(lines),
                **{
                    name: batch[name].cast(pa.int64()).take(doc_idx)
                    for name in _DOCUMENT_KEYS
                },
                line_no=concat_ranges(0, line_counts),
                set_key=word_sets.keys(),
                checksum=word_sets.checksums(),
            ).filter(word_sets.sizes > 0)
        if local_counts.any():
            blocks = [
                block.tobytes() for block in np.split(local_counts, _NUM_COUNT_BLOCKS)
            ]
            yield build_batch(
                _NUM_COUNT_BLOCKS, block=np.arange(_NUM_COUNT_BLOCKS), counts=blocks
            )

    def sum_partial_counts(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        blocks = (block for batch in batches for block in batch["counts"].to_pylist())
        total = sum(np.frombuffer(block, np.int64) for block in blocks).astype(
            np.float32
        )
        yield pa.record_batch({"block": [key[0].as_py()], "counts": [total.tobytes()]})

    line_stats = materialize(
        texts.mapInArrow(compute_partition_stats, from_arrow_schema(_LINE_STATS_SCHEMA))
    )
    partial_counts = line_stats.select("block", "counts").dropna().groupBy("block")
    bucket_counts = np.zeros(NUM_COUNT_BUCKETS, np.float32)
    for block, total in partial_counts.applyInArrow(
        sum_partial_counts, "block long, counts binary"
    ).collect():
        bucket_counts.reshape(_NUM_COUNT_BLOCKS, -1)[block] = np.frombuffer(
            total, np.float32
        )
    sort_key = struct(isnull("doc_id").alias("missing"), *_DOCUMENT_KEYS, "line_no")
    return (
        line_stats.where(col("block").isNull()).select(
            *_WORD_SET_KEYS, sort_key.alias("place")
        ),
        bucket_counts,
    )


def _fetch_candidate_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``content`` and ``bitmap`` of each candidate ``line``."""
    lines_by_doc = candidates.select("line", "place.*").groupBy(*_DOCUMENT_KEYS)
    lines_by_doc = materialize_with_stats(
        lines_by_doc.agg(collect_list(struct("line", "line_no")).alias("wanted"))
    )
    return materialize(
        lookup_join(texts, lines_by_doc, _DOCUMENT_KEYS, "inner")
        .select(split("text", "\n").alias("lines"), "wanted")
        .select("lines", inline("wanted"))
        .select("line", get("lines", col("line_no").cast("int")).alias("content"))
        .distinct()
        .withColumn(
            "bitmap",
            map_text_batches(_compute_bitmaps, "array<bigint>", col("content")),
        )
    )


def _find_near_duplicate_lines(
    postings: DataFrame, contents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``line`` that is similar to an earlier line with a shared signature.

    One match is enough to remove a line, so comparisons run in rounds per signature: first against
    its earliest line, then about 64 others, then 64 times as many, until all are covered. Matched
    lines stop probing, which avoids a quadratic self-join on clusters of near duplicates.
    """
    earliest_line = struct(
        *(min_by(name, "line").alias(name) for name in _MEMBER_COLUMNS)
    )
    buckets = postings.groupBy("signature").agg(
        earliest_line.alias("other"), count("*").alias("crowd")
    )
    later_lines = materialize(
        lookup_join(
            postings, materialize_with_stats(buckets), ["signature"], "inner"
        ).where("other.line < line")
    )
    matches = [_verified(later_lines, contents, threshold)]

    unmatched = later_lines.where("crowd > 2").join(matches[0], "line", "left_anti")
    pending_signatures = unmatched.groupBy("signature").agg(
        F.max("line").alias("last_asking")
    )
    random_rank = pmod(xxhash64("line"), lit(2**40)) / 2**40 * col("crowd")
    assigned_round = floor(log(_ROUND_GROWTH_FACTOR, greatest(random_rank, lit(1.0))))
    scheduled = materialize_with_stats(
        lookup_join(
            later_lines,
            materialize_with_stats(pending_signatures),
            ["signature"],
            "inner",
        )
        .where("line <= last_asking")
        .join(contents.select("line", "bitmap"), "line")
        .select("signature", *_MEMBER_COLUMNS, "bitmap", assigned_round.alias("turn")),
        turns=sort_array(collect_set("turn")),
    )
    for round_number in scheduled.figures["turns"]:
        probes = scheduled.rows.join(union_all(matches), "line", "left_anti")
        targets = scheduled.rows.where(col("turn") == round_number)
        targets = targets.select(
            "signature", struct(*_MEMBER_COLUMNS, "bitmap").alias("other")
        )
        candidate_pairs = salted_join(
            probes, targets, ["signature"], "inner", keys_from=scheduled.rows
        )
        matches.append(
            _verified(
                candidate_pairs.where(_passes_bitmap_filter(threshold)),
                contents,
                threshold,
            )
        )
    return union_all(matches)


def _compute_bitmaps(lines: pa.Array) -> pa.Array:
    flat_bitmaps = WordSets.of(lines).bitmaps().ravel()
    return pa.ListArray.from_arrays(
        np.arange(len(lines) + 1) * BITMAP_LONGS, flat_bitmaps
    )


def _passes_bitmap_filter(threshold: Fraction) -> Column:
    """Build a predicate that checks the bitmap upper bound on similarity against the threshold.

    Applied inside the join, it prunes most pairs between a cluster of near duplicates and a line
    that falls just below the threshold.
    """
    hamming_distance = sum(
        bit_count(col("bitmap")[i].bitwiseXOR(col("other.bitmap")[i]))
        for i in range(BITMAP_LONGS)
    )
    size = col("size")
    other_size = col("other.size")
    return meets_jaccard_threshold(
        (size + other_size - hamming_distance) / 2, size, other_size, threshold
    )


def _verified(
    meetings: DataFrame, contents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify the candidate pairs in ``meetings`` by exact Jaccard similarity of their words.

    Returns each ``line`` that matches an earlier ``other`` line.
    """

    def is_similar(line: bytes, earlier_line: bytes) -> bool:
        words = set(line.split())
        earlier_words = set(earlier_line.split())
        return meets_jaccard_threshold(
            len(words & earlier_words), len(words), len(earlier_words), threshold
        )

    def filter_similar(batches: Batches) -> Batches:
        for batch in batches:
            texts = (
                batch[name].cast(pa.binary()).to_pylist()
                for name in ("content", "theirs")
            )
            yield batch.select(["line"]).filter(list(map(is_similar, *texts)))

    max_overlap = least("reach", "other.reach")
    pairs = materialize(
        meetings.where("other.line < line")
        .where(
            meets_jaccard_threshold(
                max_overlap, col("size"), col("other.size"), threshold
            )
        )
        .select("line", col("other.line").alias("earlier"))
        .distinct()
    )
    paired_lines = pairs.select(
        explode(array("line", "earlier")).alias("line")
    ).distinct()
    contents = lookup_join(
        contents.drop("bitmap"),
        materialize_with_stats(paired_lines),
        ["line"],
        "left_semi",
    )
    return materialize(
        salted_join(pairs, contents.toDF("earlier", "theirs"), ["earlier"], "inner")
        .transform(salted_join, contents, ["line"], "inner", keys_from=pairs)
        .mapInArrow(filter_similar, "line long")
    )
