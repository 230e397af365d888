"""Linking raw address texts to more frequent near-duplicates.

Similarity is the Jaccard index of two texts' trigram sets, and only texts with the same digits (a
family) are compared. With each text's trigrams ordered from rare to common, two similar texts must
share one of their first few (prefix filtering: Xiao, Wang, Lin and Yu, 2008). So texts are joined
only on rare trigrams, and a 128-bit bitmap of each text's trigrams prunes nearly all candidate
pairs inside the join, before they become rows (bitmap filtering: Sandes, Teodoro and Melo, 2020).
Both filters are exact.

In a very large family, such as one address with many different notes, even the rarest trigrams are
hot keys. Those texts are joined on MinHash bands instead, whose buckets are split until they are
small (LSH Forest: Bawa, Condie and Ganesan, 2005). This may miss a match, but runs in linear time.

Texts are shuffled as one row each, then exploded by trigram or band inside the task that holds
their family. Only a family too large for one task is matched across tasks, using joins that
produce the same candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_or,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from curbline.functions.text import (
    normalize_alphanumeric,
    extract_digits,
    jaccard,
    trigrams,
)
from curbline.matching.families import BlockingPlan, blocking_key
from curbline.operators.columns import compute_once, union_all
from curbline.operators.joins import lookup_join
from curbline.operators.ranking import assign_ordered_ids
from curbline.sources.tables import repartition_if_small, repartition_by_keys
from curbline.sources.workspace import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)

_BITMAP_COLUMNS = ("low_bits", "high_bits")
_POSTING_COLUMNS = ("rank", "size", "remaining", *_BITMAP_COLUMNS)
_PREFIX_COLUMNS = ("size", "keys", "least_remaining", *_BITMAP_COLUMNS)
_RANK_BIN_BITS = 20
# A key is hot, and its bucket oversized, if more than this many unmatched texts probe it.
_BUCKET_SIZE_LIMIT = 64
_LSH_BANDS = 12
# The number of MinHash values that each successive split adds to a bucket's key.
_HASHES_PER_SPLIT = (2, 2, 2, 4, 8, 16, 32)
# Keeps the filters from discarding a pair that lies exactly on the threshold.
_FLOAT_TOLERANCE = 1e-9


def find_similar_texts(rows: DataFrame, column: str, threshold: float) -> DataFrame:
    """Return each distinct text with its pickup count and a similar higher-ranked text, if any.

    Texts are ranked by pickups, then alphabetically. The first pass compares each text with just
    two others per rare trigram, which matches the many variants of a frequent address without an
    all-pairs comparison. The second pass tries the remaining candidates, only for texts that are
    still unmatched. Its oversized buckets are split, never truncated.
    """
    rank_order = [desc("pickups"), "address_text"]
    texts = assign_ordered_ids(_count_texts(rows, column), rank_order, "rank")
    keyed_texts = texts.rows.select(
        blocking_key("address_text"), "rank", "address_text"
    )
    plan = BlockingPlan.of(keyed_texts, "address_text")
    prefixes = materialize(_select_rare_trigrams(keyed_texts, plan, threshold))
    likely_pairs = plan.apply(prefixes, _pair_likely_postings, _pair_likely_postings)
    first_pass_matches = materialize_with_stats(
        _select_best_matches(likely_pairs, texts, threshold)
    )

    matched_flags = first_pass_matches.rows.select(
        blocking_key("similar_text"), "rank", lit(False).alias("seeking")
    )
    facts = union_all([prefixes, keyed_texts, matched_flags])
    remaining_pairs = plan.apply(
        facts, _pair_postings_within_task, _pair_postings_across_tasks
    )
    second_pass_matches = _select_best_matches(remaining_pairs, texts, threshold)
    return texts.rows.join(
        first_pass_matches.rows.unionByName(second_pass_matches), "rank", "left"
    ).drop("rank")


def _count_texts(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.select(normalize_alphanumeric(column).alias("address_text"))
        .transform(compute_once, "address_text")
        .where(length("address_text") >= 3)
        .groupBy("address_text")
        .agg(count("*").alias("pickups"))
    )


def _select_rare_trigrams(
    texts: DataFrame, plan: BlockingPlan, threshold: float
) -> DataFrame:
    """Return one row per text with the ``keys`` of its rarest shared trigrams, rarest last.

    Frequency is counted among texts with the same digits. A trigram unique to one text counts
    towards its prefix length but needs no key.
    """

    def within_task(small_families: DataFrame) -> DataFrame:
        frequency = count("*").over(Window.partitionBy("key", "family"))
        return _build_prefixes(
            _explode_trigram_keys(small_families)
            .withColumn("texts", frequency)
            .where(is_shared),
            threshold,
        )

    def across_tasks(large_families: DataFrame) -> DataFrame:
        counts = (
            _explode_trigram_keys(repartition_if_small(large_families))
            .groupBy("key")
            .agg(count("*").alias("texts"))
        )
        keys = _explode_trigram_keys(large_families.repartition(plan.tasks, "rank"))
        keys_with_counts = lookup_join(
            keys, materialize_with_stats(counts.where(is_shared)), ["key"], "inner"
        )
        return _build_prefixes(keys_with_counts, threshold)

    is_shared = col("texts") > 1
    return plan.apply(texts, within_task, across_tasks)


def _explode_trigram_keys(texts: DataFrame) -> DataFrame:
    derived_columns = {
        "digits": extract_digits("address_text"),
        "trigrams": trigrams("address_text"),
    }
    return (
        texts.withColumns(derived_columns)
        .withColumn("size", size("trigrams"))
        .select(
            "family",
            "rank",
            "size",
            "digits",
            explode_outer("trigrams").alias("trigram"),
        )
        .select("family", "rank", "size", xxhash64("digits", "trigram").alias("key"))
    )


def _build_prefixes(keys_with_counts: DataFrame, threshold: float) -> DataFrame:
    """Build each text's bitmap and prefix: keys with enough trigrams left to reach the threshold."""
    keys_by_frequency = sort_array(collect_list(struct(-col("texts"), "key")))["key"]
    bit = F.expr("shiftleft(1L, int(key & 63))")
    bitmaps = [
        bit_or(when(in_half, bit).otherwise(0)).alias(name)
        for name, in_half in zip(
            _BITMAP_COLUMNS, (col("key") < 0, col("key") >= 0), strict=True
        )
    ]
    min_overlap = ceil(col("size") * threshold - _FLOAT_TOLERANCE)
    return (
        keys_with_counts.groupBy("rank", "family", "size")
        .agg(keys_by_frequency.alias("keys"), *bitmaps)
        .withColumn("least_remaining", greatest(min_overlap, lit(1)).cast("int"))
        .withColumn("keys", F.slice("keys", "least_remaining", "size"))
        .transform(compute_once, "keys")
        .where(size("keys") > 0)
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode to one row per ``key``, with its index (``place``) and ``remaining`` trigram count."""
    return (
        prefixes.select("*", posexplode("keys").alias("place", "key"))
        .withColumn("remaining", col("least_remaining") + col("place"))
        .drop("keys", "least_remaining")
    )


def _pair_likely_postings(prefixes: DataFrame) -> DataFrame:
    """Pair each posting with the first and the previous posting of its trigram, as ``other``.

    Ranks are binned so that a hot trigram cannot overload a task. Matches missed at bin boundaries
    are left to the second pass.
    """
    rank_bin = shiftright("rank", _RANK_BIN_BITS)
    by_rank = Window.partitionBy("key", "stretch", "family").orderBy("rank")
    candidates = array(first("posting").over(by_rank), lag("posting").over(by_rank))
    return (
        _build_postings(prefixes)
        .withColumns({"stretch": rank_bin, "posting": struct(*_POSTING_COLUMNS)})
        .withColumn("other", candidates)
        .select("posting.*", explode("other").alias("other"))
    )


def _flag_probe_postings(facts: DataFrame) -> DataFrame:
    """Build postings, flagging those of unmatched texts as probes (``seeking``).

    Only a text's first posting carries ``address_text``. ``facts`` holds each text's prefix,
    address text and match flag as separate rows, so that a single shuffle merges them.
    """
    columns = (*_PREFIX_COLUMNS, "address_text", "seeking")
    return (
        facts.groupBy("rank", "family")
        .agg(*(first(name, ignorenulls=True).alias(name) for name in columns))
        .fillna(True, ["seeking"])
        .transform(_build_postings)
        .withColumn("address_text", when(col("place") == 0, col("address_text")))
        .drop("place")
    )


def _pair_postings_within_task(facts: DataFrame) -> DataFrame:
    """Pair each probe posting with all ``other`` postings of its key, after splitting hot keys."""
    by_key = Window.partitionBy("key", "family")
    by_text = Window.partitionBy("rank", "family")
    needs_bands = bool_or("crowded").over(by_text) & isnotnull("address_text")
    # Band 0 is the original trigram posting.
    is_band_row = col("band") > 0

    def override_in_bands(**overrides: Column) -> dict[str, Column]:
        return {
            name: when(is_band_row, expr).otherwise(col(name))
            for name, expr in overrides.items()
        }

    member = struct(
        struct(*_POSTING_COLUMNS).alias("posting"), "seeking", "address_text"
    )
    buckets = (
        _flag_probe_postings(facts)
        .withColumn("crowded", count_if("seeking").over(by_key) > _BUCKET_SIZE_LIMIT)
        .withColumn("bands", when(needs_bands, _LSH_BANDS).otherwise(0))
        .withColumn("band", explode(sequence(lit(0), "bands")))
        .where(is_band_row | ~col("crowded"))
        .withColumns(override_in_bands(key=_band_key(), remaining=col("size")))
        .withColumns(
            override_in_bands(
                key=_sub_bucket_key(col("address_text"), _HASHES_PER_SPLIT[0])
            )
        )
        .groupBy("key", "family")
        .agg(collect_list(member).alias("members"))
    )
    for num_hashes in _HASHES_PER_SPLIT[1:]:
        buckets = _split_oversized_buckets(buckets, num_hashes)
    with_probes = buckets.select(
        col("members.posting").alias("all"), _probe_postings().alias("seekers")
    )
    return (
        with_probes.transform(compute_once, "all", "seekers")
        .select("all", inline("seekers"))
        .select(*_POSTING_COLUMNS, explode("all").alias("other"))
    )


def _probe_postings() -> Column:
    return F.filter("members", lambda member: member["seeking"])["posting"]


def _split_oversized_buckets(buckets: DataFrame, num_hashes: int) -> DataFrame:
    """Split each oversized bucket, a row with a ``key`` and its ``members``, into sub-buckets."""

    def add_sub_bucket_key(member: Column) -> Column:
        key = _sub_bucket_key(member["address_text"], num_hashes)
        return struct(key.alias("key"), member.alias("member"))

    def group_by_key(entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(entries, i - 1)["key"].eqNullSafe(get(entries, i)["key"])

        def build_bucket(start: Column, end: Column) -> Column:
            members = transform(
                sequence(start, end - 1), lambda i: entries[i]["member"]
            )
            return struct(entries[start]["key"].alias("key"), members.alias("members"))

        def split_at(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, size(boundaries))
            return transform(ends, lambda end, i: build_bucket(boundaries[i], end))

        return _bind_once(
            F.filter(sequence(lit(0), size(entries)), is_boundary), split_at
        )

    sub_buckets = _bind_once(
        sort_array(transform("members", add_sub_bucket_key)), group_by_key
    )
    unsplit = array(struct("key", "members"))
    is_oversized = (size("members") > _BUCKET_SIZE_LIMIT) & (
        size(_probe_postings()) > _BUCKET_SIZE_LIMIT
    )
    return buckets.select(inline(when(is_oversized, sub_buckets).otherwise(unsplit)))


def _pair_postings_across_tasks(facts: DataFrame) -> DataFrame:
    """Produce the pairs of :func:`_pair_postings_within_task` without gathering a key in one task."""
    unskewed, skewed = _split_by_key_skew(
        _flag_probe_postings(facts).select("key", "seeking", *_POSTING_COLUMNS)
    )
    if skewed is not None:
        skewed = (
            skewed.select(
                "rank",
                "size",
                col("size").alias("remaining"),
                *_BITMAP_COLUMNS,
                "seeking",
            )
            .distinct()
            .join(facts.select("rank", "address_text").dropna(), "rank")
            .withColumn("band", explode(sequence(lit(1), lit(_LSH_BANDS))))
            .withColumn("key", _band_key())
        )
    buckets = [unskewed]
    for num_hashes in _HASHES_PER_SPLIT:
        if skewed is None:
            break
        key = _sub_bucket_key(col("address_text"), num_hashes)
        unskewed, skewed = _split_by_key_skew(
            repartition_by_keys(skewed, "rank").withColumn("key", key)
        )
        buckets.append(unskewed)
    # Buckets still oversized after the last split hold near-identical texts, so keep them whole.
    buckets += [] if skewed is None else [skewed]
    postings = materialize_with_stats(
        union_all(df.select("key", "seeking", *_POSTING_COLUMNS) for df in buckets)
    )
    candidates = postings.select("key", struct(*_POSTING_COLUMNS).alias("other"))
    pairs = lookup_join(postings.rows.where("seeking"), candidates, ["key"], "inner")
    return pairs.select(*_POSTING_COLUMNS, "other")


def _split_by_key_skew(postings: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split postings into ``(unskewed, skewed)``. ``skewed`` is None if there are no hot keys."""
    postings = materialize(postings)
    probe_counts = postings.groupBy("key").agg(count_if("seeking").alias("seekers"))
    hot_keys = materialize_with_stats(
        probe_counts.where(col("seekers") > _BUCKET_SIZE_LIMIT)
    )
    if not hot_keys.count:
        return postings, None
    return tuple(
        lookup_join(postings, hot_keys, ["key"], how)
        for how in ("left_anti", "left_semi")
    )


def _band_key() -> Column:
    return xxhash64(extract_digits("address_text"), "band")


def _sub_bucket_key(text: Column, num_hashes: int) -> Column:
    """Extend ``key`` with more MinHash values, seeded by it so that buckets split independently."""

    def extend_key(grams: Column) -> Column:
        def min_hash(seed: Column) -> Column:
            return array_min(transform(grams, lambda gram: xxhash64("key", seed, gram)))

        return xxhash64("key", transform(sequence(lit(1), lit(num_hashes)), min_hash))

    return _bind_once(trigrams(text), extend_key)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _filter_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(rank, partner)`` pairs whose upper bound on overlap can meet the threshold."""
    total_size = col("size") + col("other.size")
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col("other")[name])) for name in _BITMAP_COLUMNS
    )
    max_overlap = least(
        "remaining", "other.remaining", (total_size - hamming_distance) / 2
    )
    return (
        pairs.where(col("other.rank") < col("rank"))
        .where(
            max_overlap >= total_size * (threshold / (1 + threshold)) - _FLOAT_TOLERANCE
        )
        .select("rank", col("other.rank").alias("partner"))
        .distinct()
    )


def _select_best_matches(
    pairs: DataFrame, texts: MaterializedFrame, threshold: float
) -> DataFrame:
    """Return each text's most similar candidate that meets the threshold."""
    candidates = repartition_if_small(
        materialize(_filter_candidate_pairs(pairs, threshold))
    )
    probe_texts = texts.select("rank", "address_text")
    candidate_texts = texts.select(
        col("rank").alias("partner"), col("address_text").alias("similar_text")
    )
    return (
        lookup_join(candidates, probe_texts, ["rank"])
        .transform(lookup_join, candidate_texts, ["partner"], keys_from=candidates)
        .withColumn(
            "similarity", jaccard(trigrams("address_text"), trigrams("similar_text"))
        )
        .transform(compute_once, "similarity")
        .where(col("similarity") >= threshold)
        .groupBy("rank")
        .agg(F.max(struct("similarity", -col("partner"), "similar_text")).alias("best"))
        .select("rank", "best.similar_text", "best.similarity")
    )
