"""Mining abbreviation rules from addresses that differ only in their last word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from curbline.functions.groups import digest
from curbline.functions.text import (
    substring_after_last_space,
    substring_before_last_space,
    is_non_empty,
)
from curbline.operators.joins import lookup_join
from curbline.sources.workspace import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)

# A suffix with more contexts would produce too many context pairs. Affects the plan, not results.
_MAX_RARE_CONTEXTS = 12


def mine_suffix_rules(records: DataFrame, min_contexts: int) -> DataFrame:
    """Find pairs of suffixes that follow the same stem in the same city, such as AV and AVE.

    A *suffix* is an address's last word, and a *context* is a city and stem. For each pair sharing
    at least ``min_contexts``, the suffix with fewer contexts is the ``find_text`` and the other
    its ``new_text``.

    A self-join on context would be quadratic for contexts with many suffixes. Nearly all suffixes
    are rare, so those are joined on pairs of contexts instead. The few common ones are joined
    directly to the other suffixes in their contexts. Both strategies are exact.
    """
    occurrences = materialize(_get_suffix_contexts(records))
    context_sizes = (
        occurrences.groupBy("context")
        .agg(count("*").alias("crowd"))
        .where(col("crowd") > 1)
    )
    frequencies = occurrences.groupBy("ending").agg(count("*").alias("frequency"))
    frequent_suffixes = materialize_with_stats(
        frequencies.where(col("frequency") >= min_contexts)
    )
    candidates = materialize_with_stats(
        lookup_join(
            occurrences, materialize_with_stats(context_sizes), ["context"], "inner"
        )
        .transform(
            lookup_join, frequent_suffixes, ["ending"], "inner", keys_from=occurrences
        )
        .select("context", "crowd", struct("ending", "frequency").alias("word"))
    )
    is_rare = col("word.frequency") <= _MAX_RARE_CONTEXTS
    pairs = _count_common_suffix_pairs(
        candidates.rows, candidates.where(~is_rare)
    ).unionByName(
        _count_rare_suffix_pairs(candidates.rows.where(is_rare), min_contexts)
    )
    return pairs.where(col("shared_contexts") >= min_contexts).select(
        col("find.ending").alias("find_text"),
        col("new.ending").alias("new_text"),
        "shared_contexts",
        (col("shared_contexts") / col("find.frequency")).alias("confidence"),
    )


def _get_suffix_contexts(records: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``context`` and suffix (``ending``)."""
    stem = substring_before_last_space("street_address")
    suffix = substring_after_last_space("street_address")
    return (
        records.where(is_non_empty("city") & is_non_empty(stem) & is_non_empty(suffix))
        .select(digest("city", stem).alias("context"), suffix.alias("ending"))
        .distinct()
    )


def _suffix_sort_key(role: str) -> Column:
    return struct((-col(f"{role}.frequency")).alias("rarity"), col(f"{role}.ending"))


def _count_common_suffix_pairs(
    occurrences: DataFrame, common_occurrences: MaterializedFrame
) -> DataFrame:
    """Count ``shared_contexts`` between each common suffix (``new``) and each lower-ranked one."""
    replacements = common_occurrences.select("context", col("word").alias("new"))
    return (
        lookup_join(
            occurrences.withColumnRenamed("word", "find"),
            replacements,
            ["context"],
            "inner",
        )
        .where(_suffix_sort_key("new") < _suffix_sort_key("find"))
        .groupBy("find", "new")
        .agg(count("*").alias("shared_contexts"))
    )


def _count_rare_suffix_pairs(occurrences: DataFrame, min_contexts: int) -> DataFrame:
    """Count ``shared_contexts`` for the pairs of rare suffixes that could reach ``min_contexts``.

    Uses prefix filtering. With contexts sorted by size, the first two that a qualifying pair shares
    are followed by at least ``min_contexts - 2`` more. So each suffix can skip that many of its
    largest contexts, and is indexed under every pair of the rest.
    """
    contexts_per_key = min(min_contexts, 2)
    contexts_by_size = sort_array(collect_list(struct("crowd", "context")))["context"]
    prefix_length = size("contexts") - (min_contexts - contexts_per_key)
    keyed = (
        occurrences.groupBy("word")
        .agg(contexts_by_size.alias("contexts"))
        .where(size("contexts") >= min_contexts)
        .select(
            "*", posexplode(F.slice("contexts", 1, prefix_length)).alias("place", "key")
        )
    )
    if contexts_per_key == 2:
        keyed = keyed.withColumn("other", explode(F.slice("contexts", 1, col("place"))))
        keyed = keyed.withColumn("key", xxhash64("key", "other"))
    index = materialize_with_stats(keyed.select("key", "word", "contexts"))
    replacements = index.select(
        "key", col("word").alias("new"), col("contexts").alias("theirs")
    )
    shared_count = size(array_intersect("contexts", "theirs")).cast("long")
    return (
        lookup_join(
            index.rows.withColumnRenamed("word", "find"), replacements, ["key"], "inner"
        )
        .where(_suffix_sort_key("new") < _suffix_sort_key("find"))
        .select("find", "new", shared_count.alias("shared_contexts"))
        .distinct()
    )
