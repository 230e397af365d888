"""Fuzzy matching of misspelled street names and resolution of renamed streets.

Streets are only compared through blocking keys that similar spellings are guaranteed to share, so
the cost is linear rather than quadratic in the number of streets and no close match is missed.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from curbline.functions.groups import weighted_mode, digest
from curbline.functions.rules import collection_literal
from curbline.functions.streets import street_name
from curbline.functions.text import extract_digits, is_non_empty
from curbline.operators.columns import compute_once
from curbline.operators.graphs import resolve_chains, label_connected_components
from curbline.operators.joins import lookup_join
from curbline.sources.tables import repartition_by_keys
from curbline.sources.workspace import materialize, materialize_with_stats


def count_by_street(records: DataFrame, by_city: bool) -> DataFrame:
    """Count pickups by ``street`` (the address without house number) and optionally by ``city``."""
    keys = ["city", "street"] if by_city else ["street"]
    streets = compute_once(
        records.withColumn("street", street_name("street_address")), "street"
    )
    for key in keys:
        streets = streets.where(is_non_empty(key))
    return streets.groupBy(*keys).agg(count("*").alias("pickups"))


def find_nearest_registered_streets(
    streets: DataFrame, register: DataFrame, max_edits: int
) -> DataFrame:
    """Return streets missing from their city's register, with the closest name and its ``edits``.

    A suggestion must have the same digits as the street, so 5TH AVE is never suggested for 6TH AVE.
    Each registered name is split into ``max_edits + 1`` segments. At least one segment is unchanged
    after ``max_edits`` edits, so each street only probes the index with the few substrings that
    could align with such a segment (Pass-Join: Li, Deng, Wang and Feng, 2011).
    """
    num_segments = max_edits + 1
    registered = register.select("city", col("street_name").alias("street")).distinct()
    unmatched = materialize(streets.join(registered, ["city", "street"], "left_anti"))

    def segment_key(name_length: Column, shift: Column) -> Column:
        segment_index = col("piece")
        start = floor(segment_index * name_length / num_segments)
        end = floor((segment_index + 1) * name_length / num_segments)
        segment = substring(
            "street", (start + shift + 1).cast("int"), (end - start).cast("int")
        )
        return xxhash64("city", "digits", name_length, segment_index, segment)

    index = (
        registered.withColumn("digits", extract_digits("street"))
        .withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("key", segment_key(length("street"), lit(0)))
        .select("city", "digits", "key", col("street").alias("name"))
    )
    probes = (
        unmatched.select("city", "street", extract_digits("street").alias("digits"))
        .select("*", inline(_segment_alignments(max_edits)))
        .withColumn("key", segment_key(length("street") - col("growth"), col("shift")))
        .select("city", "digits", "key", "street")
    )
    edit_distance = levenshtein("street", "name", max_edits)
    nearest = (
        lookup_join(
            probes, materialize_with_stats(index), ["key", "city", "digits"], "inner"
        )
        .select("city", "street", "name", edit_distance.alias("edits"))
        .where(col("edits") >= 0)
        .groupBy("city", "street")
        .agg(F.min(struct("edits", "name")).alias("nearest"))
    )
    return unmatched.join(nearest, ["city", "street"], "left").select(
        *unmatched.columns, col("nearest.name").alias("suggestion"), "nearest.edits"
    )


def _segment_alignments(max_edits: int) -> Column:
    """Enumerate the alignments of an unchanged segment in a street ``growth`` characters longer.

    At least one unchanged segment has no more edits on either side than it has segments on that
    side, which bounds the shifts to check.
    """
    offsets = range(-max_edits, max_edits + 1)
    alignments = [
        {"growth": length_diff, "piece": segment_index, "shift": shift}
        for length_diff, segment_index, shift in product(
            offsets, range(max_edits + 1), offsets
        )
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= max_edits - segment_index
    ]
    return collection_literal(
        alignments, "array<struct<growth: int, piece: int, shift: int>>"
    )


def cluster_spellings(streets: DataFrame) -> DataFrame:
    """Cluster each city's streets by chains of single edits and pick a canonical name per cluster.

    Only streets with the same first character and the same digits are linked.
    """
    streets = materialize(streets.withColumn("id", digest("city", "street")))
    labeled = label_connected_components(
        streets, "id", _find_single_edit_links(streets), "group"
    )
    clusters = labeled.groupBy("group").agg(
        weighted_mode("street", "pickups").alias("main_street"),
        count("*").alias("spellings"),
    )
    return lookup_join(labeled, materialize_with_stats(clusters), ["group"]).drop(
        "id", "group"
    )


def _find_single_edit_links(streets: DataFrame) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect all streets at edit distance 1.

    Each street is expanded into its full text and every single-character deletion. Streets that
    match after a deletion at the same position differ by a substitution; a deletion that matches a
    full street indicates an insertion. Linking each street to one representative of its matches is
    enough to connect them all.
    """
    variant_window = Window.partitionBy("family", "variant").orderBy("position")
    full_street_id = first(when(col("position") == 0, col("id"))).over(variant_window)
    min_id_at_position = F.min("id").over(variant_window.rangeBetween(0, 0))
    blocking_key = xxhash64(
        "city", substring("street", 1, 1), extract_digits("street")
    ).alias("family")
    return generate_deletion_variants(
        streets.select("id", "street", blocking_key), "street"
    ).select(
        col("id").alias("a"), coalesce(full_street_id, min_id_at_position).alias("b")
    )


def generate_deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Hash each single-character deletion of the text, one row per ``id`` and ``position``.

    Position 0 holds the hash of the full text. Texts that differ by one edit or one transposition
    share a ``variant``. Other columns are preserved.

    A text's hash is the XOR of its (position, character) hashes. Deleting a character shifts the
    later ones left by one, so a cumulative XOR yields all variants in time linear in the length.
    """
    position = col("position")
    other_columns = df.drop(column).columns
    characters = array_prepend(split(column, ""), "")
    hashes = {
        name: when(position > 0, xxhash64(position - shift, "character"))
        for name, shift in (("in_place", 0), ("moved_up", 1))
    }
    running_window = (
        Window.partitionBy("id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor("in_place").over(running_window).bitwiseXOR(col("in_place"))
    suffix_hash = (
        bit_xor("moved_up")
        .over(full_window)
        .bitwiseXOR(bit_xor("moved_up").over(running_window))
    )
    variant = coalesce(
        prefix_hash.bitwiseXOR(suffix_hash), bit_xor("in_place").over(full_window)
    )
    return (
        repartition_by_keys(df, "id")
        .select(*other_columns, posexplode(characters).alias("position", "character"))
        .withColumns(hashes)
        .select(*other_columns, "position", variant.alias("variant"))
    )


def resolve_current_names(streets: DataFrame, renames: DataFrame) -> DataFrame:
    """Follow each street's rename chain and add ``current_name``, ``hops`` and ``in_loop``.

    ``current_name`` and ``hops`` are null if the chain runs into a cycle.
    """
    edges = renames.select(
        col("old_name").alias("node"), col("new_name").alias("target")
    )
    chains = resolve_chains(edges).select(
        col("node").alias("street"), "target", "hops", "ended"
    )
    is_resolved = coalesce("ended", lit(True))
    return lookup_join(streets, chains, ["street"]).select(
        *streets.columns,
        when(is_resolved, coalesce("target", "street")).alias("current_name"),
        when(is_resolved, coalesce("hops", lit(0))).cast("int").alias("hops"),
        (~is_resolved).alias("in_loop"),
    )
