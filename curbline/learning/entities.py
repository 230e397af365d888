"""Entity resolution: assign the same ID to all raw addresses that refer to the same place.

Addresses with identical parsed parts share a normalized *form*. Forms that differ in a single part
or by one typo share a blocking key, and the highest-ranked form in each block is its canonical
form. The matcher scores each form against the canonical forms of its blocks and links it to the
best match. Forms whose links lead to the same root are one entity. Each form has at most one
outgoing link, so an ambiguous address cannot merge two entities and the cost stays linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    when,
    xxhash64,
)

from curbline.functions.groups import weighted_mode, digest
from curbline.functions.rules import lookup_value
from curbline.functions.text import clean, extract_digits, filled_or_null
from curbline.learning.address_parts import ADDRESS_PARTS, with_parts
from curbline.learning.matcher import MatchModel, compare_parts, has_location_conflict
from curbline.matching.spelling import generate_deletion_variants
from curbline.operators.columns import compute_once, union_all
from curbline.operators.graphs import resolve_chains
from curbline.operators.joins import lookup_join
from curbline.operators.ranking import assign_ordered_ids
from curbline.plans.codes import CODE_FIELDS
from curbline.plans.feeds import RawFeeds
from curbline.sources.tables import repartition_if_small
from curbline.sources.workspace import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from curbline.vocabulary import AIRPORTS

# Address columns from all feed layouts, in the order they are concatenated into a single line.
_ADDRESS_COLUMN_ORDER = (
    "pick_up_address",
    "street_address",
    "address",
    "street",
    "city_state",
    "pu_from",
    "state",
)
# Names with fewer letters are numbers or place codes, where a single edit means a different place.
_MIN_WORD_LENGTH = 4


def extract_address_texts(raw_feeds: RawFeeds) -> DataFrame:
    """Return the feeds' distinct cleaned single-line addresses, with pickup count and any airport."""

    def concat_address_fields(fields: tuple[str, ...]) -> Column:
        ordered_fields = sorted(fields, key=_ADDRESS_COLUMN_ORDER.index)
        return concat_ws(
            " ", *[filled_or_null(clean(field)) for field in ordered_fields]
        )

    addresses = union_all(
        raw_df.select(
            concat_address_fields(feed.layout.address_fields).alias("address_text"),
            CODE_FIELDS[feed.name].airport().alias("airport"),
        )
        for feed, raw_df in raw_feeds.items()
    )
    return (
        compute_once(addresses, "address_text")
        .where(col("address_text") != "")
        .groupBy("address_text")
        .agg(count("*").alias("pickups"), F.min("airport").alias("airport"))
    )


def resolve_entities(addresses: DataFrame, matcher: MatchModel) -> DataFrame:
    """Assign an ``entity_id`` and ``entity_address`` to each row of :func:`extract_address_texts`."""
    airport_address = lookup_value(
        col("airport"), {code: " ".join(address) for code, address in AIRPORTS.items()}
    )
    parts = [col("parts")[part] for part in ADDRESS_PARTS]
    # Include the text of unparseable addresses in the hash so that each gets its own form.
    unparsed_text = when(col("parts.name") == "", col("address_text")).otherwise("")
    parsed = materialize(
        addresses.withColumn("meaning", coalesce(airport_address, "address_text"))
        .transform(with_parts, "meaning", "parts")
        .select(
            "address_text",
            "pickups",
            "parts",
            digest(*parts, unparsed_text).alias("form"),
        )
    )
    is_complete = (col("parts.locality") != "") & (col("parts.kind") != "")
    forms = assign_ordered_ids(
        parsed.groupBy("form", "parts").agg(F.sum("pickups").alias("pickups")),
        [is_complete.desc(), desc("pickups"), "form"],
        "node",
    )
    roots = resolve_chains(_link_to_canonical_forms(forms, matcher)).select(
        "node", "target"
    )
    entities = forms.select(
        "node",
        F.hex("form").alias("entity_id"),
        concat_ws(" ", *map(filled_or_null, parts)).alias("entity_address"),
    )
    form_roots = lookup_join(forms.rows, roots, ["node"])
    form_roots = materialize(
        form_roots.select("form", coalesce("target", "node").alias("node"))
    )
    resolved = lookup_join(
        parsed,
        materialize_with_stats(lookup_join(form_roots, entities, ["node"])),
        ["form"],
    )
    return resolved.select("address_text", "pickups", "entity_id", "entity_address")


def _assign_blocking_keys(forms: DataFrame) -> DataFrame:
    """Return ``(node, block)`` pairs grouping forms that differ in only a few parts or by one typo.

    Every blocking key includes the house number and any digits in the name.
    """
    house, direction, name, street_type, tail, locality, state = (
        col("parts")[part] for part in ADDRESS_PARTS
    )
    blocking_rules = [
        [name, locality],
        [direction, name, locality],
        [direction, name, locality, tail, state],
        [direction, name, street_type],
    ]
    blocking_keys = array(
        *[
            xxhash64(lit(rule_id), house, *cols)
            for rule_id, cols in enumerate(blocking_rules)
        ]
    )
    typo_keys = _build_typo_keys(
        forms.select(explode(array(name, locality)).alias("word"))
    )

    def build_fuzzy_blocks(fuzzy_part: str, *exact_cols: Column) -> DataFrame:
        words = forms.withColumn("word", col("parts")[fuzzy_part])
        blocking_key = xxhash64(
            lit(fuzzy_part), "typo", house, direction, street_type, *exact_cols
        )
        return lookup_join(words, typo_keys, ["word"], "inner").select(
            "node", blocking_key.alias("block")
        )

    exact_blocks = forms.select("node", explode(blocking_keys).alias("block"))
    return union_all(
        [
            exact_blocks,
            build_fuzzy_blocks("name", locality),
            build_fuzzy_blocks("locality", name),
        ]
    )


def _build_typo_keys(words: DataFrame) -> MaterializedFrame:
    """Map each ``word`` to the ``typo`` keys it shares with words one edit or transposition away."""
    words = materialize(
        words.where(col("word").rlike(f"[A-Z]{{{_MIN_WORD_LENGTH}}}"))
        .distinct()
        .withColumns(
            {"id": xxhash64("word"), "digits": xxhash64(extract_digits("word"))}
        )
    )
    typo_key = xxhash64("digits", "variant").alias("typo")
    word_keys = materialize(
        generate_deletion_variants(words, "word").select("id", typo_key).distinct()
    )
    shared_keys = word_keys.groupBy("typo").count().where(col("count") > 1)
    return materialize_with_stats(
        word_keys.join(shared_keys, "typo").join(words, "id").select("word", "typo")
    )


def _link_to_canonical_forms(
    forms: MaterializedFrame, matcher: MatchModel
) -> DataFrame:
    """Return ``(node, target)`` edges from each form to its best-matching canonical form.

    Edges always point to a lower node ID (a higher-ranked form), so the graph is acyclic.
    """
    block_members = materialize(_assign_blocking_keys(forms.rows))
    canonical_nodes = (
        block_members.groupBy("block")
        .agg(F.min("node").alias("target"), count("*").alias("members"))
        .where(col("members") > 1)
    )
    node_pairs = materialize(
        lookup_join(
            block_members, materialize_with_stats(canonical_nodes), ["block"], "inner"
        )
        .where(col("node") != col("target"))
        .select("node", "target")
        .distinct()
    )
    node_parts = forms.select("node", "parts")
    target_parts = forms.select(
        col("node").alias("target"), col("parts").alias("leader")
    )
    candidates = lookup_join(
        repartition_if_small(node_pairs), node_parts, ["node"], keys_from=node_pairs
    )
    candidates = lookup_join(candidates, target_parts, ["target"], keys_from=node_pairs)
    # Labelled pairs rarely have the same house number and street in different towns, so the matcher
    # does not learn to reject them. Filter them out explicitly.
    valid_candidates = candidates.where(
        ~has_location_conflict(col("parts"), col("leader"))
    )
    scored = matcher.predict(compare_parts(valid_candidates, "parts", "leader"))
    return (
        compute_once(scored, "score", "predicted")
        .where("predicted")
        .groupBy("node")
        .agg(weighted_mode("target", "score").alias("target"))
    )
