"""Geocoding pickups against the street register, and detecting hotspots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    instr,
    left,
    lit,
    min_by,
    nullif,
    sequence,
    sort_array,
    struct,
    substr,
    try_divide,
    when,
)

from curbline.functions.text import without
from curbline.operators.columns import compute_once
from curbline.operators.graphs import label_connected_components
from curbline.operators.joins import lookup_join
from curbline.operators.localities import to_register_city
from curbline.sources.workspace import materialize_with_stats

# If no street has more blocks than this, each pickup scans an array of its street's blocks.
MAX_BLOCKS_PER_ARRAY = 256

_STREET_KEY = ("_city", "_street")
_BLOCK_COLUMNS = (
    "segment_id",
    "house_from",
    "house_to",
    "x_from",
    "y_from",
    "x_to",
    "y_to",
)
# House numbers are indexed in bins of width 2**4, 2**8 and so on.
_RANGE_BIN_BITS = range(4, 33, 4)
# Edges are undirected, so four of a cell's eight neighbours cover every adjacent pair.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def match_blocks(
    records: DataFrame, register: DataFrame, listed_blocks: int = MAX_BLOCKS_PER_ARRAY
) -> DataFrame:
    """Add each record's ``house`` number and the register ``block`` that contains it, or null.

    Where ranges overlap, the lowest segment id is chosen, so the join never duplicates records.
    """
    blocks = register.where(col("house_from") <= col("house_to")).select(
        col("city").alias("_city"),
        col("street_name").alias("_street"),
        struct(*_BLOCK_COLUMNS).alias("block"),
    )
    space_pos = nullif(instr("street_address", " "), lit(0))
    house_number = without(left("street_address", space_pos - 1), "-")
    keyed = records.withColumns(
        {
            "_city": to_register_city(),
            "_street": substr("street_address", space_pos + 1),
            "house": when(house_number.rlike(r"^[0-9]{1,9}\z"), house_number).cast(
                "long"
            ),
        }
    )
    if (
        blocks.groupBy(*_STREET_KEY)
        .count()
        .where(col("count") > listed_blocks)
        .isEmpty()
    ):
        return _match_by_array_lookup(keyed, blocks).drop(*_STREET_KEY)
    return _match_by_range_bins(keyed, blocks).drop(*_STREET_KEY)


def _block_contains_house(block: Column) -> Column:
    return col("house").between(block["house_from"], block["house_to"])


def _match_by_array_lookup(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Match each record against an array of its street's blocks.

    Records are not shuffled if the register is broadcast.
    """
    streets = blocks.groupBy(*_STREET_KEY).agg(
        sort_array(collect_list("block")).alias("block")
    )
    joined = lookup_join(records, materialize_with_stats(streets), _STREET_KEY)
    return joined.withColumn("block", get(F.filter("block", _block_contains_house), 0))


def _match_by_range_bins(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Match distinct addresses with an equi-join on house number bins, for very long streets.

    Each block is indexed at the finest scale whose bins are wider than its range, so it overlaps
    at most two bins. Each address probes its own bin at every scale in use.
    """

    def to_bin(house: Column) -> Column:
        return floor(house / F.pow(lit(2), "scale"))

    house_from = col("block.house_from").cast("long")
    house_to = col("block.house_to").cast("long")
    scale = coalesce(
        *[when(house_to - house_from < 2**bits, bits) for bits in _RANGE_BIN_BITS]
    )
    index = materialize_with_stats(
        blocks.withColumn("scale", scale).withColumn(
            "stretch", explode(sequence(to_bin(house_from), to_bin(house_to)))
        ),
        scales=collect_set("scale"),
    )
    address_key = [*_STREET_KEY, "house"]
    probes = (
        records.select(*address_key)
        .distinct()
        .withColumn("scale", explode(lit(index.figures["scales"])))
        .withColumn("stretch", to_bin(col("house")))
    )
    matches = (
        lookup_join(probes, index, [*_STREET_KEY, "scale", "stretch"], "inner")
        .where(_block_contains_house(col("block")))
        .groupBy(*address_key)
        .agg(F.min("block").alias("block"))
    )
    return lookup_join(records, materialize_with_stats(matches), address_key)


def geocode(records: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``segment_id`` and the point ``x``, ``y``, interpolated along the block by house number."""
    block = col("block")
    house_from = block["house_from"].cast("long")
    fraction = coalesce(
        try_divide(col("house") - house_from, block["house_to"] - house_from), lit(0.5)
    )

    def interpolate(axis: str) -> Column:
        start = block[f"{axis}_from"].cast("double")
        return (start + fraction * (block[f"{axis}_to"] - start)).alias(axis)

    return match_blocks(records, register).select(
        *records.columns, "block.segment_id", interpolate("x"), interpolate("y")
    )


def count_by_cell(
    records: DataFrame, register: DataFrame, cell_metres: int
) -> DataFrame:
    """Count pickups per square grid cell ``cell_x``, ``cell_y``, using each block's start point."""
    cell_columns = [
        floor(col(f"{axis}_from") / cell_metres).cast("int").alias(f"cell_{axis}")
        for axis in "xy"
    ]
    block_starts = match_blocks(records, register).select(
        "block.x_from", "block.y_from"
    )
    matched = compute_once(block_starts, "x_from", "y_from").dropna()
    return matched.groupBy(*cell_columns).agg(count("*").alias("pickups"))


def find_hotspot_zones(cell_counts: DataFrame, times_mean: int) -> DataFrame:
    """Cluster adjacent cells with at least ``times_mean`` times the mean count into zones."""

    def to_cell_id(dx: int, dy: int) -> Column:
        return (col("cell_x").cast("long") + dx) * 2**32 + col("cell_y") + dy

    cells = materialize_with_stats(
        cell_counts, pickups=coalesce(F.sum("pickups"), lit(0))
    )
    is_hotspot = col("pickups") * cells.count >= times_mean * cells.figures["pickups"]
    hotspots = cells.rows.where(is_hotspot).withColumn("cell", to_cell_id(0, 0))
    neighbour = explode(array(*[to_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS]))
    edges = hotspots.select(col("cell").alias("a"), neighbour.alias("b")).join(
        hotspots.select(col("cell").alias("b")), "b", "left_semi"
    )
    labelled = label_connected_components(hotspots, "cell", edges, "zone")
    zones = labelled.groupBy("zone").agg(
        min_by("cell_x", "cell").alias("zone_x"),
        min_by("cell_y", "cell").alias("zone_y"),
        count("*").alias("zone_cells"),
        F.sum("pickups").alias("zone_pickups"),
    )
    return lookup_join(labelled, materialize_with_stats(zones), ["zone"]).drop(
        "cell", "zone"
    )
