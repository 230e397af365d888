"""Curriculum-based data mixing, where each source's weight changes over the course of training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from curbline.llm.columns import quote_columns, text_or_empty, word_count
from curbline.operators.joins import lookup_join
from curbline.operators.ranking import ranked_in_order
from curbline.sources.workspace import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)


@dataclass(frozen=True)
class Schedule:
    """A piecewise linear weight schedule over ``(progress, weight)`` points, from progress 0 to 1.

    Two points at the same progress define a step change.
    """

    points: tuple[tuple[float, float], ...]

    def __post_init__(self) -> None:
        times = [time for time, _ in self.points]
        if times[:1] != [0] or times[-1] != 1 or times != sorted(times):
            raise ValueError("a schedule's points must run from progress 0 to 1")
        if any(weight < 0 for _, weight in self.points):
            raise ValueError("a schedule's weights must not be negative")

    @classmethod
    def through(cls, *weights: float) -> Schedule:
        """Build a schedule from evenly spaced weights. A single weight gives a constant schedule."""
        weights = weights * 2 if len(weights) == 1 else weights
        return cls(
            tuple((i / (len(weights) - 1), weight) for i, weight in enumerate(weights))
        )

    def as_column(self) -> Column:
        """Return a struct of the total ``weight`` (the integral) and the ``spans`` with nonzero area."""
        spans = list(pairwise(self.points))
        areas = [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in spans]
        cumulative_areas = accumulate(areas, initial=0)
        span_structs = [
            struct(
                *(
                    lit(float(value))
                    for value in (t0, area_before, w0, (w1 - w0) / (t1 - t0))
                )
            )
            for ((t0, w0), (t1, w1)), area, area_before in zip(
                spans, areas, cumulative_areas, strict=False
            )
            if area > 0
        ]
        span_type = (
            "array<struct<start:double,demand:double,weight:double,slope:double>>"
        )
        return struct(
            lit(float(sum(areas))).alias("weight"),
            array(*span_structs).cast(span_type).alias("spans"),
        )


@dataclass(frozen=True)
class Curriculum:
    """Configuration for when each source is sampled during training, and how much of it is used.

    ``schedules`` maps sources to schedules; unlisted sources are excluded. If it is a sequence,
    schedules are assigned round-robin to sources in code point order, with null last.
    The word budget is ``volume`` times the corpus word count, allocated in proportion to the
    schedule integrals. Each source is capped at ``max_epochs`` epochs, and any excess is
    redistributed to the other sources by weight.
    """

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the sampling plan for each document, sorted by first appearance in training.

    Returns one row per input row with ``doc_id``, ``size`` in words, the source's ``source_size``
    and ``target``, ``taken`` (words sampled, including repeats), ``source``, and the training
    ``positions`` from 0 to 1. Documents of any length are sampled whole, so a source misses its
    target by at most half a document. Only this metadata is shuffled, not the text.

    Null or empty text has size 0 and is never sampled. A null source is treated as its own source.
    Duplicate rows and rows with null or equal ids count as separate documents, and the result is
    deterministic. Other columns are ignored, and empty input produces an empty result.
    """
    positioned = _place(docs, curriculum, carried=["doc_id"])
    plan = positioned.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        "positions",
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def mix_documents(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return documents in training order, once per epoch in which :func:`plan_mix` samples them.

    All columns are preserved, regardless of their names. The result is range-partitioned and
    sorted, so reading the output files in name order yields the training order.
    """
    positioned = _place(docs, curriculum, carried=docs.columns)
    occurrences = positioned.select(
        "row", "lot", explode("positions").alias("position")
    )
    return occurrences.orderBy("position", "lot").select("row.*")


def _place(
    docs: DataFrame, curriculum: Curriculum, carried: Sequence[str]
) -> DataFrame:
    """Assign training ``positions`` to each document, passing the ``carried`` columns through.

    Each source's documents are ordered by a seeded hash (``lot``). A document is positioned where
    the source's scheduled word count reaches the document's midpoint.

    Documents are bucketed (``stretch``) by the leading bits of the hash. Running totals are computed
    within each bucket and across bucket totals, so a skewed source is spread over all tasks.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = docs.select(
        struct(*quote_columns(carried)).alias("row"),
        "source",
        word_count(text_or_empty()).alias("size"),
        xxhash64(lit(curriculum.seed), "doc_id", "text").alias("lot"),
    ).withColumn("stretch", shiftright("lot", 64 - (8 * num_partitions).bit_length()))

    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_window = preceding_rows.partitionBy("source", "stretch").orderBy(
        "lot", "size"
    )
    bucket_totals = materialize(
        bucketed.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    )
    words_before_bucket = F.sum("words").over(
        preceding_rows.partitionBy("source").orderBy("stretch")
    )
    bucket_offsets = materialize_with_stats(
        bucket_totals.select(
            "source", "stretch", words_before_bucket.alias("stretch_start")
        )
    )
    sources = bucket_totals.groupBy("source").agg(F.sum("words").alias("source_size"))
    with_offsets = (
        bucketed.withColumn("ahead", F.sum("size").over(bucket_window))
        .transform(
            lookup_join, bucket_offsets, ["source", "stretch"], keys_from=bucket_totals
        )
        .transform(
            lookup_join, _add_targets(sources, curriculum), ["source"], keys_from=docs
        )
    )

    midpoint = zeroifnull("stretch_start") + zeroifnull("ahead") + col("size") / 2
    epochs = range(curriculum.max_epochs)
    epoch_offsets = array(*(midpoint + epoch * col("source_size") for epoch in epochs))
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets,
        lambda offset: _progress_at(col("schedule"), offset / col("target")),
    )
    return with_offsets.withColumn("positions", positions)


def _progress_at(schedule: Column, fraction: Column) -> Column:
    """Return the progress at which the schedule's integral reaches ``fraction`` of its total."""
    target_area = fraction * schedule["weight"]
    span = element_at(
        F.filter(schedule["spans"], lambda s: s["demand"] <= target_area), -1
    )
    remaining_area = target_area - span["demand"]
    # Solve weight * t + slope * t^2 / 2 = remaining_area, using a form that also holds for slope 0.
    weight_at_target = sqrt(
        greatest(span["weight"] ** 2 + 2 * span["slope"] * remaining_area, lit(0.0))
    )
    return span["start"] + zeroifnull(
        try_divide(2 * remaining_area, span["weight"] + weight_at_target)
    )


def _add_targets(sources: DataFrame, curriculum: Curriculum) -> MaterializedFrame:
    """Add each source's ``schedule`` and ``target``, redistributing until none exceeds its cap."""
    scheduled = materialize_with_stats(
        _add_schedules(sources, curriculum), words=F.sum("source_size")
    )
    budget = curriculum.volume * (scheduled.figures["words"] or 0)
    weight = col("schedule.weight")
    max_words = col("source_size") * float(curriculum.max_epochs)

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        capped_words, uncapped_weight = scheduled.rows.agg(
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - capped_words) / uncapped_weight
    return scheduled.select(
        "*", least(max_words, weight * words_per_weight).alias("target")
    )


def _add_schedules(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    schedules = curriculum.schedules
    if isinstance(schedules, Mapping):
        schedule_cases = [
            when(col("source").eqNullSafe(source), schedule.as_column())
            for source, schedule in schedules.items()
        ]
        return sources.withColumn(
            "schedule", coalesce(*schedule_cases, Schedule.through(0).as_column())
        )
    schedule_array = array(*(schedule.as_column() for schedule in schedules))
    schedule_idx = (col("rank") % len(schedules)).cast("int")
    ranked = ranked_in_order(sources, [col("source").asc_nulls_last()], "rank")
    return ranked.select(
        *sources.columns, get(schedule_array, schedule_idx).alias("schedule")
    )
