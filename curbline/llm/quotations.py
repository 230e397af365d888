"""Convert email and forum threads to chats, using quoted text to infer the reply structure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    lag,
    last,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from curbline.llm.columns import text_or_empty
from curbline.operators.graphs import resolve_chains
from curbline.operators.joins import lookup_join, salted_join
from curbline.operators.ranking import add_previous_value
from curbline.sources.workspace import materialize, materialize_with_stats

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
_ATTRIBUTION_PATTERN = (
    r"(?iU)\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,120}:\s*$"
)
_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?]) "


def link_replies(messages: DataFrame) -> DataFrame:
    """Find the parent of each message, given ``conv_id``, ``turn``, ``role`` and ``text``.

    Lines starting with ``>`` are quotes, nested one level per marker. A quoted passage is matched
    to the earlier message in its thread that first contained at least half of it, ignoring case
    and line wrapping. A message's parent is the source of its shallowest matched passage, with
    ties broken by longest match and then latest source. With no match, it is the previous message.

    The first reply to a message continues its branch, and each further reply starts a new one.
    Returns one row per message: ``conv_id``, ``turn``, ``role``, ``text`` without quotes and their
    attribution lines, ``reply_to`` (the parent's turn), the ``quote_level`` of the match, ``branch``
    (an id that increases with the branch's first turn) and the zero-based ``position`` within it.
    Threads are never collected whole, so threads and messages of any size are supported.

    A null text is treated as empty, and a null ``conv_id`` forms its own thread. A null ``turn``
    sorts last, ties on turn are broken by role and text, and duplicate rows are dropped. Other
    columns are ignored, and empty input produces an empty result.
    """
    sort_keys = ["conv_id", col("turn").asc_nulls_last(), "role", xxhash64("text")]
    numbered = materialize(
        messages.select("conv_id", "turn", "role", text_or_empty().alias("text"))
        .distinct()
        .orderBy(*sort_keys)
        .withColumn("message", monotonically_increasing_id())
    )
    lines = materialize(_parse_lines(numbered))
    headers = numbered.drop("text")
    linked = materialize(
        add_previous_value(headers, ["conv_id"], ["message"], "message", "previous")
        .join(_resolve_quote_sources(lines), "message", "left")
        .withColumn("parent", coalesce("source", "previous"))
        .drop("source", "previous")
    )

    first_replies = (
        linked.groupBy("parent").agg(F.min("message").alias("node")).dropna()
    )
    chains = resolve_chains(first_replies.select("node", col("parent").alias("target")))
    parents = headers.select(
        col("message").alias("parent"), col("turn").alias("reply_to")
    )
    return (
        lookup_join(linked, materialize_with_stats(parents), ["parent"])
        .join(chains.rows.withColumnRenamed("node", "message"), "message", "left")
        .join(_extract_unquoted_text(lines), "message", "left")
        .select(
            "conv_id",
            "turn",
            "role",
            text_or_empty().alias("text"),
            "reply_to",
            "quote_level",
            coalesce("target", "message").alias("branch"),
            zeroifnull("hops").alias("position"),
        )
    )


def format_chats(linked: DataFrame, part_messages: int = 64) -> DataFrame:
    """Render each branch from :func:`link_replies` as ChatML, in reply order.

    Branches longer than ``part_messages`` are split across rows to avoid collecting them whole.
    Returns ``conv_id``, the row's ``first_turn`` and its parent turn ``reply_to``, the zero-based
    ``part``, its ``turns``, the number of those that were ``linked_by_quote``, and the ``chat``.
    A null role is rendered as ``unknown``. ChatML markers in a message are escaped with a space.
    """
    content = concat(coalesce("role", lit("unknown")), lit("\n"), text_or_empty())
    escaped = regexp_replace(content, r"<\|(?=im_(?:start|end)\|>)", "< |")
    rendered = concat(lit("<|im_start|>"), escaped, lit("<|im_end|>\n"))
    message = struct("position", "turn", "reply_to", rendered.alias("rendered"))
    part = floor(col("position") / part_messages).alias("part")
    parts = linked.groupBy("conv_id", "branch", part).agg(
        sort_array(collect_list(message)).alias("messages"),
        count("quote_level").alias("linked_by_quote"),
    )
    return parts.select(
        "conv_id",
        col("messages")[0]["turn"].alias("first_turn"),
        col("messages")[0]["reply_to"].alias("reply_to"),
        "part",
        col("messages.turn").alias("turns"),
        "linked_by_quote",
        array_join("messages.rendered", "").alias("chat"),
    )


def _parse_lines(messages: DataFrame) -> DataFrame:
    """Split messages into lines with a quote ``level`` and ``passage``, dropping attributions."""
    quote_prefix = regexp_extract("line", _QUOTE_PREFIX_PATTERN, 0)
    lines = messages.select(
        "conv_id",
        "message",
        posexplode(split("text", r"\r?\n")).alias("line_no", "line"),
    ).withColumns(
        {
            "level": regexp_count(quote_prefix, lit(">")),
            "line": regexp_replace("line", _QUOTE_PREFIX_PATTERN, ""),
        }
    )
    asc_window = Window.partitionBy("message").orderBy("line_no")
    level = col("level")
    has_word = col("line").rlike(r"\S")
    desc_window = Window.partitionBy("message").orderBy(desc("line_no"))
    next_level = last(when(has_word, level), ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_attribution = when(
        col("next_level") > level, col("line").rlike(_ATTRIBUTION_PATTERN)
    )
    return (
        lines.withColumn("next_level", next_level)
        .withColumn(
            "breaks", ~has_word | (level != lag(level, default=-1).over(asc_window))
        )
        .withColumn("passage", count_if("breaks").over(asc_window))
        .where(~is_attribution.otherwise(False))
        .drop("next_level", "breaks")
    )


def _collect_in_line_order(value: Column) -> Column:
    return sort_array(collect_list(struct("line_no", value.alias("value"))))["value"]


def _extract_unquoted_text(lines: DataFrame) -> DataFrame:
    text = array_join(_collect_in_line_order(col("line")), "\n")
    cleaned_text = btrim(regexp_replace(text, r"\n{3,}", "\n\n"), lit("\n"))
    return (
        lines.where(col("level") == 0)
        .groupBy("message")
        .agg(cleaned_text.alias("text"))
    )


def _resolve_quote_sources(lines: DataFrame) -> DataFrame:
    """Return the ``source`` that each ``message`` quotes most directly, and its ``quote_level``.

    Passages are hashed per sentence so that trimmed quotes still match. Unquoted text is also
    hashed per line, to handle text without punctuation.
    """
    normalized_line = trim(
        lower(regexp_replace("line", r"\s{2,}|[\x09-\x0D\xA0]", " "))
    )
    passages = lines.groupBy("conv_id", "message", "passage", "level").agg(
        _collect_in_line_order(normalized_line).alias("lines")
    )
    sentences = array_distinct(
        split(trim(array_join("lines", " ")), _SENTENCE_BOUNDARY_PATTERN)
    )
    units = when(col("level") == 0, array_union(sentences, "lines")).otherwise(
        sentences
    )
    hashed_units = materialize(
        passages.withColumn("units", array_remove(units, ""))
        .withColumn("passage_length", length(array_join("units", "")))
        .withColumn("unit", explode("units"))
        .withColumns({"hash": xxhash64("unit"), "length": length("unit")})
        .drop("lines", "units", "unit")
    )

    unquoted_by_hash = hashed_units.where(col("level") == 0).groupBy("conv_id", "hash")
    sources = unquoted_by_hash.agg(F.min("message").alias("source"))
    best_match = F.max(struct((-col("level")).alias("height"), "matched", "source"))
    return (
        salted_join(
            hashed_units.where(col("level") > 0), sources, ["conv_id", "hash"], "inner"
        )
        .where(col("source") < col("message"))
        .groupBy("message", "passage", "level", "passage_length", "source")
        .agg(F.sum("length").alias("matched"))
        .where(2 * col("matched") >= col("passage_length"))
        .groupBy("message")
        .agg(
            best_match["source"].alias("source"),
            (-best_match["height"]).alias("quote_level"),
        )
    )
