"""Render preference pairs for training, using only built-in functions.

The common prefix of the chosen and rejected conversations is rendered once, as the prompt. The
remaining turns on each side form its completion, with a character-level loss mask. The few very
long pairs are identified first, so that the text of all other pairs is shuffled only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    expr,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ratewright.llm.columns import bind_once, prefix_sums, sanitize_text
from ratewright.operators.joins import look_up
from ratewright.operators.ranking import ascending, add_group_row_number
from ratewright.sources.workspace import materialize

SIDES = ("chosen", "rejected")
TURNS_PER_ROW = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Pair two tables of (conv_id, turn, role, text) by ``conv_id`` and render each pair.

    The output columns are conv_id, part, n_prompt_turns, prompt, chosen, chosen_mask, rejected,
    rejected_mask, has_markers and usable. A mask lists the (start, end) code point offsets of the
    trained role's texts, including their closing markers. ``has_markers`` is true if any turn
    contains one of the template's markers. A pair is ``usable`` if it has no such turn and both
    masks are non-empty, which excludes identical conversations and pairs with a missing side.

    Turns are ordered by turn number (nulls last), then by role and text, and are deduplicated.
    Null text is treated as empty, a null role defaults to the template's ``missing_role``, and
    rows with a null ``conv_id`` are dropped. Other columns are ignored.

    A pair normally produces one row with ``part`` 0. If either side exceeds ``turns_per_row``
    turns, the pair is compared and returned in parts of that size; concatenate them in ``part``
    order to get the full prompt and completions. ``has_markers`` and ``usable`` describe the whole
    pair and are repeated in every part.
    """
    if turns_per_row < 1:
        raise ValueError("a row needs at least one turn")
    turns = _prepare_turns(chosen, "chosen", template).union(
        _prepare_turns(rejected, "rejected", template)
    )
    long_sides = (
        turns.groupBy("conv_id", "side").count().filter(col("count") > turns_per_row)
    )
    long_pairs = materialize(
        long_sides.groupBy("conv_id").agg(F.max("count").alias("n_turns")), "long"
    )
    short_pair_turns = look_up(turns, long_pairs, "anti", "conv_id").withColumn(
        "part", expr("0L")
    )
    short_pairs = _render_pairs(_compare_sides(short_pair_turns), template)
    max_turns = long_pairs.agg(F.max("n_turns")).first()[0]
    if max_turns is None:
        return short_pairs

    long_pair_turns = look_up(turns, long_pairs, "semi", "conv_id").distinct()
    sort_order = ascending("turn", "role", "text")
    ranked = add_group_row_number(
        long_pair_turns, ["conv_id", "side"], sort_order, "place", max_turns
    )
    parts = _compare_sides(
        ranked.withColumn("part", expr(f"(place - 1) div {turns_per_row}"))
    )
    return short_pairs.unionByName(_render_parts(materialize(parts, "parts"), template))


def _prepare_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    return conversations.filter("conv_id IS NOT NULL").select(
        "conv_id",
        lit(side).alias("side"),
        col("turn").cast("long"),
        coalesce(col("role").cast("string"), lit(template.missing_role)).alias("role"),
        sanitize_text(),
    )


def _compare_sides(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns for each part and compute their common prefix length."""
    sortable_turn = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    agg_exprs = [
        sort_array(collect_set(when(col("side") == side, sortable_turn))).alias(side)
        for side in SIDES
    ]
    return (
        turns.groupBy("conv_id", "part")
        .agg(*agg_exprs)
        .withColumn("shared", _common_prefix_length())
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render long pairs. The prompt ends in the first part where the two sides diverge."""
    divergent_parts = parts.filter("shared < greatest(size(chosen), size(rejected))")
    first_divergence = materialize(
        divergent_parts.groupBy("conv_id").agg(F.min("part").alias("fork")), "forks"
    )
    joined = look_up(parts, first_divergence, key="conv_id")
    rendered = _render_pairs(
        joined.withColumn("shared", expr("if(part > fork, 0, shared)")), template
    )
    has_masks_sql = " AND ".join(f"max(size({side}_mask)) > 0" for side in SIDES)
    pair_flags = rendered.groupBy("conv_id").agg(
        expr("any(has_markers) AS has_markers"),
        expr(f"{has_masks_sql} AND NOT any(has_markers) AS usable"),
    )
    texts = rendered.drop("has_markers", "usable")
    return look_up(texts, materialize(pair_flags, "verdicts"), key="conv_id")


def _common_prefix_length() -> Column:
    is_equal = zip_with(
        *SIDES, lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)
    )
    return array_position(array_append(is_equal, False), False).cast("int") - 1


def _render_pairs(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn.role, lit("\n"))

    def render_turn(turn: Column) -> Column:
        return concat(render_header(turn), turn.text, lit(f"{template.closing}\n"))

    def render_turns(turns: Column) -> Column:
        return array_join(transform(turns, render_turn), "")

    def build_loss_mask(turns: Column) -> Column:
        def build_spans(offsets: Column) -> Column:
            def to_span(turn: Column, i: Column) -> Column:
                start = offsets[i] + length(render_header(turn))
                end = offsets[i + 1] - 1
                is_trained_role = turn.role == template.trained_role
                return when(
                    is_trained_role, struct(start.alias("start"), end.alias("end"))
                )

            return array_compact(transform(turns, to_span))

        lengths = transform(turns, lambda turn: length(render_turn(turn)))
        return bind_once(prefix_sums(lengths), build_spans)

    def contains_marker(turn: Column) -> Column:
        content = concat_ws("\n", turn.role, turn.text)
        return content.contains(template.opening) | content.contains(template.closing)

    completion_cols = []
    for side in SIDES:
        completion = F.slice(side, col("shared") + 1, size(side))
        completion_cols += [
            render_turns(completion).alias(side),
            bind_once(completion, build_loss_mask).alias(f"{side}_mask"),
        ]
    formatted = pairs.select(
        "conv_id",
        "part",
        col("shared").alias("n_prompt_turns"),
        render_turns(F.slice("chosen", 1, col("shared"))).alias("prompt"),
        *completion_cols,
        exists(concat(*SIDES), contains_marker).alias("has_markers"),
    )
    usable_sql = "size(chosen_mask) > 0 AND size(rejected_mask) > 0 AND NOT has_markers"
    return formatted.withColumn("usable", expr(usable_sql))
