"""Mix sources to target weights by capped water-filling, with built-in functions only.

Each source gets its weight's share of a word budget, but at most ``max_epochs`` times its own size;
the excess is shared again by weight until no source is above its cap. All documents of a source
are then taken for its whole epochs, and those with the lowest seeded draws once more, up to the
draw at which the words come nearest to the target. So a source misses its target by at most half a
document, and only that cut-off, not a rank, is needed to treat each document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from ratewright.functions.numeric import sum_columns
from ratewright.llm.columns import (
    WORD_PATTERN,
    pack_rows,
    unique_column_name,
    sanitize_text,
)
from ratewright.operators.joins import join_groups_null_safe
from ratewright.operators.ranking import ascending, add_row_number
from ratewright.sources.workspace import materialize

MAX_EPOCHS = 3.0
SEED = 42

# A source's 64-bit draws are narrowed twice to one of 256 ranges, and only that one is sorted.
_RADIX_SHIFTS = (56, 48, 0)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """(source, weight) with the weights of ``cycle`` dealt to the sources in order, null last."""
    ranked = add_row_number(
        documents.select("source").distinct(), ascending("source"), "rank"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def allocate_budget(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """For every row: doc_id, source, size, source_size, target, copies and taken (in words).

    The budget is ``budget_share`` of all words; if the caps can't hold it, every source stops at
    its cap. ``weights`` is (source, weight). A null source is a source like any other, and one
    without a positive weight gets nothing. A null or empty text has size 0. Rows that are equal in
    id and text have the same draw, and are taken or left together.
    """
    sizes = materialize(documents.select("doc_id", *_sampling_columns(seed)), "sizes")
    quotas = _compute_source_quotas(sizes, weights, budget_share, max_epochs)
    return join_groups_null_safe(sizes, quotas, ["source"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
        (_copy_count() * col("size")).alias("taken"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Each row as often as ``allocate`` takes it, with all its columns.

    The added column ``epoch`` numbers the copies from 1; if that name is taken, it is ``epoch_``.
    """
    sizes = materialize(documents.select(*_sampling_columns(seed)), "sizes")
    quotas = _compute_source_quotas(sizes, weights, budget_share, max_epochs)
    rows = join_groups_null_safe(
        pack_rows(documents, "source", _sampling_hash(seed)), quotas, ["source"]
    )
    epochs = explode(sequence(lit(1), _copy_count())).alias("epoch")
    copies = rows.filter(_copy_count() > 0).select("row", epochs)
    return copies.select(
        "row.*", col("epoch").alias(unique_column_name(documents, "epoch"))
    )


def allocate_capped_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add to (weight, cap) rows the ``target`` min(level × weight, cap) that uses up ``budget``.

    Each pass clamps the sources that overflow and shares the rest anew. It is one aggregate, so
    the sources may be as many as the documents.
    """
    weight, cap = col("weight"), col("cap")
    level, clamped = 0.0, -1
    while True:
        full = level * weight > cap
        now_clamped, spent, open_weight = sources.agg(
            count_if(full), F.sum(when(full, cap)), F.sum(when(~full, weight))
        ).first()
        if now_clamped == clamped or not open_weight:
            return sources.withColumn("target", least(level * weight, cap))
        clamped = now_clamped
        level = max(level, (budget - (spent or 0)) / open_weight)


def _compute_source_quotas(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """For each source: source_size, target, whole_epochs and the last_draw of the extra copies."""
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("the budget and the epochs must not be negative")
    usable = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    totals = join_groups_null_safe(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        usable.groupBy("source").agg(F.sum("weight").cast("double").alias("weight")),
        ["source"],
        "left",
    )
    capped = totals.fillna(0.0, "weight").withColumn(
        "cap", float(max_epochs) * totals.source_size
    )
    sources = materialize(capped, "sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    whole_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = allocate_capped_targets(sources, budget).withColumn(
        "whole_epochs", whole_epochs.cast("int")
    )
    wanted = targets.selectExpr(
        "source", "target - whole_epochs * source_size AS wanted"
    )
    quotas = join_groups_null_safe(
        targets, _find_sampling_cutoffs(sizes, wanted), ["source"], "left"
    )
    return materialize(quotas, "quotas")


def _find_sampling_cutoffs(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The draw up to which each source's documents add up most nearly to its ``wanted`` words."""
    goals = wanted.withColumns({"low": lit(-(2**63)), "high": lit(2**63 - 1)})
    earlier = F.sum("size").over(Window.partitionBy("source").orderBy("low")) - col(
        "size"
    )
    for shift in _RADIX_SHIFTS:
        reaching_the_goal = (
            join_groups_null_safe(sizes, goals.drop("size"), ["source"])
            .filter("draw BETWEEN low AND high")
            .groupBy("source", "wanted", shiftright("draw", shift))
            .agg(
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
                *sum_columns("size"),
            )
            .select(
                "source",
                "low",
                "high",
                "size",
                (col("wanted") - earlier).alias("wanted"),
            )
            .filter("wanted > 0 AND wanted <= size")
        )
        goals = materialize(reaching_the_goal, "ranges")
    return goals.selectExpr(
        "source", "if(2 * wanted >= size, low, try_subtract(low, 1)) AS last_draw"
    )


def _sampling_columns(seed: int) -> list[Column]:
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    return [col("source"), size.alias("size"), _sampling_hash(seed)]


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(f"mix:{seed}"), "doc_id", "text").alias("draw")


def _copy_count() -> Column:
    return expr("whole_epochs + if(draw <= last_draw, 1, 0)")
