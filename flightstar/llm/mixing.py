"""Weighted source mixing using only DataFrame operations.

A word budget is allocated to the sources by weight. Each source is capped at `max_epochs` times its size, and the
excess is redistributed to the others. Each source then repeats all its documents once per full epoch, and samples the
remaining partial epoch from the start of a seeded shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightstar.llm.frames import unique_column_name
from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import (
    RunningAggregate,
    with_dense_ids,
    with_sort_position,
    with_running_aggregates,
)
from flightstar.storage import materialize

MIX_COLUMNS = ("size", "source_size", "target", "copies", "taken")

# Null-safe join key, so that documents with a null source join like any others.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


def word_count(text_column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    numbered = with_dense_ids(
        with_sort_position(sources, ["unnamed", "source"]), "position"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return numbered.select(
        "source",
        F.get(weights, (F.col("id") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` word count, computed from its `source_size` and `weight` by water-filling.

    Each iteration clamps the sources that exceed their cap at the current level (words per unit weight), then raises
    the level to redistribute the excess. If the caps sum to less than the budget, every weighted source gets its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_clamped_count = 0.0, -1
    while True:
        exceeds_cap = weight * level > cap
        totals = sources.agg(
            F.count_if(exceeds_cap),
            F.sum(F.when(exceeds_cap, F.col("source_size"))),
            F.sum(F.when(~exceeds_cap, weight)),
        )
        clamped_count, clamped_size, unclamped_weight = totals.first()
        if clamped_count <= prev_clamped_count or not unclamped_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = (budget - max_epochs * (clamped_size or 0)) / unclamped_weight
        prev_clamped_count = clamped_count


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to sample for a budget of `budget_share` times the total word count.

    `weights` has `source` and `weight` columns. Returns the documents with their `size` in words, their source's
    `source_size` and `target`, `copies` and the words `taken`, replacing any existing columns with those names. A
    source's sampled word count is within half its largest document of its target. The mix is deterministic per seed.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a source listed twice
    uses its maximum weight. Null or empty texts have size 0 and are repeated like any other. All rows are included,
    even with a null `doc_id`; rows with the same source and `doc_id` are sampled together. Empty input returns no rows.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sizes = docs.groupBy(
        F.expr(f"{_SOURCE_KEY} AS key"), sample_hash.alias("draw")
    ).agg(F.sum(word_count()).alias("size"))
    shuffled = with_sort_position(materialize(sizes), ["key", "draw"])

    source_weights = weights.groupBy(F.expr(f"{_SOURCE_KEY} AS key")).agg(
        F.expr("max(nanvl(double(weight), 0)) AS weight")
    )
    sources = (
        shuffled.groupBy("key")
        .agg(F.expr("sum(size) AS source_size"))
        .join(source_weights, "key", "left")
    )
    sources = materialize(sources.withColumn("weight", F.expr("greatest(weight, 0D)")))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    full_epochs = F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    targets = water_fill(sources, budget, max_epochs).withColumn("epochs", full_epochs)

    running_totals = join_lookup(
        with_running_aggregates(
            shuffled, "position", ["key"], before=RunningAggregate("sum", "size")
        ),
        targets,
        ["key"],
    )
    partial_epoch = running_totals.filter(
        "before + size / 2 < target - epochs * source_size"
    )
    plans = targets.join(
        partial_epoch.groupBy("key").agg(F.expr("max(draw) AS last_draw")),
        "key",
        "left",
    )

    key_column = unique_column_name(docs, "key")
    plan_column = unique_column_name(docs, "plan")
    plans = materialize(
        plans.selectExpr(
            f"key AS {key_column}",
            f"struct(source_size, target, epochs, last_draw) AS {plan_column}",
        )
    )
    docs_with_size = docs.drop(*MIX_COLUMNS).withColumn("size", word_count())
    planned = docs_with_size.join(
        plans, F.expr(f"{_SOURCE_KEY} = {key_column}"), "left"
    )
    copies = F.col(plan_column).epochs + F.when(
        sample_hash <= F.col(plan_column).last_draw, 1
    ).otherwise(0)
    new_columns = {
        "source_size": F.col(plan_column).source_size,
        "target": F.col(plan_column).target,
        "copies": copies,
    }
    return (
        planned.withColumns(new_columns)
        .withColumn("taken", F.expr("copies * size"))
        .drop(key_column, plan_column)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by the number of copies that `plan_mix` assigns it, dropping any columns in `MIX_COLUMNS`."""
    planned = plan_mix(docs, weights, budget_share, max_epochs, seed)
    return planned.withColumn(
        "copies", F.expr("explode(array_repeat(0, int(copies)))")
    ).drop(*MIX_COLUMNS)
