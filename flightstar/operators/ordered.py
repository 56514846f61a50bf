"""Running aggregates and gap-free IDs over groups of any size.

A standard window processes each group in a single task, and a group here can be a snapshot with a third of all rows,
or the entire history. Instead, rows are split into blocks by the high bits of a unique 64-bit position. A window runs
within each block, and the carry from other blocks is computed recursively from the block totals. Because positions are
unique, no window partition exceeds 2**16 rows or 2**24 totals, regardless of skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightstar.operators.joins import join_lookup
from flightstar.storage import materialize

# Position bits spanned by first- and second-level blocks. The remaining 24 bits form the top level.
BLOCK_BITS = (16, 24)

# Target row count per range partition. Each partition consists of consecutive blocks.
PART_ROWS = 1 << 18

# A bitmap page holds up to 2**6 words of 64 rows each, so its presence mask fits in a single word.
PAGE_BITS = 6

_COMBINE_SQL = {"sum": "{} + {}", "min": "least({}, {})", "max": "greatest({}, {})"}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over strictly preceding or following rows. An empty frame gives 0 for sum and null for min/max."""

    function: Literal["sum", "min", "max"]
    value_sql: str
    side: Literal["before", "after"] = "before"

    def over(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a window expression."""
        direction = "ASC" if self.side == "before" else "DESC"
        partition_by = (
            f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
        )
        order_by = f"ORDER BY {', '.join(f'{column} {direction}' for column in order)}"
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window = f"{self.function}({self.value_sql}) OVER ({partition_by} {order_by} {frame})"
        return F.expr(f"coalesce({window}, 0)" if self.function == "sum" else window)

    def total(self) -> Column:
        """Return the aggregate expression for an entire group."""
        return F.expr(f"{self.function}({self.value_sql})")

    def combine(self, first: str, second: str) -> Column:
        """Merge the partial aggregates in columns `first` and `second`."""
        return F.expr(_COMBINE_SQL[self.function].format(first, second))


@dataclass(frozen=True)
class RangePartitionIndex:
    """A materialized index of bounded-size range partitions per scope, for numbering rows flagged by a boolean column.

    Unlike `with_dense_ids`, numbering keeps each partition's rows co-located, so they can be written by scope without
    another shuffle.
    """

    blocks: DataFrame
    position: str
    scope: Sequence[str]
    marked: str

    @classmethod
    def of(
        cls, rows: DataFrame, position: str, scope: Sequence[str], flag_col: str
    ) -> RangePartitionIndex:
        """Build the index over ranges of `position`, which must meet the requirements of `with_running_aggregates`."""
        totals = rows.groupBy(_block_id(position), *scope).agg(
            F.expr("count(*) AS _size"), F.expr(f"count_if({flag_col}) AS _marked")
        )
        prefix_sums = {
            "_rows": RunningAggregate("sum", "_size"),
            "_before": RunningAggregate("sum", "_marked"),
        }
        offsets = _aggregate_by_block(
            totals, "_block", scope, (), prefix_sums, BLOCK_BITS[1:]
        )
        first_id = f"min(_before) OVER (PARTITION BY {', '.join(['_part', *scope])}) AS _first_id"
        partitions = offsets.withColumn("_part", F.expr(f"_rows DIV {PART_ROWS}"))
        return cls(
            materialize(partitions.selectExpr("_block", *scope, "_part", first_id)),
            position,
            scope,
            flag_col,
        )

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Number flagged rows from 0 within each scope. Unflagged rows get null and may be omitted from the input."""
        joined = join_lookup(
            rows.select("*", _block_id(self.position)),
            self.blocks,
            ["_block", *self.scope],
            "inner",
        )
        offset = RunningAggregate("sum", f"int({self.marked})").over(
            [*self.scope, "_part"], [self.position]
        )
        numbered = joined.withColumn(
            name, F.when(F.col(self.marked), F.col("_first_id") + offset)
        )
        return numbered.drop("_block", "_part", "_first_id")


@dataclass(frozen=True)
class BitmapRankIndex:
    """A materialized bitmap index for numbering rows flagged by a boolean column.

    It uses just over one bit per row, so it can usually be broadcast, which avoids shuffling the rows.
    """

    pages: DataFrame
    position: str
    scope: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, position: str, scope: Sequence[str], flag_col: str
    ) -> BitmapRankIndex:
        """Index all or a subset of the output of `with_sort_position`, whose sort order must start with `scope`."""
        words = rows.groupBy(F.expr(f"shiftright({position}, 6) AS _word"), *scope).agg(
            F.expr(
                f"bit_or(shiftleft(bigint({flag_col}), int({position} & 63))) AS _bits"
            )
        )
        offsets = with_running_aggregates(
            words, "_word", scope, _before=RunningAggregate("sum", "bit_count(_bits)")
        )
        grouped = offsets.groupBy(
            F.expr(f"shiftright(_word, {PAGE_BITS}) AS _page"), *scope
        ).agg(
            F.expr("bit_or(shiftleft(1L, int(_word & 63))) AS _present"),
            F.expr("min(_before) AS _first_id"),
            F.expr("sort_array(collect_list(struct(_word, _bits, _before))) AS _words"),
        )
        relative_offsets = (
            "transform(_words._before, marks -> smallint(marks - _first_id)) AS _before"
        )
        pages = grouped.selectExpr("*", "_words._bits AS _bits", relative_offsets).drop(
            "_words"
        )
        return cls(materialize(pages), position, scope)

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Number flagged rows from 0 within each scope. Unflagged rows get null. Accepts any subset of indexed rows."""
        with_page = rows.selectExpr(
            "*", f"shiftright({self.position}, {6 + PAGE_BITS}) AS _page"
        )
        word_index = f"int(shiftright({self.position}, 6) & 63)"
        bit_index = f"int({self.position} & 63)"
        slot = f"bit_count(_present & ~shiftleft(-1L, {word_index}))"
        rank_sql = f"_first_id + get(_before, {slot}) + bit_count(get(_bits, {slot}) & ~shiftleft(-1L, {bit_index}))"
        is_flagged = f"bit_get(_present, {word_index}) = 1 AND bit_get(get(_bits, {slot}), {bit_index}) = 1"
        row_id = F.expr(f"CASE WHEN {is_flagged} THEN {rank_sql} END AS {name}")
        return join_lookup(
            with_page, self.pages, ["_page", *self.scope], "inner"
        ).select(*rows.columns, row_id)


def with_running_aggregates(
    rows: DataFrame,
    position: str,
    scope: Sequence[str] = (),
    tiers: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by the `scope` columns.

    Rows are ordered by the low-cardinality `tiers` columns and then by `position`, a bigint that is unique within each
    scope and tier. None of these columns may be null.
    """
    return _aggregate_by_block(rows, position, scope, tiers, aggregates, BLOCK_BITS)


def with_dense_ids(
    rows: DataFrame,
    position: str,
    scope: Sequence[str] = (),
    tiers: Sequence[str] = (),
    name: str = "id",
) -> DataFrame:
    """Assign consecutive IDs from 0 within each scope, ordered as in `with_running_aggregates`."""
    return with_running_aggregates(
        rows, position, scope, tiers, **{name: RunningAggregate("sum", "1")}
    )


def with_sort_position(
    rows: DataFrame,
    order: Sequence[str],
    name: str = "position",
    compression: str | None = None,
) -> DataFrame:
    """Sort by `order` and add a unique, monotonically increasing bigint, with gaps only before multiples of 2**33.

    The sort is range-partitioned on all sort columns, so a skewed leading key spreads over many tasks. The result is
    materialized because recomputing the sort would sample different range boundaries and change the positions.
    """
    return materialize(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()),
        compression,
    )


def _block_id(position: str) -> Column:
    return F.expr(f"coalesce(shiftright({position}, {BLOCK_BITS[0]}), 0) AS _block")


def _aggregate_by_block(
    rows: DataFrame,
    position: str,
    scope: Sequence[str],
    tiers: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    block_bits: Sequence[int],
) -> DataFrame:
    if not block_bits:
        return rows.withColumns(
            {
                name: agg.over(scope, [*tiers, position])
                for name, agg in aggregates.items()
            }
        )

    block_col = f"_block{len(block_bits)}"
    keys = [block_col, *scope, *tiers]
    # A nullable block ID would add a separate null filter to each branch, preventing Spark from reusing their shuffles.
    with_block = rows.selectExpr(
        "*", f"coalesce(shiftright({position}, {block_bits[0]}), 0) AS {block_col}"
    )
    intra_block = _aggregate_by_block(with_block, position, keys, (), aggregates, ())

    totals = with_block.groupBy(*keys).agg(
        *(agg.total().alias(f"_total_{name}") for name, agg in aggregates.items())
    )
    carries = {
        f"_carry_{name}": replace(agg, value_sql=f"_total_{name}")
        for name, agg in aggregates.items()
    }
    inter_block = _aggregate_by_block(
        totals, block_col, scope, tiers, carries, block_bits[1:]
    ).selectExpr(*keys, *carries)

    combined = {
        name: agg.combine(name, f"_carry_{name}") for name, agg in aggregates.items()
    }
    return (
        intra_block.join(inter_block, keys)
        .withColumns(combined)
        .drop(block_col, *carries)
    )
