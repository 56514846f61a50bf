"""Deduplication and top-N selection that are deterministic, unlike `dropDuplicates`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightstar.storage import materialize

# Maximum number of 64-bit words in the duplicate-key bitmap, regardless of table size.
BITMAP_WORDS = 1 << 19


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_sql: str,
    count: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `count` rows per key, with their 1-based rank in `rank_col`.

    Spark also applies small rank limits before the shuffle, so each task shuffles at most `count` rows for a hot key.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_sql})"
    )
    return rows.withColumn(rank_col, rank).filter(f"{rank_col} <= {count}")


def keep_first(rows: DataFrame, keys: Sequence[str], order_sql: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order_sql` order. Null keys are treated as equal."""
    return top_n_per_key(rows, keys, order_sql, 1, "_place").drop("_place")


def deduplicate_stored(
    rows: DataFrame, keys: Sequence[str], order_sql: str
) -> DataFrame:
    """Deduplicate like `keep_first`, optimised for a stored table with wide rows and few duplicates.

    Key hashes are counted eagerly, and duplicate hashes are recorded in a bounded-size bitmap. Rows whose bit is unset
    have a unique key and skip the shuffle. The rest are compared by exact key, so hash collisions are harmless.
    """
    key_hash = F.xxhash64(*keys)

    def word_index(hash_col: Column) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), F.lit(BITMAP_WORDS)).alias("_word")

    def bit_mask(hash_col: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hash_col.bitwiseAND(63).cast("int")
        )

    duplicates = rows.groupBy(key_hash.alias("hash")).count().filter("count > 1")
    bitmap = materialize(
        duplicates.groupBy(word_index(F.col("hash"))).agg(
            F.bit_or(bit_mask(F.col("hash"))).alias("_bits")
        )
    )
    joined = rows.select("*", word_index(key_hash)).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_unique = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask(key_hash)) == 0
    deduplicated = keep_first(
        joined.filter(~is_unique).select(*rows.columns), keys, order_sql
    )
    return joined.filter(is_unique).select(*rows.columns).union(deduplicated)
