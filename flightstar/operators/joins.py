"""Many-to-one joins that tolerate key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table on the join keys in `on`. Null keys never match.

    Spark broadcasts the lookup if it is below the broadcast threshold, and otherwise shuffles both sides and splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, but a lookup just grouped by the
    join key would reuse its partitioning. Adding the key hash to the join keys forces a new shuffle.
    """
    # Cast both sides to the same types, since equal values of different types can hash differently.
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in on)}) AS _key_hash"
    joined = rows.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), ["_key_hash", *on], how
    )
    return joined.drop("_key_hash")


def resolve_surrogate_key(
    rows: DataFrame,
    dimension: DataFrame,
    scope: Sequence[str],
    *,
    value: str,
    natural_key: str,
    key: str,
) -> DataFrame:
    """Add the surrogate key column `key` by matching `value` to the dimension's `natural_key`; null if unmatched."""
    key_lookup = dimension.selectExpr(
        *scope, f"{natural_key} AS {value}", f"id AS {key}"
    )
    return join_lookup(rows, key_lookup, [*scope, value])


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    scope: Sequence[str],
    key: str,
    *columns_sql: str,
) -> DataFrame:
    """Left join dimension attributes on the foreign key `key`. Unmatched rows get nulls."""
    return join_lookup(
        rows, dimension.selectExpr(*scope, f"id AS {key}", *columns_sql), [*scope, key]
    )
