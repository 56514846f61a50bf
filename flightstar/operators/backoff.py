"""Peer group statistics that fall back to a coarser grouping when the sample size is too small."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightstar.operators.joins import join_lookup


def with_peer_statistics(
    rows: DataFrame,
    peers: DataFrame,
    levels: Sequence[Sequence[str]],
    statistics_sql: Mapping[str, str],
    min_peers: int,
) -> DataFrame:
    """Add each row's peer group aggregates and `peer_level`, the index in `levels` of the grouping keys used.

    Uses the first level with at least `min_peers` rows. The last level needs only one row, and may have no keys, in
    which case it is a global aggregate.
    """
    fields = ", ".join(
        f"{statistic} AS {name}" for name, statistic in statistics_sql.items()
    )
    enriched = rows
    for level, group_keys in enumerate(levels):
        min_count = min_peers if level < len(levels) - 1 else 1
        agg_sql = f"if(count(*) >= {min_count}, struct({level} AS peer_level, {fields}), NULL) AS _peers{level}"
        group_stats = peers.groupBy(*group_keys).agg(F.expr(agg_sql))
        if group_keys:
            enriched = join_lookup(
                enriched, group_stats.filter(f"_peers{level} IS NOT NULL"), group_keys
            )
        else:
            enriched = enriched.withColumn(f"_peers{level}", group_stats.scalar())
    first_match = F.coalesce(*(f"_peers{level}" for level in range(len(levels))))
    return enriched.withColumn("_peers", first_match).selectExpr(
        *rows.columns, "_peers.*"
    )
