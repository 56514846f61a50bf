"""Tests for the generic operators: correctness against brute force and behaviour under key skew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flightstar.operators.backoff import with_peer_statistics
from flightstar.operators.dedup import keep_first, deduplicate_stored, top_n_per_key
from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import (
    RunningAggregate,
    with_dense_ids,
    with_sort_position,
    with_running_aggregates,
)
from tests.builders import make_dataframe
from tests.compare import to_sorted_tuples


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_keep_first_treats_null_as_one_key_and_ignores_storage_order(spark):
    df = make_dataframe(
        spark,
        [("a", 3), (None, 9), ("a", 1), (None, 4), ("b", 2)],
        {"key": "string", "seq": "bigint"},
    )
    assert to_sorted_tuples(keep_first(df.repartition(5), ["key"], "seq")) == [
        (None, 4),
        ("a", 1),
        ("b", 2),
    ]
    assert to_sorted_tuples(
        top_n_per_key(df, ["key"], "seq DESC", 2).filter("key = 'a'")
    ) == [("a", 1, 2), ("a", 3, 1)]


def test_keep_first_partially_deduplicates_hot_key_before_shuffle(spark):
    plan = get_final_plan(
        keep_first(spark.range(1000).selectExpr("id", "id % 2 AS key"), ["key"], "id")
    )
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize("spread", [10**3, 2**20, 2**44, 2**63 - 1])
def test_running_aggregates_match_brute_force_for_any_position_range(spark, spread):
    rng = random.Random(spread)
    positions = {rng.randint(-spread, spread) for _ in range(200)} | {
        -spread - 1,
        spread,
        -1,
        0,
        65535,
        65536,
    }
    rows = [
        (rng.choice("aab"), position, rng.choice([None, *range(50)]))
        for position in positions
    ]
    result = with_running_aggregates(
        make_dataframe(
            spark, rows, {"scope": "string", "position": "bigint", "value": "bigint"}
        ),
        "position",
        ["scope"],
        total=RunningAggregate("sum", "value"),
        highest=RunningAggregate("max", "value"),
        lowest_ahead=RunningAggregate("min", "value", "after"),
    )
    assert result.count() == len(rows)
    for row in result.collect():
        partition_rows = [
            (position, value)
            for scope, position, value in rows
            if scope == row.scope and value is not None
        ]
        preceding = [
            value for position, value in partition_rows if position < row.position
        ]
        following = [
            value for position, value in partition_rows if position > row.position
        ]
        assert (row.total, row.highest) == (
            sum(preceding),
            max(preceding, default=None),
        )
        assert row.lowest_ahead == min(following, default=None)


def test_dense_ids_have_no_gaps_across_full_blocks_and_tiers(spark):
    df = spark.range(300_000).selectExpr(
        "id * 3 AS seq", "id % 2 AS tier", "id DIV 2 + id % 2 * 150000 AS wanted"
    )
    result = with_dense_ids(df, "seq", tiers=["tier"])
    assert tuple(
        result.agg(F.count("*"), F.count_if(F.expr("id = wanted"))).first()
    ) == (300_000, 300_000)


def test_dense_ids_scan_input_only_twice(spark, small_dir):
    result = with_dense_ids(
        spark.read.parquet(f"{small_dir}/flight_feed.parquet"),
        "ingest_seq",
        ["snapshot_ts"],
    )
    assert get_final_plan(result).count("FileScan") == 2


def test_sort_positions_follow_sort_order_and_split_hot_key_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr(
        "if(id % 10 = 0, string(id), 'hot') AS key", "-id AS seq"
    )
    result = to_sorted_tuples(with_sort_position(df, ["key", "seq"]))
    assert [position for _, _, position in result] == sorted(
        {position for _, _, position in result}
    )
    assert len({position >> 33 for key, _, position in result if key == "hot"}) > 4


def test_join_lookup_allows_skew_join_with_aggregated_lookup(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 40_000, 1, 8).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    joined = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined)
    assert joined.filter("count = 36001").count() == 36_001


def test_join_lookup_does_not_match_null_keys(spark):
    df = make_dataframe(spark, [("a",), (None,)], {"key": "string"})
    assert to_sorted_tuples(
        join_lookup(df, df.withColumn("found", F.lit(1)), ["key"])
    ) == [(None, None), ("a", 1)]


def test_join_lookup_matches_int_and_bigint_keys(spark):
    lookup = make_dataframe(
        spark, [(7, "seven"), (2**40, "too wide")], {"key": "bigint", "name": "string"}
    )
    assert to_sorted_tuples(
        join_lookup(make_dataframe(spark, [(7,)], {"key": "int"}), lookup, ["key"])
    ) == [(7, "seven")]


def test_peer_statistics_use_most_specific_group_with_enough_peers(spark):
    schema = {"kind": "string", "size": "int", "value": "int"}
    peers = make_dataframe(
        spark, [("a", 1, 10), ("a", 1, 20), ("a", 2, 30), ("b", 1, 99)], schema
    )
    df = make_dataframe(
        spark,
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        {"kind": "string", "size": "int"},
    )
    result = with_peer_statistics(
        df, peers, [("kind", "size"), ("kind",), ()], {"top": "max(value)"}, min_peers=2
    )
    assert to_sorted_tuples(result) == [
        (None, 1, 2, 99),
        ("a", 1, 0, 20),
        ("a", 2, 1, 30),
        ("b", 1, 2, 99),
    ]


@pytest.mark.parametrize("bitmap_words", [1, 1 << 19])
def test_deduplicate_stored_is_exact_with_null_keys_and_saturated_bitmap(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr("flightstar.operators.dedup.BITMAP_WORDS", bitmap_words)
    rng, first_row_by_key = random.Random(11), {}
    rows = [
        (rng.choice([None, n % 400]), rng.choice([None, n % 400]), n)
        for n in range(1500)
    ]
    for row in rows:
        first_row_by_key.setdefault(row[:2], row)
    deduplicated = deduplicate_stored(
        make_dataframe(spark, rows[::-1], dict.fromkeys("abn", "int")), ["a", "b"], "n"
    )
    assert sorted(to_sorted_tuples(deduplicated), key=lambda row: row[2]) == list(
        first_row_by_key.values()
    )
