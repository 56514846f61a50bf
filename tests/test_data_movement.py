"""Tests that jobs avoid unnecessary shuffles of wide rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from flightstar import plans
from flightstar.operators import dedup
from flightstar.operators.ordered import BitmapRankIndex, with_sort_position
from flightstar.plans.tasks import restart_load, stage_star
from flightstar.schemas import FLIGHTS_SCHEMA
from flightstar.sources.tables import read_table
from flightstar.star import tables
from flightstar.star.flights import (
    build_detailed_observations,
    extract,
    extract_sorted_flights,
    build_sorted_observations,
)
from flightstar.storage import materialize
from tests.builders import make_airport, write_data_folder, record
from tests.compare import assert_same_table, get_expected_result, to_sorted_tuples


@pytest.fixture
def data(spark, tmp_path):
    feed = [
        record(1, "a", origin_airport_iata="NEW"),
        record(2, "a"),
        record(3, "b", registration="R"),
    ]
    csv_lines = [
        "iata,icao,airport,latitude,longitude,region_name,country_code",
        "NEW,XNEW,New,1,2,Bay,NA",
    ]
    late_line = {
        "file_path": "feed/2024-06-01 12:00/E190.jsonl",
        "line_text": '{"id": "c", "registration": "R"}',
    }
    return write_data_folder(
        tmp_path / "data",
        flight_feed=feed,
        airport_lookup=[make_airport(0, "AAA"), make_airport(1, "BBB")],
        lookup_lines=[
            {"line_seq": n, "file_name": "airports.csv", "line_text": line}
            for n, line in enumerate(csv_lines)
        ],
        landed_lines=[{"line_seq": 0, **late_line}],
    )


@pytest.fixture
def shuffles_of(spark, monkeypatch):
    """Return a function that counts the shuffles containing a column across the plans of all writes so far."""
    exchange_inputs = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        exchange_inputs.extend(re.findall(r"\) Exchange\nInput (.*)", plan))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return lambda column: sum(
        column in re.findall(r"\w+", columns) for columns in exchange_inputs
    )


def test_atomic_publish_shuffles_measures_once(spark, data, shuffles_of):
    counts = plans.publish_atomically(spark, data)
    assert to_sorted_tuples(
        counts.filter("table_name = 'flights_fact'"), "row_count"
    ) == [(2,)]
    assert shuffles_of("heading") == shuffles_of("aircraft_code") == 1


def test_sorted_observations_match_detailed_observations_with_duplicate_records(
    spark, awkward_dir
):
    feed, details = (
        read_table(spark, awkward_dir, name)
        for name in ("flight_feed", "flight_details")
    )
    assert_same_table(
        build_sorted_observations(feed.union(feed), details),
        build_detailed_observations(feed, details),
    )


def test_ranks_are_contiguous_across_bitmap_words_pages_and_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(50_000).selectExpr(
        "id", "id % 3 AS run", "id % 7 <> 0 AND id DIV 15000 <> 1 AS marked"
    )
    sorted_df = with_sort_position(df, ["run", "id"])
    counts = [0, 0, 0]
    expected = []
    for row_id, run, marked in to_sorted_tuples(df):
        expected.append((row_id, counts[run] if marked else None))
        counts[run] += marked
    assert (
        to_sorted_tuples(
            BitmapRankIndex.of(sorted_df, "position", ["run"], "marked").number(
                sorted_df, "rank"
            ),
            "id",
            "rank",
        )
        == expected
    )


def test_star_is_unchanged_when_keys_exceed_broadcast_limit(
    spark, awkward_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
    assert_same_table(
        plans.feed_to_star(spark, awkward_dir),
        get_expected_result(awkward_dir, "feed_to_star"),
    )


def test_restatement_shuffles_measures_once_per_publish(spark, data, shuffles_of):
    changes = plans.restate_airports(spark, data).filter("change = 'added'")
    assert to_sorted_tuples(changes, "airport_iata", "new_id", "origin_facts") == [
        ("NEW", 0, 1)
    ]
    assert shuffles_of("heading") == 2


def test_staging_shuffles_only_duplicate_flights_for_deduplication(
    spark, data, tmp_path, monkeypatch
):
    dedup_inputs = []
    original_keep_first = dedup.keep_first
    monkeypatch.setattr(
        dedup,
        "keep_first",
        lambda df, *args: dedup_inputs.append(df) or original_keep_first(df, *args),
    )
    counts = restart_load(
        spark, stage_star(spark, data).folder, str(tmp_path / "output")
    )
    assert to_sorted_tuples(
        counts.filter("table_name = 'flights_fact'"), "row_count", "replayed"
    ) == [(2, True)]
    assert [to_sorted_tuples(df, "ingest_seq") for df in dedup_inputs] == [[(1,), (2,)]]


def test_backfill_joins_airport_names_without_shuffling_facts(
    spark, data, shuffles_of, configure
):
    facts = plans.backfill_late_files(spark, data)
    assert shuffles_of("onground") == 2
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert to_sorted_tuples(materialize(facts), "aircraft_id", "rebuilt") == [
        (0, True),
        (1, True),
        (1, True),
    ]
    # The only shuffles are for the joins with the airlines and the rebuilt labels, which Spark would normally auto-broadcast.
    assert shuffles_of("origin_name") == 2


def test_transform_assigns_fact_keys_without_extra_shuffle(
    spark, data, shuffles_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_table(
        plans.transform_star(spark, data), get_expected_result(data, "transform_star")
    )
    # The only shuffle is for sorting the extracted flights.
    assert shuffles_of("heading") == 1


def test_star_from_unsorted_staged_flights_is_listed_without_shuffle(
    spark, awkward_dir, tmp_path, shuffles_of
):
    feed, details = (
        read_table(spark, awkward_dir, name)
        for name in ("flight_feed", "flight_details")
    )
    extract(feed, details).select(*FLIGHTS_SCHEMA).orderBy("flight_id").write.parquet(
        f"{tmp_path}/flights"
    )
    result = materialize(plans.transform_star(spark, awkward_dir, str(tmp_path)))
    assert_same_table(result, get_expected_result(awkward_dir, "transform_star"))
    assert shuffles_of("datetimes_id") == 0


def test_sorted_flights_match_extracted_flights_with_duplicate_records(
    spark, awkward_dir
):
    feed, details = (
        read_table(spark, awkward_dir, name)
        for name in ("flight_feed", "flight_details")
    )
    expected = extract(feed.union(feed), details).drop("detail_seq")
    assert_same_table(
        extract_sorted_flights(feed.union(feed), details).select(expected.columns),
        expected,
    )


def test_ranks_skip_long_ranges_of_excluded_rows(spark):
    sorted_df = with_sort_position(spark.range(10_000), ["id"])
    rank_index = BitmapRankIndex.of(
        sorted_df.filter("id % 700 < 150").selectExpr("*", "true AS marked"),
        "position",
        [],
        "marked",
    )
    expected = list(enumerate(row_id for row_id in range(10_000) if row_id % 700 < 150))
    assert (
        to_sorted_tuples(
            rank_index.number(sorted_df, "rank").filter("rank IS NOT NULL"),
            "rank",
            "id",
        )
        == expected
    )
