"""Tests for the star schema, using eight records with hand-computed expected results."""

from __future__ import annotations

import pytest

from flightstar.operators import ordered
from flightstar.plans.variants import conform_star
from flightstar.schemas import FACT_FOREIGN_KEYS, FLIGHT_FEED_SCHEMA, INPUT_SCHEMAS
from flightstar.sources.lookups import Lookups, get_airline_names, get_known_airports
from flightstar.sources.tables import read_table
from flightstar.star.flights import (
    normalize_feed,
    clean,
    build_detailed_observations,
    extract,
    read_detailed_observations,
)
from flightstar.star.model import build_star
from flightstar.star.requests import cap_requests
from flightstar.star.tables import AircraftIdAssigner
from flightstar.storage import materialize
from tests.builders import make_airport, make_dataframe, record
from tests.compare import assert_same_table, to_sorted_tuples

NEW_YEAR, LEAP_DAY = 1704067200, 1709164800

# Flight ID, origin, destination, airline, registration and time, in ingestion order.
RECORDS = [
    ("f1", "BBB", "AAA", "AA", "R1", NEW_YEAR - 1),
    ("f1", "AAA", "BBB", "AA", "R1", NEW_YEAR),
    ("f2", "AAA", "BBB", "AA", "N/A", NEW_YEAR - 1),
    ("f2", "AAA", "BBB", "AA", "R2", NEW_YEAR - 1),
    ("f3", "N/A", "DDD", "NA", "R3", NEW_YEAR),
    ("f4", "CCC", "N/A", "ZZ", "R1", NEW_YEAR - 1),
    ("f5", "AAA", "XXX", "N/A", "R4", LEAP_DAY),
    ("f6", "AAA", "BBB", "BB", "R5", NEW_YEAR),
]


def build_test_star(spark, compat):
    columns = (
        "origin_airport_iata",
        "destination_airport_iata",
        "airline_iata",
        "registration",
        "time",
    )
    feed = [
        record(seq, flight_id, **dict(zip(columns, values)))
        for seq, (flight_id, *values) in enumerate(RECORDS)
    ]
    airlines = [
        (0, "AA", None, "Alpha Air"),
        (1, "NA", None, "November Air"),
        (2, "BB", None, ""),
    ]
    airports = [
        make_airport(0, "AAA"),
        make_airport(1, "BBB"),
        make_airport(2, "CCC", icao=None),
        make_airport(3, "DDD"),
    ]
    lookups = Lookups(
        get_airline_names(
            make_dataframe(spark, airlines, INPUT_SCHEMAS["airline_lookup"])
        ),
        get_known_airports(
            make_dataframe(spark, airports, INPUT_SCHEMAS["airport_lookup"])
        ),
    )
    details_df = make_dataframe(spark, [], INPUT_SCHEMAS["flight_details"])
    return build_star(
        build_detailed_observations(
            make_dataframe(spark, feed[::-1], FLIGHT_FEED_SCHEMA), details_df
        ),
        lookups,
        compat=compat,
    )


@pytest.fixture(scope="module")
def star(spark):
    return build_test_star(spark, compat=False)


def test_airlines_dim_keeps_unknown_codes_and_literal_na(star):
    assert to_sorted_tuples(
        star["airlines_dim"], "id", "airline_iata", "airline_name"
    ) == [
        (0, "AA", "Alpha Air"),
        (1, "NA", "November Air"),
        (2, "ZZ", None),
        (3, "BB", None),
    ]


def test_airports_dim_excludes_incomplete_rows_and_orders_origins_first(star):
    assert to_sorted_tuples(star["airports_dim"], "id", "airport_iata") == [
        (0, "BBB"),
        (1, "AAA"),
        (2, "DDD"),
    ]


def test_aircraft_attributes_come_from_first_flight(star):
    aircraft_rows = to_sorted_tuples(
        star["aircrafts_dim"], "id", "aircraft_registration", "airline_id"
    )
    assert aircraft_rows == [(0, "R1", 0), (1, "R3", 1), (2, "R4", None), (3, "R5", 3)]


def test_datetime_components_are_extracted_in_utc(star):
    assert to_sorted_tuples(
        star["datetimes_dim"], "id", "year", "month", "day", "hour", "minute", "second"
    ) == [
        (0, 2023, 12, 31, 23, 59, 59),
        (1, 2024, 1, 1, 0, 0, 0),
        (2, 2024, 2, 29, 0, 0, 0),
    ]


def test_fact_rows_with_unmatched_foreign_keys_are_retained(star):
    assert to_sorted_tuples(star["flights_fact"], "flight_id", *FACT_FOREIGN_KEYS) == [
        ("f1", 0, 1, 0, 0),
        ("f3", None, 2, 1, 1),
        ("f4", None, None, 0, 0),
        ("f5", 1, None, 2, 2),
        ("f6", 1, 0, 3, 1),
    ]


def test_compat_mode_has_one_aircraft_per_flight_and_omits_destination_without_origin(
    spark,
):
    star = build_test_star(spark, compat=True)
    assert to_sorted_tuples(star["airports_dim"], "airport_iata") == [
        ("AAA",),
        ("BBB",),
    ]
    assert to_sorted_tuples(
        star["aircrafts_dim"].filter("aircraft_registration = 'R1'"), "id", "airline_id"
    ) == [(0, 0), (2, 2)]
    assert to_sorted_tuples(
        star["flights_fact"], "flight_id", "destination_airport_id", "aircraft_id"
    ) == [
        ("f1", 1, 0),
        ("f3", None, 1),
        ("f4", None, 2),
        ("f5", None, 3),
        ("f6", 0, 4),
    ]


def test_fact_key_assignment_needs_no_extra_shuffle(star):
    assert (
        star["flights_fact"]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hash")
        == 0
    )


def test_conform_star_materializes_facts_with_zstd(star):
    assert {
        path.split(".")[-2] for path in conform_star(star)["flights_fact"].inputFiles()
    } == {"zstd"}


def test_aircraft_ids_are_contiguous_across_partitions_and_skewed_key_is_split(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "PART_ROWS", 50)
    rows = [
        (n % 2, (n - 300) * 9000, "hot" if n % 3 == 1 else f"R{n * n % 401}")
        for n in range(900)
    ]
    schema = {"run": "int", "ingest_seq": "bigint", "aircraft_registration": "string"}
    observations_df = materialize(make_dataframe(spark, rows[::-1], schema))
    ids_by_run = ({}, {})
    assigner = AircraftIdAssigner.of(observations_df, ["run"])
    keyed_df = assigner.with_key(
        observations_df, assigner.store_aircraft(observations_df)
    )
    expected = [
        (seq, ids_by_run[run_id].setdefault(registration, len(ids_by_run[run_id])))
        for run_id, seq, registration in rows
    ]
    assert to_sorted_tuples(keyed_df, "ingest_seq", "aircraft_id") == expected
    assert assigner.parts.blocks.select("run", "_part").distinct().count() == 18


def test_cleaning_is_idempotent_and_commutes_with_details_join(spark, awkward_dir):
    feed_df, details_df = (
        read_table(spark, awkward_dir, name)
        for name in ("flight_feed", "flight_details")
    )
    observations_df = read_detailed_observations(spark, awkward_dir)
    assert_same_table(
        clean(extract(feed_df, details_df)).select(observations_df.columns),
        observations_df,
    )
    assert_same_table(clean(observations_df), observations_df)


def test_null_markers_are_configurable(spark):
    feed_df = make_dataframe(
        spark, [record(0, "n/a"), record(1, "N/A"), record(2, "NA")], FLIGHT_FEED_SCHEMA
    )
    assert to_sorted_tuples(normalize_feed(feed_df), "flight_id") == [
        (None,),
        ("NA",),
        ("n/a",),
    ]
    assert to_sorted_tuples(normalize_feed(feed_df, ["N/A", "n/a"]), "flight_id") == [
        (None,),
        (None,),
        ("NA",),
    ]


def test_cap_requests_handles_limit_inside_ingest_block(spark):
    feed_df = spark.range(200_000).selectExpr(
        "id AS ingest_seq",
        "TIMESTAMP_NTZ '2024-01-01' AS snapshot_ts",
        "if(id < 5, 'E170', 'E190') AS aircraft_type",
    )
    capped_stats_df = (
        cap_requests(feed_df, 70_000)
        .groupBy("aircraft_type", "offered")
        .agg({"ingest_seq": "max", "*": "count"})
    )
    assert to_sorted_tuples(
        capped_stats_df, "aircraft_type", "offered", "count(1)", "max(ingest_seq)"
    ) == [
        ("E170", 5, 5, 4),
        ("E190", 199_995, 70_000, 70_004),
    ]
