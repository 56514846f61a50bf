"""Transforming feed records into flights, and flights into observations.

A *flight* row is a feed record for a fleet aircraft type, using the star schema's column names. An *observation* is a
flight row that remains after cleaning. Observations are unique by snapshot and flight id, so a window partitioned by
flight id has at most one row per collection run. This bound does not apply to registrations, which many flights can
share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.text import MISSING_VALUE
from flightstar.functions.times import parse_snapshot_label, snapshot_label
from flightstar.operators.dedup import keep_first, deduplicate_stored
from flightstar.operators.joins import join_lookup
from flightstar.operators.ordered import with_dense_ids
from flightstar.operators.sets import union_all
from flightstar.schemas import FLIGHTS_SCHEMA, Schema
from flightstar.sources.details import AIRCRAFT_DETAIL_FIELDS, parse_responses
from flightstar.sources.tables import read_table
from flightstar.storage import materialize

# The ICAO designators of the aircraft types that are collected.
FLEET_TYPES = ("E170", "E75L", "E75S", "E190", "E290", "E195", "E295", "E135", "E145")

# Maps feed column names to flight table column names.
FLIGHT_COLUMN_RENAMES = {
    "id": "flight_id",
    "origin_airport_iata": "origin_airport",
    "destination_airport_iata": "destination_airport",
    "on_ground": "onground",
    "registration": "aircraft_registration",
}

SNAPSHOT_SCOPE = ("snapshot_ts",)
FLIGHT_KEY = ["flight_id", "snapshot_ts"]

TIME_RANGES = 32


def is_in_fleet(fleet: Sequence[str] = FLEET_TYPES) -> Column:
    """Return a predicate that matches records collected for one of the fleet's aircraft types."""
    return F.col("aircraft_type").isin(*fleet)


def normalize_feed(
    feed: DataFrame, null_values: Sequence[str] = (MISSING_VALUE,)
) -> DataFrame:
    """Rename feed columns and replace `null_values` with null in every string column."""
    return feed.withColumnsRenamed(FLIGHT_COLUMN_RENAMES).replace(
        list(null_values), None
    )


def get_fleet_flights(feed: DataFrame, fleet: Sequence[str] = FLEET_TYPES) -> DataFrame:
    """Return the flight rows of a batch or streaming feed, including duplicates."""
    return normalize_feed(feed.filter(is_in_fleet(fleet)))


def get_snapshots(feed: DataFrame) -> DataFrame:
    """Return the feed's distinct snapshot timestamps, including those with only non-fleet records."""
    return feed.select("snapshot_ts").distinct()


def build_snapshot_filter(snapshots: DataFrame) -> Column:
    """Build a `snapshot_ts` predicate that supports pushdown and covers the full minute of each given snapshot.

    It uses at most `TIME_RANGES` ranges. With more snapshots than that, it also matches some timestamps between them.
    """
    minutes = snapshots.select(
        parse_snapshot_label(snapshot_label()).alias("minute")
    ).distinct()
    grouped = minutes.withColumn(
        "range", F.expr(f"ntile({TIME_RANGES}) OVER (ORDER BY minute)")
    ).groupBy("range")
    range_predicates = (
        f"snapshot_ts >= TIMESTAMP_NTZ '{first}' AND snapshot_ts < TIMESTAMP_NTZ '{last}' + INTERVAL 1 MINUTE"
        for _, first, last in grouped.agg(
            F.expr("string(min(minute))"), F.expr("string(max(minute))")
        ).collect()
    )
    return F.expr(" OR ".join(range_predicates) or "false")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep the first response received per flight and snapshot, regardless of its parse status."""
    return keep_first(
        responses.filter("flight_id IS NOT NULL"), FLIGHT_KEY, "detail_seq"
    )


def extract(
    feed: DataFrame,
    details: DataFrame,
    fleet: Sequence[str] = FLEET_TYPES,
    members: Schema = AIRCRAFT_DETAIL_FIELDS,
) -> DataFrame:
    """Enrich flight rows with their response's fields and `status`. Flights without a valid response are kept."""
    return join_lookup(
        get_fleet_flights(feed, fleet),
        deduplicate_responses(parse_responses(details, members)),
        FLIGHT_KEY,
    )


def extract_sorted_flights(
    feed: DataFrame, details: DataFrame, fleet: Sequence[str] = FLEET_TYPES
) -> DataFrame:
    """Return the rows of `extract` in snapshot and ingestion order, shuffling the wide rows only once.

    Responses are joined to the flight keys only. The resulting narrow detail rows are unioned with the flight rows, so
    that a window can copy their fields onto the matching flight.
    """
    flights = get_fleet_flights(feed, fleet)
    sort_keys = [*SNAPSHOT_SCOPE, "ingest_seq"]
    keys = [*sort_keys, "flight_id"]
    response_columns = ["status", *AIRCRAFT_DETAIL_FIELDS]
    detail_rows = join_lookup(
        flights.select(*keys),
        deduplicate_responses(parse_responses(details, AIRCRAFT_DETAIL_FIELDS)),
        FLIGHT_KEY,
        "inner",
    )
    combined = union_all(
        [flights, detail_rows.select(*keys, *response_columns)]
    ).repartitionByRange(*sort_keys)
    window_columns = {
        name: F.expr(f"first({name}, true) OVER (PARTITION BY {', '.join(keys)})")
        for name in response_columns
    }
    enriched = (
        combined.withColumns({"is_record": F.isnull("status"), **window_columns})
        .filter("is_record")
        .drop("is_record")
    )
    return enriched.sortWithinPartitions(*sort_keys)


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Keep the first ingested row per flight and snapshot. Null ids are treated as one flight."""
    return keep_first(flights, FLIGHT_KEY, "ingest_seq")


def clean(flights: DataFrame) -> DataFrame:
    """Deduplicate flight rows into observations. A flight is dropped entirely if its first row has no registration."""
    return deduplicate_flights(flights).filter("aircraft_registration IS NOT NULL")


def clean_stored_flights(flights: DataFrame) -> DataFrame:
    """Return the rows of `clean` for input that is cheap to rescan, shuffling only potential duplicates."""
    return deduplicate_stored(flights, FLIGHT_KEY, "ingest_seq").filter(
        "aircraft_registration IS NOT NULL"
    )


def build_detailed_observations(
    feed: DataFrame, details: DataFrame, fleet: Sequence[str] = FLEET_TYPES
) -> DataFrame:
    """Return the rows of `clean(extract(...))`, shuffling each input only once.

    After deduplication, both sides are unique on the join key and already partitioned by it.
    """
    responses = deduplicate_responses(parse_responses(details, AIRCRAFT_DETAIL_FIELDS))
    return (
        clean(get_fleet_flights(feed, fleet))
        .join(responses, FLIGHT_KEY, "left")
        .selectExpr(*FLIGHTS_SCHEMA)
    )


def build_sorted_observations(
    feed: DataFrame, details: DataFrame, fleet: Sequence[str] = FLEET_TYPES
) -> DataFrame:
    """Return the rows of `build_detailed_observations` in snapshot and ingestion order, shuffling the wide rows once.

    Each flight's first record and its response are identified from the keys alone. This produces a narrow marker row
    that carries the detail fields and sorts directly before the record. Records with no preceding marker are duplicates.
    """
    flights = get_fleet_flights(feed, fleet)
    sort_keys = [*SNAPSHOT_SCOPE, "ingest_seq"]
    first_keys = flights.groupBy(*FLIGHT_KEY).agg(
        F.expr("min(ingest_seq) AS ingest_seq")
    )
    enriched_keys = first_keys.join(
        deduplicate_responses(parse_responses(details, AIRCRAFT_DETAIL_FIELDS)),
        FLIGHT_KEY,
        "left",
    )
    markers = enriched_keys.select(*sort_keys, *AIRCRAFT_DETAIL_FIELDS)
    records = flights.filter("aircraft_registration IS NOT NULL")
    window_sql = f"OVER (PARTITION BY {', '.join(sort_keys)} ORDER BY aircraft_registration NULLS FIRST)"
    window_columns = {
        name: F.expr(f"lag({name}) {window_sql}") for name in AIRCRAFT_DETAIL_FIELDS
    }
    window_columns["follows_note"] = F.expr(
        f"lag(aircraft_registration, 1, '') {window_sql} IS NULL"
    )
    combined = (
        union_all([records, markers])
        .repartitionByRange(*sort_keys)
        .withColumns(window_columns)
    )
    return combined.filter(
        "follows_note AND aircraft_registration IS NOT NULL"
    ).selectExpr(*FLIGHTS_SCHEMA)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations from the stored feed, without the two fields that come from detail responses."""
    return clean(get_fleet_flights(read_table(spark, data_dir, "flight_feed")))


def read_detailed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations from the stored feed, enriched with aircraft model and country."""
    feed, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    return build_detailed_observations(feed, details)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot's flights, drop those without a registration, and number the rest in ingestion order."""
    # Deduplicate and number a narrow projection so that the wide rows are shuffled only once.
    projected = read_detailed_observations(spark, data_dir).select(
        "snapshot_ts", "ingest_seq", *AIRCRAFT_DETAIL_FIELDS
    )
    numbered = with_dense_ids(
        materialize(projected), "ingest_seq", SNAPSHOT_SCOPE, name="row_no"
    ).drop("snapshot_ts")
    flights = get_fleet_flights(read_table(spark, data_dir, "flight_feed"))
    return flights.join(numbered, "ingest_seq").selectExpr(*FLIGHTS_SCHEMA, "row_no")
