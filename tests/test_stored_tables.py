"""Tests for the stored output and idempotency of upserts, deletes, repairs and migrations."""

from __future__ import annotations

from datetime import date

import pytest

from flightstar import plans, quality, warehouse
from flightstar.plans.variants import read_with_schema_check
from flightstar.schemas import PUBLISHED_TABLES
from flightstar.sources.tables import read_published_tables, read_table
from flightstar.warehouse import audits
from flightstar.warehouse.maintenance import find_mismatched_aircraft_keys
from tests.builders import make_airport, write_data_folder, record, run
from tests.compare import assert_same_table, to_sorted_tuples


def test_aircraft_upsert_preserves_ids_and_is_idempotent(spark, tmp_path):
    feed = [
        record(5, "a", registration="B"),
        record(6, "b", registration="A"),
        record(1, "c", registration="C", snapshot_ts=run(48)),
        record(
            2,
            "d",
            registration="A",
            snapshot_ts=run(48),
            airline_iata="ZZ",
            aircraft_code=None,
        ),
    ]
    data_dir = write_data_folder(tmp_path / "data", flight_feed=feed)
    output_dir = str(tmp_path / "output")
    for load_date in (date(2024, 6, 1), "2024-06-02", "2024-06-02", "2024-06-01"):
        aircraft_df = plans.upsert_aircraft_dim(spark, data_dir, output_dir, load_date)
    assert to_sorted_tuples(
        aircraft_df,
        "id",
        "aircraft_registration",
        "airline_iata",
        "aircraft_code",
        "observations",
    ) == [
        (0, "B", "AA", "E190", 1),
        (1, "A", "ZZ", "E190", 2),
        (2, "C", "AA", "E190", 1),
    ]


def test_reloading_date_with_late_records_matches_full_load(spark, tmp_path):
    feed = [
        record(5, "a", aircraft_code=None),
        record(6, "a", snapshot_ts=run(48), aircraft_code=None),
        record(7, "b"),
    ]
    late_records = [
        record(8, "a", snapshot_ts=run(1), aircraft_code="LATE"),
        record(1, "b", registration="TRUE"),
    ]
    output_dir = str(tmp_path / "output")
    complete_dir = write_data_folder(
        tmp_path / "complete", flight_feed=feed + late_records
    )
    for load_date in ("2024-06-02", "2024-06-01"):
        plans.upsert_aircraft_dim(
            spark,
            write_data_folder(tmp_path / "early", flight_feed=feed),
            output_dir,
            load_date,
        )
    aircraft_df = plans.upsert_aircraft_dim(
        spark, complete_dir, output_dir, "2024-06-01"
    )
    assert to_sorted_tuples(
        aircraft_df,
        "id",
        "aircraft_registration",
        "aircraft_code",
        "first_seen",
        "observations",
    ) == [
        (0, "R-a", "LATE", run(0), 3),
        (2, "TRUE", "E190", run(0), 1),
    ]
    assert_same_table(
        aircraft_df.drop("id"),
        plans.upsert_aircraft_dim(spark, complete_dir).drop("id"),
    )


def test_airport_lookup_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        plans.upsert_airport_lookup(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert set(to_sorted_tuples(first_df, "action")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert set(to_sorted_tuples(second_df, "action")) == {("unchanged",)}
    assert_same_table(second_df.drop("action"), first_df.drop("action"))


def test_schema_check_raises_on_type_mismatch(spark, tmp_path):
    spark.range(1).write.parquet(path := str(tmp_path / "table"))
    assert read_with_schema_check(spark, path, {"id": "bigint"}).count() == 1
    with pytest.raises(ValueError, match="declared"):
        read_with_schema_check(spark, path, {"id": "int"})


def test_warehouse_load_passes_audits_and_row_counts_reconcile(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        validation_df = warehouse.load_constrained_warehouse(
            spark, awkward_dir, str(tmp_path)
        )
    accepted_tables = {
        name: spark.read.parquet(f"{tmp_path}/accepted/{name}")
        for name in PUBLISHED_TABLES
    }
    rejected_tables = [
        spark.read.parquet(f"{tmp_path}/quarantine/{name}") for name in PUBLISHED_TABLES
    ]

    assert (
        sum(df.count() for df in (*accepted_tables.values(), *rejected_tables))
        == validation_df.count()
    )
    for audit in (
        audits.find_invalid_primary_keys,
        audits.find_unique_violations,
        audits.find_airlines_without_code,
        audits.find_length_violations,
    ):
        assert not audit(read_published_tables(spark, awkward_dir)).isEmpty()
        assert audit(accepted_tables).isEmpty()
    assert (
        audits.find_orphaned_keys(accepted_tables)
        .filter("column_name <> 'id'")
        .isEmpty()
    )


def test_cascade_delete_leaves_remaining_rows_unchanged(spark, awkward_dir, tmp_path):
    deletes_df = warehouse.cascade_delete(spark, awkward_dir, str(tmp_path))
    assert {cause for (cause,) in to_sorted_tuples(deletes_df, "cause")} == {
        "delisted",
        "origin",
        "destination",
        "no_fact_left",
    }
    for name in ("published_airports", "published_flights", "published_aircrafts"):
        table_deletes_df = deletes_df.filter(deletes_df.table_name == name)
        expected_df = read_table(spark, awkward_dir, name).join(
            table_deletes_df, ["folder", "line_no"], "left_anti"
        )
        assert_same_table(read_table(spark, f"{tmp_path}/surviving", name), expected_df)


def test_aircraft_key_repair_preserves_fact_rows_and_fixes_all_mismatches(
    spark, awkward_dir, tmp_path
):
    assert not warehouse.repair_aircraft_keys(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    published_tables = read_published_tables(spark, awkward_dir)
    repaired_df = read_table(spark, f"{tmp_path}/repaired", "published_flights")
    assert_same_table(
        repaired_df.drop("aircraft_id"),
        published_tables["published_flights"].drop("aircraft_id"),
    )
    assert find_mismatched_aircraft_keys(
        repaired_df, published_tables["published_aircrafts"]
    ).isEmpty()


def test_consolidated_dimensions_have_contiguous_ids_and_valid_airline_foreign_keys(
    spark, awkward_dir, tmp_path
):
    warehouse.consolidate_published_stars(spark, awkward_dir, str(tmp_path))
    dimensions = {
        name: spark.read.parquet(f"{tmp_path}/{name}")
        for name in PUBLISHED_TABLES.values()
        if name != "flights_fact"
    }
    for dim_df in dimensions.values():
        assert to_sorted_tuples(dim_df, "id") == [(i,) for i in range(dim_df.count())]
    referenced_ids = set(
        to_sorted_tuples(
            dimensions["aircrafts_dim"].dropna(subset="airline_id"), "airline_id"
        )
    )
    assert referenced_ids and referenced_ids <= set(
        to_sorted_tuples(dimensions["airlines_dim"], "id")
    )


def test_dropped_records_are_quarantined_unchanged_with_reason(spark, tmp_path):
    feed = [
        record(1, "a", aircraft_type="ZQ72"),
        record(2, "a", registration="N/A"),
        record(3, "a"),
        record(4, "b"),
    ]
    quality.snapshot_reconciliation(
        spark, write_data_folder(tmp_path / "data", flight_feed=feed), str(tmp_path)
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/feed_records")
    assert to_sorted_tuples(quarantined_df, "ingest_seq", "registration", "reason") == [
        (1, "R-a", "other_type"),
        (2, "N/A", "unregistered"),
        (3, "R-a", "duplicates"),
    ]


def test_airport_is_flagged_as_misplaced_when_far_from_departure_positions(
    spark, tmp_path
):
    feed = []
    for i, longitude in enumerate([179.99, -179.99, 180.0]):
        feed.append(
            record(2 * i, f"f{i}", on_ground=1, latitude=-30.0, longitude=longitude)
        )
        feed.append(record(2 * i + 1, f"f{i}", snapshot_ts=run(1)))
    data_dir = write_data_folder(
        tmp_path,
        flight_feed=feed,
        airport_lookup=[make_airport(0, "AAA"), make_airport(1, "BBB")],
    )
    [row] = quality.misplaced_airports(spark, data_dir).collect()
    assert (row.airport_iata, row.far_departures) == ("AAA", 3)
    assert (row.seen_latitude, abs(row.seen_longitude)) == pytest.approx((-30, 180))


def test_single_departure_flags_misplaced_airport(spark, tmp_path):
    feed = [
        record(1, "f", on_ground=1, latitude=-30.0),
        record(2, "f", snapshot_ts=run(1)),
    ]
    data_dir = write_data_folder(
        tmp_path, flight_feed=feed, airport_lookup=[make_airport(0, "AAA")]
    )
    assert to_sorted_tuples(
        quality.misplaced_airports(spark, data_dir), "airport_iata", "departures"
    ) == [("AAA", 1)]
