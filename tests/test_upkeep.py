"""Tests for atomic republishing, compaction, restatement and output auditing. Corrupt files are synthetic test data."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from flightstar import plans
from flightstar.plans import checking
from flightstar.plans.variants import WAREHOUSE_SCHEMAS
from flightstar.sinks import star_folder
from flightstar.sinks.star_versions import VersionedStarFolder
from tests.builders import make_airport, write_data_folder, make_dataframe, record, run
from tests.compare import to_sorted_tuples

NOON = "2024-06-01 12:00"
HALF_PAST = "2024-06-01 12:30"
NEXT_DAY = "2024-06-02 12:00"
FEED = [
    record(1, "a", origin_airport_iata="NEW"),
    record(2, "b", snapshot_ts=run(1)),
    record(3, "c", snapshot_ts=run(48), destination_airport_iata="CCC"),
]
AIRPORTS = [make_airport(0, "AAA"), make_airport(1, "BBB"), make_airport(2, "CCC")]
UPDATED_AIRPORT_LINES = [
    "iata,icao,airport,latitude,longitude,region_name,country_code",
    "NEW,XNEW,New,1,2,Bay,NA",
    "CCC,,Moved,,,,",
]


@pytest.fixture
def data(spark, tmp_path):
    lines = [
        {"line_seq": n, "file_name": "airports.csv", "line_text": text}
        for n, text in enumerate(UPDATED_AIRPORT_LINES)
    ]
    return write_data_folder(
        tmp_path / "data", flight_feed=FEED, airport_lookup=AIRPORTS, lookup_lines=lines
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def files(output, pattern="**/part-*"):
    return {path: path.stat().st_mtime_ns for path in Path(output).glob(pattern)}


def test_readers_see_previous_version_until_publish_retry_succeeds(
    spark, data, output, tmp_path, monkeypatch
):
    old_inventory = to_sorted_tuples(plans.publish_atomically(spark, data, output))
    old_files = files(output)
    updated_data = write_data_folder(
        tmp_path / "grown",
        flight_feed=[FEED[0], record(4, "d"), record(5, "e", snapshot_ts=run(2))],
    )
    original_write = VersionedStarFolder.write

    def fail_on_airlines_write(self, attempt, star, name):
        original_write(self, attempt, star, name)
        if name == "airlines_dim":
            for path in files(output, "versions/table=airlines_dim/attempt=2/*/part-*"):
                path.write_bytes(b'half "writ')
            raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="down"):
        patch.setattr(VersionedStarFolder, "write", fail_on_airlines_write)
        plans.publish_atomically(spark, updated_data, output, version=2)
    assert (
        to_sorted_tuples(VersionedStarFolder(spark, f"{output}/versions").inventory())
        == old_inventory
    )

    new_inventory_df = plans.publish_atomically(spark, updated_data, output, version=2)
    fact_versions = to_sorted_tuples(
        new_inventory_df.where("table_name = 'flights_fact'"),
        "snapshot",
        "version",
        "row_count",
    )
    assert fact_versions == [
        (NOON, 2, 2),
        (HALF_PAST, 1, 1),
        ("2024-06-01 13:00", 2, 1),
        (NEXT_DAY, 1, 1),
    ]
    files_after_retry = files(output)
    plans.publish_atomically(spark, updated_data, output, version=2)
    assert (
        files(output) == files_after_retry
        and old_files.items() <= files_after_retry.items()
    )


def test_compaction_is_verified_idempotent_and_superseded_by_newer_load(
    spark, data, output, tmp_path, monkeypatch
):
    def compact(cut_off=None):
        return to_sorted_tuples(
            plans.compact_history(spark, output, cut_off),
            "snapshot",
            "aircraft_registration",
            "compacted",
        )

    plans.feed_to_star(spark, data, output)
    original_writer = star_folder.into_partitions
    with monkeypatch.context() as patch, pytest.raises(OSError, match="differs"):
        patch.setattr(
            star_folder,
            "into_partitions",
            lambda df, *partition_cols, order: original_writer(
                df.limit(1), *partition_cols, order=order
            ),
        )
        compact()

    expected = [(NOON, "R-a", True), (HALF_PAST, "R-b", True), (NEXT_DAY, "R-c", False)]
    assert (
        compact() == expected
        and len(files(output, "*/compacted/*/run=2/date=*/part-*")) == 5
    )
    for superseded_file in files(output, "*/table=*/snapshot=2024-06-01*/part-*"):
        superseded_file.write_bytes(b"no longer read")
    files_before = files(output)
    assert compact() == expected and files(output) == files_before

    plans.scheduled_run(
        spark,
        write_data_folder(tmp_path / "newer", flight_feed=[record(9, "z")]),
        output,
    )
    assert compact(cut_off="2024-06-01") == [(NOON, "R-z", False), *expected[1:]]
    assert compact() == [(NOON, "R-z", True), *expected[1:]]


def test_restatement_rewrites_only_affected_snapshots_and_persists_across_runs(
    spark, data, output
):
    plans.feed_to_star(spark, data, output)
    unaffected_files = files(output, "*/table=*/snapshot=*30/part-*")
    assert to_sorted_tuples(plans.restate_airports(spark, data, output)) == [
        (NOON, "BBB", "renumbered", 0, 1, "BBB Field", 0, 1),
        (NOON, "NEW", "added", None, 0, "New", 1, 0),
        (NEXT_DAY, "CCC", "changed", 1, 1, "Moved", 0, 1),
    ]
    assert (
        len(unaffected_files) == 5
        and files(output, "*/table=*/snapshot=*30/part-*") == unaffected_files
    )
    assert to_sorted_tuples(
        plans.scheduled_run(spark, data, output), "destination_name"
    ) == [("Moved",)]
    assert plans.restate_airports(spark, data, output).isEmpty()


def test_audit_detects_violations_injected_into_stored_files(spark, data, output):
    clean_report = plans.publish_and_audit(spark, data, output).toPandas()
    assert (
        len(clean_report) == 3 * 29
        and clean_report.checked_rows.all()
        and not clean_report.bad_rows.any()
    )

    [path] = files(output, "*/table=airlines_dim/snapshot=*30/part-*")
    path.with_name("part-planted.csv").write_text(
        "airline_name,airline_iata,id\nTwin,LONG,0\nNameless,,5\n"
    )
    files_before = files(output)
    assert to_sorted_tuples(
        plans.audit_output(spark, output).where("bad_rows > 0")
    ) == [
        (HALF_PAST, "airlines_dim", "airline_iata", "length", 3, 1, "LONG"),
        (HALF_PAST, "airlines_dim", "airline_iata", "not_null", 3, 1, None),
        (HALF_PAST, "airlines_dim", "id", "primary_key", 3, 2, "0"),
    ]
    assert files(output) == files_before


def test_audit_partition_count_scales_with_value_count(spark, monkeypatch):
    monkeypatch.setattr(checking, "VALUES_PER_TASK", 1)
    rows = [{"snapshot": NOON, "id": row_id} for row_id in range(200)]
    tables = {
        name: make_dataframe(spark, rows, {"snapshot": "string", **columns})
        for name, columns in WAREHOUSE_SCHEMAS.items()
    }
    report_df = checking.validate_star(
        tables, tables, make_dataframe(spark, [(NOON,)], {"snapshot": "string"})
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == [str(6 * 200 + 1)]


def test_compacted_fact_files_use_zstd_compression(spark, data, output):
    plans.compact_star_history(spark, data, output)
    assert {
        path.suffixes[-2]
        for path in files(output, "**/compacted/flights_fact/**/part-*")
    } == {".zstd"}
