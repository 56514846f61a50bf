"""Tests for published output after runs, reruns, failures and late-arriving files."""

from __future__ import annotations

import csv
import gzip
import json
from pathlib import Path

import pytest

from flightstar import plans
from flightstar.plans import runs
from flightstar.plans.runs import run_with_retry
from flightstar.plans.tasks import ExtractionReport, StagingArea, get_csv_target
from flightstar.schemas import STAR_SCHEMAS
from flightstar.sinks.partitioned import partition_overwrite_writer
from flightstar.sinks.star_folder import StarFolder
from flightstar.sources.tables import read_table
from flightstar.star.flights import build_snapshot_filter
from tests.builders import make_airport, write_data_folder, record, run
from tests.compare import assert_same_table, to_sorted_tuples

FIRST = "2024-06-01 12:00"
SECOND = "2024-06-01 12:30"
FEED = [
    record(1, "a"),
    record(2, "b", destination_airport_iata="N/A"),
    record(3, "a", snapshot_ts=run(1)),
]
AIRPORTS = [
    make_airport(0, "AAA", airport=' Field "A", North\n'),
    make_airport(1, "BBB"),
]


@pytest.fixture
def data(spark, tmp_path):
    return write_data_folder(
        tmp_path / "data", flight_feed=FEED, airport_lookup=AIRPORTS
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def get_file_mtimes(output_dir, label, table="*"):
    paths = Path(output_dir).glob(
        f"transformed?data/table={table}/snapshot={label.replace(':', '%3A')}/part-*"
    )
    return {path: path.stat().st_mtime_ns for path in paths}


def read_csv_rows(output_dir, label, table):
    [path] = get_file_mtimes(output_dir, label, table)
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_etl_tasks_run_independently_and_write_plain_csv(spark, data, output, tmp_path):
    staging_dir = str(tmp_path / "staging")
    plans.extract_flights(spark, data, staging_dir)
    plans.transform_star(
        spark,
        write_data_folder(tmp_path / "lookups only", airport_lookup=AIRPORTS),
        staging_dir,
    )
    plans.publish_star_csv(spark, "not read", staging_dir, output)

    assert read_csv_rows(output, FIRST, "flights_fact") == [
        list(STAR_SCHEMAS["flights_fact"]),
        ["90", "30000", "400", "0", "10.0", "20.0", "0", "1", "0", "0"],
        ["90", "30000", "400", "0", "10.0", "20.0", "0", "", "1", "0"],
    ]
    assert read_csv_rows(output, FIRST, "airports_dim")[1][:2] == [
        ' Field "A", North\n',
        "AAA",
    ]
    assert read_csv_rows(output, FIRST, "airlines_dim") == [
        ["airline_name", "airline_iata", "id"],
        ["", "AA", "0"],
    ]
    assert {path.suffixes[-2] for path in Path(staging_dir).glob("flights/part-*")} == {
        ".zstd"
    }


def test_publish_skips_unrequested_snapshots_within_time_range(
    spark, output, tmp_path, monkeypatch
):
    data_dir = write_data_folder(
        tmp_path / "three",
        flight_feed=[record(n, "a", snapshot_ts=run(n)) for n in range(3)],
    )
    feed_df = read_table(spark, data_dir, "flight_feed")
    published_rows = []
    monkeypatch.setattr("flightstar.star.flights.TIME_RANGES", 1)
    monkeypatch.setattr(
        runs,
        "publish_feed",
        lambda df, *_, **__: published_rows.extend(to_sorted_tuples(df, "ingest_seq")),
    )
    runs.publish_snapshots(feed_df.filter("ingest_seq <> 1"), feed_df, data_dir, output)
    assert published_rows == [(0,), (2,)]


def test_extraction_counts_flights_with_missing_or_malformed_details(spark, tmp_path):
    # The second payload is intentionally truncated.
    responses = [(1, "a", "{}"), (2, "b", '{"aircraft_model":'), (3, "b", "{}")]
    details = [
        {
            "detail_seq": seq,
            "snapshot_ts": run(0),
            "flight_id": flight_id,
            "payload": payload,
        }
        for seq, flight_id, payload in responses
    ]
    data_dir = write_data_folder(
        tmp_path,
        flight_feed=[*FEED, record(4, "c", aircraft_type="E170")],
        flight_details=details,
    )
    feed_df, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    report = StagingArea(spark, str(tmp_path / "staging")).extract(
        feed_df, details, fleet=["E190"]
    )
    assert report == ExtractionReport(flights=3, without_details=2)
    assert to_sorted_tuples(spark.read.json(f"{tmp_path}/staging/report")) == [(3, 2)]


def test_rerun_overwrites_only_its_snapshot_even_with_empty_tables(
    spark, data, output, tmp_path
):
    plans.feed_to_star(spark, data, output)
    mtimes_before = get_file_mtimes(output, FIRST)

    corrected_dir = write_data_folder(
        tmp_path / "corrected",
        flight_feed=[record(3, "a", snapshot_ts=run(1), registration=None)],
    )
    assert (
        plans.scheduled_run(
            spark, corrected_dir, output, run_time="2024-06-01T14:30+02:00"
        ).count()
        == 0
    )

    assert all(
        read_csv_rows(output, SECOND, table) == [list(schema)]
        for table, schema in STAR_SCHEMAS.items()
    )
    assert len(mtimes_before) == 5 and get_file_mtimes(output, FIRST) == mtimes_before


def test_run_time_without_records_publishes_nothing(spark, data, output):
    assert plans.scheduled_run(spark, data, output, run_time=run(7)).count() == 0
    assert not get_file_mtimes(output, "*")


def test_feed_to_star_supports_compat_mode(spark, tmp_path):
    feed = [record(seq, f"f{seq}", registration="SAME") for seq in range(4)]
    facts_df = plans.feed_to_star(
        spark, write_data_folder(tmp_path, flight_feed=feed), compat=True
    )
    assert to_sorted_tuples(facts_df, "aircraft_id") == [(0,), (1,), (2,), (3,)]


def test_snapshot_filter_is_pushed_down_to_scan(spark, data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    feed_df = read_table(spark, data, "flight_feed")
    filtered_df = feed_df.filter(
        build_snapshot_filter(feed_df.filter("ingest_seq = 3"))
    )
    pushed_filters = (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("PushedFilters")[2]
    )
    assert (
        "GreaterThanOrEqual(snapshot_ts,2024-06-01T12:30), LessThan(snapshot_ts,2024-06-01T12:31)"
        in pushed_filters
    )
    assert to_sorted_tuples(filtered_df, "ingest_seq") == [(3,)]


def test_writer_splits_only_skewed_partitions_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    skewed_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "if(id < 10, 'small', 'hot') AS snapshot", "xxhash64(id) AS value"
    )
    partition_overwrite_writer(skewed_df, "snapshot").csv(str(tmp_path))
    assert (
        len(list(tmp_path.glob("snapshot=small/part-*")))
        == 1
        < len(list(tmp_path.glob("snapshot=hot/part-*")))
    )


def test_failed_task_is_retried_exactly_once():
    outcomes = iter(
        [OSError("first"), "done", OSError("third"), OSError("fourth"), "never reached"]
    )

    def flaky_task():
        if isinstance(outcome := next(outcomes), Exception):
            raise outcome
        return outcome

    assert run_with_retry("task", flaky_task, 0) == "done"
    with pytest.raises(OSError, match="fourth"):
        run_with_retry("task", flaky_task, 0)


def test_restart_detects_partially_overwritten_snapshot_when_all_tables_exist(
    spark, data, output, tmp_path, monkeypatch
):
    staging_dir = str(tmp_path / "staging")
    plans.extract_flights(spark, data, staging_dir)
    plans.transform_star(spark, data, staging_dir)
    expected_counts = to_sorted_tuples(
        plans.publish_star_csv(spark, data, staging_dir, output),
        "snapshot",
        "table_name",
        "row_count",
    )
    mtimes_before = get_file_mtimes(output, FIRST)

    original_write = StarFolder.write

    def fail_airlines_write(self, load, star, name):
        if name == "airlines_dim":
            raise OSError("storage is down")
        original_write(self, load, star, name)

    replacement_dir = write_data_folder(
        tmp_path / "other",
        flight_feed=[record(n, f"f{n}", snapshot_ts=run(1)) for n in range(5)],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StarFolder, "write", fail_airlines_write)
        plans.scheduled_run(spark, replacement_dir, output, retry_delay_seconds=0)

    restart_df = plans.restart_load(spark, staging_dir, output)
    assert (
        to_sorted_tuples(restart_df, "snapshot", "table_name", "row_count")
        == expected_counts
    )
    assert set(to_sorted_tuples(restart_df, "snapshot", "replayed")) == {
        (FIRST, False),
        (SECOND, True),
    }
    assert get_file_mtimes(output, FIRST) == mtimes_before
    assert (
        get_csv_target(spark, output)
        .unfinished(StagingArea(spark, staging_dir).snapshots())
        .isEmpty()
    )


def test_backfill_is_idempotent_rebuilds_only_affected_snapshot_and_survives_reruns(
    spark, output, tmp_path
):
    # The last line is intentionally malformed.
    json_lines = [
        '{"id":"a","registration":"TOO LATE"}',
        '{"id":"z","registration":"NEW"}',
        '{"id":',
    ]
    landed_lines = [
        {"line_seq": seq, "file_path": f"feed/{SECOND}/E190.jsonl", "line_text": line}
        for seq, line in enumerate(json_lines)
    ]
    data_dir = write_data_folder(
        tmp_path / "late", flight_feed=FEED, landed_lines=landed_lines
    )
    plans.feed_to_star(spark, data_dir, output)
    mtimes_before = get_file_mtimes(output, FIRST)

    for _ in range(2):
        assert to_sorted_tuples(
            plans.backfill_late_files(spark, data_dir, output),
            "aircraft_registration",
            "rebuilt",
        ) == [
            ("NEW", True),
            ("R-a", False),
            ("R-a", True),
            ("R-b", False),
        ]
    assert get_file_mtimes(output, FIRST) == mtimes_before
    assert spark.read.parquet(f"{output}/late_feed").count() == 2
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/quarantine/feed_lines"), "line_text"
    ) == [(json_lines[2],)]
    for job in (plans.scheduled_run, plans.feed_to_star):
        assert ("NEW",) in to_sorted_tuples(
            job(spark, data_dir, output), "aircraft_registration"
        )


def test_archive_is_idempotent_and_publishes_json(spark, data, output):
    first_result = plans.archive_raw_and_json(spark, data, output).toArrow()
    assert_same_table(plans.archive_raw_and_json(spark, data, output), first_result)
    [path] = get_file_mtimes(output, SECOND, "airlines_dim")
    assert json.loads(path.read_text()) == {
        "airline_name": None,
        "airline_iata": "AA",
        "id": 0,
    }
    [path] = get_file_mtimes(output, SECOND, "flights_fact")
    assert list(json.loads(gzip.decompress(path.read_bytes()))) == list(
        STAR_SCHEMAS["flights_fact"]
    )
