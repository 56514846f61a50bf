"""Streaming tests for late-arriving records, crash recovery and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flightstar.schemas import INPUT_SCHEMAS
from flightstar.sinks.batch_log import BatchLog, KeyedTable
from flightstar.streaming.answers import get_enriched_flights_table
from flightstar.streaming.cleaning import (
    start_cleaning,
    read_stored_observations,
    stream_clean_flights,
)
from flightstar.streaming.crossings import get_zone_events_table
from flightstar.streaming.live import MONITOR_NAMES, follow_feed
from flightstar.streaming.monitors import get_airline_windows_table, latest_positions
from flightstar.streaming.runtime import LandingZone
from flightstar.streaming.sessions import read_duty_sessions
from tests.builders import make_arrow_table, write_data_folder, record, run
from tests.compare import to_sorted_tuples

HOME_ZONE = {"zone_name": "home", "tl_y": 15.0, "tl_x": 15.0, "br_y": 5.0, "br_x": 25.0}


class StreamingHarness:
    """Test harness that writes to a landing folder, runs streams over it and reads their output."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = folder / "landing"
        self.output = folder / "output"
        self.data = write_data_folder(folder / "data", zone_tree=[HOME_ZONE])

    def land(self, *rows, table="flight_feed"):
        folder = self.landing / table
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[table]),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    def catch_up(self, *streams, **options):
        follow_feed(
            self.spark,
            str(self.landing),
            self.data,
            str(self.output),
            streams,
            once=True,
            **options,
        )

    def rows(self, table, *columns):
        table_or_df = table(self.spark, str(self.output))
        return to_sorted_tuples(
            table_or_df.read() if isinstance(table_or_df, KeyedTable) else table_or_df,
            *columns,
        )

    def rows_written(self):
        return sum(
            pq.read_metadata(path).num_rows
            for path in self.output.rglob("part-*.parquet")
        )


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_monitors_apply_late_records_and_ignore_late_duplicates(site):
    before_midnight = run(18)
    midnight = run(24)
    after_midnight = run(30)
    site.land(
        record(1, "f", snapshot_ts=before_midnight, time=1000, latitude=50.0),
        record(2, "f", snapshot_ts=after_midnight, time=1700),
    )
    site.catch_up(*MONITOR_NAMES)
    assert len(site.rows(read_duty_sessions)) == 2
    assert site.rows(get_zone_events_table) == [
        ("f", after_midnight, "home", "enter", before_midnight)
    ]

    site.land(
        record(3, "f", snapshot_ts=midnight, time=1500),
        record(4, "f", snapshot_ts=after_midnight, time=9999),
    )
    site.catch_up(*MONITOR_NAMES)
    assert site.rows(read_duty_sessions) == [
        ("R-f", before_midnight, after_midnight, 3, 3, 1)
    ]
    assert site.rows(get_zone_events_table) == [
        ("f", midnight, "home", "enter", before_midnight)
    ]
    assert site.rows(latest_positions, "ingest_seq", "time") == [(2, 1700)]
    assert site.rows(get_airline_windows_table, "observations") == [(3,)] * 4


@pytest.mark.parametrize(
    ("sink", "step"), [(BatchLog, "append"), (KeyedTable, "replace")]
)
def test_crash_between_write_and_checkpoint_creates_no_duplicates(
    site, monkeypatch, sink, step
):
    site.land(record(1, "f"))
    site.catch_up("sessions")
    site.land(record(2, "f", snapshot_ts=run(1)))
    original_write = getattr(sink, step)

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(sink, step, write_and_crash)
        site.catch_up("sessions")
    site.catch_up("sessions")
    assert site.rows(read_duty_sessions) == [("R-f", run(0), run(1), 2, 2, 1)]


def test_running_stream_deduplicates_flights_with_missing_registration_or_id(
    spark, site
):
    query = start_cleaning(
        spark, LandingZone(str(site.landing), "1 second"), str(site.output)
    )
    try:
        site.land(record(2, "a"), record(1, "a", registration="N/A"), record(3, None))
        query.processAllAvailable()
        site.land(record(4, "a"), record(5, "N/A"), record(6, "a", snapshot_ts=run(1)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        read_stored_observations(spark, str(site.output)), "ingest_seq"
    ) == [(3,), (6,)]


def test_enrichment_handles_details_arriving_before_or_after_flight(site):
    def make_detail_record(detail_seq, flight_id):
        payload = f'{{"aircraft_model":"model {detail_seq}"}}'
        return {
            "detail_seq": detail_seq,
            "snapshot_ts": run(0),
            "flight_id": flight_id,
            "payload": payload,
        }

    site.land(record(1, "early"), record(2, "never"))
    site.land(make_detail_record(1, "late"), table="flight_details")
    site.catch_up("answering")
    assert site.rows(get_enriched_flights_table, "flight_id", "aircraft_model") == [
        ("early", None),
        ("never", None),
    ]

    site.land(record(3, "late"))
    site.land(
        make_detail_record(2, "early"),
        make_detail_record(3, "late"),
        table="flight_details",
    )
    site.catch_up("answering")
    assert site.rows(get_enriched_flights_table, "flight_id", "aircraft_model") == [
        ("early", "model 2"),
        ("late", "model 1"),
        ("never", None),
    ]


def test_late_record_republishes_only_affected_snapshot(site):
    def list_fact_files(minute):
        return list(
            site.output.glob(
                f"transformed_data/table=flights_fact/snapshot=*{minute}/part-*"
            )
        )

    site.land(record(1, "a"), record(2, "a", snapshot_ts=run(1)))
    site.catch_up("publishing")
    files_before = list_fact_files("30")
    site.land(record(3, "b"))
    site.catch_up("publishing")
    assert files_before and list_fact_files("30") == files_before
    assert [len(path.read_text().splitlines()) for path in list_fact_files("00")] == [3]


def test_repeated_replay_ingests_only_new_records(spark, tmp_path):
    feed = [record(1, "a"), record(2, "b"), record(3, "a"), record(4, "c")]
    for feed_size, deliveries, expected_seqs in (
        (2, 5, [1, 2]),
        (4, 1, [1, 2, 4]),
        (4, 1, [1, 2, 4]),
    ):
        data_dir = write_data_folder(tmp_path / "data", flight_feed=feed[:feed_size])
        observations_df = stream_clean_flights(
            spark, data_dir, str(tmp_path / "output"), deliveries
        )
        assert to_sorted_tuples(observations_df, "ingest_seq") == [
            (seq,) for seq in expected_seqs
        ]


def test_replay_ingests_out_of_order_record(spark, tmp_path):
    for ingest_seqs in ([1, 5], [1, 3, 5]):
        data_dir = write_data_folder(
            tmp_path / "data",
            flight_feed=[record(seq, f"f{seq}") for seq in ingest_seqs],
        )
        observations_df = stream_clean_flights(
            spark, data_dir, str(tmp_path / "output"), deliveries=1
        )
        assert to_sorted_tuples(observations_df, "ingest_seq") == [
            (seq,) for seq in ingest_seqs
        ]


def test_write_amplification_is_independent_of_date_partition_size(site):
    site.land(
        *(record(seq, f"f{seq}", airline_iata=f"A{seq % 50}") for seq in range(2000))
    )
    site.catch_up("answering", *MONITOR_NAMES)
    row_count_before = site.rows_written()
    site.land(record(2000, "f0", snapshot_ts=run(1), latitude=50.0))
    site.catch_up("answering", *MONITOR_NAMES)
    # Expect one row each for the observation, enriched flight, position, track point and event; four window rows;
    # and a delete plus an insert for both the session and its leg.
    assert site.rows_written() - row_count_before == 5 + 4 + 4


def test_batch_size_limit_defers_files_and_new_monitor_processes_backlog(site):
    for seq in range(3):
        site.land(record(seq, f"f{seq}"))
    site.catch_up("cleaning", batch_bytes=1)
    assert len(list(site.output.glob("observations/_commits/batch=*"))) == 3
    site.catch_up("latest_positions")
    assert site.rows(latest_positions, "ingest_seq") == [(0,), (1,), (2,)]


def test_unknown_stream_name_raises(site):
    with pytest.raises(ValueError, match="publishing"):
        site.catch_up("nonsense")


def test_batch_is_deduplicated_against_stored_flights_without_join(site, monkeypatch):
    query_plans, original_append = [], BatchLog.append

    def capture_plan_and_append(log, batch_id, batch_df, *args):
        if log.path.endswith("observations"):
            query_plans.append(
                batch_df._jdf.queryExecution().optimizedPlan().toString()
            )
        original_append(log, batch_id, batch_df, *args)

    monkeypatch.setattr(BatchLog, "append", capture_plan_and_append)
    for seq in (2, 1):
        site.land(record(seq, "f"))
        start_cleaning(
            site.spark, LandingZone(str(site.landing), None), str(site.output)
        ).awaitTermination()
    assert to_sorted_tuples(
        read_stored_observations(site.spark, str(site.output)), "ingest_seq"
    ) == [(2,)]
    assert ["Join" in plan for plan in query_plans] == [False, False]
