"""Tests for raw file imports and the CLI. The malformed lines in these files are synthetic test data."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest

from flightstar import sources
from flightstar.cli import build_parser, discover_jobs, main
from flightstar.plans import import_files, ingest_and_publish, scheduled_run
from flightstar.plans.runs import read_published_facts
from flightstar.plans.tasks import get_csv_target
from flightstar.schemas import STAR_SCHEMAS
from flightstar.sinks.star_folder import StarFolder
from flightstar.sources.files import FolderInbox, LineInbox
from flightstar.sources.tables import read_table
from tests.builders import write_data_folder, run
from tests.compare import assert_same_table, to_sorted_tuples

BOUNDING_BOX = {"tl_y": 4, "tl_x": 1, "br_y": 2, "br_x": 3}
PAYLOAD = '{\n"aircraft_model": "M"\n}'
FILES = {
    "feed/2024-06-01 12:00/E190.jsonl": '{"id":"b","registration":"R2"}\nbroken\n{"id":"a","altitude":"N/A"}\n',
    "feed/2024-06-01 12:30/E170.jsonl": '{"id":"c"}',
    "feed/2024-06-01 12:30/E190.jsonl.part": '{"id":"unfinished"}',
    "old/feed/2024-06-01 12:30/E190.jsonl": '{"id":"elsewhere"}',
    "details/2024-06-01 12:00/answers.jsonl": json.dumps(
        {"flight_id": "a+b", "payload": PAYLOAD}
    ),
    "airlines.csv": 'iata_code,icao_code,name,alias\nNA,," Über, ""Air""",\r\ntoo,few',
    "airports.csv": "latitude,iata,height\n1.5,AAA,7\n",
    "zones.json": json.dumps(
        {
            "a": BOUNDING_BOX
            | {"subzones": {"b": BOUNDING_BOX | {"subzones": {"c": BOUNDING_BOX}}}},
            "d": BOUNDING_BOX,
        },
        indent=2,
    ),
    "transformed_data/2023-12-30 18:06/aircrafts_dim.csv": ",".join(
        STAR_SCHEMAS["aircrafts_dim"]
    )
    + '\n0,R1,"two, parts",E170,7.0\n\n1,R2,,E190,\n',
}


def land(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    data_dir = str(tmp_path_factory.mktemp("imported"))
    land(source_dir, FILES)
    assert (
        import_files(spark, str(source_dir), data_dir)
        .filter("table_name = 'flight_feed' AND status = 'ok'")
        .count()
        == 3
    )
    return str(source_dir), data_dir


@pytest.fixture
def imported(spark, folders):
    return lambda name, *columns: to_sorted_tuples(
        read_table(spark, folders[1], name), *columns
    )


def test_feed_import_preserves_order_and_adds_path_metadata(imported):
    records = imported(
        "flight_feed", "ingest_seq", "snapshot_ts", "aircraft_type", "id"
    )
    assert [row[1:] for row in records] == [
        (run(0), "E190", "b"),
        (run(0), "E190", "a"),
        (run(1), "E170", "c"),
    ]


def test_single_snapshot_run_prunes_other_partitions(spark, folders, tmp_path):
    data_dir = shutil.copytree(folders[1], tmp_path / "data")
    [other_snapshot_file] = data_dir.glob("flight_feed.parquet/*12%3A30*/*/part-*")
    other_snapshot_file.write_bytes(b"spoilt for the test")
    facts = scheduled_run(spark, str(data_dir), run_time=run(0), retry_delay_seconds=0)
    assert to_sorted_tuples(facts, "snapshot", "aircraft_registration") == [
        ("2024-06-01 12:00", "R2")
    ]


def test_payloads_are_imported_unchanged(imported):
    assert imported("flight_details", "snapshot_ts", "flight_id", "payload") == [
        (run(0), "a+b", PAYLOAD)
    ]


def test_lookup_import_maps_columns_by_header_and_preserves_text(imported):
    assert imported("airline_lookup", "iata_code", "name", "alias") == [
        ("NA", ' Über, "Air"', None)
    ]
    assert imported("airport_lookup", "iata", "latitude", "longitude") == [
        ("AAA", 1.5, None)
    ]


def test_published_files_are_imported_with_folder_line_number_and_integer_keys(
    imported,
):
    assert imported("published_aircrafts") == [
        ("2023-12-30 18:06", 2, 0, "R1", "two, parts", "E170", 7),
        ("2023-12-30 18:06", 4, 1, "R2", None, "E190", None),
    ]
    assert imported("published_flights") == []


def test_zone_import_preserves_hierarchy(spark, folders):
    zones = to_sorted_tuples(
        sources.flatten_zones(spark, folders[1]), "zone_path", "north", "is_leaf"
    )
    assert zones == [
        ("a", 4.0, False),
        ("a/b", 4.0, False),
        ("a/b/c", 4.0, True),
        ("d", 4.0, True),
    ]


def test_malformed_lines_are_quarantined_with_file_path(spark, folders):
    quarantined = to_sorted_tuples(
        spark.read.parquet(f"{folders[1]}/quarantine/lines"),
        "file_path",
        "status",
        "line_text",
    )
    assert quarantined == [
        ("airlines.csv", "malformed", "too,few"),
        ("feed/2024-06-01 12:00/E190.jsonl", "malformed", "broken"),
    ]


def test_import_is_idempotent(spark, folders):
    paths_before = sorted(Path(folders[1]).rglob("*"))
    assert (
        import_files(spark, *folders).count() == 14
        and sorted(Path(folders[1]).rglob("*")) == paths_before
    )


def test_import_refuses_to_modify_externally_created_tables(spark, folders, tmp_path):
    with pytest.raises(ValueError, match="not made by importing"):
        import_files(spark, folders[0], write_data_folder(tmp_path))


def test_ingest_processes_files_once_recovers_from_failure_and_preserves_other_snapshots(
    spark, tmp_path, monkeypatch
):
    inbox_dir, data_dir, output_dir = (
        tmp_path / name for name in ("in box", "data", "output")
    )

    def run_ingest_cycle(files):
        land(inbox_dir, files)
        ingest_and_publish(spark, str(inbox_dir), str(data_dir), str(output_dir))

    def raise_storage_error(*args):
        raise OSError("storage is down")

    first_file = "feed/2024-06-01 12:00/E190.jsonl"
    details_line = json.dumps({"flight_id": "b", "payload": PAYLOAD})
    run_ingest_cycle(
        {
            first_file: '{"id":"a","registration":"R1"}',
            "details/2024-06-01 12:30/answers.jsonl": details_line,
        }
    )
    first_snapshot_files = sorted(output_dir.glob("*/table=*/snapshot=*00/part-*"))
    for path in (
        inbox_dir / first_file,
        *data_dir.glob("flight_feed.parquet/*/*/part-*"),
    ):
        path.write_bytes(b"spoilt for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="down"):
        patch.setattr(StarFolder, "write", raise_storage_error)
        run_ingest_cycle(
            {
                "feed/2024-06-01 12:30/E190.jsonl": 'broken\n{"id":"b","registration":"R2"}'
            }
        )
    run_ingest_cycle(
        {
            "feed/2024-06-01 12:30/E135.jsonl": '{"id":"b","registration":"LATER"}\n{"id":"c","registration":"R3"}'
        }
    )

    facts = read_published_facts(get_csv_target(spark, str(output_dir)))
    assert to_sorted_tuples(
        facts, "snapshot", "aircraft_id", "aircraft_registration", "aircraft_model"
    ) == [
        ("2024-06-01 12:00", 0, "R1", None),
        ("2024-06-01 12:30", 0, "R2", "M"),
        ("2024-06-01 12:30", 1, "R3", None),
    ]
    assert (
        len(first_snapshot_files) == 5
        and sorted(output_dir.glob("*/table=*/snapshot=*00/part-*"))
        == first_snapshot_files
    )
    feed_df = read_table(spark, str(data_dir), "flight_feed").filter(
        "minute(snapshot_ts) = 30"
    )
    assert [
        row[1] for row in to_sorted_tuples(feed_df, "ingest_seq", "registration")
    ] == ["R2", "LATER", "R3"]
    assert to_sorted_tuples(
        spark.read.parquet(f"{data_dir}/quarantine/lines"), "line_text"
    ) == [("broken",)]


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "airlines.csv").write_text("\n".join(map(str, range(2000))))
    new_lines_df = FolderInbox(spark, str(tmp_path)).new_lines(
        spark.sql("SELECT 'airports.csv' AS file_path")
    )
    lines = to_sorted_tuples(new_lines_df, "line_seq", "line_text")
    assert [int(text) for _, text in lines] == list(range(2000))


def test_cli_options_match_job_parameters():
    args = build_parser().parse_args(
        "scheduled_run in --fleet E170 E190 --compat --retry-delay-seconds 5".split()
    )
    assert (args.data_dir, args.output_dir, args.fleet) == (
        "in",
        None,
        ["E170", "E190"],
    )
    assert (args.compat, args.retry_delay_seconds) == (True, 5)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_cli_saves_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("flightstar.cli.build_session", lambda master: spark)
    main(["flatten_zones", small_dir, "--save", str(tmp_path / "zones")])
    assert_same_table(
        spark.read.parquet(str(tmp_path / "zones")),
        sources.flatten_zones(spark, small_dir),
    )


def test_inbox_matches_paths_once_per_file_not_per_line(spark, tmp_path):
    paths = [
        "feed/2024-06-01 12:00/E190.jsonl",
        "details/2024-06-01 12:00/answers.jsonl",
        "feed/never/E190.jsonl",
    ]
    inbox_rows = [
        {"line_seq": n, "file_path": paths[n % 3], "line_text": "{}"} for n in range(4)
    ]
    lines = LineInbox.collected(
        spark, write_data_folder(tmp_path / "data", inbox_lines=inbox_rows)
    ).lines
    assert to_sorted_tuples(lines, "line_seq", "table_name") == [
        (0, "flight_feed"),
        (1, "flight_details"),
        (3, "flight_feed"),
    ]
    assert (
        "regexp_extract" not in lines._jdf.queryExecution().optimizedPlan().toString()
    )
