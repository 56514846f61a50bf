"""Test jobs on small inputs with hand-computed expected results. The malformed lines and payloads are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pytest import approx

from flightstar import geo, plans, quality, reports, sources, star, warehouse
from flightstar.schemas import PUBLISHED_TABLES
from tests.builders import make_airport, write_data_folder, record, run
from tests.compare import to_sorted_tuples

KM_PER_DEGREE = 6371 * math.pi / 180
FIRST_DAY = date(2024, 6, 1)
SECOND_DAY = date(2024, 6, 2)
# Airports on the equator, one degree of longitude apart.
AIRPORTS = [
    make_airport(i, letter * 3, 0.0, float(i)) for i, letter in enumerate("ABCDEFG")
]


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns sorted rows, optionally selecting columns."""
    return lambda job, columns="", **tables: to_sorted_tuples(
        job(spark, write_data_folder(tmp_path, **tables)), *columns.split()
    )


def make_feed(names, *rows):
    """Build feed records in arrival order, overriding valid defaults for the named fields. `run` sets the snapshot."""
    indexed_overrides = enumerate(table(names, *rows))
    return [
        record(
            seq,
            overrides.pop("id", f"f{seq}"),
            snapshot_ts=run(overrides.pop("run", 0)),
            **overrides,
        )
        for seq, overrides in indexed_overrides
    ]


def table(names, *rows):
    return [dict(zip(names.split(), row)) for row in rows]


def make_detail_responses(*rows):
    """Build flight detail responses in arrival order from (flight_id, run_index, payload) tuples."""
    indexed_rows = (
        (seq, flight_id, run(run_index), payload)
        for seq, (flight_id, run_index, payload) in enumerate(rows)
    )
    return table("detail_seq flight_id snapshot_ts payload", *indexed_rows)


def lines(file_column, file_name, *texts):
    return table(
        f"line_seq {file_column} line_text",
        *((seq, file_name, text) for seq, text in enumerate(texts)),
    )


def test_scan_flight_details(result):
    cases = {
        "": ("missing", None, None),
        '{"aircraft_model":12345678.5,"aircraft_age":3}': ("ok", "12345678.5", 3),
        '{"aircraft_model" : 0.0001, "aircraft_age":3.0}': ("ok", "0.0001", None),
        '{"aircraft\\u005Fmodel":1.50}': ("ok", "1.50", None),
        '{"aircraft_model":"\\"aircraft_model\\":1.50,"}': (
            "ok",
            '"aircraft_model":1.50,',
            None,
        ),
        '{"aircraft_model":"N/A","_end":1}': ("ok", None, None),
        '{"aircraft_model":01}': ("malformed", None, None),
        '{"aircraft_model":"x"},{"_end":"y"}]': ("malformed", None, None),
    }
    details = make_detail_responses(*(("f", 0, payload) for payload in cases))
    columns = "detail_seq status aircraft_model aircraft_age"
    actual = result(sources.scan_flight_details, columns, flight_details=details * 2)
    assert [row[1:] for row in actual] == list(cases.values())


def test_scan_legacy_fact_csv(result):
    csv_lines = "header", "1,2,3,0,1.5,2,7.0,,0,0", "", "1,2,3,0,1.5,2,7.5,,0,0", "1,2"
    landed_lines = lines("file_path", "transformed_data/x/flights_fact.csv", *csv_lines)
    assert result(
        sources.scan_legacy_fact_csv,
        "line_seq folder status origin_airport_id",
        landed_lines=landed_lines,
    ) == [
        (1, "x", "ok", 7),
        (3, "x", "bad_number", None),
        (4, "x", "malformed", None),
    ]


def test_airports_from_details(result):
    details = make_detail_responses(
        (
            "f",
            0,
            '{"origin":{"iata":"AAA","name":"Old","icao":"KEPT"},"destination":{"iata":"N/A"}}',
        ),
        (
            "f",
            0,
            '{"destination":{"iata":"AAA","name":"Last"},"origin":{"iata":"AAA","name":"Mid","icao":"N/A"}}',
        ),
        ("f", 0, '{"origin":{"iata":"ZZZ","latitude":5}}'),
    )
    assert result(
        sources.airports_from_details,
        flight_details=details * 2,
        airport_lookup=AIRPORTS,
    ) == [
        ("AAA", "KEPT", "Last", None, None, 3, True),
        ("ZZZ", None, None, 5.0, None, 1, False),
    ]


def test_count_flights_by_type(result):
    records = make_feed(
        "id aircraft_type", ("a", "E190"), ("a", "E190"), (None, "E170"), ("b", "e190")
    )
    counts = dict(
        result(star.count_flights_by_type, "aircraft_type flights", flight_feed=records)
    )
    assert len(counts) == 10 and {name: n for name, n in counts.items() if n} == {
        "E190": 2,
        "E170": 1,
        "ALL": 3,
    }


def test_history_star(result):
    names = "run registration origin_airport_iata airline_iata"
    records = make_feed(
        names, (1, "Z", "CCC", None), (0, "Y", "ZZZ", "AA"), (2, "Z", "AAA", "BB")
    )
    columns = (
        "ingest_seq origin_airport_id destination_airport_id aircraft_id airline_id"
    )
    assert result(
        plans.history_star, columns, flight_feed=records, airport_lookup=AIRPORTS
    ) == [
        (0, 0, 2, 0, None),
        (1, None, 2, 1, 0),
        (2, 1, 2, 0, None),
    ]


def test_conform_to_schema(result):
    records = make_feed(
        "run on_ground latitude", (0, 2, 0.1), (0, None, None), (1, 0, 0.5)
    )
    details = make_detail_responses(("f0", 0, '{"aircraft_country_id":417}'))
    columns = "snapshot_ts id onground latitude aircraft_country_id"
    assert result(
        plans.conform_to_schema, columns, flight_feed=records, flight_details=details
    ) == [
        (run(0), 0, True, 0.10000000149011612, "417"),
        (run(0), 1, None, None, None),
        (run(1), 0, False, 0.5, None),
    ]


def test_upsert_airline_lookup(result):
    existing_rows = table(
        "lookup_seq iata_code name",
        (0, "AA", "Old"),
        (1, "BB", "Same"),
        (2, "BB", "Second"),
    )
    incoming_lines = lines(
        "file_name",
        "airlines.csv",
        "iata_code,name",
        "AA,New",
        "AA,Later",
        "BB,",
        "NA,Fresh",
    )
    actual = result(
        plans.upsert_airline_lookup,
        "iata_code name action",
        airline_lookup=existing_rows,
        lookup_lines=incoming_lines,
    )
    assert actual == [
        ("AA", "New", "updated"),
        ("BB", "Same", "unchanged"),
        ("NA", "Fresh", "inserted"),
    ]


def test_star_join(result):
    facts = ("x", 2, 0, 0), ("x", 2, 0, 0), ("y", 2, 0, 0)
    published_tables = {
        "published_flights": table(
            "folder line_no origin_airport_id aircraft_id", *facts
        ),
        "published_airports": table(
            "folder line_no id airport_iata", ("x", 3, 0, "LAT"), ("x", 2, 0, "FST")
        ),
        "published_aircrafts": table("folder line_no id airline_id", ("x", 2, 0, 4)),
        "published_airlines": table(
            "folder line_no id airline_iata", ("x", 2, 4, "NA")
        ),
    }
    actual = result(
        warehouse.star_join, "folder origin_iata airline_iata", **published_tables
    )
    assert actual == [("x", "FST", "NA"), ("y", None, None)]


def test_audit_partial_folders(result):
    earlier = "2023-12-31 23:59"
    complete = "2024-01-01 00:00"
    later = "2024-01-01 00:01"
    published_tables = dict.fromkeys(
        PUBLISHED_TABLES, table("folder line_no", (complete, 2), (complete, 2))
    )
    published_tables["published_airports"] = table(
        "folder line_no", (earlier, 2), (earlier, 3), (complete, 2), (later, 2)
    )
    missing_tables = "flights,datetimes,airlines,aircrafts"
    assert result(warehouse.audit_partial_folders, **published_tables) == [
        (earlier, 0, 2, 0, 0, 0, missing_tables, complete, "superseded"),
        (complete, 1, 1, 1, 1, 1, "", None, "complete"),
        (later, 0, 1, 0, 0, 0, missing_tables, None, "partial"),
    ]


def test_country_flows(result):
    facts = [
        ("x", line_no, 0, *keys)
        for line_no, keys in enumerate([(1, 0), (1, 0), (1, 0), (1, 1), (0, 1), (9, 1)])
    ]
    published_tables = dict.fromkeys(
        PUBLISHED_TABLES, table("folder line_no", ("x", 2))
    ) | {
        "published_flights": table(
            "folder line_no origin_airport_id destination_airport_id datetimes_id",
            *facts,
        ),
        "published_airports": table(
            "folder line_no id airport_country_code",
            ("x", 2, 0, "NA"),
            ("x", 3, 1, "ZA"),
        ),
        "published_datetimes": table(
            "folder line_no id year month", ("x", 2, 0, 2023, 12), ("x", 3, 1, 2024, 1)
        ),
    }
    assert result(warehouse.country_flows, **published_tables) == [
        (2023, 12, "NA", "ZA", False, 3, 0, 1.0, 3),
        (2024, 1, "NA", "NA", True, 1, 0, 0.5, 1),
        (2024, 1, "NA", "ZA", False, 1, 0, 0.5, -2),
    ]


def test_unresolved_codes(result):
    records = make_feed(
        "run origin_airport_iata destination_airport_iata",
        (0, " aaa", " aaa"),
        (1, "AAA", "N/A"),
    )
    airlines = table("lookup_seq iata_code name", (0, "AA", ""), (1, "AA", "Too late"))
    assert result(
        quality.unresolved_codes,
        flight_feed=records,
        airline_lookup=airlines,
        airport_lookup=AIRPORTS,
    ) == [
        ("airline", "AA", "incomplete", 2, run(0), run(1), None),
        ("airport", " aaa", "unknown", 2, run(0), run(0), "AAA"),
    ]


def test_missed_runs(result):
    records = make_feed("run", (0,), (1,), (1.9,), (4.5,))
    assert result(quality.missed_runs, flight_feed=records) == [
        (run(2), run(4), 2, 2, 1)
    ]


def test_late_arrivals(result):
    records = make_feed("run", (0,), (4,), (0,), (5,), (0,))
    actual = result(quality.late_arrivals, flight_feed=records)
    assert actual == [
        (run(0), 3, 2, 1, 9000),
        (run(4), 1, 0, 0, 0),
        (run(5), 1, 0, 0, 0),
    ]


def test_registration_conflicts(result):
    records = make_feed(
        "run registration airline_iata",
        (0, "", None),
        (0, "", "N/A"),
        (0, "", "AA"),
        (1, "", "AA"),
    )
    actual = result(
        quality.registration_conflicts,
        "flight_id holder_flight_id airline_differs",
        flight_feed=records,
    )
    assert actual == [("f1", "f0", False), ("f2", "f0", True)]


def test_fill_missing_models(result):
    records = make_feed("id run", ("a", 0), ("a", 1), ("a", 8), ("a", 9), ("b", 0))
    details = make_detail_responses(
        ("a", 1, '{"aircraft_model":""}'), ("a", 9, '{"aircraft_model":"M"}')
    )
    columns = "ingest_seq aircraft_model source"
    actual = result(
        quality.fill_missing_models,
        columns,
        flight_feed=records,
        flight_details=details,
    )
    assert actual == [
        (0, "", "later"),
        (1, "", "own"),
        (2, "", "earlier"),
        (3, "M", "own"),
        (4, None, "none"),
    ]


def test_position_jumps(result):
    rows = (
        ("a", 0, 3600, 20.0),
        ("a", 1, 0, 0.0),
        ("a", 2, 3600, 50.0),
        ("a", 3, 7200, 60.0),
    )
    records = make_feed("id run time latitude", *rows)
    distance_km = approx(20 * KM_PER_DEGREE)
    assert result(quality.position_jumps, flight_feed=records) == [
        ("a", 0, 1, 3600, distance_km, distance_km)
    ]


def test_detail_request_health(result):
    details = make_detail_responses(
        ("a", 0, "{"),
        ("a", 0, "{}"),
        ("b", 0, "{}"),
        ("c", 0, None),
        ("stray", 0, "{}"),
    )
    actual = result(
        quality.detail_request_health,
        flight_feed=make_feed("id", *"aabcd"),
        flight_details=details * 2,
    )
    assert actual == [(run(0), 4, 1, 1, 1, 1, 1, 1)]


def test_aircraft_operator_history(result):
    rows = (0, "AA"), (0, "XX"), (1, None), (2, "AA"), (3, "BB"), (9, "AA")
    records = make_feed("registration run airline_iata", *(("R", *row) for row in rows))
    assert result(reports.aircraft_operator_history, flight_feed=records) == [
        ("R", 1, "AA", run(0), run(3), False, 2),
        ("R", 2, "BB", run(3), run(9), False, 1),
        ("R", 3, "AA", run(9), None, True, 1),
    ]


def test_snapshot_changes(result):
    before = {"up": 1, "down": 0, "gone": 0, "vague": None}
    after = {"up": 0, "down": 1, "new": 0, "vague": 1}
    records = make_feed(
        "run id on_ground",
        *((0, *row) for row in before.items()),
        *((7, *row) for row in after.items()),
    )
    expected_changes = {
        "down": "landed",
        "gone": "vanished",
        "new": "appeared",
        "up": "took_off",
    }
    actual = result(
        reports.snapshot_changes,
        "snapshot_ts previous_ts flight_id change",
        flight_feed=records,
    )
    assert actual == [(run(7), run(0), *change) for change in expected_changes.items()]


def test_airline_fleet_mix(result):
    rows = (
        ("AA", "R", "E190"),
        ("AA", "R", "E170"),
        *(("BB", registration, "E190") for registration in "RST"),
        (None, "U", "E190"),
    )
    records = make_feed("airline_iata registration aircraft_type", *rows)
    actual = result(
        reports.airline_fleet_mix,
        "airline_iata aircraft e170 e190 share",
        flight_feed=records,
    )
    assert actual == [("AA", 1, 1, 1, 0.25), ("BB", 3, 0, 3, 0.75)]


def test_top_routes_per_airline(result):
    records = make_feed(
        "destination_airport_iata", *((letter * 3,) for letter in "GGFEDCBAAAZZZ")
    )
    columns = "place destination_airport flights distance_km"
    actual = result(
        reports.top_routes_per_airline,
        columns,
        flight_feed=records,
        airport_lookup=AIRPORTS,
    )
    expected = [
        (1, "GGG", 2, 6),
        (2, "BBB", 1, 1),
        (3, "CCC", 1, 2),
        (4, "DDD", 1, 3),
        (5, "EEE", 1, 4),
    ]
    assert actual == [
        (*row, approx(degrees * KM_PER_DEGREE)) for *row, degrees in expected
    ]


def test_airport_daily_traffic(result):
    records = make_feed(
        "id run destination_airport_iata",
        ("a", 23, "AAA"),
        ("b", 1, "ZZZ"),
        ("a", 24, "AAA"),
    )
    assert result(
        reports.airport_daily_traffic, flight_feed=records, airport_lookup=AIRPORTS
    ) == [
        ("AAA", FIRST_DAY, "AAA Field", 2, 1, 1, 1, run(1)),
        ("AAA", SECOND_DAY, "AAA Field", 1, 1, 1, 1, run(24)),
    ]


def test_calendar_rollup(result):
    records = make_feed(
        "id run time on_ground", ("a", 0, 0, 0), ("a", 1, 3600, 1), ("b", 0, None, 0)
    )
    assert result(reports.calendar_rollup, flight_feed=records) == [
        ("all", None, None, None, None, 2, 1, 1, 1, 30000),
        ("day", 1970, 1, 1, None, 2, 1, 1, 1, 30000),
        ("hour", 1970, 1, 1, 0, 1, 1, 1, 1, 30000),
        ("hour", 1970, 1, 1, 1, 1, 1, 1, 0, None),
        ("month", 1970, 1, None, None, 2, 1, 1, 1, 30000),
        ("year", 1970, None, None, None, 2, 1, 1, 1, 30000),
    ]


def test_type_flight_profile(result):
    records = make_feed(
        "altitude ground_speed", (0, 100), (10, 100), (4999, 400), (-175, 7), (0, None)
    )
    assert result(reports.type_flight_profile, flight_feed=records) == [
        ("E190", -5000, 1, 7, None, 7, 7, 7),
        ("E190", 0, 3, 200, approx(math.sqrt(30000)), 100, 100, approx(340)),
    ]


def test_flight_tracks(result):
    records = make_feed(
        "id run latitude airline_iata",
        ("a", 2, 13.0, None),
        ("a", 1, 91.0, ""),
        ("a", 0, 10.0, "AA"),
    )
    actual = result(reports.flight_tracks, flight_feed=records)
    assert actual == [
        (
            "a",
            "R-a",
            "",
            "AAA",
            "BBB",
            run(0),
            run(2),
            3,
            30000,
            approx(3 * KM_PER_DEGREE),
        )
    ]


def test_aircraft_turnarounds(result):
    rows = (0, "AAA"), (0, "AAA"), (2, "BBB"), (3, "CCC"), (4, None)
    records = make_feed(
        "registration run origin_airport_iata", *(("R", *row) for row in rows)
    )
    assert result(
        reports.aircraft_turnarounds,
        "flight_id gap_minutes status",
        flight_feed=records,
    ) == [
        ("f0", 0, "overlap"),
        ("f1", 60, "turnaround"),
        ("f2", 30, "broken_chain"),
        ("f3", 30, "unknown"),
    ]


def test_aircraft_daily_utilisation(result):
    records = make_feed(
        "registration run on_ground",
        ("R", 0, 0),
        ("R", 0, 0),
        ("S", 1, 0),
        ("T", 0, 1),
        ("R", 48, 0),
    )
    assert result(reports.aircraft_daily_utilisation, flight_feed=records) == [
        ("R", FIRST_DAY, "E190", 2, 0.5, 0.5, 1),
        ("R", SECOND_DAY, "E190", 1, 0.5, 1.0, 1),
        ("S", FIRST_DAY, "E190", 1, 0.5, 0.5, 1),
        ("T", FIRST_DAY, "E190", 1, 0.0, 0.0, 3),
    ]


def test_destination_changes(result):
    records = make_feed(
        "id run destination_airport_iata",
        *(("a", *row) for row in enumerate(["BBB", "bbb", "DDD", "BBB"])),
    )
    assert result(
        reports.destination_changes, flight_feed=records, airport_lookup=AIRPORTS
    ) == [
        ("a", run(2), "AA", "BBB", "DDD", approx(2 * KM_PER_DEGREE)),
        ("a", run(3), "AA", "DDD", "BBB", approx(2 * KM_PER_DEGREE)),
    ]


def test_tag_zones(result):
    names = "zone_name br_y tl_y tl_x br_x subzones"
    zones = table(
        names,
        ("b", 0, 10, 20, 30, table(names, ("out", 11, 12, 0, 20))),
        ("Z", 10, 10, 0, 40),
    )
    records = make_feed("latitude", (10.0,), (12.0,), (None,))
    columns = "ingest_seq zone_count top_zones deepest_zone"
    assert result(geo.tag_zones, columns, flight_feed=records, zone_tree=zones) == [
        (0, 2, "Z,b", "Z"),
        (1, 1, None, "b/out"),
        (2, 0, None, None),
    ]


def test_traffic_density_grid(result):
    records = make_feed(
        "latitude longitude altitude",
        (-0.5, 180.0, 100),
        (-1.5, -180.0, None),
        (91.0, 0.0, 5),
    )
    assert result(geo.traffic_density_grid, flight_feed=records) == [
        (1, -2, -180, 1, 1, None),
        (1, -1, -180, 1, 1, 100),
        (4, -1, -45, 2, 2, 100),
        (16, -1, -12, 2, 2, 100),
    ]


def test_ground_position_clusters(result):
    records = make_feed(
        "on_ground latitude longitude",
        *((1, cell / 64, cell / 64) for cell in (5, 3, 1, 2, 0, 6)),
    )
    assert result(geo.ground_position_clusters, flight_feed=records) == [
        (1, 3, 3, 3, 2 / 64, 2 / 64)
    ]
