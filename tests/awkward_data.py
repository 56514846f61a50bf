"""A small dataset made up mostly of edge-case values.

All data is synthetic, and the malformed JSON and CSV is intentional.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

from flightstar.schemas import FEED_RECORD_SCHEMA
from tests.builders import make_airport, record

NAN, INF = float("nan"), float("inf")

SNAPSHOTS = [
    datetime(2024, 3, 8, 9, 0),
    datetime(2024, 3, 9, 20, 0),
    datetime(2024, 3, 9, 23, 0),
    datetime(2024, 3, 9, 23, 30),
    datetime(2024, 3, 10, 1, 30),
    # These two share a snapshot label and fall in New York's daylight saving time gap.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 20, 500_000),
    datetime(2024, 3, 10, 3, 0),
    datetime(2024, 3, 10, 6, 0, 0, 1),
]
HOT_SNAPSHOT = SNAPSHOTS[4]

EDGE_CASE_STRINGS = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "a\\b",
    "#hash",
    "Ñandú 😀",
    "x" * 129,
]
AIRPORT_CODES = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "WST",
    "EST",
    "POL",
    "TWN",
    "NA",
    "",
    "aaa",
    " BBB",
    "ZZZ",
    "N/A",
    None,
]
AIRLINE_CODES = ["AA", "BB", "CC", "NA", "aa", " AA", "", "ZZ", "é", "n/a", "N/A", None]
REGISTRATIONS = (
    ["HOT"] * 8
    + [f"R{number}" for number in range(12)]
    + ["", "r1", "R1 ", 'R,"2"', "N/A", None]
)
FLIGHT_IDS = [f"f{number}" for number in range(70)] + [
    "F1",
    "",
    "😀",
    "\uffee",
    "N/A",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1709164800,
    4000000000,
    253402300799,
    253402300800,
    -62135596800,
    2**63 - 1,
    -(2**63),
]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (91.0, 181.0),
    (None, 5.0),
    (NAN, 5.0),
    (5.0, INF),
    (-30.0, 180.0),
    (10.0, 20.0),
    (0.0, 7.5),
]
HOTSPOT_COORDINATES = [(10.0, 20.0), (-30.0, 179.99), (89.8, 40.0), (-0.01, -0.01)]

PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "<html>Try later</html>",
    '[{"aircraft_model":"in an array"}]',
    '{"aircraft_model":"cut off',
    '{"aircraft_model":"then more"} trailing',
    '{"aircraft_model":"one"}{"aircraft_model":"two"}',
    "{'aircraft_model':'single quotes'}",
    '{"aircraft_model":"N/A","aircraft_country_id":417,"aircraft_age":"12","status_text":""}',
    '{"aircraft_model":"","aircraft_age":12.0,"origin":"N/A","destination":[{"iata":"AAA"}]}',
    '{\n "aircraft_age" : 99999999999,\n "aircraft\\u005fmodel" : "Esc\\u00e9 \\"1\\", \\n2"\n}',
    '{"trail":[{"aircraft_model":"nested"}],"Aircraft_Model":"case","aircraft_age":-3}',
    '{"aircraft_model":"M1","aircraft_country_id":"NA","origin":{"iata":"\\u0041AA","name":"First","latitude":1}}',
    '{"aircraft_model":"M2","origin":{"iata":"QQQ","icao":"X1"},"destination":{"iata":"QQQ","icao":"X2","name":"N/A"}}',
    '{"origin":{"iata":"N/A","name":"No"},"destination":{"iata":"AAA","latitude":"N/A","longitude":-1.25e1}}',
]

ZONE_FILE_CONTENTS = [
    '{"a": {"tl_x": 1, "tl_y": 2.5, "subzones": {"é": {"subzones": {"c": {}}}}}}',
    "{}",
    '{"a": {',
    "[]",
    "",
]
ZONE_FILES = [
    {"file_name": f"zones{number}.json", "file_text": text}
    for number, text in enumerate(ZONE_FILE_CONTENTS)
]

FOLDER_LABELS = [
    "2023-12-31 23:59",
    "2024-01-01 00:00",
    "2024-03-10 01:59",
    "2024-03-10 02:00",
    "2024-02-30 10:00",
    "old",
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables deterministically, keyed by table name."""
    rng = random.Random(7)
    tables = {
        "flight_feed": _generate_feed(rng),
        "flight_details": _generate_details(rng),
        "landed_lines": _generate_landed_lines(rng),
        "airline_lookup": _build_airline_lookup(),
        "airport_lookup": _build_airport_lookup(),
        "lookup_lines": _build_lookup_lines(),
        "zone_tree": _build_zone_tree(),
        **_generate_published_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    file_tables = {
        "inbox_lines": _generate_inbox_lines(rng),
        "export_lines": _generate_export_lines(rng),
        "zone_file": ZONE_FILES,
    }
    return tables | file_tables


def _record(rng: random.Random, ingest_seq: int, snapshot_ts: datetime) -> dict:
    choice = rng.choice
    if rng.random() < 0.2:
        latitude, longitude = choice(EDGE_CASE_COORDINATES)
    else:
        (latitude, longitude), jitter = choice(HOTSPOT_COORDINATES), choice(
            [0.03, 0.19]
        )
        latitude += rng.uniform(-jitter, jitter)
        longitude = (
            longitude + rng.uniform(-jitter, jitter) * choice([1, 1, 5, 400]) + 180
        ) % 360 - 180
    valid_epoch = int(snapshot_ts.replace(tzinfo=timezone.utc).timestamp()) + choice(
        [0, 0, -7, 41, -1800]
    )
    return record(
        ingest_seq,
        choice(FLIGHT_IDS),
        snapshot_ts=snapshot_ts,
        aircraft_type=choice(
            ["E190"] * 8 + ["E170", "E75L", "E145", "e190", "ZQ72", "N/A"]
        ),
        heading=choice([None, 0, 45, 90, 200, 270, 359, 720]),
        altitude=choice(
            [None, -175, 0, 4999, 5000, 12000, 31000, 37000, 2**31 - 1, -(2**31)]
        ),
        ground_speed=choice([None, 0, 180, 250, 410, 455, 700, 2**31 - 1]),
        origin_airport_iata=choice(AIRPORT_CODES),
        destination_airport_iata=choice([*AIRPORT_CODES, "FAR"]),
        airline_iata=choice(AIRLINE_CODES),
        on_ground=choice([0, 0, 0, 0, 1, 1, 2, None]),
        latitude=latitude,
        longitude=longitude,
        registration=choice(REGISTRATIONS),
        aircraft_code=choice(["E190", "", "N/A", None]),
        time=choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.2 else valid_epoch,
        vertical_speed=choice([None, 0, 0, 1500, -1200]),
        callsign=choice(["ABC1", "", "N/A", None]),
    )


def _generate_feed(rng: random.Random) -> list[dict]:
    rows, ingest_seq = [], -(2**42)
    for snapshot_ts in SNAPSHOTS:
        for _ in range(250 if snapshot_ts == HOT_SNAPSHOT else 60):
            ingest_seq += rng.choice([1, 1, 1, 100, 2**16, 2**30, 2**39])
            out_of_order = rng.random() < 0.1
            rows.append(
                _record(
                    rng,
                    ingest_seq,
                    rng.choice(SNAPSHOTS[:6]) if out_of_order else snapshot_ts,
                )
            )
    return [
        *rows,
        record(
            ingest_seq + 1,
            "only",
            snapshot_ts=datetime(2024, 3, 10, 2, 0),
            aircraft_type="ZQ72",
        ),
        record(
            ingest_seq + 2,
            "only",
            snapshot_ts=datetime(2024, 3, 9, 10, 0),
            registration="N/A",
        ),
        record(
            ingest_seq + 3,
            "only",
            snapshot_ts=datetime(2024, 3, 9, 11, 0),
            origin_airport_iata=None,
            time=None,
        ),
    ]


def _generate_details(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        {
            "detail_seq": seq,
            "snapshot_ts": choice(SNAPSHOTS),
            "flight_id": choice(FLIGHT_IDS),
            "payload": choice(PAYLOADS),
        }
        for seq in range(0, 1800, 3)
    ]
    return rows + rows[::9]


def _generate_landed_lines(rng: random.Random) -> list[dict]:
    def make_valid_line() -> str:
        late_record = _record(rng, 0, SNAPSHOTS[0]) | {"latitude": 1.5, "longitude": 2}
        return json.dumps(
            {name: late_record[name] for name in FEED_RECORD_SCHEMA}
            | {"extra": {"id": "inner"}}
        )

    malformed = [
        "",
        " ",
        "no json",
        '{"id":"cut',
        "[]",
        "{}",
        '{"id":17,"altitude":"N/A","registration":"LATE"}',
    ]
    mistyped = [
        '{"heading":"90"}',
        '{"heading":1.5}',
        '{"altitude":3000000000}',
        '{"latitude":true}',
        '{"time":[1]}',
    ]
    facts = [
        "1,2,3,0,1.5,-2.5,7.0,7,0,0",
        ",,,,,,,,,",
        "1,2,3,0,1e-05,.5,-1.0,,0,0",
        "",
        "1,2,3",
        "1," * 10,
    ]
    invalid_facts = [
        "1,2,3,0,1,2,7.5,7,0,0",
        "3000000000,2,3,0,1,2,7,7,0,0",
        "1,2,3,0,NaN,2,7,7,0,0",
        " 1,2,3,0,1,2d,7,7,0,0",
    ]
    files = {
        "feed/2024-03-09 23:00/E190.jsonl": [make_valid_line() for _ in range(30)]
        + malformed
        + mistyped,
        "feed/2024-03-10 02:30/E170.jsonl": [make_valid_line()],
        "feed/2024-03-10 02:15/E145.jsonl": [
            make_valid_line(),
            make_valid_line(),
            make_valid_line(),
        ]
        * 2,
        "feed/2024-03-10 03:00/ZQ72.jsonl": [make_valid_line()],
        "feed/2024-03-09 20:00/E190.jsonl": mistyped,
        "feed/2024-02-30 10:00/E190.jsonl": [make_valid_line()],
        "feed/2024-03-09 20:00/E190.json": [make_valid_line()],
        "transformed_data/2023-01-01 00:00/flights_fact.csv": [
            "heading,altitude",
            *facts,
            *invalid_facts,
            facts[0],
        ],
        "transformed_data/old run/flights_fact.csv": ["", facts[0]],
        "transformed_data/old run/airports_dim.csv": ["header", facts[0]],
    }
    return _files_to_line_rows(files, "file_path")


def _generate_inbox_lines(rng: random.Random) -> list[dict]:
    def make_response_lines() -> list[str]:
        valid_lines = (
            json.dumps({"flight_id": flight_id, "payload": rng.choice(PAYLOADS)})
            for flight_id in FLIGHT_IDS * 2
        )
        return [*valid_lines, "", "cut {", "{}", '{"flight_id":17}']

    labels = (
        "2024-03-09 23:00",
        "2024-03-10 02:15",
        "2024-03-11 00:00",
        "2024-02-30 10:00",
    )
    files = {
        f"details/{label}/answers.jsonl": make_response_lines() for label in labels
    }
    lines = _generate_landed_lines(rng) + _files_to_line_rows(
        files | {f"details/{labels[0]}/answers.jsonl.part": make_response_lines()},
        "file_path",
    )
    rng.shuffle(lines)
    return [line | {"line_seq": 7 * index - 100} for index, line in enumerate(lines)]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    files = {
        "transformed_data/a b/airlines_dim.csv": [
            "id,airline_name,more",
            '7.0," x, ""y""",1',
            "",
            "7.5,NA,",
            "1,2",
        ],
        "transformed_data/a b/airports_dim.csv": [
            "airport_iata,airport_latitude,id",
            "NA,-.5,0",
            "NA,N/A,0",
            ",,",
        ],
        "transformed_data/a b/notes.csv": ["id", "1"],
    }
    lines = _generate_landed_lines(rng) + _files_to_line_rows(files, "file_path")
    return [line | {"line_seq": index} for index, line in enumerate(lines)]


def _build_lookup_lines() -> list[dict]:
    airlines = [
        "name,iata_code,icao_code",
        '" A, ""B"" ",NA,N/A',
        '"",,""',
        "",
        "x",
        "a,b,c,d",
        "Ñ\\, AA ,",
        "x,NA,y",
    ]
    airports = [
        "longitude,extra,latitude,iata,icao,airport,country_code,region_name",
        "20,1,10,AAA,,,,",
        '"21.5",1,"-3",BBB,NEW,"Renamed, ""B""",NA,',
        "1,1,1,BBB,LATER,,,",
        ",,,CCC,XCCC,,,",
        "5,,6,NEW,,,,",
        "5,,6,,NOCODE,,,",
        '"12,5",,6,BAD,,,,',
        "NaN,,6,BAD,,,,",
        "continued overleaf",
        "",
    ]
    return _files_to_line_rows(
        {"airlines.csv": airlines, "airports.csv": airports, "notes.txt": ["a", "b"]},
        "file_name",
    )


def _files_to_line_rows(files: dict[str, list[str]], file_column: str) -> list[dict]:
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [
        {"line_seq": 5 * index, file_column: name, "line_text": text}
        for index, (name, text) in enumerate(lines)
    ]


def _build_airline_lookup() -> list[dict]:
    names = [
        ("AA", EDGE_CASE_STRINGS[5]),
        ("AA", "2nd"),
        ("BB", ""),
        ("BB", "2nd"),
        ("CC", None),
        ("NA", EDGE_CASE_STRINGS[1]),
        (None, "x"),
    ]
    return [
        {"lookup_seq": index, "iata_code": code, "name": name}
        for index, (code, name) in enumerate(names)
    ]


def _build_airport_lookup() -> list[dict]:
    return [
        make_airport(0, "AAA", icao=None),
        make_airport(1, "AAA", airport=EDGE_CASE_STRINGS[4]),
        make_airport(2, "AAA", 50.0, 50.0),
        make_airport(3, "BBB", 10.1, 20.1, airport=EDGE_CASE_STRINGS[3]),
        make_airport(4, "CCC", NAN),
        make_airport(5, "DDD", -45.0, -70.0, airport="", region_name=""),
        make_airport(6, "EEE", 0.00001, 0.3, airport=EDGE_CASE_STRINGS[7]),
        make_airport(7, "WST", -30.0, -179.95, airport=EDGE_CASE_STRINGS[8]),
        make_airport(8, "EST", -30.1, 179.7, airport=EDGE_CASE_STRINGS[6]),
        make_airport(9, "POL", 89.9, -140.0),
        make_airport(10, "TWN", 10.0, 20.0),
        make_airport(11, "NA", 89.0, 40.0),
        make_airport(12, "", 5.0, 5.0),
        make_airport(13, "FAR", 95.0, 200.0),
        make_airport(14, None),
    ]


def _build_zone_tree() -> list[dict]:
    def make_zone(
        name: str | None,
        north: float | None,
        west: float,
        south: float,
        east: float,
        *subzones,
    ) -> dict:
        bbox = {
            "zone_name": name,
            "tl_y": north,
            "tl_x": west,
            "br_y": south,
            "br_x": east,
        }
        return bbox | {"subzones": list(subzones)} if subzones else bbox

    duplicate = make_zone("twin", 10.1, 19.9, 10.0, 20.0)
    return [
        make_zone(
            "home",
            15,
            15,
            10,
            25,
            make_zone("b", 11, 19, 9, 21, duplicate, duplicate, None),
            make_zone(None, 90, -180, 89.8, 180),
            None,
        ),
        make_zone("Wide", 100, 20, -100, INF, None),
        make_zone("seam", -20, 179, -40, -179, make_zone("west", -20, -180, -40, -170)),
        make_zone("no corner", None, -180, -90, 180) | {"subzones": []},
        make_zone("nan corner", NAN, -180, -90, 180),
        make_zone("zero", 0, 0, 0, 0),
    ]


def _generate_published_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def random_key() -> int | None:
        return choice([*range(10), *range(10), -1, 99, None])

    def random_text(line_no: int) -> str | None:
        return (
            choice([*EDGE_CASE_STRINGS, "😀" * 128, "", None])
            if rng.random() < 0.3
            else f"name {line_no}"
        )

    row_factories = {
        "published_flights": lambda line_no: {
            "heading": line_no,
            "latitude": choice([1.5, NAN, None]),
            **{
                name: random_key()
                for name in (
                    "origin_airport_id",
                    "destination_airport_id",
                    "aircraft_id",
                    "datetimes_id",
                )
            },
        },
        "published_airports": lambda line_no: {
            "airport_name": random_text(line_no),
            "airport_iata": choice(AIRPORT_CODES),
            "airport_icao": choice(
                [f"X{line_no}", f"X{line_no}", f"Y{line_no}", "SAME", None]
            ),
            "airport_country_code": choice(["NA", "NA", "BR", "BR", "", "USA", None]),
        },
        "published_datetimes": lambda line_no: {
            "utc": choice([line_no, line_no, 100 + line_no, 0, None]),
            "year": choice([2023, 2024, 2024, None]),
            "month": choice([12, 1, 2]),
        },
        "published_airlines": lambda line_no: {
            "airline_name": random_text(line_no),
            "airline_iata": choice(AIRLINE_CODES),
        },
        "published_aircrafts": lambda line_no: {
            "aircraft_registration": choice(REGISTRATIONS),
            "aircraft_model": random_text(line_no),
            "aircraft_code": choice(["E190", "E190", "E190  ", "E190-E2", None]),
            "airline_id": random_key(),
        },
    }
    missing_tables = {
        FOLDER_LABELS[0]: ["published_aircrafts"],
        FOLDER_LABELS[2]: ["published_flights", "published_airlines"],
    }
    tables = {}
    for name, make_row in row_factories.items():
        rows = [
            {
                "folder": folder,
                "line_no": line_no,
                "id": random_key() if rng.random() < 0.15 else line_no - 2,
                **make_row(line_no),
            }
            for folder in FOLDER_LABELS
            if name not in missing_tables.get(folder, [])
            for line_no in range(2, 40 if name == "published_flights" else 14)
            if rng.random() < 0.95
        ]
        tables[name] = rows + rows[::7]
    return tables
