"""Files as the collector lands them: `feed/<label>/<aircraft type>.jsonl` and `details/<label>/answers.jsonl`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.parsing import cast_json_value, with_json_object
from flightstar.functions.text import MISSING_VALUE
from flightstar.functions.times import parse_snapshot_label
from flightstar.schemas import FEED_RECORD_SCHEMA, Schema
from flightstar.sources.records import quarantine_bad_lines, with_parse_status
from flightstar.sources.tables import read_table
from flightstar.storage import new_folder_path

FEED_FILE_PATTERN = r"\Afeed/([^/]+)/([^/]+)\.jsonl\z"
DETAIL_FILE_PATTERN = r"\Adetails/([^/]+)/answers\.jsonl\z"

DETAIL_RECORD_SCHEMA = {"flight_id": "string", "payload": "string"}


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse feed lines into typed records, taking the snapshot and aircraft type from each file's path.

    A line is 'malformed' unless it is one complete JSON object, and 'bad_type' if a numeric field has the wrong type.
    Missing fields are null, and unknown fields are ignored. Empty lines and non-feed files are skipped.
    """
    records = _parse_lines(
        lines.filter("startswith(file_path, 'feed/')"),
        FEED_FILE_PATTERN,
        FEED_RECORD_SCHEMA,
    )
    tagged = records.withColumn(
        "aircraft_type", F.regexp_extract("file_path", FEED_FILE_PATTERN, 2)
    )
    return tagged.select(
        "line_seq",
        "snapshot_ts",
        "aircraft_type",
        "status",
        *FEED_RECORD_SCHEMA,
        "file_path",
        "line_text",
    )


def parse_detail_lines(lines: DataFrame) -> DataFrame:
    """Parse detail lines into a `flight_id` and the raw response `payload`, using the rules of `parse_feed_lines`."""
    records = _parse_lines(lines, DETAIL_FILE_PATTERN, DETAIL_RECORD_SCHEMA)
    return records.select(
        "line_seq",
        "snapshot_ts",
        "status",
        *DETAIL_RECORD_SCHEMA,
        "file_path",
        "line_text",
    )


def scan_feed_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the landed JSON feed files into one typed table, and quarantine lines that fail to parse."""
    parsed = parse_feed_lines(read_table(spark, data_dir, "landed_lines"))
    return quarantine_bad_lines(
        parsed, output_dir or new_folder_path(spark, "feed-files"), "feed_lines"
    )


def _parse_lines(lines: DataFrame, path_pattern: str, schema: Schema) -> DataFrame:
    timestamped = lines.withColumn(
        "snapshot_ts",
        parse_snapshot_label(F.regexp_extract("file_path", path_pattern, 1)),
    )
    parsed = with_json_object(
        timestamped.filter("line_text <> '' AND snapshot_ts IS NOT NULL"),
        "line_text",
        schema,
    )
    typed = parsed.withColumns(
        {
            name: cast_json_value(f"object.{name}", dtype)
            for name, dtype in schema.items()
        }
    )
    raw_values_sql = {
        name: f"nullif(CAST(object.{name} AS STRING), '{MISSING_VALUE}')"
        for name in schema
    }
    return with_parse_status(
        typed, schema, raw_values_sql, malformed_sql="object IS NULL", unfit="bad_type"
    )
