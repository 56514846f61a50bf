"""Strict JSON and CSV parsing. Malformed input yields null and never fails a job."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightstar.functions import ColumnOrName
from flightstar.functions.text import MISSING_VALUE
from flightstar.schemas import Schema, to_ddl

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A(-?\d++)(\.0)?\z"

# Matches one CSV field and its trailing comma. Inside quotes, commas are literal and "" is an escaped quote.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
QUOTED_FIELD_PATTERN = r'(?s)\A".*"\z'

_FINITE_CHECK_SQL = f"<= {sys.float_info.max}"


def with_json_object(df: DataFrame, json_col: str, schema: Schema) -> DataFrame:
    """Parse `json_col` into the struct column `object`, which is null unless the text is exactly one JSON object.

    Numeric and nested fields are parsed as variants to preserve their JSON type. Spark's parser stops after the first
    value and ignores trailing content. To detect that, the text is wrapped in an array that ends with a sentinel,
    which is the second element only if the text is exactly one value. The sentinel is the hash of the text, so the
    input cannot spoof it.
    """
    parse_schema = {
        name: "string" if data_type == "string" else "variant"
        for name, data_type in schema.items()
    }
    quoted = _quote_json_numbers(
        json_col, [name for name, data_type in schema.items() if data_type == "string"]
    )
    wrapped = F.concat(
        F.lit("["),
        quoted,
        F.lit(',{"_end":'),
        F.xxhash64(json_col).cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{to_ddl({**parse_schema, '_end': 'string'})}>>",
        STRICT_JSON,
    )
    is_complete = (
        f"size(object) = 2 AND get(object, 1)._end = string(xxhash64({json_col}))"
    )
    return df.withColumn("object", parsed).withColumn(
        "object", F.expr(f"if({is_complete}, get(object, 0), NULL)")
    )


def _quote_json_numbers(json_col: str, field_names: Sequence[str]) -> Column:
    """Quote numeric values in the given fields, which the parser would otherwise round-trip through a double."""
    key_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in field_names
    )
    field_pattern = rf'("(?:{"|".join(key_patterns)})"\s*+:\s*+)({JSON_NUMBER_PATTERN})(?=\s*+[,}}])'
    return (
        F.regexp_replace(json_col, field_pattern, '$1"$2"')
        if field_names
        else F.col(json_col)
    )


def cast_json_value(field_sql: str, data_type: str) -> Column:
    """Cast a parsed JSON field to `data_type`. Null, 'N/A' and invalid or out-of-range numbers yield null."""
    if data_type == "string":
        return F.expr(f"nullif(CAST({field_sql} AS STRING), '{MISSING_VALUE}')")
    json_type = f"schema_of_variant({field_sql})"
    value = f"try_cast({field_sql} AS {data_type})"
    if data_type == "double":
        is_number = f"{json_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
        return F.expr(
            f"CASE WHEN {is_number} AND abs({value}) {_FINITE_CHECK_SQL} THEN {value} END"
        )
    return F.expr(f"CASE WHEN {json_type} = 'BIGINT' THEN {value} END")


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of any number of fields. Empty fields become null; nothing is trimmed."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.rlike(QUOTED_FIELD_PATTERN), inner)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1),
        unquote,
    )


def cast_csv_value(field_sql: str, data_type: str) -> Column:
    """Cast a CSV field to `data_type`. Invalid or out-of-range numbers yield null; '7.0' is a valid integer."""
    if data_type == "string":
        return F.expr(field_sql)
    if data_type == "double":
        value = f"try_cast({field_sql} AS DOUBLE)"
        return F.expr(
            f"CASE WHEN {field_sql} RLIKE r'{DECIMAL_PATTERN}' AND abs({value}) {_FINITE_CHECK_SQL} THEN {value} END"
        )
    return F.expr(
        f"try_cast(regexp_extract({field_sql}, r'{INTEGER_PATTERN}', 1) AS {data_type})"
    )
