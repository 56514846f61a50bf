"""Audit the published history against its declared constraints. Audits return violations instead of raising."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import parse_snapshot_label, snapshot_label
from flightstar.operators.joins import join_lookup
from flightstar.operators.sets import union_all
from flightstar.schemas import PUBLISHED_TABLES
from flightstar.sources.tables import read_published_tables
from flightstar.warehouse.constraints import CONSTRAINTS
from flightstar.warehouse.history import LINE_KEY, History, deduplicate_lines

# (child table, child column, parent table, parent column). The last entry reverses the usual direction, because every
# aircraft must also have a fact row.
FOREIGN_KEYS = (
    *(
        (table_name, foreign_key, parent_table, "id")
        for table_name, constraints in CONSTRAINTS.items()
        for foreign_key, parent_table in constraints.links.items()
    ),
    ("published_aircrafts", "id", "published_flights", "aircraft_id"),
)


def find_invalid_primary_keys(history: History) -> DataFrame:
    """Return primary key values that are null or duplicated within a folder, with their row counts."""
    keys_df = union_all(
        history[table_name].selectExpr(
            f"'{table_name}' AS table_name",
            "folder",
            f"{constraints.primary_key} AS key_value",
        )
        for table_name, constraints in CONSTRAINTS.items()
    )
    return (
        keys_df.groupBy("table_name", "folder", "key_value")
        .agg(
            F.expr("if(key_value IS NULL, 'null', 'repeated') AS violation"),
            F.expr("count(*) AS row_count"),
        )
        .filter("key_value IS NULL OR row_count > 1")
    )


def find_unique_violations(history: History) -> DataFrame:
    """Return non-null values that violate a unique constraint within a folder."""
    values_df = union_all(
        history[table_name]
        .selectExpr(
            f"'{table_name}' AS table_name",
            *LINE_KEY,
            *(f"CAST({c} AS STRING) AS {c}" for c in constraints.unique),
        )
        .unpivot(["table_name", *LINE_KEY], None, "column_name", "value")
        for table_name, constraints in CONSTRAINTS.items()
        if constraints.unique
    )
    return (
        values_df.filter("value IS NOT NULL")
        .groupBy("table_name", "column_name", "folder", "value")
        .agg(F.expr("count(*) AS row_count"), F.expr("min(line_no) AS first_line"))
        .filter("row_count > 1")
    )


def find_airlines_without_code(history: History) -> DataFrame:
    """Return airline rows missing the required IATA code, with the number of aircraft that reference each."""
    airlines_df = deduplicate_lines(
        history["published_airlines"].filter("airline_iata IS NULL")
    )
    aircraft_df = history["published_aircrafts"].selectExpr(
        *LINE_KEY, "airline_id AS id"
    )
    aircraft_counts_df = (
        join_lookup(
            aircraft_df,
            airlines_df.select("folder", "id").distinct(),
            ["folder", "id"],
            "left_semi",
        )
        .groupBy("folder", "id")
        .agg(F.expr("count(DISTINCT line_no) AS aircraft"))
    )
    joined_df = join_lookup(airlines_df, aircraft_counts_df, ["folder", "id"])
    return joined_df.selectExpr(
        *LINE_KEY, "id", "airline_name", "coalesce(aircraft, 0) AS aircraft"
    )


def find_length_violations(history: History) -> DataFrame:
    """Return strings that exceed their column's maximum character length, one row per source line and column."""

    def unpivot_lengths(table_name: str) -> DataFrame:
        max_lengths = CONSTRAINTS[table_name].max_lengths
        stack_args_sql = ", ".join(
            f"'{column}', {column}, char_length({column}), {max_length}"
            for column, max_length in max_lengths.items()
        )
        return history[table_name].selectExpr(
            f"'{table_name}' AS table_name",
            *LINE_KEY,
            f"stack({len(max_lengths)}, {stack_args_sql}) AS (column_name, value, actual_length, max_length)",
        )

    lengths_df = union_all(
        unpivot_lengths(table_name)
        for table_name, constraints in CONSTRAINTS.items()
        if constraints.max_lengths
    )
    return lengths_df.filter("actual_length > max_length").distinct()


def find_orphaned_keys(history: History) -> DataFrame:
    """Return non-null foreign keys with no parent row in the same folder, with their row counts.

    Child and parent keys of all relationships are counted in one aggregation. This needs only a single shuffle, and
    partial aggregation reduces skewed keys before it.
    """

    def select_keys(
        child_table: str,
        child_column: str,
        source_table: str,
        source_column: str,
        is_parent: bool,
    ) -> DataFrame:
        label_exprs = (
            f"'{child_table}' AS table_name",
            f"'{child_column}' AS column_name",
        )
        return history[source_table].selectExpr(
            *label_exprs,
            "folder",
            f"{source_column} AS key_value",
            f"{is_parent} AS is_parent",
        )

    child_dfs = [
        select_keys(table_name, column, table_name, column, False)
        for table_name, column, _, _ in FOREIGN_KEYS
    ]
    parent_dfs = [select_keys(*relationship, True) for relationship in FOREIGN_KEYS]
    return (
        union_all(child_dfs + parent_dfs)
        .filter("key_value IS NOT NULL")
        .groupBy("table_name", "column_name", "folder", "key_value")
        .agg(F.expr("count(*) AS row_count"), F.expr("any(is_parent) AS has_parent"))
        .filter("NOT has_parent")
        .drop("has_parent")
    )


def summarize_folder_status(history: History) -> DataFrame:
    """Return each folder's distinct line count per table and its status: 'complete', 'partial' or 'superseded'.

    Failed uploads were retried one minute later under a new label. A complete retry supersedes the original folder.
    """
    table_names = [name.removeprefix("published_") for name in PUBLISHED_TABLES]
    lines_df = union_all(
        history[f"published_{name}"].selectExpr(*LINE_KEY, f"'{name}' AS table_name")
        for name in table_names
    )
    missing_tables_sql = ", ".join(
        f"CASE WHEN {name} = 0 THEN '{name}' END" for name in table_names
    )
    folders_df = (
        lines_df.distinct()
        .groupBy("folder")
        .agg(
            *(
                F.expr(f"count_if(table_name = '{name}') AS {name}")
                for name in table_names
            )
        )
        .withColumns(
            {
                "missing": F.expr(f"concat_ws(',', {missing_tables_sql})"),
                "run_ts": parse_snapshot_label(F.col("folder")),
            }
        )
    )
    retries_df = folders_df.filter("missing = ''").select(
        snapshot_label("run_ts - INTERVAL 1 MINUTE").alias("folder"),
        F.col("folder").alias("next_folder"),
    )
    return folders_df.join(retries_df, "folder", "left").selectExpr(
        "folder",
        *table_names,
        "missing",
        "CASE WHEN missing <> '' THEN next_folder END AS retry_folder",
        "if(missing = '', 'complete', if(next_folder IS NULL, 'partial', 'superseded')) AS status",
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in every published run."""
    return find_invalid_primary_keys(read_published_tables(spark, data_dir))


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique constraint violations within each published run."""
    return find_unique_violations(read_published_tables(spark, data_dir))


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published airlines with a null IATA code, and count the aircraft that reference each."""
    return find_airlines_without_code(read_published_tables(spark, data_dir))


def audit_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published strings that exceed their column's maximum length."""
    return find_length_violations(read_published_tables(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and aircraft with no fact rows in every published run."""
    return find_orphaned_keys(read_published_tables(spark, data_dir))


def audit_partial_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs are missing tables and which of those were superseded by a retry."""
    return summarize_folder_status(read_published_tables(spark, data_dir))
