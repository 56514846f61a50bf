"""Load the published history into warehouse tables, enforcing the declared constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import for_each_table, run_concurrently
from flightstar.operators.joins import join_lookup, join_dimension
from flightstar.operators.sets import union_all
from flightstar.sources.tables import read_published_tables
from flightstar.storage import materialize, new_folder_path, write_table
from flightstar.warehouse.constraints import CONSTRAINTS, TableConstraints
from flightstar.warehouse.history import (
    LINE_KEY,
    FOLDER_KEY,
    History,
    deduplicate_lines,
)

ACCEPTED_FILTER = "verdict = 'accepted'"


def check_constraints(
    df: DataFrame,
    constraints: TableConstraints,
    validated_parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Deduplicate rows and add a `verdict` column holding the first violated constraint, or 'accepted'.

    Among rows that share a primary key or unique value, only the one with the lowest line number passes that check.
    `validated_parents` holds the parent tables with their own verdicts; a foreign key must reference an accepted row.
    """
    annotated_df = deduplicate_lines(df)
    primary_key_columns = (
        [] if constraints.primary_key in LINE_KEY else [constraints.primary_key]
    )
    for column in (*primary_key_columns, *constraints.unique):
        duplicates_df = (
            df.groupBy("folder", column)
            .agg(
                F.expr(f"min(line_no) AS first_{column}"),
                F.expr("max(line_no) AS last_line"),
            )
            .filter(f"first_{column} < last_line")
        )
        annotated_df = join_lookup(
            annotated_df, duplicates_df.drop("last_line"), ["folder", column]
        )
    for foreign_key, parent_table in constraints.links.items():
        annotated_df = join_dimension(
            annotated_df,
            validated_parents[parent_table].filter(ACCEPTED_FILTER),
            FOLDER_KEY,
            foreign_key,
            f"true AS found_{foreign_key}",
        )

    violation_conditions = {
        "primary_key": [
            f"{column} IS NULL OR line_no > first_{column}"
            for column in primary_key_columns
        ],
        "not_null": [f"{column} IS NULL" for column in constraints.not_null],
        "unique": [f"line_no > first_{column}" for column in constraints.unique],
        "length": [
            f"char_length({column}) > {max_length}"
            for column, max_length in constraints.max_lengths.items()
        ],
        "foreign_key": [
            f"{foreign_key} IS NOT NULL AND found_{foreign_key} IS NULL"
            for foreign_key in constraints.links
        ],
    }
    when_clauses_sql = " ".join(
        f"WHEN {condition} THEN '{verdict}'"
        for verdict, conditions in violation_conditions.items()
        for condition in conditions
    )
    return annotated_df.selectExpr(
        *df.columns, f"CASE {when_clauses_sql} ELSE 'accepted' END AS verdict"
    )


def validate_history(history: History) -> dict[str, DataFrame]:
    """Add a `verdict` to all tables in dependency order, so rejections cascade from airlines to aircraft to facts."""
    spark = history["published_flights"].sparkSession
    validated_tables: dict[str, DataFrame] = {}

    def validate_table(table_name: str) -> DataFrame:
        return materialize(
            check_constraints(
                history[table_name], CONSTRAINTS[table_name], validated_tables
            )
        )

    sorter = TopologicalSorter(
        {
            table_name: constraints.links.values()
            for table_name, constraints in CONSTRAINTS.items()
        }
    )
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        validated_tables.update(for_each_table(spark, ready_tables, validate_table))
        sorter.done(*ready_tables)
    return validated_tables


def load_constrained_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the published rows that satisfy all constraints, quarantine the rest, and return each row's verdict."""
    output_dir = output_dir or new_folder_path(spark, "warehouse")
    validated_tables = validate_history(read_published_tables(spark, data_dir))
    write_tasks = []
    for table_name, df in validated_tables.items():
        write_tasks.append(
            partial(
                write_table,
                df.filter(ACCEPTED_FILTER).drop("verdict"),
                f"{output_dir}/accepted/{table_name}",
            )
        )
        write_tasks.append(
            partial(
                write_table,
                df.filter(f"NOT {ACCEPTED_FILTER}"),
                f"{output_dir}/quarantine/{table_name}",
            )
        )
    run_concurrently(spark, *write_tasks)
    return union_all(
        df.selectExpr(f"'{table_name}' AS table_name", *LINE_KEY, "verdict")
        for table_name, df in validated_tables.items()
    )
