"""Validate this library's published output against every declared constraint."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import run_concurrently
from flightstar.operators.joins import join_lookup
from flightstar.operators.sets import union_all
from flightstar.plans.late_feed import union_late_records
from flightstar.plans.tasks import get_csv_target
from flightstar.plans.variants import WAREHOUSE_SCHEMAS, conform_star
from flightstar.schemas import PUBLISHED_TABLES, STAR_SCHEMAS
from flightstar.sources.lookups import Lookups
from flightstar.sources.tables import read_table
from flightstar.star.flights import build_detailed_observations, get_snapshots
from flightstar.star.model import build_star
from flightstar.storage import (
    materialize,
    new_folder_path,
    read_or_empty,
    scratch_scope,
)
from flightstar.warehouse.audits import FOREIGN_KEYS
from flightstar.warehouse.constraints import CONSTRAINTS

CONFORMED_FOLDER = "conformed"

# Maximum lengths for columns that exist only in the conformed tables.
CONFORMED_MAX_LENGTHS = {
    "aircrafts_dim": {"aircraft_country_id": 2},
    "airlines_dim": {"airline_country": 128},
}

CHECK_KEY = ["snapshot", "table_name", "column_name"]

# Checked columns whose cardinality is close to the fact row count, and the target number of values per task.
HIGH_CARDINALITY_COLUMNS = {
    ("flights_fact", "id"),
    ("flights_fact", "aircraft_id"),
    ("aircrafts_dim", "id"),
    ("aircrafts_dim", "aircraft_registration"),
}
VALUES_PER_TASK = 1 << 20


def iter_constraint_checks() -> Iterator[tuple[str, str, str, str]]:
    """Yield each check's table, column, rule and SQL violation predicate over `value`, `copies` and `parents`."""
    for name, constraints in CONSTRAINTS.items():
        table = PUBLISHED_TABLES[name]
        yield table, "id", "primary_key", "value IS NULL OR copies > 1"
        yield from (
            (table, column, "unique", "value IS NOT NULL AND copies > 1")
            for column in constraints.unique
        )
        yield from (
            (table, column, "not_null", "value IS NULL")
            for column in constraints.not_null
        )
        for column, max_length in {
            **constraints.max_lengths,
            **CONFORMED_MAX_LENGTHS.get(table, {}),
        }.items():
            yield table, column, "length", f"char_length(value) > {max_length}"
    for name, column, _, _ in FOREIGN_KEYS:
        yield PUBLISHED_TABLES[
            name
        ], column, "foreign_key", "value IS NOT NULL AND parents = 0"


def validate_star(
    published: Mapping[str, DataFrame],
    conformed: Mapping[str, DataFrame],
    labels: DataFrame,
) -> DataFrame:
    """Return one row per snapshot label and constraint check, whether it passed or failed.

    Columns missing from the published files are read from the conformed tables. Value counts are computed for all
    checked columns and the parent keys they reference. Values of `HIGH_CARDINALITY_COLUMNS` are repartitioned first,
    with the partition count scaled to their volume, so per-task aggregation state stays bounded as the tables grow.
    """
    checks = list(iter_constraint_checks())
    # (source table, source column, checked table, checked column, whether the source is a referenced parent key)
    column_specs = {
        (table, column, table, column, False) for table, column, _, _ in checks
    }
    column_specs |= {
        (PUBLISHED_TABLES[parent], key, PUBLISHED_TABLES[name], column, True)
        for name, column, parent, key in FOREIGN_KEYS
    }
    checked_columns = sorted({check[:2] for check in checks})

    def unpivot_columns(
        specs: set[tuple[str, str, str, str, bool]],
    ) -> Iterator[DataFrame]:
        for (tables, is_published), table in product(
            ((published, True), (conformed, False)), STAR_SCHEMAS
        ):
            if table_specs := [
                spec
                for spec in sorted(specs)
                if spec[0] == table and (spec[1] in STAR_SCHEMAS[table]) == is_published
            ]:
                stack_args = ", ".join(
                    f"{checked_columns.index(spec[2:4])}, string({spec[1]}), {spec[4]}"
                    for spec in table_specs
                )
                yield tables[table].selectExpr(
                    "snapshot",
                    f"stack({len(table_specs)}, {stack_args}) AS (checked, value, parent)",
                )

    group_keys = ["snapshot", "checked", "value"]
    high_cardinality_specs = {
        spec for spec in column_specs if spec[2:4] in HIGH_CARDINALITY_COLUMNS
    }
    row_counts = {
        table: conformed[table].count()
        for table in {spec[0] for spec in high_cardinality_specs}
    }
    num_partitions = (
        sum(row_counts[spec[0]] for spec in high_cardinality_specs) // VALUES_PER_TASK
        + 1
    )
    num_partitions = max(
        num_partitions, labels.sparkSession.sparkContext.defaultParallelism
    )
    column_structs = ", ".join(
        f"named_struct('table_name', '{table}', 'column_name', '{column}')"
        for table, column in checked_columns
    )
    value_counts = union_all(
        values.groupBy(*group_keys)
        .agg(
            F.expr("count_if(NOT parent) AS copies"),
            F.expr("count_if(parent) AS parents"),
        )
        .filter("copies > 0")
        .withColumn("checked", F.expr(f"array({column_structs})[checked]"))
        .select("snapshot", "checked.*", "value", "copies", "parents")
        for values in (
            union_all(unpivot_columns(high_cardinality_specs)).repartition(
                num_partitions, *group_keys
            ),
            union_all(unpivot_columns(column_specs - high_cardinality_specs)),
        )
    )
    check_exprs = ", ".join(
        f"if(table_name = '{table}' AND column_name = '{column}', named_struct('rule', '{rule}', 'bad', {predicate}), NULL)"
        for table, column, rule, predicate in checks
    )
    check_results = (
        value_counts.selectExpr("*", f"inline(array_compact(array({check_exprs})))")
        .groupBy(*CHECK_KEY, "rule")
        .agg(
            F.expr("sum(copies) AS checked_rows"),
            F.expr("sum(if(bad, copies, 0)) AS bad_rows"),
            F.expr("min(if(bad, value, NULL)) AS example"),
        )
    )
    check_literals = ", ".join(f"'{field}'" for check in checks for field in check[:3])
    expected_checks = labels.selectExpr(
        "snapshot",
        f"stack({len(checks)}, {check_literals}) AS (table_name, column_name, rule)",
    )
    return expected_checks.join(check_results, [*CHECK_KEY, "rule"], "left").fillna(0)


def audit_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Run a read-only check of every declared constraint on each snapshot written by `publish_and_audit`."""
    target = get_csv_target(spark, output_dir)
    labels = materialize(target.labels().select("snapshot", "snapshot_ts"))

    def read_conformed(name: str) -> DataFrame:
        schema = {"snapshot_ts": "timestamp_ntz", **WAREHOUSE_SCHEMAS[name]}
        df = read_or_empty(spark, f"{output_dir}/{CONFORMED_FOLDER}/{name}", schema)
        return join_lookup(df, labels, ["snapshot_ts"], "inner")

    return validate_star(
        target.read().tables,
        {name: read_conformed(name) for name in STAR_SCHEMAS},
        labels,
    )


def publish_and_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema as CSV and conformed warehouse tables, then audit the stored output's constraints."""
    output_dir = output_dir or new_folder_path(spark, "published")
    feed, details = (
        read_table(spark, data_dir, name) for name in ("flight_feed", "flight_details")
    )
    feed = union_late_records(feed, output_dir)
    with scratch_scope(spark):
        star = build_star(
            build_detailed_observations(feed, details),
            Lookups.read(spark, data_dir, output_dir),
        )
        run_concurrently(
            spark,
            lambda: get_csv_target(spark, output_dir).publish(
                star, get_snapshots(feed)
            ),
            lambda: conform_star(star).write(f"{output_dir}/{CONFORMED_FOLDER}"),
        )
    return audit_output(spark, output_dir)
