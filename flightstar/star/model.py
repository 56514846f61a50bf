"""The star schema model: building, staging and denormalizing its five tables together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.concurrency import for_each_table, run_concurrently
from flightstar.operators.joins import join_dimension
from flightstar.operators.ordered import with_sort_position
from flightstar.schemas import (
    FACT_FOREIGN_KEYS,
    FLIGHTS_SCHEMA,
    STAR_SCHEMAS,
    Schema,
    to_ddl,
)
from flightstar.sources.lookups import Lookups
from flightstar.star.flights import (
    FLEET_TYPES,
    SNAPSHOT_SCOPE,
    build_sorted_observations,
)
from flightstar.star.tables import (
    AIRPORT_ROLES,
    SortedAircraftIdAssigner,
    build_airline_rows,
    build_airport_rows,
    build_datetime_rows,
    build_numbered_observations,
    materialize_with_ids,
)
from flightstar.storage import COMPACT_CODEC, materialize, write_table

# Staged tables include unpublished lineage columns so that rows can be traced back to the feed.
STAGED_SCHEMAS = {
    **STAR_SCHEMAS,
    "flights_fact": {
        name: FLIGHTS_SCHEMA[name]
        for name in ("snapshot_ts", "ingest_seq", "flight_id")
    }
    | STAR_SCHEMAS["flights_fact"],
    "aircrafts_dim": {
        **STAR_SCHEMAS["aircrafts_dim"],
        "aircraft_country_id": "string",
        "ingest_seq": "bigint",
    },
}

# Tables that grow with fleet size.
LARGE_TABLES = ("flights_fact", "aircrafts_dim")

# Broadcast the airport dimension up to this row count, since each of its two joins would otherwise shuffle all facts.
AIRPORT_BROADCAST_LIMIT = 1 << 19

# Dimension attributes resolved through the fact table's four foreign keys.
DESCRIPTIVE_COLUMNS = (
    "origin_iata",
    "origin_name",
    "destination_iata",
    "destination_name",
    "aircraft_registration",
    "aircraft_model",
    "airline_id",
    "airline_iata",
    "airline_name",
    "utc",
)


@dataclass(frozen=True)
class Star:
    """The five star schema tables, keyed by name. Surrogate keys are valid only within one value of the `scope` columns.

    `gathered` lists the tables whose rows are already clustered by scope, in partitions of bounded size.
    """

    tables: Mapping[str, DataFrame]
    scope: Sequence[str] = SNAPSHOT_SCOPE
    gathered: Sequence[str] = ()

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def write(self, folder: str) -> Star:
        """Write the tables as Parquet under `folder`, and return a `Star` backed by the written files."""
        spark = self["flights_fact"].sparkSession
        stored_tables = for_each_table(
            spark,
            self.tables,
            lambda name: write_table(self[name], f"{folder}/{name}", COMPACT_CODEC),
        )
        return Star(stored_tables, self.scope, self.gathered)

    def follow(
        self, df: DataFrame, foreign_key: str, dimension: str, *columns_sql: str
    ) -> DataFrame:
        """Join a dimension on `foreign_key` and add the selected columns."""
        return join_dimension(
            df, self[dimension], self.scope, foreign_key, *columns_sql
        )

    def described_facts(self, *leading_columns: str) -> DataFrame:
        """Return one denormalized row per fact: its `leading_columns`, foreign keys and dimension attributes."""
        # The aircraft dimension is too large to broadcast, so join it while the fact rows are still narrow.
        aircraft_columns = "aircraft_registration", "aircraft_model", "airline_id"
        facts = self.follow(
            self["flights_fact"], "aircraft_id", "aircrafts_dim", *aircraft_columns
        )
        facts = self.follow(facts, "datetimes_id", "datetimes_dim", "utc")
        airports = materialize(
            self["airports_dim"].select(
                *self.scope, "id", "airport_iata", "airport_name"
            )
        )
        if airports.count() <= AIRPORT_BROADCAST_LIMIT:
            airports = F.broadcast(airports)
        for role in AIRPORT_ROLES:
            airport_columns = (
                f"airport_iata AS {role}_iata",
                f"airport_name AS {role}_name",
            )
            facts = join_dimension(
                facts, airports, self.scope, f"{role}_airport_id", *airport_columns
            )
        facts = self.follow(
            facts, "airline_id", "airlines_dim", "airline_iata", "airline_name"
        )
        return facts.selectExpr(
            *leading_columns, *FACT_FOREIGN_KEYS, *DESCRIPTIVE_COLUMNS
        )


def build_star(
    observations: DataFrame,
    lookups: Lookups,
    scope: Sequence[str] = SNAPSHOT_SCOPE,
    compat: bool = False,
) -> Star:
    """Build all five tables from the same observations. Ids are computed eagerly, facts and aircraft lazily.

    `compat` reproduces two behaviors of the legacy single-machine job that published the historical data: one aircraft
    row per flight, and no airport row for a destination that appears only on flights without an origin.
    """
    projected = observations.selectExpr(*FLIGHTS_SCHEMA).drop("aircraft_type")
    tables = _build_tables(
        with_sort_position(
            projected, [*scope, "ingest_seq"], compression=COMPACT_CODEC
        ),
        lookups,
        scope,
        compat,
    )
    return Star(
        {
            name: tables[name].selectExpr(*_get_staged_schema(name, scope))
            for name in STAR_SCHEMAS
        },
        scope,
        LARGE_TABLES,
    )


def build_star_from_sorted(
    flights: DataFrame, lookups: Lookups, compat: bool = False
) -> Star:
    """Build each snapshot's star schema from uncleaned flights stored with a `position` in snapshot and ingestion order.

    The tables match those of `build_star`, except that facts also have an `id`: their row number within the snapshot.
    """
    tables = _build_tables(
        build_numbered_observations(flights), lookups, SNAPSHOT_SCOPE, compat
    )
    columns = {
        name: list(_get_staged_schema(name, SNAPSHOT_SCOPE)) for name in STAR_SCHEMAS
    }
    columns["flights_fact"].append("row_no AS id")
    return Star(
        {name: tables[name].selectExpr(*columns[name]) for name in STAR_SCHEMAS},
        SNAPSHOT_SCOPE,
        LARGE_TABLES,
    )


def build_star_from_feed(
    feed: DataFrame,
    details: DataFrame,
    lookups: Lookups,
    fleet: Sequence[str] = FLEET_TYPES,
    compat: bool = False,
) -> Star:
    """Build each snapshot's star schema directly from a feed. Staging-only string columns are set to null."""
    unpublished_columns = dict.fromkeys(
        ("flight_id", "aircraft_country_id"), F.lit(None).cast("string")
    )
    return build_star(
        build_sorted_observations(feed, details, fleet).withColumns(
            unpublished_columns
        ),
        lookups,
        compat=compat,
    )


def read_staged_star(
    spark: SparkSession, folder: str, scope: Sequence[str] = SNAPSHOT_SCOPE
) -> Star:
    """Read a `build_star` result that was written to `folder`."""
    tables = {
        name: spark.read.schema(to_ddl(_get_staged_schema(name, scope))).parquet(
            f"{folder}/{name}"
        )
        for name in STAR_SCHEMAS
    }
    return Star(tables, scope, LARGE_TABLES)


def _build_tables(
    observations: DataFrame, lookups: Lookups, scope: Sequence[str], compat: bool
) -> dict[str, DataFrame]:
    dimensions = {
        "airports_dim": build_airport_rows(
            observations, lookups.airports, scope, compat
        ),
        "datetimes_dim": build_datetime_rows(observations, scope),
        "airlines_dim": build_airline_rows(observations, lookups.airlines, scope),
    }
    tables, id_assigner = run_concurrently(
        observations.sparkSession,
        lambda: materialize_with_ids(dimensions, scope),
        lambda: SortedAircraftIdAssigner.of(observations, scope, compat),
    )
    return tables | id_assigner.long_tables(observations, tables)


def _get_staged_schema(name: str, scope: Sequence[str]) -> Schema:
    return {column: FLIGHTS_SCHEMA[column] for column in scope} | STAGED_SCHEMAS[name]
