"""Build the four dimension tables and the fact table from observations.

Each dimension is built in two steps. A `build_*_rows` function derives its rows, each with the `ingest_seq` at which it
was first seen, and `with_surrogate_ids` assigns consecutive zero-based IDs in that order. `scope` lists the columns that
partition the IDs: `SNAPSHOT_SCOPE` builds one star schema per snapshot, and `()` builds one for the full history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.functions.times import calendar_parts
from flightstar.operators.dedup import keep_first
from flightstar.operators.joins import join_lookup, resolve_surrogate_key
from flightstar.operators.ordered import (
    RangePartitionIndex,
    BitmapRankIndex,
    with_dense_ids,
)
from flightstar.operators.sets import union_all
from flightstar.schemas import FACT_MEASURES, STAR_SCHEMAS
from flightstar.sources.lookups import read_airline_names, read_known_airports
from flightstar.star.flights import (
    SNAPSHOT_SCOPE,
    clean_stored_flights,
    read_detailed_observations,
    read_observations,
)
from flightstar.storage import (
    COMPACT_CODEC,
    materialize,
    read_or_empty,
    create_scratch_folder,
)

AIRPORT_ROLES = ("origin", "destination")

AIRCRAFT_FIELDS = (
    "aircraft_registration",
    "aircraft_model",
    "aircraft_code",
    "aircraft_country_id",
    "airline_iata",
)

# Maximum combined row count for broadcasting the ID lookup tables.
BROADCAST_KEYS = 1 << 21
# Approximate size of one `BitmapRankIndex` page, measured in lookup rows.
KEYS_PER_PAGE = 8


def first_seen(
    observations: DataFrame, column: str, scope: Sequence[str] = SNAPSHOT_SCOPE
) -> DataFrame:
    """Return each distinct non-null value of a column per scope, with its minimum `ingest_seq`."""
    grouped = observations.filter(f"{column} IS NOT NULL").groupBy(column, *scope)
    return grouped.agg(F.expr("min(ingest_seq) AS ingest_seq"))


def build_airline_rows(
    observations: DataFrame, names: DataFrame, scope: Sequence[str] = SNAPSHOT_SCOPE
) -> DataFrame:
    """Return one row per observed airline code. Codes missing from the lookup are kept with a null name."""
    return join_lookup(
        first_seen(observations, "airline_iata", scope), names, ["airline_iata"]
    )


def build_aircraft_rows(
    observations: DataFrame, scope: Sequence[str] = SNAPSHOT_SCOPE
) -> DataFrame:
    """Deduplicate aircraft by registration, keeping the values from the first observation."""
    aircraft = observations.select(*scope, "ingest_seq", *AIRCRAFT_FIELDS)
    return keep_first(aircraft, ["aircraft_registration", *scope], "ingest_seq")


def build_airport_rows(
    observations: DataFrame,
    known_airports: DataFrame,
    scope: Sequence[str] = SNAPSHOT_SCOPE,
    compat: bool = False,
) -> DataFrame:
    """Return one row per observed airport in the lookup, with `tier` 0 for origins and 1 for destination-only airports.

    With `compat`, destinations of flights that have no origin are ignored.
    """
    flights = (
        observations.filter("origin_airport IS NOT NULL") if compat else observations
    )
    airport_refs = flights.selectExpr(
        *scope,
        "ingest_seq",
        "posexplode(array(origin_airport, destination_airport)) AS (tier, airport_iata)",
    )
    observed_airports = airport_refs.groupBy("airport_iata", *scope).agg(
        F.expr("min(tier) AS tier"),
        F.expr(
            "coalesce(min(ingest_seq) FILTER (WHERE tier = 0), min(ingest_seq)) AS ingest_seq"
        ),
    )
    return join_lookup(observed_airports, known_airports, ["airport_iata"], "inner")


def build_datetime_rows(
    observations: DataFrame, scope: Sequence[str] = SNAPSHOT_SCOPE
) -> DataFrame:
    """Return one row per reported epoch second, with its calendar fields in UTC."""
    return (
        first_seen(observations, "time", scope)
        .withColumnRenamed("time", "utc")
        .withColumns(calendar_parts("utc"))
    )


def with_surrogate_ids(
    rows: DataFrame, scope: Sequence[str] = SNAPSHOT_SCOPE
) -> DataFrame:
    """Assign surrogate IDs to dimension rows, ordered by `tier` (if present) and then `ingest_seq`."""
    return with_dense_ids(
        rows, "ingest_seq", scope, tiers=["tier"] if "tier" in rows.columns else []
    )


def build_numbered_observations(flights: DataFrame) -> DataFrame:
    """Clean flights and add `row_no`. The input must be stored with a `position` in snapshot and ingestion order.

    A bitmap index of the retained rows both filters and numbers them, so the wide rows are not shuffled or copied.
    """
    retained_index = BitmapRankIndex.of(
        clean_stored_flights(flights).withColumn("stays", F.lit(True)),
        "position",
        SNAPSHOT_SCOPE,
        "stays",
    )
    if can_broadcast := retained_index.pages.count() * KEYS_PER_PAGE <= BROADCAST_KEYS:
        retained_index = replace(
            retained_index, pages=F.broadcast(retained_index.pages)
        )
    observations = retained_index.number(flights, "row_no").filter("row_no IS NOT NULL")
    # If the bitmap is too large to broadcast, materialize the result so each consumer doesn't repeat the join.
    return observations if can_broadcast else materialize(observations, COMPACT_CODEC)


def with_airport_ids(airports: DataFrame) -> DataFrame:
    """Assign per-snapshot IDs to `build_airport_rows` output. The lookup bounds the row count, so a window suffices."""
    row_number = F.expr(
        "row_number() OVER (PARTITION BY snapshot_ts ORDER BY tier, ingest_seq)"
    )
    return airports.withColumn("id", row_number.cast("bigint") - 1)


def materialize_with_ids(
    dimensions: Mapping[str, DataFrame], scope: Sequence[str] = SNAPSHOT_SCOPE
) -> dict[str, DataFrame]:
    """Assign IDs to several dimensions in one pass, storing each separately so joins get accurate size estimates."""
    tagged_dfs = (
        df.withColumn("dimension", F.lit(name)) for name, df in dimensions.items()
    )
    combined_df = union_all(
        df if "tier" in df.columns else df.withColumn("tier", F.lit(0))
        for df in tagged_dfs
    )
    path = f"{create_scratch_folder(combined_df.sparkSession)}/rows"
    with_surrogate_ids(combined_df, ["dimension", *scope]).write.partitionBy(
        "dimension"
    ).parquet(path)
    return {
        name: read_or_empty(
            combined_df.sparkSession,
            f"{path}/dimension={name}",
            dict(df.dtypes, id="bigint"),
        )
        for name, df in dimensions.items()
    }


def with_airline_key(
    aircraft: DataFrame, airlines: DataFrame, scope: Sequence[str] = SNAPSHOT_SCOPE
) -> DataFrame:
    """Add the `airline_id` foreign key to aircraft rows."""
    return resolve_surrogate_key(
        aircraft,
        airlines,
        scope,
        value="airline_iata",
        natural_key="airline_iata",
        key="airline_id",
    )


def with_airport_and_time_keys(
    observations: DataFrame,
    dimensions: Mapping[str, DataFrame],
    scope: Sequence[str] = SNAPSHOT_SCOPE,
) -> DataFrame:
    """Add the origin, destination and time foreign keys, which are null when no dimension row matches.

    These dimensions don't grow with the fleet, so Spark can usually broadcast them and avoid shuffling the observations.
    """
    airports = dimensions["airports_dim"]
    datetimes = dimensions["datetimes_dim"]
    keyed_df = resolve_surrogate_key(
        observations,
        datetimes,
        scope,
        value="time",
        natural_key="utc",
        key="datetimes_id",
    )
    for airport_col in (f"{role}_airport" for role in AIRPORT_ROLES):
        keyed_df = resolve_surrogate_key(
            keyed_df,
            airports,
            scope,
            value=airport_col,
            natural_key="airport_iata",
            key=f"{airport_col}_id",
        )
    return keyed_df


@dataclass(frozen=True)
class AircraftIdAssigner:
    """Assigns aircraft IDs to materialized observations without joining them to the full aircraft dimension.

    An aircraft's first observation derives its ID by counting the first observations that precede it. Only later
    observations need a lookup, and only against `repeated`, the aircraft observed more than once.
    """

    repeated: DataFrame
    parts: RangePartitionIndex

    @classmethod
    def of(
        cls,
        observations: DataFrame,
        scope: Sequence[str] = SNAPSHOT_SCOPE,
        compat: bool = False,
    ) -> AircraftIdAssigner:
        """Create an assigner with one ID per registration, or one per observation if `compat` is set."""
        repeated = _materialize_repeated_aircraft(observations, scope, compat)
        return cls(
            repeated,
            RangePartitionIndex.of(
                _flag_first_observations(observations, repeated, scope),
                "ingest_seq",
                scope,
                "is_first",
            ),
        )

    def store_aircraft(self, observations: DataFrame, *columns: str) -> DataFrame:
        """Materialize each aircraft's registration and `id`, plus the given columns from its first observation."""
        first_observations = _flag_first_observations(
            observations, self.repeated, self.parts.scope
        ).filter("is_first")
        output_cols = (
            *self.parts.scope,
            "ingest_seq",
            "aircraft_registration",
            *columns,
            "first_seq",
            "id",
        )
        return materialize(
            self.parts.number(first_observations, "id").select(*output_cols),
            COMPACT_CODEC,
        )

    def with_key(self, observations: DataFrame, aircraft: DataFrame) -> DataFrame:
        """Add the `aircraft_id` foreign key, referencing the materialized aircraft, to each observation."""
        repeated = aircraft.filter("first_seq IS NOT NULL").selectExpr(
            *self.repeated.columns, "id AS aircraft_id"
        )
        # Materialize first: Spark estimates a filtered table at its unfiltered size and would shuffle all observations.
        numbered_df = self.parts.number(
            _flag_first_observations(
                observations, materialize(repeated), self.parts.scope
            ),
            "own_id",
        )
        keyed_df = numbered_df.withColumn(
            "aircraft_id", F.coalesce("own_id", "aircraft_id")
        )
        return keyed_df.select(*observations.columns, "aircraft_id")


@dataclass(frozen=True)
class SortedAircraftIdAssigner:
    """Assigns the same IDs as `AircraftIdAssigner` to presorted observations.

    The input must be stored by `with_sort_position` in scope and ingestion order. Facts and aircraft are then both read
    directly from it, with no further shuffle or copy.
    """

    repeated: DataFrame
    firsts: BitmapRankIndex

    @classmethod
    def of(
        cls,
        observations: DataFrame,
        scope: Sequence[str] = SNAPSHOT_SCOPE,
        compat: bool = False,
    ) -> SortedAircraftIdAssigner:
        """Create an assigner with one ID per registration, or one per observation if `compat` is set."""
        repeated = _materialize_repeated_aircraft(
            observations, scope, compat, "position"
        )
        first_seen_index = BitmapRankIndex.of(
            _flag_first_observations(observations, repeated, scope, "position"),
            "position",
            scope,
            "is_first",
        )
        numbered_df = first_seen_index.number(
            repeated.withColumnRenamed("first_seq", "position"), "aircraft_id"
        )
        return cls(materialize(numbered_df.drop("position")), first_seen_index)

    def long_tables(
        self, observations: DataFrame, dimensions: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Build the fact table and aircraft dimension with all their keys, given the other three dimensions.

        Rows stay clustered by scope. If the lookups are too large to broadcast, Spark chooses the join strategy and the
        results are rebalanced by scope afterwards.
        """
        repeated, first_seen_index, scope = (
            self.repeated,
            self.firsts,
            self.firsts.scope,
        )
        key_counts = [
            df.selectExpr("1 AS keys") for df in (repeated, *dimensions.values())
        ]
        key_counts.append(first_seen_index.pages.selectExpr(f"{KEYS_PER_PAGE} AS keys"))
        can_broadcast = (
            union_all(key_counts).agg(F.sum("keys")).first()[0] or 0
        ) <= BROADCAST_KEYS
        if can_broadcast:
            dimensions = {name: F.broadcast(df) for name, df in dimensions.items()}
            repeated, first_seen_index = F.broadcast(repeated), replace(
                first_seen_index, pages=F.broadcast(first_seen_index.pages)
            )

        numbered_df = first_seen_index.number(observations, "id")
        facts = join_lookup(numbered_df, repeated, ["aircraft_registration", *scope])
        facts = facts.withColumn("aircraft_id", F.coalesce("id", "aircraft_id")).drop(
            "id"
        )
        tables = {
            "flights_fact": with_airport_and_time_keys(facts, dimensions, scope),
            "aircrafts_dim": with_airline_key(
                numbered_df.filter("id IS NOT NULL"), dimensions["airlines_dim"], scope
            ),
        }
        if can_broadcast or not scope:
            return tables
        return {name: df.hint("rebalance", *scope) for name, df in tables.items()}


def airlines_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's airline dimension from the airlines operating the fleet."""
    airlines = build_airline_rows(
        read_observations(spark, data_dir), read_airline_names(spark, data_dir)
    )
    return with_surrogate_ids(airlines).selectExpr(
        *SNAPSHOT_SCOPE, *STAR_SCHEMAS["airlines_dim"]
    )


def aircrafts_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's aircraft dimension, with model, type code and airline key."""
    required_cols = (*SNAPSHOT_SCOPE, "ingest_seq", *AIRCRAFT_FIELDS)
    observations = materialize(
        read_detailed_observations(spark, data_dir).select(*required_cols)
    )
    dimensions = {
        "aircraft": build_aircraft_rows(observations),
        "airlines": first_seen(observations, "airline_iata"),
    }
    return with_airline_key(**materialize_with_ids(dimensions)).selectExpr(
        *SNAPSHOT_SCOPE, *STAR_SCHEMAS["aircrafts_dim"]
    )


def airports_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's airport dimension from the origins and destinations with complete lookup records."""
    airports = build_airport_rows(
        read_observations(spark, data_dir), read_known_airports(spark, data_dir)
    )
    return with_airport_ids(airports).selectExpr(
        *SNAPSHOT_SCOPE, *STAR_SCHEMAS["airports_dim"]
    )


def datetimes_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's time dimension."""
    return with_surrogate_ids(
        build_datetime_rows(read_observations(spark, data_dir))
    ).selectExpr(*SNAPSHOT_SCOPE, *STAR_SCHEMAS["datetimes_dim"])


def flights_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each snapshot's fact table: six measures plus origin, destination, aircraft and time foreign keys."""
    required_cols = (
        "ingest_seq",
        *FACT_MEASURES,
        "origin_airport",
        "destination_airport",
        "aircraft_registration",
        "time",
    )
    observations = materialize(
        read_observations(spark, data_dir).selectExpr(*SNAPSHOT_SCOPE, *required_cols)
    )
    dimensions = {
        "airports_dim": build_airport_rows(
            observations, read_known_airports(spark, data_dir).select("airport_iata")
        ),
        "datetimes_dim": first_seen(observations, "time").withColumnRenamed(
            "time", "utc"
        ),
    }
    keyed_df = with_airport_and_time_keys(
        observations, materialize_with_ids(dimensions)
    )
    id_assigner = AircraftIdAssigner.of(observations)
    facts = id_assigner.with_key(keyed_df, id_assigner.store_aircraft(observations))
    return facts.selectExpr(
        *SNAPSHOT_SCOPE, "ingest_seq", *STAR_SCHEMAS["flights_fact"]
    )


def _materialize_repeated_aircraft(
    observations: DataFrame,
    scope: Sequence[str],
    compat: bool,
    order: str = "ingest_seq",
) -> DataFrame:
    aircraft_counts = observations.groupBy("aircraft_registration", *scope).agg(
        F.expr(f"min({order}) AS first_seq"), F.expr("count(*) AS sightings")
    )
    return materialize(
        aircraft_counts.filter("false" if compat else "sightings > 1").drop(
            "sightings"
        ),
        COMPACT_CODEC,
    )


def _flag_first_observations(
    observations: DataFrame,
    repeated: DataFrame,
    scope: Sequence[str],
    order: str = "ingest_seq",
) -> DataFrame:
    joined_df = join_lookup(observations, repeated, ["aircraft_registration", *scope])
    return joined_df.withColumn(
        "is_first", F.expr(f"coalesce({order} = first_seq, true)")
    )
