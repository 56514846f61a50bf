"""Tests for models against simple baselines on the held-out date and on synthetic flights with known ground truth."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightstar import models
from flightstar.models.destinations import predict_destinations
from flightstar.models.forecasts import forecast_airborne
from flightstar.models.holdout import is_on_latest_date
from flightstar.models.paths import (
    assign_corridors,
    compute_route_positions,
    score_track_anomalies,
)
from flightstar.models.phases import label_phases
from flightstar.models.speeds import fit_speed_regression
from flightstar.schemas import INPUT_SCHEMAS
from flightstar.sources.lookups import get_known_airports, read_known_airports
from flightstar.star.flights import read_observations, get_snapshots
from tests.builders import make_airport, make_dataframe, make_observations, record, run
from tests.compare import assert_same_table, to_sorted_tuples, run_sql

CASES_SQL = """
-- uses: observations, known_airports
SELECT f.*, k.iata AS actual, snapshot_ts::DATE = (SELECT max(snapshot_ts)::DATE FROM flight_feed) AS held_out,
       (SELECT epoch(min(g.snapshot_ts) - f.snapshot_ts) / 60 FROM observations g
        WHERE g.flight_id = f.flight_id AND g.onground = 1 AND g.snapshot_ts > f.snapshot_ts) AS actual_minutes
FROM observations f LEFT JOIN known_airports k ON iata = destination_airport
"""


@pytest.fixture(scope="module")
def cases(medium_dir):
    return (
        run_sql(medium_dir, CASES_SQL).to_pandas().set_index("ingest_seq").sort_index()
    )


def to_pandas_by_ingest_seq(df):
    return df.toPandas().set_index("ingest_seq").sort_index()


def test_phases_have_lower_error_than_altitude_bands_and_are_ordered_by_altitude(
    spark, medium_dir
):
    labelled = to_pandas_by_ingest_seq(models.cluster_flight_phases(spark, medium_dir))
    features = labelled.drop(columns="phase")
    scaled = (features - features.mean()) / features.std(ddof=0)

    def squared_error(groups):
        return (
            ((scaled - scaled.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(labelled.phase).mean()
    nearest_centroid = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.altitude.is_monotonic_increasing
    )
    assert (
        squared_error(labelled.phase)
        < squared_error((labelled.altitude // 10000).clip(upper=4)) / 2
    )
    assert (nearest_centroid == labelled.phase).mean() > 0.99


@pytest.mark.parametrize("step", [25, 100])
def test_phase_error_is_no_worse_than_optimal_altitude_bands(spark, step):
    feed = [
        record(seq, f"f{seq}", altitude=altitude)
        for seq, altitude in enumerate(range(0, 50_000, step))
    ]
    labelled = label_phases(make_observations(spark, feed)).toPandas()
    phase_error, band_error = (
        (
            (labelled.altitude - labelled.altitude.groupby(groups).transform("mean"))
            ** 2
        ).sum()
        for groups in (labelled.phase, labelled.altitude // 10000)
    )
    assert phase_error <= band_error and labelled.phase.nunique() == 5


@pytest.mark.parametrize("altitudes", [[500], [0, 9000], [0, 1, 2, 3, 50000]])
def test_low_cardinality_input_gets_one_phase_per_distinct_reading(spark, altitudes):
    feed = [
        record(seq, f"f{seq}", altitude=altitude)
        for seq, altitude in enumerate([*altitudes * 3, None, 50001])
    ]
    labelled = set(
        to_sorted_tuples(
            label_phases(make_observations(spark, feed)), "phase", "altitude"
        )
    )
    assert labelled == set(enumerate(altitudes))


def test_speed_regression_recovers_known_coefficients_and_returns_null_if_underdetermined(
    spark,
):
    def generate_flights(aircraft_type, count, heading_fn):
        for n in range(count):
            speed = 200 + 5 * n + int(math.copysign(40, 180 - heading_fn(n)))
            yield {
                "aircraft_type": aircraft_type,
                "altitude": 1000 * n,
                "heading": heading_fn(n),
                "ground_speed": speed,
            }

    overrides = [
        *generate_flights("E190", 12, lambda n: (90, 270)[n % 2]),
        *generate_flights("E170", 9, lambda n: (90, 270)[n % 2]),
        *generate_flights("E145", 12, lambda n: (30, 150)[n % 2]),
        *(
            {
                "aircraft_type": "E135",
                "altitude": 1000 * (n % 2),
                "heading": (10, 80)[n % 2],
            }
            for n in range(12)
        ),
    ]
    feed = [record(seq, f"f{seq}", **fields) for seq, fields in enumerate(overrides)]
    fits = {
        row[0]: row[2:]
        for row in fit_speed_regression(make_observations(spark, feed)).collect()
    }
    assert fits.pop("E190") == pytest.approx((200, 5, 40, 0), abs=1e-5)
    assert fits == dict.fromkeys(["E170", "E145", "E135"], (None,) * 4)


def test_destination_predictions_beat_origin_only_baseline(spark, medium_dir, cases):
    predictions = to_pandas_by_ingest_seq(models.predict_destination(spark, medium_dir))
    airborne = cases[cases.onground == 0]
    assert (
        predictions.actual.equals(airborne[airborne.held_out].actual)
        and predictions.predicted.notna().all()
    )

    training = airborne[~airborne.held_out].dropna(subset="actual")
    labelled = predictions.dropna(subset="actual")
    mode_by_origin = training.groupby("origin_airport").actual.agg(
        lambda codes: codes.mode().min()
    )
    assert (labelled.predicted == labelled.actual).mean() > 2 * (
        labelled.origin_airport.map(mode_by_origin) == labelled.actual
    ).mean()


def test_destination_predictions_do_not_leak_held_out_labels(spark, small_dir):
    observations = read_observations(spark, small_dir)
    airports = read_known_airports(spark, small_dir)
    held_out = is_on_latest_date(spark, small_dir)
    masked_df = observations.withColumn(
        "destination_airport", F.when(~held_out, F.col("destination_airport"))
    )
    without_labels, with_labels = (
        predict_destinations(df, airports, held_out).drop("actual")
        for df in (masked_df, observations)
    )
    assert_same_table(without_labels, with_labels)


def test_landing_time_predictions_beat_training_median_baseline(
    spark, medium_dir, cases
):
    predictions = to_pandas_by_ingest_seq(
        models.predict_time_to_landing(spark, medium_dir)
    )
    valid_cases = cases.query(
        "onground == 0 and abs(latitude) <= 90 and abs(longitude) <= 180"
    )
    valid_cases = valid_cases.dropna(subset=["flight_id", "actual"])
    assert predictions.actual_minutes.equals(
        valid_cases[valid_cases.held_out].actual_minutes
    )
    assert (predictions.predicted_minutes >= 0).all()

    baseline_error = (
        (
            predictions.actual_minutes
            - valid_cases[~valid_cases.held_out].actual_minutes.median()
        )
        .abs()
        .mean()
    )
    assert (
        predictions.actual_minutes - predictions.predicted_minutes
    ).abs().mean() < baseline_error / 2


def test_forecasts_beat_airline_mean_baseline(spark, medium_dir, cases):
    forecasts = models.forecast_airline_traffic(spark, medium_dir).toPandas()
    training = cases[~cases.held_out]
    test = cases[cases.held_out]
    assert (
        len(forecasts) == training.airline_iata.nunique() * test.snapshot_ts.nunique()
    )
    assert (
        forecasts.actual.sum()
        == ((test.onground == 0) & test.airline_iata.isin(forecasts.airline_iata)).sum()
    )

    airline_means = (training.onground == 0).groupby(
        training.airline_iata
    ).sum() / training.snapshot_ts.nunique()
    baseline_error = np.linalg.norm(
        forecasts.airline_iata.map(airline_means) - forecasts.actual
    )
    assert (forecasts.forecast >= 0).all() and np.linalg.norm(
        forecasts.forecast - forecasts.actual
    ) < 0.8 * baseline_error


def test_forecasts_do_not_leak_held_out_data(spark, small_dir):
    observations = read_observations(spark, small_dir)
    held_out = is_on_latest_date(spark, small_dir)
    without_holdout, with_holdout = (
        forecast_airborne(df, get_snapshots(observations), held_out).drop("actual")
        for df in (observations.where(~held_out), observations)
    )
    assert_same_table(without_holdout, with_holdout)


def make_equator_positions(spark, flights, errors=None):
    """Build three positions per flight on a route from longitude 10 to 20, optionally injecting sensor errors.

    Each flight is a tuple of (peak cross-track offset in km, altitude, speed).
    """
    feed = [
        record(
            10 * flight_index + step,
            f"f{flight_index}",
            snapshot_ts=run(step),
            time=1800 * step,
            latitude=-offset_km * math.sin(math.pi * route_fraction) / 111.195,
            longitude=10 + 10 * route_fraction,
            altitude=altitude,
            ground_speed=speed,
            destination_airport_iata="bbb" if step == 2 else "BBB",
        )
        for flight_index, (offset_km, altitude, speed) in enumerate(flights)
        for step, route_fraction in enumerate((0.3, 0.55, 0.8))
    ]
    feed = [row | (errors or {}).get(row["ingest_seq"], {}) for row in feed]
    airports = [
        make_airport(0, "AAA", 0.0, 10.0),
        make_airport(1, "BBB", 0.0, 20.0),
        make_airport(2, "CCC", 0.0, 9.9),
    ]
    lookup = make_dataframe(spark, airports, INPUT_SCHEMAS["airport_lookup"])
    return compute_route_positions(
        make_observations(spark, feed), get_known_airports(lookup)
    )


def test_synthetic_corridors_are_detected_and_ranked_by_flight_count(spark):
    rng = random.Random(2)
    ground_truth = [(1, 0)] * 30 + [(2, 60)] * 20 + [(3, -55)] * 10
    positions = make_equator_positions(
        spark,
        [(offset_km + rng.gauss(0, 5), 30000, 400) for _, offset_km in ground_truth],
    )
    assignments = {row.flight_id: row for row in assign_corridors(positions).collect()}
    for flight_index, (corridor, offset_km) in enumerate(ground_truth):
        row = assignments[f"f{flight_index}"]
        assert (row.corridor, row.positions, row.corridor_bow_km) == (
            corridor,
            3,
            pytest.approx(offset_km, abs=5),
        )


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(4)
    normal_flights = [
        (rng.gauss(0, 5), rng.randint(29000, 31000), rng.randint(390, 410))
        for _ in range(40)
    ]
    anomalous_flights = [(150, 30000, 400), (0, 12000, 400), (0, 30000, 180)]
    scored = score_track_anomalies(
        make_equator_positions(
            spark, [*anomalous_flights, (0, None, None), *normal_flights]
        )
    )
    assert scored.where("score IS NOT NULL").count() == 44
    flagged = to_sorted_tuples(scored.where("score > 3"), "flight_id", "reason")
    assert flagged == [("f0", "path"), ("f1", "altitude"), ("f2", "speed")]


def test_detours_score_above_sensor_errors_and_neither_creates_a_corridor(spark):
    errors = {
        11: {"latitude": 40.0},
        21: {"altitude": 10**6},
        22: {"ground_speed": 9999},
    }
    errors |= {31: {"latitude": -40.0}, 32: {"latitude": None}}
    errors |= dict.fromkeys((40, 41, 42), {"origin_airport_iata": "CCC"})
    positions = make_equator_positions(
        spark, [(150, 30000, 400), *[(0, 30000, 400)] * 24], errors
    )

    scored = score_track_anomalies(positions)
    assert scored.count() == 25 and to_sorted_tuples(
        scored.where("score > 3"), "flight_id", "reason"
    ) == [("f0", "path")]
    assert to_sorted_tuples(
        scored.where("sensor_errors > 0"), "flight_id", "sensor_errors"
    ) == [("f1", 1), ("f2", 2), ("f3", 2)]

    assignments = assign_corridors(positions)
    assert (
        to_sorted_tuples(
            assignments.where("standing = 'on_corridor'"),
            "corridor",
            "corridor_flights",
        )
        == [(1, 22)] * 22
    )
    assert to_sorted_tuples(
        assignments.where("corridor IS NULL"), "flight_id", "standing"
    ) == [
        ("f0", "off_corridor"),
        ("f3", "no_sound_position"),
        ("f4", "thin_route"),
    ]


@pytest.mark.parametrize("name", models.__all__)
def test_models_return_finite_values_on_edge_cases_and_no_rows_on_empty_input(
    spark, awkward_dir, empty_dir, name
):
    job = getattr(models, name)
    rows = job(spark, awkward_dir).collect()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert job(spark, empty_dir).collect() == []
