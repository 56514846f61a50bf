"""Tests that compare the nearest-neighbour searches with brute-force pairwise distances."""

from __future__ import annotations

import math
import random

import pytest

from flightstar.geo import neighbours
from flightstar.geo.airports import with_nearest_airport
from flightstar.geo.neighbours import find_closest_neighbours
from flightstar.geo.positions import resample_tracks
from flightstar.schemas import INPUT_SCHEMAS
from flightstar.sources.lookups import get_known_airports
from tests.builders import make_airport, make_dataframe, make_observations, record, run
from tests.compare import to_sorted_tuples


def great_circle_km(start, end):
    """Compute great-circle distance from chord length, independently of the library's formula."""

    def to_unit_vector(latitude, longitude):
        latitude = math.radians(latitude)
        longitude = math.radians(longitude)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2))
    )


def generate_nearby_points(rng, count, latitude, longitude, spread_degrees):
    return [
        (
            rng.uniform(
                max(-90, latitude - spread_degrees), min(90, latitude + spread_degrees)
            ),
            (longitude + rng.uniform(-2 * spread_degrees, 2 * spread_degrees) + 180)
            % 360
            - 180,
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "centres",
    [[(0, 0, 90), (45, 179, 1), (89, 0, 90)], [(50, 10, 0.5)]],
    ids=["wide", "bunched"],
)
def test_nearest_airport_matches_brute_force_worldwide(spark, centres):
    rng = random.Random(3)
    airport_coords = [
        coords
        for centre in centres
        for coords in generate_nearby_points(rng, 40, *centre)
    ]
    points = (
        generate_nearby_points(rng, 1500, 0, 0, 90)
        + generate_nearby_points(rng, 300, 45, 180, 2)
        + [(90.0, 180.0), (-90.0, -180.0)]
    )
    lookup = [
        make_airport(i, f"A{i}", *coords) for i, coords in enumerate(airport_coords)
    ]
    result = with_nearest_airport(
        make_dataframe(spark, points, {"latitude": "double", "longitude": "double"}),
        get_known_airports(
            make_dataframe(spark, lookup, INPUT_SCHEMAS["airport_lookup"])
        ),
    ).collect()

    assert len(result) == len(points)
    for row in result:
        km, code = min(
            (great_circle_km(row[:2], coords), f"A{i}")
            for i, coords in enumerate(airport_coords)
        )
        assert (row.airport_iata, row.distance_km) == (code, pytest.approx(km))


@pytest.mark.parametrize("crowd", [30, 10_000])
def test_nearest_aircraft_matches_brute_force_for_any_density_threshold(spark, crowd):
    rng = random.Random(5)
    points = (
        generate_nearby_points(rng, 150, -30, 180, 0.1)
        + generate_nearby_points(rng, 60, -30, 180, 2)
        + [(-30.3, 179.5)] * 40
    )
    points += [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(50)]
    aircraft = [(f"R{rng.randrange(40)}", point) for point in points]
    aircraft += [
        ("SWARM", point) for point in generate_nearby_points(rng, 80, 10, 10, 0.05)
    ] + [("OTHER", (10.3, 10.0))]
    aircraft += [
        ("WEST", point) for point in generate_nearby_points(rng, 150, 40, 10, 0.02)
    ]
    aircraft += [
        ("EAST", point) for point in generate_nearby_points(rng, 150, 40, 10.4, 0.05)
    ]
    feed = [
        record(
            seq,
            f"f{seq}",
            registration=registration,
            latitude=latitude,
            longitude=longitude,
        )
        for seq, (registration, (latitude, longitude)) in enumerate(aircraft)
    ]
    later_snapshot_record = record(
        9999, "later", snapshot_ts=run(1), latitude=10.0, longitude=10.0
    )

    expected = []
    for seq, (registration, point) in enumerate(aircraft):
        km, neighbour_seq = min(
            (great_circle_km(point, other_point), n)
            for n, (other_registration, other_point) in enumerate(aircraft)
            if other_registration != registration
        )
        if km <= 50:
            expected.append((seq, neighbour_seq, pytest.approx(km, abs=1e-6)))
    result = find_closest_neighbours(
        make_observations(spark, [*feed, later_snapshot_record]), crowd=crowd
    )
    assert (
        to_sorted_tuples(result, "ingest_seq", "neighbour_seq", "distance_km")
        == expected
    )


@pytest.mark.parametrize("tile_rows", [1000, 100_000])
def test_dense_traffic_uses_joins_only_for_oversized_tiles(
    spark, monkeypatch, tile_rows
):
    search_calls = []
    original_search = neighbours._search
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: search_calls.append(args) or original_search(*args[:3], 10_000),
    )
    monkeypatch.setattr(neighbours, "TILE_ROWS", tile_rows, raising=False)
    rng, feed, expected = random.Random(6), [], []
    for snapshot_index, count in enumerate([1100, *[3] * 40]):
        points = dict(
            enumerate(generate_nearby_points(rng, count, 48, 9, 0.3), start=len(feed))
        )
        for seq, point in points.items():
            feed.append(
                record(
                    seq,
                    f"f{seq}",
                    snapshot_ts=run(snapshot_index),
                    latitude=point[0],
                    longitude=point[1],
                )
            )
            km, neighbour_seq = min(
                (great_circle_km(point, other_point), n)
                for n, other_point in points.items()
                if n != seq
            )
            expected += (
                [(seq, neighbour_seq, pytest.approx(km, abs=1e-6))] if km <= 50 else []
            )
    result = find_closest_neighbours(make_observations(spark, feed))
    assert (
        to_sorted_tuples(result, "ingest_seq", "neighbour_seq", "distance_km")
        == expected
    )
    assert bool(search_calls) == (tile_rows < 1100)


def test_aircraft_at_pole_are_colocated_and_produce_few_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_closest = neighbours._closest
    monkeypatch.setattr(
        neighbours,
        "_closest",
        lambda pairs, km: pair_counts.append(pairs.count())
        or original_closest(pairs, km),
    )
    feed = [
        record(seq, f"f{seq}", latitude=90.0, longitude=seq * 0.6 - 180)
        for seq in range(600)
    ]
    result = find_closest_neighbours(make_observations(spark, feed))
    assert to_sorted_tuples(result, "ingest_seq", "neighbour_seq", "distance_km") == [
        (n, int(n == 0), 0) for n in range(600)
    ]
    assert pair_counts == [2 * 600]


def test_salted_search_is_exact_for_dense_cluster_at_minimum_radius(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SMALLEST_RADIUS_KM", 100)
    feed = [record(seq, f"f{seq}", latitude=10 + seq**2 / 10_000) for seq in range(40)]
    result = find_closest_neighbours(make_observations(spark, feed), crowd=5)
    assert to_sorted_tuples(result, "ingest_seq", "neighbour_seq") == [
        (seq, abs(seq - 1)) for seq in range(40)
    ]


def test_resampling_interpolates_across_antimeridian_and_skips_long_gaps(spark):
    reports = [
        (0, 179.0, 1000),
        (1200, -179.0, 3000),
        (1200, 0.0, 0),
        (4801, -170.0, None),
    ]
    feed = [
        record(
            n,
            "f",
            snapshot_ts=run(n),
            time=time,
            longitude=longitude,
            altitude=altitude,
        )
        for n, (time, longitude, altitude) in enumerate(reports)
    ]
    resampled = resample_tracks(make_observations(spark, feed))
    assert to_sorted_tuples(resampled, "utc", "longitude", "altitude") == [
        (0, 179.0, 1000.0),
        (600, -180.0, 2000.0),
    ]
