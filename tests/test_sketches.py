"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from flightstar import reports
from flightstar.reports.sketches import find_frequent_routes
from tests.compare import run_sql

DISTINCT_COUNTS_SQL = """
-- uses: observations
SELECT airline_iata, snapshot_ts::DATE AS snapshot_date, count(*) AS observations,
       count(DISTINCT aircraft_registration) AS aircraft, count(DISTINCT flight_id) AS flights
FROM observations WHERE airline_iata IS NOT NULL GROUP BY CUBE (airline_iata, snapshot_date) HAVING count(*) > 0
"""

SORTED_READINGS_SQL = """
-- uses: observations
SELECT origin_airport, destination_airport,
       list_sort(list(altitude)) AS altitude, list_sort(list(ground_speed)) AS speed
FROM observations WHERE onground = 0 AND COLUMNS('airport|altitude|ground_speed') IS NOT NULL GROUP BY ALL
"""

ROUTE_COUNTS_SQL = """
SELECT origin_airport_iata AS origin_airport, destination_airport_iata AS destination_airport, count(*) AS records
FROM flight_feed WHERE origin_airport_iata <> 'N/A' AND destination_airport_iata <> 'N/A' GROUP BY ALL
"""

ROUTE_KEY = ("origin_airport", "destination_airport")


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_rows_by_key(table, *key_columns):
    return {
        tuple(row[column] for column in key_columns): row for row in table.to_pylist()
    }


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    exact = index_rows_by_key(
        run_sql(data_dir, DISTINCT_COUNTS_SQL), "airline_iata", "snapshot_date"
    )
    estimated = index_rows_by_key(
        reports.approx_distinct_aircraft(spark, data_dir).toArrow(),
        "airline_iata",
        "snapshot_date",
    )
    assert estimated.keys() == exact.keys()
    for (airline, day), row in estimated.items():
        assert (
            row["level"]
            == [["airline_day", "airline"], ["day", "all"]][airline is None][
                day is None
            ]
        )
        assert row["observations"] == exact[airline, day]["observations"]
        for metric in ("aircraft", "flights"):
            assert row[metric] == pytest.approx(exact[airline, day][metric], rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = index_rows_by_key(run_sql(data_dir, SORTED_READINGS_SQL), *ROUTE_KEY)
    estimated = index_rows_by_key(
        reports.approx_route_quantiles(spark, data_dir).toArrow(), *ROUTE_KEY
    )
    assert estimated.keys() == exact.keys()
    for route, row in estimated.items():
        count = row["observations"]
        for metric, percentile in (
            ("altitude", 50),
            ("altitude", 95),
            ("speed", 50),
            ("speed", 95),
        ):
            readings = exact[route][metric]
            estimate = row[f"{metric}_p{percentile}"]
            ranks = range(
                bisect_left(readings, estimate) + 1,
                bisect_right(readings, estimate) + 1,
            )
            assert (
                count == len(readings)
                and min(abs(rank - count * percentile / 100) for rank in ranks)
                <= count / 100 + 1
            )


def test_frequent_routes_include_all_heavy_hitters_and_exclude_rare_routes(
    spark, data_dir
):
    exact = {
        route: row["records"]
        for route, row in index_rows_by_key(
            run_sql(data_dir, ROUTE_COUNTS_SQL), *ROUTE_KEY
        ).items()
    }
    estimated = index_rows_by_key(
        reports.frequent_routes(spark, data_dir).toArrow(), *ROUTE_KEY
    )
    total = sum(exact.values())
    assert {
        route for route, count in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    for route, row in estimated.items():
        assert row["total"] == total and exact[route] >= 0.001 * total >= abs(
            row["records"] - exact[route]
        )


def test_frequent_routes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    feed_df = spark.range(0, 500_000, 1, 16).selectExpr(
        "if(id % 500 < 3, '1:', string(id)) AS origin_airport_iata",
        "string(id % 500) AS destination_airport_iata",
    )
    estimated = index_rows_by_key(find_frequent_routes(feed_df).toArrow(), *ROUTE_KEY)
    assert estimated.keys() == {("1:", "0"), ("1:", "1"), ("1:", "2")}
    assert all(abs(row["records"] - 1000) <= 250 for row in estimated.values())
