"""Linear regression of ground speed on altitude and east-west heading, a proxy for the prevailing wind."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstar.models.phases import is_in_valid_range
from flightstar.star.flights import read_observations

MIN_OBSERVATIONS = 10

# Absolute or relative variation below this is floating-point noise: the sines of 30 and 150 degrees differ by 1e-16.
EPSILON = 1e-12


def fit_speed_regression(observations: DataFrame) -> DataFrame:
    """Fit an ordinary least squares model of ground speed on altitude and sin(heading) for each aircraft type.

    With two predictors there is a closed-form solution from the covariances, so one aggregation fits all types. The
    coefficients and RMSE are null for types with too few rows or with constant or collinear predictors.
    """
    variables = {
        "a": "altitude / 1000",
        "e": "sin(radians(pmod(heading, 360)))",
        "s": "CAST(ground_speed AS DOUBLE)",
    }
    moments = (
        observations.filter(
            is_in_valid_range("altitude", "ground_speed")
            & F.expr("onground = 0 AND heading IS NOT NULL")
        )
        .selectExpr(
            "aircraft_type",
            *(f"{expression} AS {name}" for name, expression in variables.items()),
        )
        .groupBy("aircraft_type")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr(f"max(a) > min(a) AND max(e) - min(e) > {EPSILON} AS varies"),
            *(F.expr(f"avg({name}) AS mean_{name}") for name in variables),
            *(
                F.expr(f"covar_pop({x}, {y}) AS cov_{x}{y}")
                for x, y in combinations_with_replacement(variables, 2)
            ),
        )
    )
    determinant = "cov_aa * cov_ee - cov_ae * cov_ae"
    is_solvable = f"observations >= {MIN_OBSERVATIONS} AND varies AND {determinant} > {EPSILON} * cov_aa * cov_ee"
    slopes = moments.withColumn(
        "determinant", F.expr(f"CASE WHEN {is_solvable} THEN {determinant} END")
    ).selectExpr(
        "*",
        "(cov_as * cov_ee - cov_es * cov_ae) / determinant AS per_1000_feet",
        "(cov_es * cov_aa - cov_as * cov_ae) / determinant AS eastward",
    )
    return slopes.selectExpr(
        "aircraft_type",
        "observations",
        "mean_s - per_1000_feet * mean_a - eastward * mean_e AS intercept",
        "per_1000_feet",
        "eastward",
        "sqrt(abs(cov_ss - per_1000_feet * cov_as - eastward * cov_es)) AS rmse",
    )


def speed_altitude_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress ground speed on altitude and east-west heading for each aircraft type."""
    return fit_speed_regression(read_observations(spark, data_dir))
