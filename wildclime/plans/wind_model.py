"""Impute missing daily wind speeds.

The model has a per-location intercept and a shared rain coefficient, fitted by within-location
least squares. The fit depends only on sums, so each row gets an exact leave-one-out estimate.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.operators.joins import null_safe_join
from wildclime.operators.survivors import keep_first
from wildclime.schemas import DAY_KEY
from wildclime.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

# Decimal sums are exact: they do not depend on row order, and subtracting a row's contribution
# leaves no rounding error. Speeds are scaled down as needed to avoid overflow.
_DECIMAL_TYPE = "decimal(24,9)"
_SPEED_BITS = 24
# Shrinks the rain coefficient toward zero when few observations support it.
_RIDGE_PENALTY = 5.0


def _rain_moments(sums: dict[str, Column]) -> tuple[Column, Column]:
    """Return a location's centered sums Sxy and Sxx, for rain indicator x and wind speed y."""
    wet_days, wind_sum, wet_wind_sum = (
        sums[name].cast("double") for name in ("wet", "wind", "wet_wind")
    )
    wet_fraction = F.zeroifnull(F.try_divide(wet_days, sums["days"]))
    return (wet_wind_sum - wet_fraction * wind_sum).cast(_DECIMAL_TYPE), (
        wet_days - wet_fraction * wet_days
    ).cast(_DECIMAL_TYPE)


def estimate_wind(
    weather: DataFrame, details: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return observed, estimated and filled wind per weather row, and the held-out RMSE in km/h.

    A stored wind speed of zero is a placeholder and is treated as missing. Infinite speeds are
    passed through as observed values but excluded from the fit.
    """
    observed = F.when(F.col("wind_speed") > 0, F.col("wind_speed")).alias(
        "observed_wind"
    )
    finite_wind = F.when(F.col("observed_wind") < math.inf, F.col("observed_wind"))
    daily_weather, speed_metrics = materialize_with_metrics(
        null_safe_join(
            weather, keep_first(details, DAY_KEY, ["id"]), DAY_KEY, "left"
        ).select(
            *DAY_KEY, observed, (F.col("precipitation") > 0).cast("int").alias("is_wet")
        ),
        highest=F.max(finite_wind),
    )
    scale = 2.0 ** max(0, math.frexp(speed_metrics["highest"] or 0)[1] - _SPEED_BITS)
    is_observed = finite_wind.isNotNull().cast("int")
    is_wet = F.col("is_wet")
    scaled_speed = F.zeroifnull(finite_wind) / scale
    row_terms = {
        "days": is_observed,
        "wet": is_observed * is_wet,
        "wind": scaled_speed.cast(_DECIMAL_TYPE),
        "wet_wind": (scaled_speed * is_wet).cast(_DECIMAL_TYPE),
    }
    location_sums = {name: F.col(name) for name in row_terms}
    sxy, sxx = _rain_moments(location_sums)
    location_stats, totals = materialize_with_metrics(
        daily_weather.groupBy("location_id").agg(
            *(F.sum(term).alias(name) for name, term in row_terms.items())
        ),
        days=F.sum("days").cast("string"),
        wind=F.sum("wind").cast("string"),
        rain_wind=F.sum(sxy).cast("string"),
        rain_rain=F.sum(sxx).cast("string"),
    )

    def adjusted_total(name: str, delta: Column) -> Column:
        return (F.lit(totals[name]).cast("decimal(34,9)") + delta).cast("double")

    loo_sums = {name: location_sums[name] - row_terms[name] for name in row_terms}
    loo_sxy, loo_sxx = _rain_moments(loo_sums)
    rain_coefficient = adjusted_total("rain_wind", loo_sxy - sxy) / (
        adjusted_total("rain_rain", loo_sxx - sxx) + _RIDGE_PENALTY
    )
    intercept = F.try_divide(
        loo_sums["wind"].cast("double") - rain_coefficient * loo_sums["wet"],
        loo_sums["days"],
    )
    global_mean = F.try_divide(
        adjusted_total("wind", -row_terms["wind"]),
        adjusted_total("days", -row_terms["days"]),
    )
    estimate = F.col("estimate")
    imputed = (
        null_safe_join(daily_weather, location_stats, ["location_id"], "left")
        .withColumn(
            "estimate",
            F.coalesce(intercept + rain_coefficient * is_wet, global_mean) * scale,
        )
        .withColumn("estimated_wind", F.when(estimate < 0, 0.0).otherwise(estimate))
        .withColumn("filled_wind", F.coalesce("observed_wind", "estimated_wind"))
        .select(*DAY_KEY, "observed_wind", "estimated_wind", "filled_wind")
    )
    error = finite_wind - F.col("estimated_wind")
    imputed, metrics = materialize_with_metrics(
        imputed, rmse=F.sqrt(F.avg(error * error))
    )
    logger.info(
        "wind model: held-out RMSE %s km/h on %s days", metrics["rmse"], totals["days"]
    )
    return imputed, metrics["rmse"]
