"""Multi-week forecasts of daily revenue per store.

Store-level daily revenue is too noisy to model, so weekly seasonality and trend are fitted on chain-wide revenue.
The forecast is then allocated to stores by their recent share of that revenue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.calendar import fill_missing_days
from starloom.reports.sales import daily_store_revenue
from starloom.schemas import TOTAL
from starloom.session import materialize

# Half-life in days of the exponential decay used to compute each store's revenue share.
_SHARE_HALF_LIFE = 42

# Half-life in days of the sample weights for the trend, which is fitted on the full history.
_TREND_HALF_LIFE = 60

# Ridge penalty that shrinks the slope towards zero for short series, by about half at eight weeks of history.
_SLOPE_PENALTY = 10_000.0


def forecast_revenue(daily: DataFrame, start: date, days: int) -> DataFrame:
    """Return ``forecast_revenue`` for ``days`` days from ``start``, for each store with earlier daily revenue."""
    age = F.datediff(F.lit(start), "sale_date")
    history = daily.where(age > 0).withColumn(
        "revenue", F.col("revenue").cast("double")
    )
    chain_daily = fill_missing_days(
        history.groupBy("sale_date").agg(F.sum("revenue").alias("revenue")), "sale_date"
    )

    weekday = F.pmod(-age, F.lit(7))
    weekday_means = dict(chain_daily.groupBy(weekday).agg(F.avg("revenue")).collect())
    overall_mean = sum(weekday_means.values()) / max(len(weekday_means), 1)
    seasonality = F.lit(
        [max(weekday_means.get(day, overall_mean), 0.0) for day in range(7)]
    )

    level, slope = _fit_trend(
        chain_daily.select(
            (-age).alias("day"),
            F.try_divide("revenue", seasonality[weekday]).alias("value"),
        )
    )
    trend = level + slope * F.col("ahead")

    weighted_revenue = F.greatest(
        F.sum(F.col("revenue") * F.pow(0.5, age / _SHARE_HALF_LIFE)), F.lit(0.0)
    )
    stores = history.groupBy("store_id").agg(weighted_revenue.alias("recent"))
    share = F.try_divide("recent", stores.agg(F.sum("recent")).scalar())
    return stores.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    ).select(
        "store_id",
        F.date_add(F.lit(start), "ahead").alias("sale_date"),
        F.greatest(share * trend * seasonality[F.col("ahead") % 7], F.lit(0.0)).alias(
            "forecast_revenue"
        ),
    )


def backtest_revenue(sales: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return the forecast from ``start`` joined with the ``actual_revenue`` for each store and day."""
    daily = materialize(daily_store_revenue(sales))
    actual = F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("actual_revenue")
    joined = forecast_revenue(daily, start, days).join(
        daily, ["store_id", "sale_date"], "left"
    )
    return joined.select("store_id", "sale_date", actual, "forecast_revenue")


def _fit_trend(series: DataFrame) -> tuple[float, float]:
    """Fit a recency-weighted ridge regression of ``value`` on ``day`` and return its intercept and slope."""
    weight = F.pow(0.5, -F.col("day") / _TREND_HALF_LIFE)
    weighted_sums = [
        F.sum(weight * F.expr(term))
        for term in ("1", "day", "value", "pow(day, 2)", "day * value")
    ]
    sum_w, sum_x, sum_y, sum_xx, sum_xy = (
        series.where("value IS NOT NULL").agg(*weighted_sums).first()
    )
    if not sum_w:
        return 0.0, 0.0
    slope = (sum_xy - sum_x * sum_y / sum_w) / (
        sum_xx - sum_x * sum_x / sum_w + _SLOPE_PENALTY
    )
    return (sum_y - slope * sum_x) / sum_w, slope
