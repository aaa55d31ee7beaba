"""Forecast daily revenue per country as the product of a recent level, weekday seasonality and a damped trend.

The level is estimated per country. Most countries have few trading days, so the trend is global and seasonality
is shrunk toward the global estimate until a country has enough history. All estimates come from weighted sums.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.lines import sales
from tillhouse.functions.money import safe_divide, total
from tillhouse.session import materialize

_DAYS_PER_WEEK = 7
# Weekly decay factors for the fast and slow exponentially weighted moving averages.
_QUICK, _SLOW = 0.7, 0.9
# Number of trading days at which a country's own seasonality and the global seasonality have equal weight.
_SEASONALITY_PRIOR_DAYS = 200
# Damping factor for the estimated trend, and the cap on absolute weekly growth before damping.
_TREND_DAMPING, _STEEPEST_TREND = 0.5, 0.1
# Daily turnover is capped at this multiple of its 90th percentile.
_MAX_SPIKE_FACTOR = 2


def aggregate_daily_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` by ``country`` and trading ``day``, and materialize the result."""
    grouped = sales(lines, "country", "invoice_date").groupBy("country", "day")
    return materialize(grouped.agg(total("revenue").alias("revenue")))


def forecast_daily_revenue(
    daily_revenue: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return ``predicted_revenue`` per ``forecast_day`` starting at ``cutoff``, for each country seen before it."""
    # Weeks are counted back from the cutoff, and weekday 0 is the cutoff's day of the week.
    offset = F.datediff("day", F.lit(cutoff))
    history = _cap_outliers(daily_revenue.where(F.col("day") < cutoff)).select(
        "country",
        F.floor((-offset - 1) / _DAYS_PER_WEEK).alias("weeks_ago"),
        F.pmod(offset, _DAYS_PER_WEEK).alias("weekday"),
        "revenue",
    )
    [global_stats] = history.agg(
        (F.max("weeks_ago") + 1).alias("weeks"), *_weighted_sums()
    ).collect()
    fast_weight, fast_age = _compute_weight_and_mean_age(
        _QUICK, global_stats["weeks"] or 1
    )
    trend = _estimate_weekly_trend(
        global_stats["quick"], global_stats["slow"], global_stats["weeks"] or 1
    )
    global_total = sum(global_stats["by_weekday"])
    global_shares = F.lit(
        [
            revenue / global_total if global_total else 1 / _DAYS_PER_WEEK
            for revenue in global_stats["by_weekday"]
        ]
    )

    country_stats = history.groupBy("country").agg(
        F.count("*").alias("trading_days"), *_weighted_sums()
    )
    days_ahead = F.col("ahead")
    weekday = F.col("ahead") % _DAYS_PER_WEEK
    country_share = safe_divide(
        F.col("by_weekday")[weekday],
        sum(F.col("by_weekday")[i] for i in range(_DAYS_PER_WEEK)),
    )
    country_weight = F.col("trading_days") / (
        F.col("trading_days") + _SEASONALITY_PRIOR_DAYS
    )
    seasonality = F.coalesce(
        country_weight * country_share + (1 - country_weight) * global_shares[weekday],
        global_shares[weekday],
    )
    growth = 1 + trend * (fast_age + 0.5 + days_ahead / _DAYS_PER_WEEK)
    predicted = (
        F.greatest(F.col("quick") / fast_weight, F.lit(0.0))
        * seasonality
        * F.greatest(growth, F.lit(0.0))
    )
    return country_stats.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    ).select(
        "country",
        F.date_add(F.lit(cutoff), days_ahead).alias("forecast_day"),
        predicted.alias("predicted_revenue"),
    )


def _cap_outliers(daily_revenue: DataFrame) -> DataFrame:
    """Scale down revenue on outlier days, since promotions and data entry errors are poor predictors."""
    turnover = F.sum(F.abs("revenue"))
    [(p90_turnover,)] = (
        daily_revenue.groupBy("day")
        .agg(turnover.alias("turnover"))
        .agg(F.percentile("turnover", 0.9))
        .collect()
    )
    scale_factor = safe_divide(
        F.lit(p90_turnover) * _MAX_SPIKE_FACTOR,
        turnover.over(Window.partitionBy("day")),
    )
    return daily_revenue.withColumn(
        "revenue", F.col("revenue") * F.least(scale_factor, F.lit(1.0))
    )


def _weighted_sums() -> list[Column]:
    def decayed_revenue(decay: float) -> Column:
        return F.col("revenue") * F.pow(F.lit(decay), "weeks_ago")

    # Seasonality changes slowly, so it is estimated from the full history without decay.
    clipped_revenue = F.greatest("revenue", F.lit(0.0))
    by_weekday = F.array(
        *[
            total(clipped_revenue, where=F.col("weekday") == i)
            for i in range(_DAYS_PER_WEEK)
        ]
    )
    return [
        total(decayed_revenue(_QUICK)).alias("quick"),
        total(decayed_revenue(_SLOW)).alias("slow"),
        by_weekday.alias("by_weekday"),
    ]


def _compute_weight_and_mean_age(decay: float, num_weeks: int) -> tuple[float, float]:
    """Return the total weight and weighted mean age of all weeks, including weeks with no sales."""
    weights = [decay**age for age in range(num_weeks)]
    return sum(weights), sum(age * weight for age, weight in enumerate(weights)) / sum(
        weights
    )


def _estimate_weekly_trend(fast_sum: float, slow_sum: float, num_weeks: int) -> float:
    """Estimate damped weekly growth, as a fraction of the level, from the gap between the fast and slow averages."""
    (fast_weight, fast_age), (slow_weight, slow_age) = _compute_weight_and_mean_age(
        _QUICK, num_weeks
    ), _compute_weight_and_mean_age(_SLOW, num_weeks)
    if num_weeks < 2 or fast_sum <= 0:
        return 0.0
    growth = (1 - (slow_sum / slow_weight) / (fast_sum / fast_weight)) / (
        slow_age - fast_age
    )
    return _TREND_DAMPING * max(-_STEEPEST_TREND, min(_STEEPEST_TREND, growth))
