"""Forecast each seller's order count for the next quarter.

A seller's quarterly order count is noisy, but their market share is stable. The forecast is the
exponentially weighted average of that share over past quarters, multiplied by the latest
marketplace volume. The decay factor is selected by backtesting on the most recent quarters.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.numbers import zero_if_null
from stallhouse.functions.times import month_of
from stallhouse.operators.joins import join_dimension
from stallhouse.session import materialize

# Candidate decay factors (a quarter's weight relative to the next quarter), and the number of
# quarters each candidate is backtested on.
DECAY_CANDIDATES = (0.25, 0.5, 0.7, 0.85, 1.0)
BACKTEST_QUARTERS = 2

# Lower bound on weights, so underflow for very old quarters cannot cause division by zero.
_MIN_WEIGHT = 1e-100


def count_quarterly_orders(seller_lines: DataFrame, start: date) -> DataFrame:
    """Count orders per seller and quarter. ``age`` is 0 from ``start``, 1 for the prior quarter."""
    age = F.ceil(F.months_between(F.lit(start), month_of("order_timestamp")) / 3)
    return (
        seller_lines.filter(F.isnotnull("seller_id") & (age >= 0))
        .groupBy("seller_id", age.alias("age"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def _build_candidate_forecasts(history: DataFrame) -> DataFrame:
    """Forecast orders per seller, decay factor and ``target`` age, using only earlier quarters."""
    recency_window = Window.partitionBy("decay", "target").orderBy("age")
    weight = F.greatest(
        F.pow("decay", F.col("age") - F.col("target")), F.lit(_MIN_WEIGHT)
    )
    market_volumes = (
        history.groupBy("age")
        .agg(F.sum("orders").alias("volume"))
        .withColumn("decay", F.explode(F.lit(list(DECAY_CANDIDATES))))
        .withColumn("target", F.explode(F.sequence(F.lit(0), F.lit(BACKTEST_QUARTERS))))
        .filter("age > target")
        .withColumns(
            {
                "weight": weight,
                "volume_since": F.sum(weight * F.col("volume")).over(recency_window),
                "latest_volume": F.first("volume").over(recency_window),
            }
        )
    )
    # The denominator only includes market volume from the seller's first quarter onward.
    market_share = F.sum(F.col("weight") * F.col("orders")) / F.max("volume_since")
    return (
        join_dimension(history, market_volumes, "age", "inner")
        .groupBy("seller_id", "decay", "target")
        .agg((market_share * F.max("latest_volume")).alias("forecast_orders"))
    )


def _select_best_decay(forecasts: DataFrame, history: DataFrame) -> float:
    backtests = forecasts.filter("target > 0").withColumnRenamed("target", "age")
    total_abs_error = F.sum(F.abs(F.col("forecast_orders") - zero_if_null("orders")))
    by_decay = backtests.join(history, ["seller_id", "age"], "left").groupBy("decay")
    best = (
        by_decay.agg(total_abs_error.alias("error")).orderBy("error", "decay").first()
    )
    return best.decay if best else DECAY_CANDIDATES[-1]


def forecast_seller_demand(seller_lines: DataFrame, start: date) -> DataFrame:
    """Return forecast, previous and actual orders per seller for the quarter from ``start``."""
    if start.day != 1:
        raise ValueError("a forecast quarter starts on the first day of a month")
    quarterly_orders = materialize(count_quarterly_orders(seller_lines, start))
    history = quarterly_orders.filter("age > 0")
    forecasts = materialize(_build_candidate_forecasts(history))
    best_forecasts = forecasts.filter("target = 0").filter(
        F.col("decay") == _select_best_decay(forecasts, history)
    )
    actuals = quarterly_orders.groupBy("seller_id").agg(
        zero_if_null(F.sum(F.when(F.col("age") == 1, F.col("orders")))).alias(
            "previous_orders"
        ),
        zero_if_null(F.sum(F.when(F.col("age") == 0, F.col("orders")))).alias(
            "actual_orders"
        ),
    )
    return actuals.join(
        best_forecasts.select("seller_id", "forecast_orders"), "seller_id"
    )
