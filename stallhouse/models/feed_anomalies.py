"""Detect snapshots in which a seller's feed deviates from that seller's baseline.

The baseline is the median over the seller's snapshots, and deviations are robust z-scores, so a few
outliers cannot mask themselves by shifting the baseline. Rows are aggregated to daily grain before
any window function, so window partition size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions.logic import join_matching_names
from stallhouse.functions.numbers import parse_money, safe_divide
from stallhouse.functions.text import is_present
from stallhouse.functions.times import date_of
from stallhouse.operators.cleaning import PRODUCT_RULES, with_validation_failures
from stallhouse.operators.history import SELLERS, get_daily_snapshots

# Scales a median absolute deviation to the standard deviation of normally distributed data.
_MAD_TO_SIGMA = 1.4826

_SNAPSHOT_KEYS = ["seller_id", "load_date"]


def _build_product_profiles(bronze_products: DataFrame) -> DataFrame:
    """Compute each snapshot's row count, reject rate, and price and stock ratios to baseline.

    Each product is normalized by its own median, so changes in product mix affect neither ratio.
    """
    log_levels = {
        "price_level": F.when(
            ~F.col("failed.unit_price"), F.log(parse_money(F.col("unit_price")))
        ),
        "stock_level": F.when(~F.col("failed.stock"), F.log1p("stock")),
    }
    has_product_id = ~F.col("failed.product_id")
    daily_products = (
        with_validation_failures(
            bronze_products.filter(is_present("seller_id")), PRODUCT_RULES
        )
        .groupBy(
            F.trim("seller_id").alias("seller_id"),
            F.trim("product_id").alias("product_id"),
            date_of("load_datetime").alias("load_date"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("reasons") != "").alias("rejected"),
            *(
                F.avg(F.when(has_product_id, level)).alias(name)
                for name, level in log_levels.items()
            ),
        )
    )
    product_window = Window.partitionBy("seller_id", "product_id")
    return (
        daily_products.withColumns(
            {c: F.col(c) - F.median(c).over(product_window) for c in log_levels}
        )
        .groupBy(*_SNAPSHOT_KEYS)
        .agg(
            F.sum("rows").alias("rows_sent"),
            safe_divide(F.sum("rejected"), F.sum("rows")).alias("reject_rate"),
            *(F.exp(F.avg(name)).alias(name) for name in log_levels),
        )
    )


def build_feed_profiles(
    bronze_products: DataFrame, bronze_sellers: DataFrame
) -> DataFrame:
    """Return one row per seller and snapshot since their first feed, including missing feeds."""
    seller_snapshots = get_daily_snapshots(bronze_sellers, SELLERS).select(
        "seller_id",
        F.date_sub(date_of("valid_from"), 1).alias("load_date"),
        F.rtrim("status").alias("seller_status"),
    )
    cumulative_window = Window.partitionBy("seller_id").orderBy("load_date")
    return (
        seller_snapshots.join(
            _build_product_profiles(bronze_products), _SNAPSHOT_KEYS, "full"
        )
        .withColumn("started", F.count("rows_sent").over(cumulative_window) > 0)
        .filter("started")
        .drop("started")
        .fillna({"rows_sent": 0})
    )


def _metrics_with_noise_floors() -> dict[str, tuple[Column, Column]]:
    """Return the variance-stabilized value and noise floor for each metric.

    The floors prevent false positives on feeds that have never varied or have very few rows.
    """
    row_count = F.greatest("rows_sent", F.lit(1))
    return {
        "size": (F.sqrt("rows_sent"), 0.5 + 0.02 * F.sqrt(row_count)),
        "defects": (F.asin(F.sqrt("reject_rate")), 0.02 + 0.5 / F.sqrt(row_count)),
        "price": (F.log("price_level"), 0.03 + 0.15 / F.sqrt(row_count)),
        "stock": (F.log("stock_level"), 0.1 + 1.5 / F.sqrt(row_count)),
    }


def detect_feed_anomalies(
    profiles: DataFrame, threshold: float = 3.5, min_snapshots: int = 4
) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``reasons`` to each feed profile.

    The score is the largest absolute robust z-score across size, defects, price and stock. It is
    null for sellers with too few snapshots to establish a baseline.
    """
    seller_window = Window.partitionBy("seller_id")
    metrics = _metrics_with_noise_floors()
    has_baseline = F.count("*").over(seller_window) >= min_snapshots
    deviations, z_scores = {}, {}
    for name, (value, noise_floor) in metrics.items():
        deviations[name] = F.abs(value - F.median(value).over(seller_window))
        sigma = F.greatest(
            _MAD_TO_SIGMA * F.median(name).over(seller_window), noise_floor
        )
        z_scores[name] = F.when(has_baseline, F.col(name) / sigma)
    reasons = join_matching_names({name: F.col(name) > threshold for name in metrics})
    return (
        profiles.withColumns(deviations)
        .withColumns(z_scores)
        .select(
            *profiles.columns,
            F.median("rows_sent").over(seller_window).alias("usual_rows"),
            F.median("reject_rate").over(seller_window).alias("usual_reject_rate"),
            F.greatest(*metrics).alias("anomaly_score"),
            (reasons != "").alias("is_anomaly"),
            F.nullif(reasons, F.lit("")).alias("reasons"),
        )
    )
