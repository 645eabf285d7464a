"""Alert, capacity and event-time policy queries over stored telemetry and messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.operators import alerts, event_time
from stallhouse.queries.calendar import MIGRATION_TIME
from stallhouse.reports import capacity
from stallhouse.sources.marketplace import open_marketplace
from stallhouse.sources.messages import read_event_times


def cpu_alert(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return alerts for warehouse CPU above 90 percent, optionally only at ``as_of``.

    The rule is evaluated every ten minutes over a five-minute lookback window. A single sample
    above the threshold triggers it.
    """
    metrics = open_marketplace(spark, location).input(alerts.METRICS_SOURCE)
    return alerts.metric_alert(metrics, alerts.cpu_rule(), as_of)


def storage_alert(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return alerts for warehouse storage above 95 percent, optionally only at ``as_of``.

    The rule is evaluated every 15 minutes. It has the highest severity because a full database
    blocks all loads.
    """
    metrics = open_marketplace(spark, location).input(alerts.METRICS_SOURCE)
    return alerts.metric_alert(metrics, alerts.storage_rule(), as_of)


def failed_login_alert(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the hourly tumbling windows with ten or more failed database logins.

    A spike suggests an attack or a job using an outdated password.
    """
    audit_log = open_marketplace(spark, location).input(alerts.AUDIT_LOG_SOURCE)
    return alerts.failed_login_alert(audit_log, as_of=as_of)


def table_dropped_alert(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Return DROP TABLE statements, each with the rule evaluation that reports it.

    Only completed batches that start with the DROP statement are detected.
    """
    audit_log = open_marketplace(spark, location).input(alerts.AUDIT_LOG_SOURCE)
    return alerts.table_dropped_alert(audit_log, as_of)


def evaluate_alerts(
    spark: SparkSession, location: str, as_of: datetime | None = None
) -> DataFrame:
    """Evaluate all standard rules and return their alerts in one DataFrame.

    Rules are defined as data, so the same query can backtest a new threshold on the full history.
    """
    market = open_marketplace(spark, location)
    sources = {
        name: market.input(name)
        for name in (alerts.METRICS_SOURCE, alerts.AUDIT_LOG_SOURCE)
    }
    return alerts.evaluate_alerts(sources, alerts.standard_rules(), as_of)


def sustained_cpu_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Find periods of at least five minutes in which a database's CPU stayed above 90 percent.

    Unlike the CPU alert, which fires on a single spike, this detects sustained overload. A minute
    without samples ends the period.
    """
    return capacity.sustained_cpu_episodes(
        open_marketplace(spark, location).input(alerts.METRICS_SOURCE)
    )


def storage_forecast(
    spark: SparkSession, location: str, as_of: datetime = MIGRATION_TIME
) -> DataFrame:
    """Return each database's storage trend and the days until it reaches the alert threshold.

    This gives an early warning ahead of the storage alert. The trend is a least-squares linear fit.
    """
    return capacity.storage_forecast(
        open_marketplace(spark, location).input(alerts.METRICS_SOURCE), as_of
    )


def adjust_late_events(spark: SparkSession, location: str) -> DataFrame:
    """Clamp order and click event times to at most one minute before their arrival time.

    This bounds lateness for downstream consumers without dropping events.
    """
    market = open_marketplace(spark, location)

    def read_labeled_event_times(stream_name: str, table: str) -> DataFrame:
        event_times = read_event_times(market.input(table)).drop("partition_id")
        return event_times.select(F.lit(stream_name).alias("stream_name"), "*")

    events = read_labeled_event_times("orders", "order_messages").union(
        read_labeled_event_times("clickstream", "click_messages")
    )
    return event_time.adjust_late_events(events)


def adjust_out_of_order(spark: SparkSession, location: str) -> DataFrame:
    """Clamp click event times to at most 50 seconds before the latest one in their partition.

    This gives downstream consumers nearly ordered event times without dropping events.
    """
    event_times = read_event_times(
        open_marketplace(spark, location).input("click_messages")
    )
    return event_time.adjust_out_of_order(event_times).drop("enqueued_at")
