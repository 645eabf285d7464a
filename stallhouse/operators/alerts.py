"""Alert rules over database metrics and audit logs.

Each rule is evaluated at fixed, clock-aligned intervals. Instead of running one query per
evaluation, each row is assigned to the evaluation windows that contain it, so a single aggregation
handles a full history or a stream.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.functions.logic import any_of
from stallhouse.functions.times import ceil_time, floor_time, instant

METRICS_SOURCE = "metric_samples"
AUDIT_LOG_SOURCE = "audit_events"

# Name substring that identifies the warehouse database's resources.
WAREHOUSE_RESOURCE = "DWH-MAIN"


@dataclass(frozen=True, eq=False)
class AlertRule:
    """A threshold alert evaluated over a lookback window.

    Each evaluation aggregates the ``source`` rows that match ``condition`` within ``lookback``.
    The alert value is the maximum of ``peak_of``, or the row count if that is None. The rule fires
    above ``threshold``, and also at it if ``fires_at_threshold``. Windows are (start, end], or
    [start, end) if ``includes_start``. Start-inclusive rules always use clock-aligned windows, so
    an off-schedule evaluation aggregates each overlapping window separately.
    """

    name: str
    source: str
    condition: Column
    every: timedelta
    lookback: timedelta
    threshold: float
    severity: int
    peak_of: str | None = None
    fires_at_threshold: bool = False
    includes_start: bool = False

    @classmethod
    def from_record(cls, record: Mapping) -> "AlertRule":
        """Build a rule from a mapping with a SQL condition and both durations in minutes."""
        parsed_fields = {
            "condition": F.expr(record["condition"]),
            "every": timedelta(minutes=record["every"]),
            "lookback": timedelta(minutes=record["lookback"]),
        }
        return cls(**{**record, **parsed_fields})

    def matches(self) -> Column:
        """Return the rule's row predicate, excluding null and NaN measurements."""
        if self.peak_of is None:
            return self.condition
        return self.condition & F.isnotnull(self.peak_of) & ~F.isnan(self.peak_of)

    def checks(self, as_of: datetime | None = None) -> Column:
        """Return the evaluation times, scheduled or at ``as_of``, whose windows contain a row."""
        event_time = F.col("time_generated")
        if self.includes_start:
            event_time += F.lit(timedelta.resolution)
        if as_of is None or self.includes_start:
            first_window_end = ceil_time(event_time, self.every)
            window_offsets = range(math.ceil(self.lookback / self.every))
            window_ends = [
                first_window_end + F.lit(self.every * n) for n in window_offsets
            ]
        else:
            window_ends = [instant(as_of)]
        return F.filter(
            F.array(*window_ends),
            lambda end: (end - F.lit(self.lookback) < event_time) & (event_time <= end),
        )


def _matches_metric(name: str, resource: str) -> Column:
    return (F.col("metric_name") == name) & F.lower("resource").contains(
        resource.lower()
    )


def cpu_rule(
    resource: str = WAREHOUSE_RESOURCE,
    lookback: timedelta = timedelta(minutes=5),
    threshold: float = 90,
) -> AlertRule:
    """Build the high CPU usage rule. The default lookback covers only half of each interval."""
    condition = _matches_metric("cpu_percent", resource)
    interval = timedelta(minutes=10)
    return AlertRule(
        "cpu",
        METRICS_SOURCE,
        condition,
        interval,
        lookback,
        threshold,
        2,
        peak_of="average",
    )


def storage_rule(
    resource: str = WAREHOUSE_RESOURCE,
    lookback: timedelta = timedelta(minutes=15),
    threshold: float = 95,
) -> AlertRule:
    """Build the high storage usage rule."""
    condition = _matches_metric("storage_percent", resource)
    interval = timedelta(minutes=15)
    return AlertRule(
        "storage",
        METRICS_SOURCE,
        condition,
        interval,
        lookback,
        threshold,
        1,
        peak_of="average",
    )


def failed_login_rule(threshold: int = 10) -> AlertRule:
    """Build a rule that fires on at least ``threshold`` failed logins in one clock hour."""
    return AlertRule(
        "failed_login",
        AUDIT_LOG_SOURCE,
        F.col("action_name") == "DATABASE AUTHENTICATION FAILED",
        every=timedelta(hours=1),
        lookback=timedelta(hours=1),
        threshold=threshold,
        severity=2,
        fires_at_threshold=True,
        includes_start=True,
    )


def table_dropped_rule() -> AlertRule:
    """Build a rule that fires on any completed batch starting with ``DROP TABLE``."""
    is_completed = F.col("action_name") == "BATCH COMPLETED"
    condition = is_completed & F.col("statement").ilike("DROP TABLE%")
    interval = timedelta(minutes=15)
    return AlertRule(
        "table_dropped",
        AUDIT_LOG_SOURCE,
        condition,
        interval,
        interval,
        threshold=0,
        severity=2,
    )


def standard_rules() -> list[AlertRule]:
    """Return the default monitoring rules for the warehouse database."""
    return [cpu_rule(), storage_rule(), failed_login_rule(), table_dropped_rule()]


def _filter_to_lookback(
    df: DataFrame, lookback: timedelta, as_of: datetime | None
) -> DataFrame:
    """Limit the scan to the lookback window ending at ``as_of``, if given."""
    if as_of is None:
        return df
    return df.filter(
        F.col("time_generated").between(instant(as_of - lookback), instant(as_of))
    )


def _build_observations(
    df: DataFrame, rules: Sequence[AlertRule], as_of: datetime | None
) -> DataFrame:
    """Return one row per input row, matching rule and evaluation window, in a single scan."""

    def build_observation(rule: AlertRule) -> Column:
        measurement = F.col(rule.peak_of) if rule.peak_of else F.lit(None)
        return F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.severity).alias("severity"),
            measurement.cast("double").alias("measured"),
            F.when(rule.matches(), rule.checks(as_of)).alias("checks"),
        )

    return (
        _filter_to_lookback(df, max(rule.lookback for rule in rules), as_of)
        .filter(any_of(rule.condition for rule in rules))
        .select(F.inline(F.array(*map(build_observation, rules))))
        .withColumn("window_end", F.explode("checks"))
    )


def evaluate_alerts(
    sources: Mapping[str, DataFrame],
    rules: Sequence[AlertRule],
    as_of: datetime | None = None,
) -> DataFrame:
    """Return ``rule_name``, ``window_end``, ``alert_value`` and ``severity`` per fired alert.

    ``sources`` may be batch or streaming. With ``as_of``, each rule is evaluated once at that time.
    """

    def breaches_threshold(rule: AlertRule) -> Column:
        value = F.col("alert_value")
        is_breach = (
            value >= rule.threshold
            if rule.fires_at_threshold
            else value > rule.threshold
        )
        return (F.col("rule_name") == rule.name) & is_breach

    observations = [
        _build_observations(
            sources[source], [rule for rule in rules if rule.source == source], as_of
        )
        for source in sorted({rule.source for rule in rules})
    ]
    return (
        reduce(DataFrame.unionByName, observations)
        .groupBy("rule_name", "window_end", "severity")
        .agg(
            F.coalesce(F.max("measured"), F.count("*").cast("double")).alias(
                "alert_value"
            )
        )
        .filter(any_of(map(breaches_threshold, rules)))
        .select("rule_name", "window_end", "alert_value", "severity")
    )


def metric_alert(
    metrics: DataFrame, rule: AlertRule, as_of: datetime | None = None
) -> DataFrame:
    """Return the alerts fired by a metric rule, with the peak value as ``max_<rule name>``."""
    return evaluate_alerts({rule.source: metrics}, [rule], as_of).select(
        F.col("window_end").alias("checked_at"),
        F.col("alert_value").alias(f"max_{rule.name}"),
        "severity",
    )


def failed_login_alert(
    audit_log: DataFrame, threshold: int = 10, as_of: datetime | None = None
) -> DataFrame:
    """Return the clock hours with at least ``threshold`` failed logins.

    With ``as_of``, only events in the preceding hour are counted.
    """
    rule = failed_login_rule(threshold)
    return (
        _filter_to_lookback(audit_log, rule.lookback, as_of)
        .filter(rule.matches())
        .groupBy(floor_time(F.col("time_generated"), rule.every).alias("hour_start"))
        .agg(F.count("*").alias("failures"))
        .filter(F.col("failures") >= rule.threshold)
        .withColumn("severity", F.lit(rule.severity))
    )


def table_dropped_alert(
    audit_log: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each completed ``DROP TABLE`` statement with its alert evaluation time."""
    rule = table_dropped_rule()
    return (
        _filter_to_lookback(audit_log, rule.lookback, as_of)
        .filter(rule.matches())
        .select(
            F.explode(rule.checks(as_of)).alias("checked_at"),
            "time_generated",
            "statement",
        )
        .withColumn("severity", F.lit(rule.severity))
    )
