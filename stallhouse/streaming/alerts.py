"""Streaming evaluation of alert rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stallhouse.operators import alerts
from stallhouse.operators.rows import make_latest_load_deduplicator
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming.runner import run_stateful_stream
from stallhouse.tables import TIMESTAMP_TYPE, Table

ALERT_EVENTS = Table(
    "live.alerts",
    {
        "rule_name": "string",
        "window_end": TIMESTAMP_TYPE,
        "alert_value": "double",
        "severity": "int",
    },
    key=("rule_name", "window_end"),
    period_of="window_end",
    appended=True,
    fold=make_latest_load_deduplicator("rule_name", "window_end"),
)


def stream_alerts(
    warehouse: Warehouse,
    metrics: DataFrame,
    audit_log: DataFrame,
    every: str | None = None,
    rules: Sequence[alerts.AlertRule] | None = None,
) -> StreamingQuery:
    """Evaluate ``rules`` (the standard rules by default) and maintain the alert events table.

    The state holds one value per rule and evaluation window. Maximums and counts never decrease,
    so a late row can trigger an alert or raise its value, but never retracts one.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.append(ALERT_EVENTS, batch_df, load_id)

    sources = {alerts.METRICS_SOURCE: metrics, alerts.AUDIT_LOG_SOURCE: audit_log}
    alert_events = alerts.evaluate_alerts(sources, rules or alerts.standard_rules())
    return run_stateful_stream(warehouse, "alerts", alert_events, write_batch, every)
