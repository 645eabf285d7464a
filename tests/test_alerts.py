"""Tests for alert rules at window and threshold boundaries."""

from datetime import timedelta

from stallhouse.operators import alerts
from stallhouse.reports.capacity import storage_forecast, sustained_cpu_episodes
from stallhouse.sources.raw import RAW_SCHEMAS
from tests.building import START, day, make_df, seconds_after_start
from tests.comparing import assert_rows


def minute(number: float):
    return seconds_after_start(60 * number)


def make_metrics_df(spark, metric_name: str, samples):
    rows = [
        (minute(offset), "sql/dwh-main", metric_name, value)
        for offset, value in samples
    ]
    return make_df(spark, RAW_SCHEMAS[alerts.METRICS_SOURCE], rows)


def make_audit_log_df(spark, action: str, events):
    rows = [(minute(offset), action, statement) for offset, statement in events]
    return make_df(spark, RAW_SCHEMAS[alerts.AUDIT_LOG_SOURCE], rows)


def test_cpu_alert_uses_five_minute_lookback(spark):
    samples = [
        (5, 99.0),
        (10, 90.0),
        (20, 90.1),
        (29, float("nan")),
        (29, None),
        (36, 95.0),
    ]
    cpu_df = make_metrics_df(spark, "cpu_percent", samples)
    alerts_df = alerts.metric_alert(cpu_df, alerts.cpu_rule())
    assert_rows(
        alerts_df, "checked_at max_cpu", [(minute(20), 90.1), (minute(40), 95.0)]
    )
    as_of_df = alerts.metric_alert(cpu_df, alerts.cpu_rule(), as_of=minute(7))
    assert_rows(as_of_df, "checked_at max_cpu", [(minute(7), 99.0)])
    assert (
        alerts.metric_alert(cpu_df, alerts.cpu_rule(resource="other")).collect() == []
    )


def test_overlapping_lookback_windows_include_same_sample(spark):
    rule = alerts.storage_rule(lookback=timedelta(minutes=40), threshold=50)
    alerts_df = alerts.metric_alert(
        make_metrics_df(spark, "storage_percent", [(5, 51.0), (120, 52.0)]), rule
    )
    assert_rows(alerts_df, "checked_at", map(minute, (15, 30, 120, 135, 150)))


def test_failed_logins_are_counted_per_clock_hour(spark):
    events = [(59.9, None)] * 9 + [(60, None)] * 10
    audit_log = make_audit_log_df(spark, "DATABASE AUTHENTICATION FAILED", events)
    assert_rows(
        alerts.failed_login_alert(audit_log), "hour_start failures", [(minute(60), 10)]
    )
    as_of_df = alerts.failed_login_alert(audit_log, threshold=9, as_of=minute(59.95))
    assert_rows(as_of_df, "hour_start failures", [(minute(0), 9)])


def test_as_of_check_does_not_sum_failed_logins_across_clock_hours(spark):
    def evaluate_failed_logins(*failure_counts):
        events = [
            (offset, None) for offset, count in failure_counts for _ in range(count)
        ]
        sources = {
            alerts.AUDIT_LOG_SOURCE: make_audit_log_df(
                spark, "DATABASE AUTHENTICATION FAILED", events
            )
        }
        return alerts.evaluate_alerts(
            sources, [alerts.failed_login_rule()], as_of=minute(90)
        )

    assert evaluate_failed_logins((50, 9), (70, 9)).collect() == []
    alerts_df = evaluate_failed_logins((29.9, 1), (30, 10), (90, 11), (90.1, 1))
    assert_rows(
        alerts_df, "window_end alert_value", [(minute(60), 10.0), (minute(120), 11.0)]
    )


def test_table_dropped_alert_matches_only_statements_starting_with_drop(spark):
    statements = ["drop table t", " DROP TABLE t", "SELECT 1; DROP TABLE t", None]
    audit_log = make_audit_log_df(
        spark, "BATCH COMPLETED", [(15, statement) for statement in statements]
    )
    alerts_df = alerts.table_dropped_alert(audit_log)
    assert_rows(alerts_df, "checked_at statement", [(minute(15), "drop table t")])
    assert alerts.table_dropped_alert(audit_log, as_of=minute(30)).collect() == []


def test_alert_rule_can_be_built_from_dict(spark):
    rule = alerts.AlertRule.from_record(
        {
            "name": "workers",
            "source": alerts.METRICS_SOURCE,
            "condition": "metric_name = 'workers_percent'",
            "peak_of": "average",
            "every": 30,
            "lookback": 30,
            "threshold": 80,
            "severity": 3,
        }
    )
    sources = {
        alerts.METRICS_SOURCE: make_metrics_df(
            spark, "workers_percent", [(1, 81.0), (31, 80.0)]
        )
    }
    alerts_df = alerts.evaluate_alerts(sources, [rule])
    assert [tuple(row) for row in alerts_df.collect()] == [
        ("workers", minute(30), 81.0, 3)
    ]


def test_minute_without_samples_ends_cpu_episode(spark):
    cpu_df = make_metrics_df(
        spark,
        "cpu_percent",
        [(offset, 91.0) for offset in (0, 1, 1.5, 2, 3, 4.9, 6, 7, 8, 9)],
    )
    episodes = sustained_cpu_episodes(cpu_df)
    assert_rows(
        episodes, "first_minute last_minute high_minutes", [(minute(0), minute(4), 5)]
    )


def test_storage_forecast_extrapolates_days_to_limit(spark):
    rows = [(day(-n), "db", "storage_percent", 85.0 - 2 * n) for n in range(1, 5)]
    forecast = storage_forecast(
        make_df(spark, RAW_SCHEMAS[alerts.METRICS_SOURCE], rows), START
    )
    assert_rows(
        forecast, "slope_per_day fitted_percent days_to_limit", [(2.0, 85.0, 5.0)]
    )
