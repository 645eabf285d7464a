"""Physical plan checks for queries that must scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.operators.joins import join_dimension
from stallhouse.plans.gold import seller_tables
from stallhouse.queries import layers, monitoring, steps
from tests.building import START, day, make_df, make_order_line, seller
from tests.comparing import assert_rows, get_physical_plan


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    key_expr = "IF(id % 3 = 0, 0, id)"
    payload_expr = "nullif(md5(string(id)), '')"
    fact_df = session.range(90_000).selectExpr(
        f"{key_expr} AS key", f"{payload_expr} AS payload"
    )
    dimension_df = session.range(1000).groupBy((F.col("id") % 500).alias("key")).count()

    totals_df = (
        join_dimension(fact_df, dimension_df, "key")
        .groupBy("key", "count")
        .agg(F.count("payload"))
    )
    assert sum(row[2] for row in totals_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(totals_df)


def test_deduplication_partially_aggregates_before_single_shuffle(spark, sample):
    plan = get_physical_plan(layers.gold_clicks(spark, sample))
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan.partition("Exchange")[2]


def test_sales_report_scans_each_table_once(spark, sample):
    assert (
        get_physical_plan(layers.sales_by_seller(spark, sample)).count("FileScan") == 3
    )


def test_filters_do_not_duplicate_message_parsing(spark, sample):
    assert (
        get_physical_plan(steps.insert_new_customers(spark, sample)).count(
            'concat({"end_'
        )
        == 1
    )


def test_retention_job_prunes_fact_tables_to_two_columns(spark, sample):
    plan = get_physical_plan(steps.inactive_customers(spark, sample))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "customer_id:string",
        "customer_id:string,order_timestamp:string",
        "user_id:string,event_timestamp:string",
    }


@pytest.fixture
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def test_alert_check_pushes_down_metric_and_time_filters(verbose, sample):
    plan_parts = get_physical_plan(
        monitoring.cpu_alert(verbose, sample, START)
    ).partition("PushedFilters")
    assert "EqualTo(metric_name,cpu_percent)" in plan_parts[2]
    assert "GreaterThanOrEqual(time_generated" in plan_parts[2]


def test_seller_filter_is_pushed_down_and_time_filter_prunes_partitions(
    spark, warehouse
):
    warehouse.replace(
        tables.GOLD_SELLER, make_df(spark, tables.GOLD_SELLER, [seller()])
    )
    scoped_df = seller_tables(warehouse).scoped_to("s1").seller
    assert "PushedFilters: [EqualNullSafe(seller_id,s1)]" in get_physical_plan(
        scoped_df
    )

    lines = [make_order_line(load_datetime=day(offset)) for offset in (-1, 2, 3, 40)]
    warehouse.append(tables.BRONZE_ORDERS, make_df(spark, tables.BRONZE_ORDERS, lines))
    recent_df = warehouse.stored_since(tables.BRONZE_ORDERS, day(3))
    assert_rows(recent_df, "load_datetime", [day(3), day(40)])
    assert not any("period=2025-06" in file for file in recent_df.inputFiles())
