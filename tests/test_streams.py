"""Streaming job tests: results must not depend on micro-batch boundaries, crashes or restarts."""

import os
import time
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stallhouse import tables
from stallhouse.plans.compaction import compact_table
from stallhouse.plans.setup import HISTORY_LOAD_ID
from stallhouse.session import clone_session
from stallhouse.sources.deliveries import json_lines_messages
from stallhouse.sources.marketplace import Marketplace
from stallhouse.sources.raw import MESSAGE_SCHEMA, RAW_SCHEMAS, RawTables
from stallhouse.sources.settings import Settings
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming import (
    alerts,
    arrivals,
    bronze,
    checkouts,
    event_time,
    sales,
    silver,
    stock,
    traffic,
    visits,
)
from stallhouse.streaming.runner import run_stateful_stream, run_stream
from tests.building import (
    START_EPOCH,
    make_arrow_table,
    click_body,
    make_df,
    make_order_item,
    make_message_rows,
    make_order_body,
    product,
    make_response_rows,
    seconds_after_start,
)
from tests.comparing import assert_matches_reference, assert_rows
from tests.stopping import (
    RecordingWarehouse,
    list_data_files,
    simulate_executor_loss,
    run_with_restarts,
)

ORDERS = "order_messages"
CLICKS = "click_messages"


class LandingZone(RawTables):
    """Raw source tables that receive one file at a time, along with their target warehouse."""

    def __init__(self, spark, base_dir: Path, period: str = "day"):
        super().__init__(spark, base_dir)
        settings = Settings(period=period, buckets=2, state_partitions=2)
        self.warehouse = Warehouse.create(spark, str(base_dir / "warehouse"), settings)
        self.clock = time.time() - 1000

    def land(self, source: str, rows: pa.Table) -> None:
        self.clock += 1
        path = Path(self.folder, f"{source}.parquet", f"{self.clock}.parquet")
        path.parent.mkdir(exist_ok=True)
        staging_path = path.with_name(".draft")
        pq.write_table(rows, staging_path)
        os.utime(staging_path, (self.clock, self.clock))
        staging_path.rename(path)

    def send(self, source: str, *bodies: str) -> None:
        self.land(source, make_arrow_table(MESSAGE_SCHEMA, make_message_rows(bodies)))


@dataclass
class StreamingJobSpec:
    """A streaming job's entry point, input sources, output table and data setup."""

    start: Callable
    inputs: list[str]
    table: tables.Table
    hidden: tuple[str, ...] = ()
    prepare: Callable[[Warehouse, Marketplace], object] = lambda warehouse, market: None


def known_customers(warehouse, market):
    warehouse.append(tables.BRONZE_CUSTOMER, market.bronze(tables.BRONZE_CUSTOMER))


def known_clicks(warehouse, market):
    clicks = market.clicks()
    silver_df = clicks.withColumn("silver_load_datetime", clicks.event_timestamp)
    warehouse.append(tables.SILVER_CLICKSTREAM, silver_df, HISTORY_LOAD_ID)


def known_products(warehouse, market):
    warehouse.replace(tables.GOLD_PRODUCT, market.products())


def known_stock(warehouse, market):
    stock.update_stock_levels(warehouse, market.bronze(tables.BRONZE_PRODUCT))


def both_bronze_streams(warehouse, orders, clicks):
    bronze.stream_orders_to_bronze(warehouse, orders)
    bronze.stream_clicks_to_bronze(warehouse, clicks)


JOBS = {
    "stream_sales_by_seller": StreamingJobSpec(
        sales.stream_sales_by_seller,
        [ORDERS],
        sales.SALES_TOTALS,
        prepare=known_products,
    ),
    "stream_checkout_to_order": StreamingJobSpec(
        checkouts.stream_checkout_to_order, [CLICKS, ORDERS], checkouts.CHECKOUTS
    ),
    "stream_user_visits": StreamingJobSpec(
        visits.stream_user_visits, [CLICKS], visits.VISITS
    ),
    "stream_traffic_windows": StreamingJobSpec(
        traffic.stream_traffic_windows, [CLICKS], traffic.TRAFFIC_WINDOWS
    ),
    "stream_dead_letters": StreamingJobSpec(
        both_bronze_streams, [ORDERS, CLICKS], bronze.DEAD_LETTERS
    ),
    "stream_orders_to_bronze": StreamingJobSpec(
        bronze.stream_orders_to_bronze, [ORDERS], tables.BRONZE_ORDERS
    ),
    "stream_customers_to_bronze": StreamingJobSpec(
        bronze.stream_orders_to_bronze,
        [ORDERS],
        tables.BRONZE_CUSTOMER,
        prepare=known_customers,
    ),
    "stream_clicks_to_bronze": StreamingJobSpec(
        bronze.stream_clicks_to_bronze, [CLICKS], tables.BRONZE_CLICKSTREAM
    ),
    "stream_silver_clicks": StreamingJobSpec(
        silver.stream_silver_clicks,
        [CLICKS],
        tables.SILVER_CLICKSTREAM,
        prepare=known_clicks,
    ),
    "stream_adjust_event_times": StreamingJobSpec(
        event_time.stream_adjust_event_times, [CLICKS], event_time.ADJUSTED_EVENTS
    ),
    "stream_stock_levels": StreamingJobSpec(
        stock.stream_stock_levels,
        ["catalog_responses"],
        stock.STOCK_LEVELS,
        hidden=("name", "category"),
        prepare=known_stock,
    ),
    "stream_alerts": StreamingJobSpec(
        alerts.stream_alerts, ["metric_samples", "audit_events"], alerts.ALERT_EVENTS
    ),
}


def split_into_four_batches(sample: str, source: str) -> list[pa.Table]:
    """Split messages in arrival order. Other sources may arrive in any order and are split round-robin."""
    rows = pq.read_table(f"{sample}/{source}.parquet")
    if source not in (ORDERS, CLICKS):
        return [rows.take(list(range(index, len(rows), 4))) for index in range(4)]
    rows = rows.sort_by([("enqueued_at", "ascending"), ("message_id", "ascending")])
    batch_size = len(rows) // 4 + 1
    return [rows.slice(index * batch_size, batch_size) for index in range(4)]


@pytest.mark.parametrize("name", JOBS)
def test_batching_restarts_and_compaction_do_not_change_results(
    spark, sample, tmp_path_factory, side_by_side, name
):
    @side_by_side
    def check(name):
        job = JOBS[name]
        landing = LandingZone(spark, tmp_path_factory.mktemp(name), "month")
        warehouse = landing.warehouse

        def land_batches(*batch_indices):
            for source in job.inputs:
                for index in batch_indices:
                    landing.land(source, split_into_four_batches(sample, source)[index])

        def run_job(target):
            job.start(
                target,
                *(landing.stream(source, files_per_batch=1) for source in job.inputs),
            )

        def compact_and_run_job(target):
            compact_table(warehouse, job.table)
            run_job(target)

        job.prepare(warehouse, Marketplace(spark, sample))
        land_batches(0)
        run_job(warehouse)
        land_batches(1, 2, 3)
        assert job.table.name in run_with_restarts(warehouse, compact_and_run_job)

        actual_df = warehouse.read(job.table)
        if job.prepare is known_clicks:
            actual_df = warehouse.read_other_loads(job.table, HISTORY_LOAD_ID)
        assert_matches_reference(actual_df.drop(*job.hidden), sample, name)


def epoch_at_minute(minute: int) -> int:
    return START_EPOCH + 60 * minute


@pytest.mark.parametrize(
    "name",
    [
        "stream_sales_by_seller",
        "stream_checkout_to_order",
        "stream_user_visits",
        "stream_traffic_windows",
        "stream_stock_levels",
    ],
)
def test_small_late_batch_does_not_scan_or_rewrite_target_table(
    spark, sample, tmp_path_factory, side_by_side, name
):
    @side_by_side
    def check(name):
        job = JOBS[name]
        landing = LandingZone(spark, tmp_path_factory.mktemp(name))
        market = Marketplace(spark, sample)
        warehouse_spy = RecordingWarehouse(landing.warehouse)
        job.prepare(landing.warehouse, market)
        for source in job.inputs:
            landing.land(source, split_into_four_batches(sample, source)[0])
        job.start(landing.warehouse, *map(landing.stream, job.inputs))
        files_before = list_data_files(warehouse_spy, job.table)

        old_timestamp = epoch_at_minute(-5_000_000)
        item = make_order_item(market.products().first().product_id)
        landing.send(
            CLICKS, click_body(event_type="checkout_start", timestamp=old_timestamp)
        )
        landing.send(ORDERS, make_order_body(items=[item], timestamp=old_timestamp))
        responses = make_response_rows("products", [[product()]])
        landing.land(
            "catalog_responses",
            make_arrow_table(RAW_SCHEMAS["catalog_responses"], responses),
        )
        job.start(warehouse_spy, *map(landing.stream, job.inputs))
        files_after = list_data_files(warehouse_spy, job.table)
        assert files_after > files_before and len(files_after - files_before) == 1
        assert not any(
            warehouse_spy.path(job.table) in file for file in warehouse_spy.opened
        )


def test_large_jsonl_file_is_split_across_partitions_and_preserves_order(
    spark, tmp_path, warehouse
):
    (input_dir := tmp_path / "lines").mkdir()
    (input_dir / "all.jsonl").write_text("".join(f"{n}\r\n\n" for n in range(3000)))
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    batches = []

    def collect_batch(batch_df, _load_id):
        batches.append(
            batch_df.select("message_id", "body", F.spark_partition_id()).collect()
        )

    run_stream(
        warehouse, "probe", json_lines_messages(session, str(input_dir)), collect_batch
    )
    message_ids, bodies, partition_ids = zip(*sorted(*batches))
    assert bodies == tuple(map(str, range(3000)))
    assert len(set(message_ids)) == 3000 and len(set(partition_ids)) > 5


def test_late_click_merges_two_visits_across_midnight(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)

    def run_job(warehouse):
        visits.stream_user_visits(warehouse, landing.stream(CLICKS))

    landing.send(
        CLICKS,
        *(click_body(f"e{n}", timestamp=epoch_at_minute(n)) for n in (-30, 30, 61)),
    )
    run_job(landing.warehouse)
    landing.send(
        CLICKS, click_body("late"), click_body("e61", timestamp=epoch_at_minute(45))
    )
    run_with_restarts(landing.warehouse, run_job)
    assert_rows(
        landing.warehouse.read(visits.VISITS),
        "visit_start visit_end events",
        [
            (seconds_after_start(-1800), seconds_after_start(1800), 3),
            (seconds_after_start(3660), seconds_after_start(3660), 1),
        ],
    )


def test_checkout_is_rematched_when_earlier_order_arrives_late(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)

    def match_checkouts():
        streams = landing.stream(CLICKS), landing.stream(ORDERS)
        checkouts.stream_checkout_to_order(landing.warehouse, *streams)
        return landing.warehouse.read(checkouts.CHECKOUTS)

    checkout_times = {
        "in time": epoch_at_minute(-10),
        "abandoned": epoch_at_minute(-26),
    }
    bodies = [
        click_body(id, event_type="checkout_start", timestamp=t)
        for id, t in checkout_times.items()
    ]
    landing.send(CLICKS, *bodies)
    landing.send(ORDERS, make_order_body("at the limit", timestamp=epoch_at_minute(20)))
    assert_rows(
        match_checkouts(),
        "event_id order_id",
        [("in time", "at the limit"), ("abandoned", None)],
    )
    landing.send(ORDERS, make_order_body("earlier", timestamp=epoch_at_minute(5)))
    assert_rows(
        match_checkouts(),
        "event_id order_id",
        [("in time", "earlier"), ("abandoned", None)],
    )


def test_state_store_uses_own_partition_count_and_batches_keep_session_conf(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path)
    batch_confs = []
    conf_keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    original_conf = spark.conf.getAll

    def record_conf(batch_df, _load_id):
        batch_confs.append(
            (
                spark.conf.getAll == original_conf,
                *map(batch_df.sparkSession.conf.get, conf_keys),
            )
        )

    for event_id in ("e1", "e2"):
        landing.send(CLICKS, click_body(event_id))
        clicks = arrivals.watermarked_clicks(landing.stream(CLICKS))
        query = run_stateful_stream(landing.warehouse, "probe", clicks, record_conf)
    assert batch_confs == [(True, "8", "true")] * 2
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    state_df = spark.read.format("statestore").load(
        f"{landing.warehouse.root}/checkpoints/probe"
    )
    assert {
        field.dataType.typeName() for field in state_df.schema["value"].dataType
    } == {"timestamp"}
    assert spark.conf.getAll == original_conf


def test_batch_recomputed_after_executor_loss_emits_same_new_events(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    emitted = []

    def collect_after_executor_loss(batch_df, _load_id):
        simulate_executor_loss(spark)
        emitted.append(
            [row.event_id for row in arrivals.CLICKS.first(batch_df).collect()]
        )

    for event_ids in (["e1"], ["e1", "e2"]):
        landing.send(CLICKS, *map(click_body, event_ids))
        clicks = arrivals.watermarked_clicks(landing.stream(CLICKS))
        run_stateful_stream(
            landing.warehouse, "probe", clicks, collect_after_executor_loss
        )
    assert emitted == [["e1"], ["e2"]]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    for event_id in ("recent", "from an archive"):
        landing.send(CLICKS, click_body(event_id))
        bronze.stream_clicks_to_bronze(landing.warehouse, landing.stream(CLICKS))
        landing.clock -= 365 * 24 * 3600
    actual_df = landing.warehouse.read(tables.BRONZE_CLICKSTREAM)
    assert_rows(actual_df, "event_id", ["recent", "from an archive"])


def test_missing_source_path_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        RawTables(spark, tmp_path).stream(ORDERS)


def test_running_stream_ingests_new_messages_and_keeps_first_customer_record(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path)
    landing.send(ORDERS, make_order_body("o1", customer={"id": "c1", "name": "First"}))
    query = bronze.stream_orders_to_bronze(
        landing.warehouse, landing.stream(ORDERS), "1 second"
    )
    try:
        query.processAllAvailable()
        landing.send(
            ORDERS, make_order_body("o2", customer={"id": "c1", "name": "Second"})
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(landing.warehouse.read(tables.BRONZE_ORDERS), "order_id", ["o1", "o2"])
    assert_rows(landing.warehouse.read(tables.BRONZE_CUSTOMER), "name", ["First"])


def test_running_sales_totals_deduplicate_lines_orders_and_customers(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    products = [{"product_id": product_id, "seller_id": "s1"} for product_id in "ab"]
    landing.warehouse.replace(
        tables.GOLD_PRODUCT, make_df(spark, tables.GOLD_PRODUCT, products)
    )
    landing.send(ORDERS)
    queries = sales.stream_sales_by_seller(
        landing.warehouse, landing.stream(ORDERS), "1 second"
    )
    try:
        for items in (
            [make_order_item("a")],
            [make_order_item("a", quantity=9), make_order_item("b")],
        ):
            landing.send(ORDERS, make_order_body(items=items))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    totals = landing.warehouse.read(sales.SALES_TOTALS).collect()
    assert [tuple(row) for row in totals] == [("s1", 20, 2, 1, 1)]
