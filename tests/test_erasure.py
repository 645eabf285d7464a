"""Tests that personal data (PII) is permanently erased from every layer and file."""

import json
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stallhouse import tables
from stallhouse.operators import privacy
from stallhouse.plans import erasure, gold, refresh, silver
from stallhouse.plans.customer_changes import follow_customer_changes
from stallhouse.plans.customer_export import export_customer_data
from stallhouse.queries import erasure as erasure_queries
from stallhouse.sources.messages import (
    extract_customer_candidates,
    flatten_order_items,
    read_order_events,
)
from stallhouse.sources.raw import RawTables
from stallhouse.streaming.bronze import insert_new_customers
from stallhouse.streaming.landing import land
from stallhouse.vocabulary import (
    ERASED_AS_INACTIVE,
    ERASED_ON_REQUEST,
    PERSONAL_COLUMNS,
)
from tests.building import (
    click,
    customer,
    day,
    make_df,
    make_messages_df,
    make_order_body,
    make_order_line,
)
from tests.comparing import assert_rows, assert_same_rows
from tests.stopping import StoppedOnPurpose, StoppingWarehouse, run_with_restarts

CUSTOMER_IDS = ("c1", "c2", "c3")


@pytest.fixture
def stocked(spark, warehouse):
    """A warehouse with three customers in all layers, each with a closed and a current silver version."""
    customers = make_df(spark, tables.BRONZE_CUSTOMER, map(customer, CUSTOMER_IDS))
    warehouse.append(tables.BRONZE_CUSTOMER, customers)
    versions = [customer(id, city="Before", valid_from=day(-1)) for id in CUSTOMER_IDS]
    versions += [customer(id, valid_from=day(0)) for id in CUSTOMER_IDS]
    table = tables.SILVER_CUSTOMER
    silver.merge_history(warehouse, table, make_df(spark, table, versions))
    gold.publish_dimension(warehouse, tables.GOLD_CUSTOMER)
    return warehouse


def find_customers_on_disk(warehouse) -> set[str]:
    """Return IDs of customers whose email appears in any warehouse Parquet file, including hidden files."""
    files = Path(warehouse.root).rglob("*.parquet")
    content = "".join(str(pq.ParquetFile(file).read().to_pylist()) for file in files)
    return {id for id in CUSTOMER_IDS if f"{id}@example.org" in content}


def test_unparseable_and_at_cutoff_timestamps_count_as_activity(spark):
    order_times = {
        "at the cutoff": "2023-01-06T00:00:00",
        "just before": "2023-01-05T23:59:59.999",
        "unreadable": "06/01/2020",
        "blank": " ",
    }
    orders = [
        make_order_line(None, customer_id=id, order_timestamp=ts)
        for id, ts in order_times.items()
    ]
    inactive_df = privacy.find_inactive_customers(
        make_df(
            spark,
            tables.BRONZE_CUSTOMER,
            map(customer, [*order_times, "clicked", "never"]),
        ),
        make_df(spark, tables.BRONZE_ORDERS, orders),
        make_df(
            spark,
            tables.BRONZE_CLICKSTREAM,
            [click(user_id="clicked"), click(user_id=None)],
        ),
        datetime(2025, 7, 6),
    )
    assert_rows(inactive_df, "customer_id", ["just before", "blank", "never"])


def test_purge_erases_all_copies_and_logs_every_request(spark, stocked):
    requested_ids = ["c1", "c1", "C2", None]
    erasure.purge_on_request(
        stocked, make_df(spark, "customer_id string", zip(requested_ids)), day(1)
    )

    assert find_customers_on_disk(stocked) == {"c2", "c3"}
    for table, rows_per_customer in zip(erasure.CUSTOMER_TABLES, (1, 2, 1)):
        df = stocked.read(table)
        flagged_df = df.withColumn("has_data", privacy.has_personal_data(df.columns))
        assert_rows(
            flagged_df,
            "customer_id has_data",
            [(id, id != "c1") for id in CUSTOMER_IDS] * rows_per_customer,
        )
    expected_log = [(id, day(1), ERASED_ON_REQUEST) for id in requested_ids]
    assert_same_rows(stocked.read(tables.ERASURE_LOG).collect(), expected_log)


def test_purge_rewrites_only_partitions_containing_customer(spark, warehouse):
    rows = [
        customer(id, load_datetime=ts)
        for id, ts in zip(CUSTOMER_IDS, (None, day(-40), day(0)))
    ]
    warehouse.append(
        tables.BRONZE_CUSTOMER, make_df(spark, tables.BRONZE_CUSTOMER, rows)
    )
    files_before = set(warehouse.read(tables.BRONZE_CUSTOMER).inputFiles())
    erasure.purge_on_request(warehouse, "c1", day(1))
    assert find_customers_on_disk(warehouse) == {"c2", "c3"}
    assert (
        len(files_before & set(warehouse.read(tables.BRONZE_CUSTOMER).inputFiles()))
        == 2
    )


def test_log_replay_completes_interrupted_erasure(stocked):
    with pytest.raises(StoppedOnPurpose):
        erasure.purge_on_request(StoppingWarehouse(stocked), "c2", day(1))
    erasure.replay_purges(stocked, day(1))
    assert find_customers_on_disk(stocked) == set(CUSTOMER_IDS)
    erasure.replay_purges(stocked, day(0))
    assert find_customers_on_disk(stocked) == {"c1", "c3"}
    assert_rows(stocked.read(tables.ERASURE_LOG), "customer_id", ["c2"])


def test_retention_job_logs_each_customer_once_across_restarts(spark, stocked):
    stocked.append(
        tables.BRONZE_ORDERS, make_df(spark, tables.BRONZE_ORDERS, [make_order_line()])
    )
    assert run_with_restarts(
        stocked, lambda warehouse: erasure.purge_inactive(warehouse, day(1))
    )
    assert find_customers_on_disk(stocked) == {"c1"}
    expected_log = [(id, day(1), ERASED_AS_INACTIVE) for id in ("c2", "c3")]
    assert_same_rows(stocked.read(tables.ERASURE_LOG).collect(), expected_log)


def test_new_order_or_resumed_load_does_not_restore_erased_data(spark, stocked):
    with pytest.raises(StoppedOnPurpose):
        silver.load_silver(StoppingWarehouse(stocked), day(1))
    erasure.purge_on_request(stocked, "c1", day(1))
    new_orders = make_messages_df(
        spark, make_order_body(customer_id="c1"), make_order_body(customer_id="c4")
    )
    insert_new_customers(stocked, extract_customer_candidates(new_orders))
    refresh.refresh_warehouse(stocked, day(2))

    assert find_customers_on_disk(stocked) == {"c2", "c3"}
    expected_names = [("c1", None), *((id, f"Name {id}") for id in ("c2", "c3", "c4"))]
    assert_rows(stocked.read(tables.GOLD_CUSTOMER), "customer_id name", expected_names)


def test_erasure_request_is_logged_once_across_restarts(stocked):
    for id in ("c1", "c2"):
        assert run_with_restarts(
            stocked, partial(erasure.purge_on_request, requests=id, as_of=day(1))
        )
    assert find_customers_on_disk(stocked) == {"c3"}
    assert_rows(stocked.read(tables.ERASURE_LOG), "customer_id", ["c1", "c2"])


def test_erasure_jobs_raise_on_orphaned_staging_files(stocked):
    staging_dir = Path(
        stocked.path(tables.GOLD_CUSTOMER), ".spark-staging-killed", "bucket=0"
    )
    stocked.read(tables.GOLD_CUSTOMER).write.parquet(str(staging_dir))
    for job in (
        partial(erasure.purge_on_request, stocked, "c1", day(1)),
        partial(erasure.purge_inactive, stocked, day(1)),
        partial(erasure.replay_purges, stocked, day(0)),
    ):
        with pytest.raises(erasure.OrphanedFilesError, match=".spark-staging-killed"):
            job()
    assert_rows(stocked.read(tables.GOLD_CUSTOMER), "email", [None] * 3)


def test_customer_updates_persist_and_do_not_restore_erased_data(spark, stocked):
    def make_city_update(id, city):
        return make_order_body(
            customer=customer(id, id=id, city=city, load_datetime=None)
        )

    erasure.purge_on_request(stocked, "c1", day(1))
    bodies = [
        make_city_update("c1", "Back"),
        make_city_update("c2", "Moved"),
        make_city_update("c4", "First"),
        make_city_update("c4", "Last"),
    ]
    land(
        stocked,
        "order_messages",
        make_messages_df(spark, *bodies, make_city_update("c2", " ")),
        "first",
    )
    assert run_with_restarts(stocked, partial(follow_customer_changes, as_of=day(2)))
    expected_cities = [("c1", None), ("c2", "Moved"), ("c3", "Town"), ("c4", "Last")]
    assert_rows(stocked.read(tables.GOLD_CUSTOMER), "customer_id city", expected_cities)

    refresh.refresh_warehouse(stocked, day(3))
    assert_rows(stocked.read(tables.GOLD_CUSTOMER), "customer_id city", expected_cities)
    assert_rows(
        stocked.read(tables.SILVER_CUSTOMER),
        "customer_id",
        [*CUSTOMER_IDS, *CUSTOMER_IDS, "c2", "c4"],
    )


def test_export_writes_one_document_per_customer_and_overwrites_only_previous_export(
    spark, stocked, tmp_path
):
    def export_and_read(destination, *ids):
        requests = make_df(spark, "customer_id string", zip(ids))
        export_customer_data(stocked, requests, str(destination))
        files = destination.glob("documents/*/part-*")
        return {file.parent.name: list(map(json.loads, file.open())) for file in files}

    land(
        stocked,
        "order_messages",
        make_messages_df(spark, make_order_body(), make_order_body()[:-1]),
        "first",
    )
    documents = export_and_read(tmp_path / "export", "c1", "c1", "unknown", " ", None)
    header, bronze_record, message = documents.pop("document=c1")
    assert documents == {"document=unknown": [{"customer_id": "unknown"}]}
    assert (
        header == {"customer_id": "c1"} and message["row"]["body"] == make_order_body()
    )
    assert bronze_record["row"] == customer(load_datetime="2025-07-01T00:00:00.000000")

    assert export_and_read(tmp_path / "export", "c2").keys() == {"document=c2"}
    with pytest.raises(FileExistsError):
        export_and_read(tmp_path, "c1")
    with pytest.raises(ValueError, match="outside the warehouse"):
        export_and_read(Path(stocked.root, "export"), "c1")


def test_scrubbing_changes_only_pii_values(spark, warehouse):
    # Synthetic messages with escape sequences, non-PII fields that resemble PII, and one truncated body.
    template = r"""{{ "name": "shop", "note": "\"customer\": {{", "total_amount": 1.50,
        "customer" : {{"id": "c1", "name": {}, "vip": 1e2, "email": {}, "address": {}}},
        "items": [{{"name": "Atlas", "unit_price": 12.50}}]}}"""
    target_body = template.format(
        r'"A \"B\" }"', '"c1@example.org"', '{"lines": ["1 Road"]}'
    )
    other_body = make_order_body(customer_id="c2")
    truncated_body = make_order_body(customer_id="c3")[:-5]
    land(
        warehouse,
        "order_messages",
        make_messages_df(spark, target_body, other_body, truncated_body),
        "first",
    )

    for _ in range(2):
        erasure.scrub_order_messages(
            warehouse, make_df(spark, "customer_id string", [("c1",)])
        )
        assert_rows(
            warehouse.read(tables.LANDING_ORDERS),
            "outcome body",
            [
                ("scrubbed", template.format(*["null"] * 3)),
                ("kept", other_body),
                ("unreadable", None),
            ],
        )
    assert find_customers_on_disk(warehouse) == {"c2"}


def test_scrubbed_sample_messages_replay_to_same_order_lines(spark, sample):
    raw_tables = RawTables(spark, sample)
    original_df = raw_tables.read("order_messages")
    scrubbed_df = erasure_queries.scrub_order_messages(spark, sample)
    requested_ids = {
        row.customer_id for row in raw_tables.read("erasure_requests").collect()
    } - {None}
    original_bodies = dict(original_df.select("message_id", "body").collect())

    scrubbed_rows = scrubbed_df.filter(
        scrubbed_df.customer_id.isin(requested_ids)
    ).collect()
    assert scrubbed_rows and scrubbed_df.filter("outcome = 'scrubbed'").count() == len(
        scrubbed_rows
    )
    for row in scrubbed_rows:
        expected = json.loads(original_bodies[row.message_id], parse_float=str)
        expected_customer = expected["customer"]
        expected_customer.update(
            dict.fromkeys(expected_customer.keys() & set(PERSONAL_COLUMNS))
        )
        assert json.loads(row.body, parse_float=str) == expected

    def parse_order_lines(messages):
        return flatten_order_items(
            read_order_events(messages.select(original_df.columns))
        ).collect()

    assert_same_rows(parse_order_lines(scrubbed_df), parse_order_lines(original_df))
