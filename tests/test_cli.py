"""End-to-end CLI tests that invoke commands as a scheduler would."""

import json
import os
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stallhouse.cli import main
from stallhouse.cli.commands import COMMANDS
from tests.building import (
    START_EPOCH,
    click_body,
    customer,
    make_message_rows,
    make_order_body,
    product,
    seller,
    write_raw_tables,
)
from tests.comparing import assert_matches_reference


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args) -> list[dict] | None:
        output_path = tmp_path_factory.mktemp("output") / "rows"
        main(["--output", str(output_path), *map(str, args)], spark)
        return pq.read_table(output_path).to_pylist() if output_path.exists() else None

    return run_command


def test_end_to_end_from_raw_inputs_to_seller_report_and_erasure(run, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        order_messages=make_message_rows([make_order_body()]),
        click_messages=make_message_rows([click_body()]),
    )
    input_args = [
        f"--orders={raw_dir}/order_messages.parquet",
        f"--clicks={raw_dir}/click_messages.parquet",
    ]
    for feed, rows in {
        "products": [product()],
        "sellers": [seller("s1"), seller("s2")],
    }.items():
        (tmp_path / feed).write_text(json.dumps(rows, default=str))
        input_args += [f"--{feed}", tmp_path / feed]
    warehouse = tmp_path / "warehouse"

    def run_sql(statement, principal):
        return run("sql", warehouse, statement, "--principal", principal)

    assert len(run("create", warehouse, "--buckets", 1)) == 16
    assert (
        len(run("run-all", warehouse, *input_args, "--as-of", "2025-07-04T02:00+02:00"))
        == 2
    )
    report = run_sql("SELECT seller_id, total_sales FROM gold_sales_by_seller", "s1")
    assert report == [{"seller_id": "s1", "total_sales": Decimal("10.00")}]
    assert len(run("export", warehouse)) == 6

    assert run_sql("SELECT name FROM gold_customer", "sqladmin") == [
        {"name": "Name c1"}
    ]
    assert run("purge-inactive", warehouse, "--as-of", "2025-07-06") == []
    assert len(run("purge-on-request", warehouse, "--customer", "c1")) == 1
    assert run_sql("SELECT name FROM gold_customer", "sqladmin") == [{"name": None}]

    row_counts = {
        row["table_name"]: row["row_count"]
        for row in run("create", warehouse, "--reset")
    }
    assert {name for name, count in row_counts.items() if count} == {"audit_purge"}


def test_jsonl_is_ingested_in_order_and_scrubbed_using_erasure_log(run, tmp_path):
    # The second line is intentionally truncated.
    lines = [
        make_order_body("o1"),
        '{"order_id',
        "",
        make_order_body("o2", customer={"id": "c1"}),
    ]
    file = tmp_path / "orders" / "first.json"
    warehouse = tmp_path / "warehouse"
    file.parent.mkdir()
    file.write_text("\r\n".join(lines) + "\n")
    os.utime(file, (START_EPOCH, START_EPOCH))

    run("create", warehouse, "--buckets", 1)
    for command in ("stream-orders", "stream-landing"):
        run(command, warehouse, f"--orders=jsonl:{file.parent}")
    assert run("query", "clean_customers", warehouse) == [customer("c1")]
    assert pq.read_table(warehouse / "dead_letters")["reason"].to_pylist() == [
        "unreadable"
    ]

    run("purge-on-request", warehouse, "--customer", "c1")
    assert [
        row["message_count"] for row in run("query", "erasure_leftovers", warehouse)
    ] == [1]
    run("scrub", warehouse)
    assert run("query", "erasure_leftovers", warehouse) == []


def test_landed_messages_are_merged_exported_compacted_rolled_back_and_expired(
    run, tmp_path
):
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        order_messages=make_message_rows([make_order_body()]),
        click_messages=make_message_rows([click_body()]),
        erasure_requests=[(1, "c1", None)],
    )
    warehouse = tmp_path / "warehouse"
    requests_arg = f"--requests={raw_dir}/erasure_requests.parquet"

    def get_nonempty_names(rows, name_col, count_col):
        return {row[name_col] for row in rows if row[count_col]}

    run("create", warehouse, "--buckets", 1)
    run("stream-landing", warehouse, f"--orders={raw_dir}/order_messages.parquet")
    run(
        "stream-landing-clicks", warehouse, f"--clicks={raw_dir}/click_messages.parquet"
    )
    run("merge-customers", warehouse, "--as-of", "2025-07-02")
    run("compact", warehouse)
    manifest = run("export-customers", warehouse, tmp_path / "export", requests_arg)
    landing_tables = {"order_messages", "click_messages"}
    assert get_nonempty_names(manifest, "source_name", "row_count") == {
        "bronze_customer",
        *landing_tables,
    }

    rollback_report = run("rollback", warehouse, "--to", "2025-07-01")
    customer_tables = {f"{layer}.customer" for layer in ("bronze", "silver", "gold")}
    assert (
        get_nonempty_names(rollback_report, "table_name", "rows_before")
        == customer_tables
    )
    assert get_nonempty_names(rollback_report, "table_name", "rows_after") == set()
    expiry_report = run(
        "expire", warehouse, "--as-of", "2025-07-03", "--click-messages-days", 2
    )
    assert get_nonempty_names(expiry_report, "table_name", "rows_removed") == {
        "order_messages"
    }


def test_alerts_are_written_to_output_path(spark, sample, tmp_path):
    metrics_path = f"{sample}/metric_samples.parquet"
    audit_path = f"{sample}/audit_events.parquet"
    main(
        [
            f"--output={tmp_path}/firings",
            "alerts",
            "--metrics",
            metrics_path,
            "--audit",
            audit_path,
        ],
        spark,
    )
    assert_matches_reference(
        spark.read.parquet(f"{tmp_path}/firings"), sample, "evaluate_alerts"
    )


def test_query_accepts_only_supported_options(run, sample):
    assert run("query", "catalog_as_of", sample, "--as-of", "2000-01-01") == []
    with pytest.raises(SystemExit, match="does not take as_of"):
        run("query", "clean_sellers", sample, "--as-of", "now")


def test_every_query_is_listed_and_documented(capsys):
    main(["queries"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == query_names
    main(["queries", "sales_by_seller"])
    assert "A seller without orders" in " ".join(capsys.readouterr().out.split())


@pytest.mark.parametrize("command", COMMANDS)
def test_command_help_includes_summary(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert COMMANDS[command].summary in " ".join(capsys.readouterr().out.split())
