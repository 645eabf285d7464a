"""Tests for decoding order and click messages. The malformed bodies are synthetic."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from stallhouse.sources import messages as decoding
from stallhouse.sources.deliveries import from_kafka_records
from tests.building import (
    START,
    START_EPOCH,
    click_body,
    make_order_item,
    make_messages_df,
    make_order_body,
)
from tests.comparing import assert_rows


def parse_order_lines(spark, *bodies):
    return decoding.flatten_order_items(
        decoding.read_order_events(make_messages_df(spark, *bodies))
    )


def test_body_must_be_single_well_formed_json_object(spark):
    valid = [
        "{}",
        ' \n{"a": [1, {"b": null}]}\t',
        '{"order_id": {"x": 1}, "timestamp": []}',
    ]
    invalid = [
        *(
            None,
            "",
            " ",
            "null",
            "1",
            '"a"',
            "[]",
            "[{}]",
            "{}{}",
            "{},{}",
            "{} x",
            "{}]}",
        ),
        *(
            '{"a": 1',
            '{"a": 1,}',
            "{'a': 1}",
            "{a: 1}",
            '{"a": 01}',
            '{"a": NaN}',
            '{"a": "\n"}',
        ),
        *('{"order_id": tru}', '{"timestamp": 1.}', '{"items": [{"quantity": 1}'),
        '{}],"values":[{"event_id":"x","url":"/"}',
    ]
    events = decoding.read_order_events(make_messages_df(spark, *valid, *invalid))
    expected_flags = [True] * len(valid) + [False] * len(invalid)
    assert_rows(events, "message_id readable", enumerate(expected_flags, 1))


def test_order_explodes_to_one_line_per_item(spark):
    lines = parse_order_lines(
        spark,
        make_order_body("three", items=[make_order_item("a"), 7, make_order_item("c")]),
        make_order_body("empty", items=[]),
        make_order_body("no array", items=make_order_item()),
        '{"order_id": "missing"}',
    )
    expected = [("three", 1, "a"), ("three", 2, None), ("three", 3, "c")]
    assert_rows(lines, "order_id item_number product_id", expected)


def test_type_mismatch_does_not_affect_other_fields(spark):
    bodies = [
        make_order_body(customer=value) for value in ("someone", "", [{"id": "c1"}], 5)
    ]
    assert_rows(
        parse_order_lines(spark, *bodies), "customer_id product_id", [(None, "p1")] * 4
    )


def test_numeric_literals_are_preserved_verbatim(spark):
    body = r"""{"note": "a \"1.50\" \\", "order_id": 1.10, "customer": {"id": -0},
        "items": [{"product_id": "7.0", "quantity": 1e2, "unit_price": 12.50}]}"""
    columns = "order_id customer_id product_id quantity unit_price"
    assert_rows(
        parse_order_lines(spark, body), columns, [("1.10", "-0", "7.0", "1e2", "12.50")]
    )

    bodies = [
        '{"user_id": 1.50}',
        '{"user_id": 1E400}',
        '{"user_id": 12}',
        '{"user_id": "1.5"}',
    ]
    clicks = decoding.read_click_events(make_messages_df(spark, *bodies))
    assert_rows(clicks, "user_id", ["1.50", "1E400", "12", "1.5"])


def test_timestamp_must_be_json_number_in_range(spark):
    invalid = [str(START_EPOCH), True, None, [START_EPOCH], -1, START_EPOCH * 1000]
    bodies = [click_body(timestamp=value) for value in (START_EPOCH + 0.75, *invalid)]
    clicks = decoding.project_clicks(
        decoding.read_click_events(make_messages_df(spark, *bodies))
    )
    expected = ["2025-07-01T00:00:00.0000000Z", *[None] * len(invalid)]
    assert_rows(clicks, "event_timestamp", expected)


def test_timestamp_is_parsed_from_raw_numeric_literal(spark):
    # Synthetic bodies: duplicate keys inside the field, and precision beyond any numeric type.
    bodies = [
        '{"timestamp":{"a":1,"a":2}}',
        f'{{"timestamp":{START_EPOCH}.{"9" * 35}}}',
    ]
    for reader in (decoding.read_click_events, decoding.read_order_events):
        events = reader(make_messages_df(spark, *bodies))
        assert_rows(events, "readable event_time", [(True, None), (True, START)])


def test_parser_drops_user_agent_and_ip_address(spark):
    body = click_body(user_agent="made-up browser", ip_address="192.0.2.1")
    decoded = str(decoding.read_click_events(make_messages_df(spark, body)).collect())
    assert "made-up browser" not in decoded and "192.0.2.1" not in decoded


def test_oversized_field_rejects_only_affected_order_line(spark):
    body = make_order_body(items=[make_order_item("x" * 50), make_order_item("x" * 51)])
    assert_rows(
        decoding.valid_order_lines(make_messages_df(spark, body)), "item_number", [1]
    )


def test_kafka_records_convert_to_messages_in_offset_order(spark):
    records = spark.range(4).select(
        (F.col("id") % 2).cast("int").alias("partition"),
        F.floor(F.col("id") / 2).alias("offset"),
        F.lit(datetime(2025, 7, 1, tzinfo=timezone.utc)).alias("timestamp"),
        F.lit("é".encode()).alias("value"),
    )
    rows = from_kafka_records(records).collect()
    ids = [row.message_id for row in rows]
    assert ids == sorted(set(ids))
    assert [row[1:] for row in rows] == [(0, START, "é"), (1, START, "é")] * 2
