"""Edge-case rows for the raw tables. All malformed values are synthetic test data."""

from datetime import datetime

from tests.building import (
    START,
    START_EPOCH,
    click,
    click_body,
    customer,
    day,
    make_order_item,
    make_message_rows,
    make_order_body,
    make_order_line,
    product,
    make_response_rows,
    seconds_after_start,
    seller,
)

_LOAD_METADATA_ONLY = {"load_datetime": day(-1)}
_UNUSED_ID = 10**12
_MAX_EPOCH_SECONDS = 253_402_300_799
_EDGE_CASE_TIMESTAMPS = (
    "1753-01-01",
    "1969-12-31T23:59:59.9990000Z",
    "2024-03-10T02:30:00.0000000Z",
    "2024-11-03 01:30",
    "9999-12-31T23:59:59.9990000Z",
)
_MALFORMED_BODIES = (
    None,
    "",
    "null",
    "7",
    '"text"',
    "[{}]",
    '{"order_id": "cut',
    "{} {}",
    "<html>",
)

EDGE_CASE_ROWS = {
    "bronze_customer": [
        {"customer_id": "odd erased", **_LOAD_METADATA_ONLY},
        customer("c1", load_datetime=day(-9)),
        customer("c1 ", name="\t", city=" Town ", load_datetime=day(-9)),
        customer("🙂", email=" C1@EXAMPLE.ORG", load_datetime=day(-9)),
    ],
    "bronze_seller": [
        _LOAD_METADATA_ONLY,
        seller("s1", load_datetime=day(-900)),
        seller("s1", status="ACTIVE  ", load_datetime=day(-2)),
        seller("../a b/=%", load_datetime=day(-2)),
        seller("nobody", load_datetime=day(-2)),
    ],
    "bronze_product": [
        _LOAD_METADATA_ONLY,
        *[product("p1", stock=0, load_datetime=day(-900))] * 3,
        product("p1", unit_price="10000", load_datetime=day(-2)),
        product("🙂", seller_id="../a b/=%", unit_price=".005", load_datetime=day(-2)),
        product("￮", seller_id="nobody", name="?", load_datetime=day(-2)),
    ],
    "bronze_orders": [
        _LOAD_METADATA_ONLY,
        *(
            make_order_line(f"o{ts}", order_timestamp=ts, **_LOAD_METADATA_ONLY)
            for ts in _EDGE_CASE_TIMESTAMPS
        ),
        *(
            make_order_line("free", product_id, unit_price="0", **_LOAD_METADATA_ONLY)
            for product_id in ("🙂", "￮") * 2
        ),
        make_order_line(
            "dear", quantity=" +999", unit_price="9999.994", **_LOAD_METADATA_ONLY
        ),
        make_order_line(
            "huge", quantity="9" * 30, unit_price="9" * 30, **_LOAD_METADATA_ONLY
        ),
    ],
    "bronze_clickstream": [
        _LOAD_METADATA_ONLY,
        *(
            click(
                f"e{ts}", url="/product/p1#?", event_timestamp=ts, **_LOAD_METADATA_ONLY
            )
            for ts in _EDGE_CASE_TIMESTAMPS
        ),
        click("long", url="🙂" * 1000 + "  ", user_id=" ", **_LOAD_METADATA_ONLY),
        click("too long", url="/" * 1001, **_LOAD_METADATA_ONLY),
        *(
            click("tie", user_id=user_id, **_LOAD_METADATA_ONLY)
            for user_id in (None, "", "c1")
        ),
    ],
    "order_messages": make_message_rows(
        [
            *_MALFORMED_BODIES,
            "{}",
            make_order_body("m1", items=[]),
            make_order_body("m2", items={"product_id": "p1"}, customer=None),
            make_order_body(
                "m3",
                items=[
                    make_order_item(),
                    make_order_item(quantity=2),
                    {},
                    make_order_item("x" * 51),
                ],
            ),
            make_order_body(
                "m4", "odd erased", timestamp=_MAX_EPOCH_SECONDS, total_amount="10"
            ),
            make_order_body("m5", "", timestamp=0, total_amount=10.01),
            make_order_body("m6", timestamp=START_EPOCH + 1800),
            make_order_body("m7", timestamp=str(START_EPOCH)),
        ],
        _UNUSED_ID,
    ),
    "click_messages": make_message_rows(
        [
            *_MALFORMED_BODIES,
            "{}",
            click_body("m1", url=" "),
            click_body("m1", event_type="CHECKOUT_START "),
            click_body("m1", user_id="someone else"),
            click_body("m2", timestamp=0.5),
            click_body("m3", timestamp=-1),
            click_body("m4", timestamp=START_EPOCH + 1800),
        ],
        _UNUSED_ID,
    )
    + [
        (
            -1,
            -7,
            day(2),
            click_body("m5", event_type="checkout_start", timestamp=_MAX_EPOCH_SECONDS),
        )
    ],
    "catalog_responses": [
        *make_response_rows(
            "products",
            [*_MALFORMED_BODIES, "[]", "[{}, 1]", [product()]],
            START,
            _UNUSED_ID,
        ),
        *make_response_rows(
            "sellers", ["{}", "[null]", [seller(name="SHOP S1")]], START, 2 * _UNUSED_ID
        ),
        *make_response_rows("Products", [[product()]], START, 3 * _UNUSED_ID),
    ],
    "audit_purge": [(None, day(-1), None), ("c1", day(-1), "droit_oubli ")],
    "erasure_requests": [
        (_UNUSED_ID + n, customer_id, START)
        for n, customer_id in enumerate([None, "🙂", "🙂", " C1", "odd erased"])
    ],
    "metric_samples": [
        (datetime(1969, 12, 31, 23, 58), "dwh-main", "cpu_percent", 99.0),
        *(
            (seconds_after_start(0), "DWH-MAIN", "cpu_percent", value)
            for value in (None, float("nan"), 90.0)
        ),
        *((seconds_after_start(n), "flat", "storage_percent", 50.0) for n in (0, 60)),
        (seconds_after_start(120), "flat", "storage_percent", float("inf")),
        (seconds_after_start(0), "once", "storage_percent", 50.0),
    ],
    "audit_events": [
        (seconds_after_start(0), None, None),
        (datetime(2024, 3, 10, 2, 30), "BATCH COMPLETED", "drop table\nt"),
        *[(datetime(1969, 12, 31, 23), "DATABASE AUTHENTICATION FAILED", None)] * 10,
    ],
}
