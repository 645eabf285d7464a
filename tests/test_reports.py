"""Boundary-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stallhouse.queries.directory import named_queries
from tests.building import (
    START,
    click,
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
    write_raw_tables,
)
from tests.comparing import assert_same_rows

TICK = timedelta(milliseconds=1)
TODAY, TOMORROW = START.date(), day(1).date()

# Maps each query name to a function that returns its raw input tables and expected rows.
CASES = {}


def case(function):
    CASES[function.__name__] = function
    return function


def to_money(amount) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"))


def make_order_line_at(order_id, product_id="p1", at=START, price=10, **overrides):
    timestamp = at if isinstance(at, str) else at.isoformat()
    return make_order_line(
        order_id,
        product_id,
        order_timestamp=timestamp,
        unit_price=str(price),
        **overrides,
    )


def make_click_at(event_id, at, event_type="view_page", **overrides):
    return click(
        event_id, event_timestamp=at.isoformat(), event_type=event_type, **overrides
    )


@case
def seller_monthly_sales():
    lines = [
        make_order_line_at("o1", at="2025-01-31T23:59:59.999", price=1),
        make_order_line_at("o2", at="2025-02-01", price=2, status="cancelled "),
        make_order_line_at("o2", "p2", at="2025-02-01", price=4, status="RETURNED"),
        make_order_line_at("o3", at="2025-04-01", price=8),
        make_order_line_at("o4", "unlisted", at="2025-03-01"),
    ]
    zero = to_money(0)
    return {"bronze_orders": lines, "bronze_product": [product(), product("p2")]}, [
        ("s1", date(2025, 1, 1), to_money(1), zero, zero, 1, 1, None, to_money(1)),
        (
            "s1",
            date(2025, 2, 1),
            to_money(6),
            to_money(2),
            to_money(4),
            1,
            1,
            to_money(1),
            to_money(7),
        ),
        ("s1", date(2025, 4, 1), to_money(8), zero, zero, 1, 1, None, to_money(15)),
    ]


@case
def sales_rollup():
    lines = [
        make_order_line_at("o1", price=1, quantity="3"),
        make_order_line_at("o1", "unlisted", price=4),
        make_order_line_at("o2", at="2024-12-31", price=8, customer_id="stranger"),
    ]
    dimensions = {
        "bronze_product": [product()],
        "bronze_customer": [customer(country=" LAND ")],
    }
    return {"bronze_orders": lines, **dimensions}, [
        ("country", 2025, "books", "land", to_money(3), 3, 1),
        ("country", 2025, "unknown", "land", to_money(4), 1, 1),
        ("country", 2024, "books", "unknown", to_money(8), 1, 1),
        ("category", 2025, "books", None, to_money(3), 3, 1),
        ("category", 2025, "unknown", None, to_money(4), 1, 1),
        ("category", 2024, "books", None, to_money(8), 1, 1),
        ("year", 2025, None, None, to_money(7), 4, 1),
        ("year", 2024, None, None, to_money(8), 1, 1),
        ("total", None, None, None, to_money(15), 5, 2),
    ]


@case
def top_products_per_seller():
    prices = {"a": 1, "b": 1, "c": 1, "d": 1, "Z": 1, "top": 5}
    products = [*map(product, [*prices, "unsold"]), product("free", seller_id="s2")]
    lines = [
        make_order_line_at("o1", id, price=price)
        for id, price in {**prices, "free": 0}.items()
    ]
    return {"bronze_orders": lines, "bronze_product": products}, [
        ("s1", 1, "top", "Atlas", to_money(5), 1, 0.5),
        *(
            ("s1", rank, id, "Atlas", to_money(1), 1, 0.1)
            for rank, id in enumerate("Zabc", 2)
        ),
        ("s2", 1, "free", "Atlas", to_money(0), 1, None),
    ]


@case
def order_grain_loss():
    products = [product("a"), product("b"), product("c", seller_id="s2")]
    lines = [
        make_order_line_at("o1", "a", price=1),
        make_order_line_at("o1", "b", price=3),
        make_order_line_at("o1", "c"),
    ]
    lines.append(make_order_line_at("o2", "unlisted", price=0))
    return {"bronze_orders": lines, "bronze_product": products}, [
        ("s1", 2, to_money(4), 1, to_money(1), to_money(3), 0.75),
        ("s2", 1, to_money(10), 0, to_money(0), to_money(10), 1.0),
        (None, 1, to_money(0), 1, to_money(0), to_money(0), None),
    ]


@case
def sales_at_order_time():
    products = [
        product(),
        product(seller_id="s2", unit_price="12", load_datetime=day(1)),
    ]
    order_times = [day(1) - TICK, day(1), day(2) - TICK, day(2)]
    lines = [make_order_line_at(f"o{n}", at=time) for n, time in enumerate(order_times)]
    return {
        "bronze_orders": lines,
        "bronze_product": products,
        "bronze_seller": [seller()],
    }, [
        (None, None, 1, 1, to_money(10), 0),
        ("s1", "active", 2, 2, to_money(20), 0),
        ("s2", None, 1, 1, to_money(10), 1),
    ]


@case
def seller_fulfilment():
    lines = [
        make_order_line_at("open"),
        make_order_line_at("on time"),
        make_order_line_at("on time", status="SHIPPED", load_datetime=day(3)),
        make_order_line_at("late", status="SHIPPED", load_datetime=day(3) + TICK),
        make_order_line_at("late", status="RETURNED", load_datetime=day(9)),
        make_order_line_at("cancelled", status="CANCELLED"),
    ]
    return {"bronze_orders": lines, "bronze_product": [product()]}, [
        ("s1", 4, 1, 2, 1, 1, 1, 0.5)
    ]


@case
def catalog_snapshot_changes():
    products = [
        product("a"),
        product("b"),
        product("a", name="ATLAS", load_datetime=day(1)),
        product("b", category="Toys", load_datetime=day(1)),
        product("a", unit_price="11", seller_id="s2", load_datetime=day(5)),
        product("b", load_datetime=day(5)),
    ]
    return {"bronze_product": products}, [
        (TODAY, "a", "added", None, None, to_money(10)),
        (TODAY, "b", "added", None, None, to_money(10)),
        (TOMORROW, "b", "removed", None, to_money(10), None),
        (
            day(5).date(),
            "a",
            "changed",
            "seller_id,unit_price",
            to_money(10),
            to_money(11),
        ),
        (day(5).date(), "b", "added", None, None, to_money(10)),
    ]


@case
def catalog_as_of():
    as_of = datetime(2024, 6, 2)
    load_times = [datetime(2024, 5, 1), as_of - TICK, as_of]
    products = [
        product(stock=stock, load_datetime=time)
        for stock, time in enumerate(load_times)
    ]
    products.append(product("p2", seller_id="s2", load_datetime=as_of - TICK))
    sellers = [seller(load_datetime=as_of - TICK), seller("s2", load_datetime=as_of)]
    return {"bronze_product": products, "bronze_seller": sellers}, [
        ("p1", "s1", "Atlas", "Books", to_money(10), 1, as_of, "Shop s1", "active"),
        ("p2", "s2", "Atlas", "Books", to_money(10), 5, as_of, None, None),
    ]


@case
def seller_status_spells():
    sellers = [
        seller(),
        seller(name="Renamed", status="ACTIVE ", load_datetime=day(1)),
        seller(status="suspended", load_datetime=day(4)),
        seller(load_datetime=day(5)),
    ]
    return {"bronze_seller": sellers}, [
        ("s1", day(1), day(5), "active", None, 4),
        ("s1", day(5), day(6), "suspended", "active", 1),
        ("s1", day(6), None, "active", "suspended", None),
    ]


@case
def stock_out_spells():
    states = [(0, "s1"), (0, "s2"), (1, "s2"), (0, "s2")]
    products = [
        product(stock=stock, seller_id=seller_id, load_datetime=day(offset))
        for offset, (stock, seller_id) in enumerate(states)
    ]
    order_times = [day(1) - TICK, day(1), day(3) - TICK, day(3)]
    lines = [
        make_order_line_at(f"o{n}", at=time, quantity=str(2**n))
        for n, time in enumerate(order_times)
    ]
    return {"bronze_product": products, "bronze_orders": lines}, [
        ("p1", day(1), day(3), "s1", 2, 6),
        ("p1", day(4), None, "s2", 0, 0),
    ]


@case
def stock_cover():
    order_times = [day(-90) - TICK, day(-90), START - TICK, START]
    lines = [
        make_order_line_at(f"o{n}", at=time, quantity=str(2**n))
        for n, time in enumerate(order_times)
    ]
    return {"bronze_product": [product(), product("p2")], "bronze_orders": lines}, [
        ("p1", "s1", 5, to_money(50), 6, 75.0),
        ("p2", "s1", 5, to_money(50), 0, None),
    ]


@case
def price_outliers():
    products = [
        product(unit_price=price) for price in ("2", "2.01", "10", "11", "49.99", "50")
    ]
    products += [product("two rows", unit_price=price) for price in ("1", "99")]
    products += [product("three rows", unit_price=price) for price in ("1", "1", "99")]
    return {"bronze_product": products}, [
        ("p1", TODAY, to_money(2), to_money(10), "low"),
        ("p1", TODAY, to_money(50), to_money(10), "high"),
        ("three rows", TODAY, to_money(99), to_money(1), "high"),
    ]


@case
def customer_value():
    purchases = {"a": (-9, 1), "b": (-9, 2), "c": (-0.5, 2), "d": (0, 2), "e": (3, 3)}
    lines = [
        make_order_line_at(id, at=day(d), price=price, customer_id=id)
        for id, (d, price) in purchases.items()
    ]
    lines.append(make_order_line_at("second", at=day(-20), price=3, customer_id="a"))
    return {"bronze_orders": lines}, [
        ("a", 9, 2, to_money(4), 1, 5, 5),
        ("b", 9, 1, to_money(2), 1, 1, 1),
        ("c", 1, 1, to_money(2), 3, 1, 1),
        ("d", 0, 1, to_money(2), 4, 1, 1),
        ("e", 0, 1, to_money(3), 4, 1, 4),
    ]


@case
def customer_cohorts():
    lines = [
        make_order_line_at("o1", at="2024-12-31T23:59:59"),
        make_order_line_at("o2", at="2024-12-01", customer_id="c2"),
        make_order_line_at("o3", at="2025-01-01"),
        make_order_line_at("o4", at="2025-01-31"),
        make_order_line_at("o5", at="2025-01-01", customer_id="c3"),
    ]
    return {"bronze_orders": lines}, [
        (date(2024, 12, 1), 0, 2, 2, 1.0, to_money(20)),
        (date(2024, 12, 1), 1, 1, 2, 0.5, to_money(20)),
        (date(2025, 1, 1), 0, 1, 1, 1.0, to_money(10)),
    ]


@case
def customer_identity_groups():
    at_limit = [customer(f"a{n}", email=" TEN@example.org"[n % 2 :]) for n in range(10)]
    over_limit = [customer(f"b{n}", email="none@example.org") for n in range(11)]
    same_address = customer("Z", name="name a9", address="1 a9 Street")
    different_city = customer("y", name="Name a9", address="1 a9 Street", city="Tówn")
    return {
        "bronze_customer": [*at_limit, *over_limit, same_address, different_city]
    }, [
        *((row["customer_id"], "Z", 11) for row in [*at_limit, same_address]),
        *(
            (row["customer_id"], row["customer_id"], 1)
            for row in [*over_limit, different_city]
        ),
    ]


@case
def click_sessions():
    clicks = [
        make_click_at("b", START, url="/second", user_id="first"),
        make_click_at("a", START, url="/entry", user_id=" "),
        make_click_at("d", day(2), "ADD_TO_CART ", url="/exit", user_id="other"),
        make_click_at("c", day(2), "checkout_start"),
        make_click_at("e", START, session_id="V1", user_id=None),
    ]
    return {"bronze_clickstream": clicks}, [
        ("v1", "first", START, day(2), "/entry", "/exit", 2, 1, 1),
        ("V1", None, START, START, "/", "/", 1, 0, 0),
    ]


@case
def daily_funnel():
    steps = ("view_page", "add_to_cart", "checkout_start")
    offsets_by_session = {
        "at once": (5, 5, 5),
        "cart first": (5, 4, 6),
        "checkout first": (5, 7, 6),
    }
    offsets_by_session["over days"] = (5, 100_000, 200_000)
    clicks = [
        make_click_at(
            f"{session_id} {step}",
            seconds_after_start(offset),
            step,
            session_id=session_id,
        )
        for session_id, offsets in offsets_by_session.items()
        for step, offset in zip(steps, offsets)
    ]
    clicks.append(make_click_at("no view", day(1), "add_to_cart"))
    return {"bronze_clickstream": clicks}, [
        (TODAY, 4, 4, 3, 2, 0.5),
        (TOMORROW, 1, 0, 0, 0, None),
    ]


@case
def product_view_conversion():
    order_times = {
        "before": START - TICK,
        "at once": START,
        "in time": day(1),
        "late": day(1) + TICK,
    }
    views = [
        make_click_at(f"{id}", START, url="/product/p1?a#b", user_id=id)
        for id in [*order_times, None]
    ]
    return {
        "bronze_product": [product(), product("p2")],
        "bronze_clickstream": views,
        "bronze_orders": [
            make_order_line_at(user, at=time, customer_id=user)
            for user, time in order_times.items()
        ],
    }, [("p1", "s1", 5, 4, 2, 0.5), ("p2", "s1", 0, 0, 0, None)]


@case
def seller_data_quality():
    products = [
        *[product(seller_id=" s1", unit_price="10000", stock=9999)] * 2,
        product(" ", unit_price="0.004", stock=10000),
        product(name=None, category="Toys", stock=None),
        product(seller_id=" "),
        product(seller_id=None),
    ]
    return {"bronze_product": products}, [
        ("s1", TODAY, 4, 2, 1, 1, 1, 1, 2, 0.5),
        (None, TODAY, 2, 2, 0, 0, 0, 0, 0, 1.0),
    ]


@case
def feed_health():
    def make_daily_responses(url, *bodies):
        rows = make_response_rows("sellers", bodies, first_id=10 * len(url))
        return [
            (id, feed, url, day(n), body)
            for n, (id, feed, _, _, body) in enumerate(rows)
        ]

    failing_feed_rows = make_daily_responses(
        "dying", [seller(), seller(name="x" * 256)], None
    )
    return {
        "catalog_responses": failing_feed_rows
        + make_daily_responses("recovered", "<html>", [])
    }, [
        ("sellers", "dying", 2, 1, 1, 1, day(1), day(0), True),
        ("sellers", "recovered", 2, 1, 0, 0, day(1), day(1), False),
    ]


@case
def load_reconciliation():
    lines = [
        *[make_order_line_at("o1")] * 2,
        make_order_line_at("o1", "p2", load_datetime=day(1)),
        make_order_line_at("o1", quantity="0", load_datetime=day(2)),
    ]
    return {
        "bronze_orders": lines,
        "bronze_clickstream": [click(), click(), click(url=" ")],
    }, [
        ("orders", TODAY, 2, 0, 2, 0),
        ("orders", TOMORROW, 1, 0, 0, 1),
        ("orders", day(2).date(), 1, 1, 0, 0),
        ("clickstream", TODAY, 3, 1, 1, 1),
    ]


@case
def ingestion_lag():
    lags = [*range(-1, 17), 60_000, 60_001]
    clicks = [make_click_at(f"e{lag}", START - lag * TICK) for lag in lags]
    lines = [
        make_order_line_at("o1", at=seconds_after_start(-1)),
        make_order_line_at("o1", at=seconds_after_start(-2), load_datetime=day(1)),
    ]
    return {"bronze_clickstream": clicks, "bronze_orders": lines}, [
        ("clickstream", TODAY, 20, 1, 8, 60_000, 60_001),
        ("orders", TODAY, 1, 0, 2000, 2000, 2000),
    ]


@case
def orphan_references():
    return {
        "bronze_product": [product(), product(" bad ", category="Toys")],
        "bronze_seller": [seller(status="inactive")],
        "bronze_customer": [customer(), customer("c2", email=None)],
        "bronze_orders": [
            make_order_line_at("o1", "bad"),
            make_order_line_at("o2", "bad"),
            make_order_line_at("o3", "P1", customer_id="c2"),
        ],
        "bronze_clickstream": [
            click(f"{id}.", user_id=id) for id in ("c1", "c1 ", " ", None)
        ],
    }, [
        ("order_product", "bad", 2, "rejected"),
        ("order_product", "P1", 1, "unknown"),
        ("order_customer", "c2", 1, "rejected"),
        ("product_seller", "s1", 1, "rejected"),
        ("click_user", "c1 ", 1, "unknown"),
    ]


@case
def order_total_mismatches():
    bodies = [
        make_order_body("half a cent", total_amount=10.005),
        make_order_body("less than half", total_amount=10.004),
        make_order_body(
            "rounded",
            items=[make_order_item(quantity=3, unit_price=3.335)],
            total_amount=10.005,
        ),
        make_order_body("quoted total", total_amount="11"),
        make_order_body(
            "invalid item",
            items=[make_order_item(), make_order_item(quantity=0)],
            total_amount=11,
        ),
        make_order_body("no items", items=[]),
    ]
    return {"order_messages": make_message_rows(bodies)}, [
        (1, "half a cent", to_money("10.01"), to_money(10), to_money("0.01")),
        (3, "rounded", to_money("10.01"), to_money("10.02"), to_money("-0.01")),
    ]


@case
def erasure_request_review():
    requested_ids = ["c1", "gone", "c2", " C1", "nobody", None]
    return {
        "bronze_customer": [
            customer(),
            {"customer_id": "gone", "load_datetime": START},
        ],
        "order_messages": make_message_rows([make_order_body(customer_id="c2")]),
        "erasure_requests": [
            (n, customer_id, START) for n, customer_id in enumerate(requested_ids)
        ],
    }, [
        (0, "c1", "erasable", None),
        (1, "gone", "already_erased", None),
        (2, "c2", "not_loaded", None),
        (3, " C1", "mistyped", "c1"),
        (4, "nobody", "unknown", None),
        (5, None, "unknown", None),
    ]


@case
def source_schema_drift():
    # Synthetic payloads with escaped and duplicate keys, JSON-like strings and malformed JSON.
    clicks = [
        r' {"\u0061": 1e999, "b": "{\"c\": 1}", "b": ""}',
        '{"a": "1"}',
        "{}",
        '{"a": 1',
    ]
    order = '{"customer": "{}", "items": [{"n": null}, "{}", {"n": false}]}'
    return {
        "click_messages": [*make_message_rows(clicks), (9, 0, day(1), '{"a": -0.5}')],
        "order_messages": make_message_rows([order]),
        "catalog_responses": make_response_rows(
            "sellers", ['[{"x": {}}]', '[{"y": 1}, 2]']
        ),
    }, [
        ("click", TODAY, "a", "number", 1, 1 / 3, TODAY),
        ("click", TODAY, "a", "string", 1, 1 / 3, TODAY),
        ("click", TODAY, "b", "string", 1, 1 / 3, TODAY),
        ("click", TOMORROW, "a", "number", 1, 1.0, TODAY),
        ("order", TODAY, "customer", "string", 1, 1.0, TODAY),
        ("order", TODAY, "items", "array", 1, 1.0, TODAY),
        ("item", TODAY, "n", "null", 1, 0.5, TODAY),
        ("item", TODAY, "n", "boolean", 1, 0.5, TODAY),
        ("seller", TODAY, "x", "object", 1, 1.0, TODAY),
    ]


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(spark, tmp_path_factory, side_by_side, name):
    @side_by_side
    def check(name):
        raw_tables, expected = CASES[name]()
        input_dir = write_raw_tables(tmp_path_factory.mktemp(name), **raw_tables)
        assert_same_rows(named_queries()[name](spark, input_dir).collect(), expected)
