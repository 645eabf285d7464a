"""Random raw rows with low-cardinality IDs and timestamps, so ties and edge cases are common.

All values, including the corrupted ones, are synthetic.
"""

import random

from tests import building
from tests.building import START_EPOCH, day, seconds_after_start


def generate_dense_rows(seed: int) -> dict[str, list]:
    """Generate rows for every raw table, deterministically for a given seed."""
    rng = random.Random(seed)

    def one_of(*values):
        return rng.choice(values)

    def maybe_corrupt(value, *corrupt_values):
        return one_of(*corrupt_values) if rng.random() < 0.08 else value

    def random_id(prefix: str, cardinality: int):
        id = f"{prefix}{rng.randrange(cardinality)}"
        return maybe_corrupt(id, None, "", " ", f" {id}", f"{id} ", id.upper())

    def random_variant(*values: str):
        value = one_of(*values)
        return maybe_corrupt(
            one_of(value, value, value.upper(), f"{value} "), None, "", f" {value}"
        )

    def random_load_time():
        return day(one_of(-700, -395, -394.5, -394, -182, -181, -180.5, -2, -1.5, -1))

    def random_event_time():
        timestamp = day(
            one_of(-907, -394, -393, -181, -91, -90, -1, 0)
            + one_of(0, 0, 0.5, -1 / 86400)
        )
        return maybe_corrupt(timestamp.isoformat(), None, " ", "never")

    def random_price():
        return maybe_corrupt(
            one_of("2", "2.0", "10", "9.995", "50"), None, "0", "10000", "free"
        )

    def random_product():
        return building.product(
            random_id("p", 9),
            seller_id=random_id("s", 4),
            name=random_variant("Été", "Zinc"),
            category=random_variant("Books", "Home"),
            unit_price=random_price(),
            stock=maybe_corrupt(one_of(0, 0, 3), None, -1),
            load_datetime=random_load_time(),
        )

    def random_seller():
        return building.seller(
            random_id("s", 4),
            name=random_variant("Été", "Zinc"),
            status=random_variant("active", "pending"),
            load_datetime=random_load_time(),
        )

    def random_pii():
        fields = {
            "name": random_variant("Ann", "Bo"),
            "email": random_id("mail", 12),
            "country": "Land",
        }
        return {
            **fields,
            "address": random_id("road", 6),
            "city": random_variant("Town"),
        }

    def random_order_line():
        return building.make_order_line(
            random_id("o", 60),
            random_id("p", 10),
            customer_id=random_id("c", 15),
            quantity=maybe_corrupt(one_of("2", "10"), "0", "2.0"),
            unit_price=random_price(),
            status=random_variant("placed", "shipped", "cancelled", "returned"),
            order_timestamp=random_event_time(),
            load_datetime=random_load_time(),
        )

    def random_click_fields():
        return {
            "session_id": random_id("v", 25),
            "user_id": random_id("c", 8),
            "url": maybe_corrupt(
                f"/product/{random_id('p', 10)}{one_of('', '?a', '#b')}", "/", " "
            ),
            "event_type": random_variant(
                "view_page", "view_page", "add_to_cart", "checkout_start"
            ),
        }

    def random_click():
        timestamps = {
            "event_timestamp": random_event_time(),
            "load_datetime": random_load_time(),
        }
        return building.click(
            random_id("e", 200), **random_click_fields(), **timestamps
        )

    def random_epoch():
        seconds = (
            START_EPOCH
            + 1800 * rng.randrange(-8, 8)
            + one_of(0, 0, 0.5, 1, -1, -50, -60)
        )
        return maybe_corrupt(seconds, None, "now", -1)

    def random_click_body():
        return building.click_body(
            random_id("e", 300), **random_click_fields(), timestamp=random_epoch()
        )

    def random_order_body():
        items = [
            building.make_order_item(
                random_id("p", 10),
                quantity=maybe_corrupt(2, 0, "two"),
                unit_price=random_price(),
            )
            for _ in range(rng.randrange(4))
        ]
        fields = {
            "items": items,
            "total_amount": one_of(4, 20, 20.005),
            "timestamp": random_epoch(),
        }
        customer = {"id": random_id("c", one_of(8, 40)), **random_pii()}
        return building.make_order_body(random_id("o", 90), customer=customer, **fields)

    def random_messages(make_body, count: int):
        enqueue_times = [
            day(-1.5),
            day(-1),
            seconds_after_start(0),
            seconds_after_start(1),
            day(1),
        ]
        ids = rng.sample(range(-count, count), count)
        return [
            (
                id,
                rng.randrange(3),
                one_of(*enqueue_times),
                maybe_corrupt(make_body(), None, "{"),
            )
            for id in ids
        ]

    def random_response(response_id: int):
        feed, make_row = one_of(
            ("products", random_product), ("sellers", random_seller)
        )
        body = maybe_corrupt([make_row() for _ in range(rng.randrange(5))], "[{}")
        return building.make_response_rows(
            feed, [body], day(one_of(0, 1, 1.5)), response_id
        )[0]

    def random_log_time():
        return seconds_after_start(
            60 * rng.randrange(-40, 40) + one_of(0, 0, 30, 1e-6, -1e-6)
        )

    def random_metric_sample():
        metric = maybe_corrupt(
            one_of("cpu_percent", "cpu_percent", "storage_percent"), "CPU_PERCENT"
        )
        value = maybe_corrupt(one_of(90.0, 95.0, 95.5, 99.0), None, float("nan"))
        return random_log_time(), one_of("DWH-MAIN", "dwh-main", "other"), metric, value

    def random_audit_event():
        action = random_variant("BATCH COMPLETED", "DATABASE AUTHENTICATION FAILED")
        return random_log_time(), action, random_variant("drop table t", "select 1")

    def random_erasure():
        return (
            random_id("c", 40),
            day(one_of(-31, -30, -29)),
            random_variant("droit_oubli", "other"),
        )

    def random_customer(index: int):
        return {
            "customer_id": f"c{index}",
            **maybe_corrupt(random_pii(), {}),
            "load_datetime": random_load_time(),
        }

    def generate_rows(make_row, count: int):
        return [make_row() for _ in range(count)]

    return {
        "bronze_customer": list(map(random_customer, range(30))),
        "bronze_product": generate_rows(random_product, 150),
        "bronze_seller": generate_rows(random_seller, 50),
        "bronze_orders": generate_rows(random_order_line, 500),
        "bronze_clickstream": generate_rows(random_click, 400),
        "order_messages": random_messages(random_order_body, 200),
        "click_messages": random_messages(random_click_body, 400),
        "catalog_responses": list(map(random_response, range(20))),
        "audit_purge": generate_rows(random_erasure, 40),
        "erasure_requests": [
            (request_id, random_id("c", 40), day(0)) for request_id in range(12)
        ],
        "metric_samples": generate_rows(random_metric_sample, 700),
        "audit_events": generate_rows(random_audit_event, 70),
    }
