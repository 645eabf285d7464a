"""Fuzz tests comparing the JSON readers with Python's strict parser on synthetic bodies."""

import json
import random

from pyspark.sql import functions as F

from stallhouse.sources import messages as decoding
from stallhouse.sources.feeds import read_feed
from tests.building import make_messages_df, responses
from tests.comparing import assert_rows

SCALARS = [
    '"a"',
    '""',
    '"1.50"',
    r'"\"7\\"',
    r'"é\n"',
    "null",
    "true",
    "0",
    "-0",
    "1.50",
    "2E+3",
]
CONTAINERS = ["[]", "{}", "[1.0, {}]", '{"id": {"x": [1]}}']
MUTATION_TOKENS = [
    "",
    "",
    *"{}[],:\"\\'0-+.eE \t\n\f/x",
    "/**/",
    "NaN",
    "\N{NO-BREAK SPACE}",
]
UNSPECIFIED = "unspecified"


def generate_fuzzed_bodies(template: str, count: int) -> list[str]:
    """Replace each ``?`` with a random value and mutate one position in about half the bodies."""
    rng, bodies = random.Random(1), []
    for _ in range(count):
        body = template
        while "?" in body:
            body = body.replace("?", rng.choice(SCALARS * 3 + CONTAINERS), 1)
        if rng.random() < 0.5:
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(MUTATION_TOKENS)
                + body[pos + rng.randrange(2) :]
            )
        bodies.append(body)
    return bodies


def parsed(body: str):
    """Parse the body, keeping numbers as strings. Return None if it is not standard JSON."""
    try:
        return json.loads(body, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return None


def field(parent, name: str) -> str | None:
    value = parent.get(name) if isinstance(parent, dict) else None
    if isinstance(value, (dict, list)):
        return UNSPECIFIED
    return json.dumps(value) if isinstance(value, bool) else value


def normalize_rows(df, *columns: str):
    """Replace serialized arrays and objects with a placeholder, as their format is unspecified."""
    for name in columns:
        df = df.withColumn(
            name, F.regexp_replace(name, r"(?s)\A[\[{].*[\]}]\z", UNSPECIFIED)
        )
    return df


def test_order_parsing_matches_reference_parser(spark):
    items = '[{"quantity": ?, "x": ?}, ?]'
    bodies = generate_fuzzed_bodies(
        f'{{"customer": {{"id": ?}}, "items": {items}, "order_id": ?}}', 3000
    )
    bodies += generate_fuzzed_bodies(
        f'{{"timestamp": ?, "customer": ?, "items": {items}, "order_id": ?}}', 1000
    )
    bodies += generate_fuzzed_bodies(
        '{"items": ?, "total_amount": ?, "order_id": ?}', 1000
    )
    orders = {
        n: order
        for n, order in enumerate(map(parsed, bodies), 1)
        if isinstance(order, dict)
    }

    events = decoding.read_order_events(make_messages_df(spark, *bodies))
    expected = [
        (message_id, field(order, "order_id")) for message_id, order in orders.items()
    ]
    assert_rows(
        normalize_rows(events.filter("readable"), "order_id"),
        "message_id order_id",
        expected,
    )
    expected = [
        (message_id, field(order.get("customer"), "id"), field(item, "quantity"))
        for message_id, order in orders.items()
        if isinstance(order.get("items"), list)
        for item in order["items"]
    ]
    lines = normalize_rows(
        decoding.flatten_order_items(events), "customer_id", "quantity"
    )
    assert_rows(lines, "message_id customer_id quantity", expected)


def test_click_parsing_matches_reference_parser(spark):
    bodies = generate_fuzzed_bodies(
        '{"x": ?, "user_id": ?, "timestamp": ?, "url": ?}', 3000
    )
    expected = [
        (message_id, field(event, "user_id"), field(event, "url"))
        for message_id, event in enumerate(map(parsed, bodies), 1)
        if isinstance(event, dict)
    ]
    clicks = decoding.project_clicks(
        decoding.read_click_events(make_messages_df(spark, *bodies))
    )
    assert_rows(
        normalize_rows(clicks, "user_id", "url"), "message_id user_id url", expected
    )


def test_feed_parsing_matches_reference_parser(spark):
    bodies = generate_fuzzed_bodies(
        '[{"name": ?, "x": ?}, {"name": ?}]', 3000
    ) + generate_fuzzed_bodies('[{"name": ?}, ?]', 500)
    expected = [
        (f"https://example.org/sellers/{index}", field(element, "name"))
        for index, array in enumerate(map(parsed, bodies), 1)
        if isinstance(array, list)
        and all(isinstance(element, dict) for element in array)
        for element in array
    ]
    valid_df = read_feed(responses(spark, "sellers", *bodies), "sellers").filter(
        "refusal IS NULL"
    )
    assert_rows(normalize_rows(valid_df, "name"), "source_url name", expected)


def test_large_bodies_are_parsed_without_truncation(spark):
    padding = {"escapes": '\\"1' * 300_000, "strings": ["a"] * 300_000}
    body = json.dumps(
        [{**padding, "stock": 1}, *({"stock": n} for n in range(2, 50_001))]
    )
    df = read_feed(responses(spark, "products", body), "products")
    assert_rows(df, "stock", range(1, 50_001))
