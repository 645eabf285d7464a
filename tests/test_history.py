"""Tests for SCD Type 2 history: incremental merges and as-of joins."""

import random
from datetime import datetime
from decimal import Decimal

from stallhouse import tables
from stallhouse.operators import history
from stallhouse.plans.silver import merge_history
from tests.building import customer, day, make_df, product
from tests.comparing import assert_rows, assert_same_rows

SNAPSHOTS = [
    [product("changes", unit_price="1"), product("vanishes"), product("recased")],
    [
        product("changes", unit_price="1.00"),
        product("recased", name="ATLAS", category="books "),
    ],
    [product("changes", unit_price="2"), product("vanishes", stock=-1)],
    [product("changes", unit_price="3"), product("changes", unit_price="1")],
]


def make_daily_snapshots(spark, *days):
    rows = [
        {**row, "load_datetime": day(n + 0.5)} for n in days for row in SNAPSHOTS[n]
    ]
    return history.get_daily_snapshots(
        make_df(spark, tables.BRONZE_PRODUCT, rows), history.PRODUCTS
    )


def test_scd2_creates_version_only_when_attributes_change(spark):
    versions = history.build_scd2_history(
        make_daily_snapshots(spark, 0, 1, 2, 3), history.PRODUCTS
    )
    assert_rows(
        versions,
        "product_id name unit_price valid_from valid_to is_current",
        [
            ("changes", "Atlas", Decimal("1.00"), day(1), day(3), False),
            ("changes", "Atlas", Decimal("2.00"), day(3), day(4), False),
            ("changes", "Atlas", Decimal("1.00"), day(4), None, True),
            ("vanishes", "Atlas", Decimal("10.00"), day(1), None, True),
            ("recased", "Atlas", Decimal("10.00"), day(1), None, True),
        ],
    )
    assert len({row.tech_id for row in versions.collect()} - {None}) == 5


def test_incremental_merge_with_replays_matches_full_build(spark, warehouse):
    table = tables.SILVER_PRODUCT
    for day_offset in (0, 1, 2, 3, 3, 2):
        merge_history(warehouse, table, make_daily_snapshots(spark, day_offset))
    expected = history.build_scd2_history(
        make_daily_snapshots(spark, 0, 1, 2, 3), history.PRODUCTS
    )
    assert_same_rows(
        warehouse.read(table).collect(), expected.select(*table.columns).collect()
    )


def test_erased_version_is_not_repopulated(spark):
    erased = {"customer_id": "c1", "valid_from": day(0), "is_current": True}
    existing_df = make_df(spark, tables.SILVER_CUSTOMER, [erased])
    incoming_df = make_df(
        spark, tables.SILVER_CUSTOMER, [customer("c1", valid_from=day(5))]
    )
    merged_df = history.compute_scd2_changes(
        existing_df, incoming_df, history.CUSTOMERS
    )
    assert_rows(merged_df, "name valid_from is_current", [(None, day(0), True)])


def test_join_as_of_matches_brute_force_lookup(spark):
    rng = random.Random(1)
    versions = []
    for key in "abc":
        starts = sorted(rng.sample(range(400), 6))
        intervals = list(zip(map(day, starts), [*map(day, starts[1:]), None]))
        versions += [(key, start, end) for start, end in rng.sample(intervals, 4)]
    versions.append(("far off", datetime(9999, 1, 1), None))
    boundaries = [time for _, *interval in versions for time in interval if time]
    times = [
        *boundaries,
        day(-9000),
        day(9000),
        *(day(rng.uniform(0, 400)) for _ in range(50)),
    ]
    facts = [
        (key, time)
        for key in ("a", "b", "c", "far off", "unknown", None)
        for time in times
    ]

    def find_valid_from(key, time):
        matches = (
            s for k, s, e in versions if k == key and s <= time and (not e or time < e)
        )
        return next(matches, None)

    joined_df = history.join_as_of(
        make_df(spark, "key string, time timestamp_ntz", facts),
        make_df(
            spark,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz",
            versions,
        ),
        "key",
        "time",
        slices=5,
    )
    assert_rows(
        joined_df,
        "key time valid_from",
        [(*fact, find_valid_from(*fact)) for fact in facts],
    )
