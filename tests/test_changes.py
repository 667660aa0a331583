"""Tests for change sets between catalogues and the daily price index, using synthetic products."""

from datetime import UTC, date, datetime

from tablewright.operators.changes import apply_changes, change_set
from tablewright.plans.products.feed import daily_price_index
from tablewright.session import configured
from tablewright.sources.tables import PRODUCTS
from tests.comparison import assert_same_rows
from tests.frames import frame


def test_applying_change_set_reproduces_new_table(spark):
    schema = "name string, `a.b` string, price double"
    before = [
        ("same", None, 1.0),
        ("gone", None, None),
        (None, "é", 1.0),
        ("cut", "x", 2.0),
    ]
    after = [
        ("same", None, 1.0),
        ("Gone", None, None),
        (None, "e\u0301", 1.0),
        ("cut", None, 1.0),
    ]
    old_df = frame(spark, schema, before)
    new_df = frame(spark, schema, after)
    changes = change_set(old_df, new_df, ["name"])
    assert_same_rows(
        changes.collect(),
        [
            ("gone", "removed", None, None, None),
            ("Gone", "added", None, None, None),
            (None, "changed", ["a.b"], "e\u0301", 1.0),
            ("cut", "changed", ["a.b", "price"], None, 1.0),
        ],
    )
    assert_same_rows(apply_changes(old_df, changes, ["name"]).collect(), after)
    assert change_set(old_df, old_df.repartition(3), ["name"]).collect() == []


def test_price_index_compares_only_products_present_on_both_days(spark):
    offers = [
        *(
            (1, 9, "a", "Toys", 100),
            (1, 9, "b", "Toys", 10),
            (1, 9, "moved", "Toys", 1),
        ),
        *((2, 1, "a", "Toys", 7), (2, 23, "a", "Toys", 400), (2, 9, "b", "Toys", 10)),
        *(
            (2, 23, "b", "Toys", 0),
            (2, 9, "new", "Toys", 9999),
            (2, 9, "moved", None, 50),
        ),
        (4, 9, "a", "Toys", 1),
    ]
    rows = [
        (
            n,
            1,
            datetime(2025, 1, day, hour, tzinfo=UTC),
            name,
            category,
            *[None] * 5,
            f"₹{price}",
            None,
        )
        for n, (day, hour, name, category, price) in enumerate(offers)
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        index = daily_price_index(
            frame(spark, PRODUCTS.feed_schema.toDDL(), rows * 2)
        ).collect()
    assert_same_rows(
        index,
        [
            ("Toys", date(2025, 1, 1), 3, 0, 1.0, 100.0),
            ("Toys", date(2025, 1, 2), 3, 2, 2.0, 200.0),
            ("Toys", date(2025, 1, 4), 1, 0, 1.0, 200.0),
            (None, date(2025, 1, 2), 1, 0, 1.0, 100.0),
        ],
    )
