"""Tests for column functions on hand-picked strings, many of them deliberately malformed."""

import pytest
from pyspark.sql import functions as F

from tablewright.functions import dates, money, numbers, text
from tablewright.plans.postings.cleaning import company_name
from tablewright.session import configured
from tests.frames import frame

CASES = {
    numbers.to_number: {
        **{"4.0": 4, " 3.5\n": 3.5, "-1": -1, "4.": 4, ".5": 0.5, "+1E3": 1000},
        **dict.fromkeys(
            ["", ".", "Get", "5f", "1d", "0x1p3", "1,000", "NaN", "inf", "1e999", "४"]
        ),
    },
    numbers.to_grouped_number: {
        "3,836": 3836,
        "1,23,456": 123456,
        "GET": None,
        "1.2K": None,
    },
    numbers.to_whole_number: {
        **{"1999.0": 1999, "-1": -1, "2e3": 2000, "-9223372036854775808": -(2**63)},
        **dict.fromkeys(["Unknown", "1999.5", "1,998", "9223372036854775808", "1e30"]),
    },
    money.price_amount: {
        **{"₹1,23,456": 123456, "Rs. 499": 499, "-₹5": 5, "₹5 - ₹9": 5, "$.99": 99},
        **{
            "€1.234,56": 1.23456,
            "499": None,
            "₹1.2.3": None,
            "Sold out.": None,
            "₹४९९": None,
        },
        "₹" + "9" * 400: None,
    },
    money.price_currency: {
        **{
            "₹5": "₹",
            "Rs. 499": "Rs.",
            "INR\xa0699": "INR",
            " 14": "",
            "$.99": "$.",
            "499": None,
        },
        **{"₹1.2.3": "₹", "Sold out.": "Sold out", "Ask": None, "": None},
    },
    money.salary_amount: {
        **{
            "$95,000 /yr (est.)": 95000,
            "$45.50 /hr": 45.5,
            "$80K - $120K": 80,
            "-1": 1,
        },
        **{"Est. $50/hr": None, "negotiable": None},
    },
    money.salary_unit: {
        "$40/hr or $80,000/yr": "per year",
        "after three talks": "per hour",
        "€55,000 per year": None,
        "$5 /YR": None,
    },
    money.salary_currency: {"up to $5": "$", "€5": None},
    company_name: {
        **{
            "Acme\n4.1": "Acme",
            "Depot 47": "Depot",
            "7Q": "7Q",
            "B2B 3 4.0": "B2B 3",
            "360": "",
        },
        **{
            "Acme 4.1 ": "Acme 4.1",
            "Acme 4.1\n": "Acme",
            "Acme 4\r": "Acme 4",
            "v1.2.3": "v1.",
        },
        "\xa0Acme४９": "Acme",
    },
    text.strip: {"\u3000\t a b \x85": "a b", "\u200ba": "\u200ba", "é\xa0": "é"},
    text.blank_to_null: {"": None, " ": " "},
    text.null_tokens: {
        "": None,
        "#N/A N/A": None,
        "None": None,
        "none": "none",
        " NA": " NA",
    },
    dates.utc_date: {
        "2024-06-11 23:30:00-07:00": "2024-06-12",
        "2024-01-01T05:29:59.999999999+05:30": "2023-12-31",
        "2024-01-01T05:30:00+05:30": "2024-01-01",
        "2024-02-28 06:00:00-18:00": "2024-02-29",
        " 2024-06-11\n": "2024-06-11",
        "1582-10-10 23:59:59": "1582-10-10",
        "2024-06-11T00:00:00.12345Z": "2024-06-11",
        **dict.fromkeys(
            ["", "junk", "12:30:00", "2024-02-30", "2024-6-1", "2024-06-11 10:00"]
        ),
        **dict.fromkeys(["2024-06-11 24:00:00", "2024-06-11 10:00:60", "2024-06-11Z"]),
        **dict.fromkeys(["2024-06-11 10:00:00+18:01", "9999-12-31 23:00:00-07:00"]),
    },
}


def evaluate(spark, function, texts):
    input_df = frame(spark, "text string", [(value,) for value in texts]).repartition(1)
    return dict(input_df.select("text", function(F.col("text"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_text_or_returns_null(spark, function, ansi):
    expected = {**CASES[function], None: None}
    conf = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with configured(spark, conf):
        assert evaluate(spark, function, expected) == expected


def test_utc_date_accepts_additional_formats(spark):
    expected = {
        "07/23/2024": "2024-07-23",
        "2024-07-24": "2024-07-24",
        "13/45/2024": None,
    }
    actual = evaluate(
        spark, lambda value: dates.utc_date(value, ["MM/dd/yyyy"]), expected
    )
    assert actual == expected


def test_long_character_runs_parse_in_linear_time(spark):
    digits, spaces = "1" * 300_000, " " * 300_000
    expected = {f"a{digits}b": f"a{digits}b", f"a{spaces}b": f"a{spaces}b"}
    assert evaluate(spark, company_name, expected) == expected
    assert set(
        evaluate(spark, numbers.to_number, [f"{digits}x", f"{spaces}x"]).values()
    ) == {None}


def test_discount_rounds_half_to_even_and_is_zero_where_undefined(spark):
    expected = {
        (0, 0): 0,
        (0, 5): 0,
        (100, 120): -20,
        (800, 799): 0.12,
        (699, 279): 60.09,
    }
    prices = frame(spark, "list double, offer double", expected)
    actual = prices.select(
        "*", money.discount_percent(F.col("list"), F.col("offer"))
    ).collect()
    assert {(price, offer): discount for price, offer, discount in actual} == expected


def test_tag_lists_round_trip(spark):
    tag_lists = ["SQL", "Python, R", None]
    actual = evaluate(
        spark, lambda tags: text.join_tags(text.split_tags(tags)), tag_lists
    )
    assert actual == {tags: tags for tags in tag_lists}


def test_folder_names_are_short_path_safe_and_distinct(spark):
    names = evaluate(
        spark, text.folder_name, [None, "", "a/b", "a b", "Décor", "x" * 999]
    ).values()
    assert len(set(names)) == 6
    assert all(name.isascii() and "/" not in name and len(name) < 100 for name in names)
