"""Tests for value parsing and conversion functions. Malformed inputs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinemart.functions import columns, documents, money, numbers, opening_hours, times
from tests.rows import make_df

pytestmark = pytest.mark.usefixtures("spark")


def apply(function, values, data_type="string"):
    return [
        row[0]
        for row in make_df([(value,) for value in values], f"x {data_type}")
        .select(function("x"))
        .collect()
    ]


def assert_maps(function, expected: dict, data_type="string"):
    assert dict(zip(expected, apply(function, expected, data_type))) == expected


def exact_cents(amount: float) -> int:
    scaled = Fraction(float(np.float32(amount))) * 100
    return int(scaled + (Fraction(1, 2) if scaled > 0 else Fraction(-1, 2)))


def as_integer(cents) -> int:
    return cents.high * money.HIGH_UNIT + int(cents.low)


def test_cents_match_exact_rounding_of_stored_float():
    rng = random.Random(0)
    amounts = [0.125, -0.125, 1.005, 0.004, 1e-30, 3.4e38, -3.4e38]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randrange(39) for _ in range(1500)]
    assert list(map(as_integer, apply(money.cents, amounts, "float"))) == list(
        map(exact_cents, amounts)
    )


def test_non_finite_amounts_become_null():
    assert (
        apply(money.cents, [float("nan"), float("inf"), -float("inf"), None], "float")
        == [(None, None)] * 4
    )


def test_sums_of_any_magnitude_are_exact_and_sort_numerically():
    rng = random.Random(1)
    magnitudes = [0.01, 5, 1e16, 6e27, 7e27, 1.2e28, 2e36, 3.4e38]
    sales = [
        (rng.randrange(150), rng.choice(magnitudes) * rng.choice([-1, 1]))
        for _ in range(600)
    ]
    expected = Counter()
    for key, amount in sales:
        expected[key] += exact_cents(amount)
    subtotals_df = (
        make_df(sales, "key int, x float")
        .groupBy("key", F.col("x") > 0)
        .agg(money.sum_cents(money.cents("x")))
    )
    totals = (
        subtotals_df.groupBy("key")
        .agg(money.sum_cents())
        .orderBy("cents", "key")
        .collect()
    )
    assert [(as_integer(row.cents), row.key) for row in totals] == sorted(
        zip(expected.values(), expected)
    )


def test_parses_only_plain_decimal_numbers():
    invalid_values = [
        "4,5",
        "NaN",
        "Infinity",
        "1e1",
        "+4",
        ".5",
        "4.",
        "4\n",
        "\t4",
        "4d",
        "٤",
        "- 4",
        "",
        None,
    ]
    assert_maps(
        numbers.plain_number,
        {"4": 4, " -1 ": -1, "03.50": 3.5, "0": 0, **dict.fromkeys(invalid_values)},
    )


def means_of(rows: list[tuple]) -> dict:
    sums_df = numbers.compute_exact_sums(
        make_df(rows, "key int, x string"), ["key"], "x"
    )
    return dict(
        numbers.compute_exact_means(sums_df, ["key"]).select("key", "mean").collect()
    )


@pytest.mark.parametrize(
    ("ratings", "mean"),
    [
        (["4", "4.01"], 4.01),
        (["-4", "-4.01"], -4.01),
        (["1.004999999999999"], 1.0),
        (["1", "2", "2", "x", None], 1.67),
        (["1" + "0" * 40, "0"], 5e39),
        (["100000000000000001", "-100000000000000000"], 0.5),
        (["4.0049999999999999999"], 4.0),
        (["4.0049999999999999999", "4.0050000000000000001"], 4.01),
        (["-4.01", "-4", "0." + "0" * 60 + "1", "-8.01"], -4.0),
        (["9" * 400, "-" + "9" * 399 + "8"], 0.5),
        (["?", None], None),
    ],
)
def test_mean_is_exact_and_rounds_half_up(ratings, mean):
    assert means_of([(0, rating) for rating in ratings]) == {0: mean}


def test_arbitrary_precision_means_match_fraction_arithmetic():
    rng = random.Random(2)

    def generate_digits() -> str:
        return "".join(
            rng.choices(
                rng.choice(["0123456789", "09"]),
                k=rng.choice([1, 1, 3, 9, 10, 27, 28, 50]),
            )
        )

    def generate_number() -> str:
        return (
            rng.choice(["", "-", " -"])
            + generate_digits()
            + rng.choice(["", f".{generate_digits()} "])
        )

    groups = {
        key: [generate_number() for _ in range(key % 5 + 1)] for key in range(400)
    }
    means = {
        key: sum(map(Fraction, values)) / len(values) for key, values in groups.items()
    }
    expected = {
        key: math.copysign(int(abs(mean) * 100 + Fraction(1, 2)) / 100, mean)
        for key, mean in means.items()
    }
    assert (
        means_of([(key, value) for key, values in groups.items() for value in values])
        == expected
    )


def test_parses_only_valid_timestamps():
    invalid_values = [
        "2020-02-30 12:00:00",
        "2020-05-10 24:00:00",
        "2020-05-10 23:59:60",
        "2020-05-10",
        "2020-5-10 1:00:00",
    ]
    invalid_values += [
        "2020-05-10T12:00:00",
        "2020-05-10 12:00:00\n",
        "2020-05-10 12:00:00Z",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    new_york_dst_gap = {"2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30)}
    assert_maps(times.real_time, {**new_york_dst_gap, **dict.fromkeys(invalid_values)})


def test_parses_only_valid_dates():
    invalid_values = [
        "2021-02-29",
        "2020-2-9",
        "2020",
        "2020-02-09 ",
        "0000-00-00",
        "10/05/2020",
        None,
    ]
    assert_maps(
        times.real_date,
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid_values)},
    )


def test_clock_seconds_ignore_daylight_saving():
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 11, 1, 1, 30),
    ]
    seconds = apply(times.clock_seconds, timestamps, "timestamp_ntz")
    assert seconds == [
        (timestamp - datetime(1970, 1, 1)).total_seconds() for timestamp in timestamps
    ]
    assert apply(times.from_clock_seconds, seconds, "long") == timestamps


def test_as_date_requires_date_or_iso_string():
    assert times.as_date("2020-05-10") == times.as_date(date(2020, 5, 10))
    with pytest.raises(ValueError):
        times.as_date("10/05/2020")


def test_distinct_entries_preserves_first_occurrence_order():
    arrays = [["b", None, "a", "b", ""], [], None]
    assert apply(columns.distinct_entries, arrays, "array<string>") == [
        ["b", "a", ""],
        [],
        None,
    ]


def test_parse_json_strict_requires_exactly_one_standard_json_value():
    schema = StructType.fromDDL("k string, n float")
    rejected = [
        '{"k":"a"} x',
        '{"k":"a"}{"k":"b"}',
        '{"k":"a"},{"k":"b"}',
        '{"k":"a"}],"mark":0}',
        '[{"k":"a"}]',
    ]
    rejected += ["{'k':'a'}", '{"k":"a",}', '{"k":"a', ""]
    rejected += ['{"k":"a","n":NaN}', '{"k":"a","n":"NaN"}', '{"k":"a","n":"1"}']
    accepted = {
        ' {"k": "a"}\t': "a",
        '{"k":4}': "4",
        '{"k":[true]}': "[true]",
        '{"k":"a","unreadable":"x"}': "a",
    }
    assert_maps(
        lambda text: documents.parse_json_strict(text, schema)["k"],
        {**accepted, **dict.fromkeys(rejected)},
    )


def test_rejects_json_injection_into_parser_wrapper():
    lines = [
        '{"k":"a"}],"x":[1',
        '{"k":"a"}},"x":{"y":1',
        '{}},"marked":{"1":{"k":"a"}',
        '{"k":"a"},"x":{}',
        "{}}}",
    ]
    assert_maps(documents.is_object, dict.fromkeys(lines, False))
    assert_maps(
        lambda text: documents.parse_json_strict(text, StructType.fromDDL("k string")),
        dict.fromkeys(lines),
    )


def test_unquoted_number_in_string_field_is_preserved_verbatim():
    schema = StructType.fromDDL(
        "k string, list array<string>, inner array<struct<amount: float, k: string>>"
    )
    literals = ["4.50", "0.00001", "12345678.0", "1e0", "-1.0E+5", "1e999", "-0", "7"]
    expected = {f'{{"k": {literal} }}': (literal, None, None) for literal in literals}
    expected |= {
        r'{"k":"a\":1.50,","list":[1.10,null,"2.0",[3.0]]}': (
            'a":1.50,',
            ["1.10", None, "2.0", "[3.0]"],
            None,
        ),
        '{"inner":[{"amount" : 1.50,"k":1.50},null]}': (
            None,
            None,
            [(1.5, "1.50"), None],
        ),
        '{"inner":[{"amount":2.5}],"k":{"a":1.50}}'.replace("m", "\\" + "u006D"): (
            '{"a":1.50}',
            None,
            [(2.5, None)],
        ),
        '{"list":[' + '"x",' * 50_000 + "1.0]}": (None, ["x"] * 50_000 + ["1.0"], None),
    }
    expected |= dict.fromkeys(
        ['{"k":01.5}', '{"k":1.}', '{"k":1.5e}', '{"k":1.0,1.5:2}', '{"list":1.5}']
    )
    assert_maps(lambda text: documents.parse_json_strict(text, schema), expected)


@pytest.mark.parametrize(
    ("entries", "minutes", "open_on_monday_at_one"),
    [
        ([("18:00-02:00", "Sun")], 480, True),
        ([("18:00-01:00", "Sun")], 420, False),
        ([("00:00-00:00", "Mon;Mon;holidays;")], 1440, True),
        (
            [("10:00-14:00", "Tue"), ("11:00-12:00", "Tue"), ("13:00-15:00", "Tue")],
            300,
            False,
        ),
        (
            [
                ("09:00-25:30", "Mon"),
                ("closed", "Mon"),
                ("00:00-12:00", "mon"),
                (None, None),
                None,
            ],
            0,
            False,
        ),
    ],
)
def test_opening_hours(entries, minutes, open_on_monday_at_one):
    def evaluate_opening_hours(column_name):
        intervals = opening_hours.parse_opening_intervals(column_name)
        return F.struct(
            opening_hours.open_minutes(intervals),
            opening_hours.is_open(intervals, F.lit(60)),
        )

    assert apply(
        evaluate_opening_hours, [entries], "array<struct<hours: string, days: string>>"
    ) == [(minutes, open_on_monday_at_one)]
