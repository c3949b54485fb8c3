"""Test column expressions against Python's decimal, fractions and datetime modules."""

import math
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airtally.functions import numbers, times

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate(spark, expression, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", expression(col("text"))).collect())


def reference_epoch_seconds(text):
    digits = text[:14]
    if not (len(digits) == 14 and digits.isascii() and digits.isdigit()):
        return None
    parts = [digits[:4], *(digits[i : i + 2] for i in range(4, 14, 2))]
    try:
        return int(datetime(*map(int, parts), tzinfo=UTC).timestamp())
    except ValueError:
        return None


def test_amount_parses_all_supported_formats(spark):
    expected = {
        "30": "30",
        " 3.5 ": "3.5",
        "+.5E1": "5",
        "7.": "7",
        "1.00005": "1.0001",
        "-0.00005": "-0.0001",
        "5e-5": "0.0001",
        "1e-999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    actual = evaluate(spark, numbers.amount, expected)
    assert actual == {text: Decimal(value) for text, value in expected.items()}


def test_amount_is_null_for_malformed_or_out_of_range_input(spark):
    malformed = [
        "",
        " ",
        "NaN",
        "Infinity",
        "1,000",
        "0x10",
        "1d",
        "１２",
        "\t1",
        "1\n",
        None,
    ]
    too_large = ["1e14", "-100000000000000", "99999999999999.99995", "1e999999999"]
    assert set(evaluate(spark, numbers.amount, malformed + too_large).values()) == {
        None
    }


@few_examples
@given(st.lists(st.decimals(-(10**13), 10**13, places=6), min_size=40, max_size=40))
def test_amounts_round_half_away_from_zero(spark, values):
    expected = {
        str(value): value.quantize(Decimal("0.0001"), ROUND_HALF_UP) for value in values
    }
    assert evaluate(spark, numbers.amount, expected) == expected


def test_epoch_seconds_parses_only_valid_timestamps(spark):
    days = [
        "20240229",
        "20230229",
        "21000229",
        "20240431",
        "20241301",
        "20240100",
        "15821010",
    ]
    times_of_day = [
        "000000",
        "235959",
        "240000",
        "126000",
        "235960",
        "023000",
        "12000",
        "1200 0",
    ]
    malformed = [
        "",
        "+2024030112000",
        "-2024030112000",
        " 20240301120000",
        "２０２４0301120000",
    ]
    texts = [
        day + time for day in [*days, "20240310", "00010101"] for time in times_of_day
    ] + malformed
    texts += ["20240301120000 and more", "99991231235959999"]
    assert evaluate(spark, times.epoch_seconds, texts) == {
        t: reference_epoch_seconds(t) for t in texts
    }


@few_examples
@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=40, max_size=40))
def test_timestamps_round_trip(spark, datetimes):
    timestamps = {dt.strftime("%Y%m%d%H%M%S") for dt in datetimes}
    actual = evaluate(
        spark,
        lambda text: times.format_timestamp(times.epoch_seconds(text)),
        timestamps,
    )
    assert actual == {timestamp: timestamp for timestamp in timestamps}


def test_epoch_millis_requires_exactly_seventeen_digits(spark):
    expected = {
        "19700101000001250": 1250,
        "1970010100000125": None,
        "197001010000012500": None,
        "19700101000001-25": None,
        "19700101000061250": None,
    }
    assert evaluate(spark, times.epoch_millis, expected) == expected


def test_rates_round_half_up_from_exact_fraction(spark):
    fractions_df = spark.range(1, 201).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    rates_df = fractions_df.select("*", numbers.one_decimal_rate("part", "whole"))
    for denominator, numerator, rate in rates_df.collect():
        tenths = math.floor(Fraction(numerator, denominator) * 10 + Fraction(1, 2))
        assert rate == f"{tenths // 10}.{tenths % 10}"


def test_stable_sum_avoids_rounding_error_and_preserves_extreme_values(spark):
    rows = [("small", 0.1)] * 10 + [
        ("huge", 1e25),
        ("huge", 1e25),
        ("nan", math.nan),
        ("nan", 1.0),
    ]
    df = spark.createDataFrame(rows, "key string, value double")
    sums = dict(df.groupBy("key").agg(numbers.stable_sum("value")).collect())
    assert (sums["small"], sums["huge"]) == (1.0, 2e25)
    assert math.isnan(sums["nan"])
