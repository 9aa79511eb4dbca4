"""Test the strict parsing functions. All inputs are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tillmart.functions import parsing, text
from tillmart.functions.aggregates import money_mean


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def convert(request, spark, settings):
    """Return a helper that applies a column function to strings and maps each input to its result."""
    settings({"spark.sql.ansi.enabled": request.param})

    def apply(column_func, inputs) -> dict:
        df = create_df(spark, "text string", ((raw,) for raw in inputs)).repartition(1)
        return dict(df.select("text", column_func(F.col("text"))).collect())

    return apply


def test_day_first_time_requires_exact_format_and_valid_timestamp(convert):
    valid_cases = {
        "13/12/2010 09:00": datetime(2010, 12, 13, 9),
        "1/2/2011 9:05": datetime(2011, 2, 1, 9, 5),
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "13/03/2022 02:30": datetime(2022, 3, 13, 2, 30),
    }
    invalid_inputs = [
        None,
        "",
        "soon",
        "12/31/2010 1:00",
        "29/02/2023 10:00",
        "0/1/2023 10:00",
        "1/1/0000 10:00",
        "1/1/23 10:00",
        "1/1/2023",
        "1/1/2023 24:00",
        "1/1/2023 10:5",
        "1/1/2023 10:60",
        "1/1/2023 10:00:00",
        " 1/1/2023 10:00",
        "1/1/2023 10:00\n",
        "1/1/2023  10:00",
        "2023-01-01 10:00",
        "١/1/2023 10:00",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert convert(parsing.day_first_time, expected) == expected


def test_parses_month_first_and_iso_timestamps(convert):
    expected = {"12/31/2010 1:00": datetime(2010, 12, 31, 1), "31/12/2010 1:00": None}
    assert convert(parsing.month_first_time, expected) == expected
    expected = {
        "2010-12-01T08:26:30": datetime(2010, 12, 1, 8, 26, 30),
        "2010-12-01": None,
        "2010-13-01 08:26": None,
    }
    assert convert(parsing.iso_time, expected) == expected


def test_price_requires_plain_number_within_range(convert):
    valid_cases = {
        "0.004": "0.00",
        "0.005": "0.00",
        "0.015": "0.02",
        "0.125": "0.12",
        "1.015": "1.01",
        "2.675": "2.68",
        " 3 ": "3",
        "+.5": "0.5",
        "7.": "7",
        "1e2": "100",
        "-1": "-1",
        "99999999.99": "99999999.99",
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1,5",
        "2d",
        "2.5f",
        "0x10",
        "nan",
        "inf",
        "Infinity",
        "\t3",
        "1e400",
        "99999999.996",
    ]
    expected = {
        raw: Decimal(value) for raw, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert convert(parsing.price, expected) == expected


def test_price_rounds_half_even_in_float_arithmetic(convert):
    rng = Random(0)
    inputs = [f"{rng.randrange(10**5)}.{rng.randrange(100):02}5" for _ in range(2000)]
    assert convert(parsing.price, inputs) == {
        raw: Decimal(round(float(raw) * 100)) / 100 for raw in inputs
    }


def test_integer_parsing_truncates_fractional_part(convert):
    expected = {"200415.7": 200415, "-6.9": -6, "+007": 7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        [None, "", "guest", " 6", "6 ", "1e3", "2147483648", "9" * 30]
    )
    assert convert(partial(parsing.whole_number, kind="int"), expected) == expected


def test_strip_white_space_matches_python_strip(convert):
    inputs = [
        f"{chr(code_point)}a {chr(code_point)}" for code_point in range(0x3100)
    ] + ["", " ", "~x ", "\x1c\xa0 b\t　"]
    assert convert(text.strip_white_space, inputs) == {
        raw: raw.strip() for raw in inputs
    }


def test_null_markers_require_exact_match(convert):
    expected = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        "N/A ": "N/A ",
        "NAN": "NAN",
        "0": "0",
    }
    assert convert(text.null_if_missing, expected) == expected


def test_money_mean_avoids_double_rounding_just_below_half_cent(spark):
    amounts_df = spark.range(40_001).select(
        F.expr("CAST(IF(id < 20000, 0.01, 0) AS decimal(31,2)) AS amount")
    )
    assert amounts_df.agg(money_mean("amount")).first()[0] == 0
    half_cent_df = create_df(
        spark, "amount decimal(10,2)", [(Decimal("-0.01"),), (Decimal(0),), (None,)]
    )
    assert half_cent_df.agg(money_mean("amount")).first()[0] == Decimal("-0.01")
