"""Strict parsers for raw feed strings. Each returns null for invalid input.

Spark's casts are too permissive for a dirty feed: they accept ``2d``, ``inf`` and padded dates. A regex
therefore validates the input and the cast only computes the value. No parser depends on the
session's time zone or ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The second alternative is a catch-all that leaves the capture groups empty.
_SLASH_TIMESTAMP_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z|(?s).+"
)
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}:[0-9]{2})(?::[0-9]{2})?\z"
)
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PART_PATTERN = r"^([+-]?[0-9]++)(?:\.[0-9]*+)?\z"

# Common day-first date formats, with optional time and seconds.
DAY_FIRST_FORMATS = (
    "d/M/yyyy[ H:mm[:ss]]",
    "d-M-yyyy[ H:mm[:ss]]",
    "d.M.yyyy[ H:mm[:ss]]",
)

# Maps each date format token to its regex.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?<yyyy>(?!0000)[0-9]{4})",
    "M": "(?<M>[0-9]{1,2})",
    "d": "(?<d>[0-9]{1,2})",
    "H": "(?<H>[01]?[0-9]|2[0-3])",
    "mm": "(?<mm>[0-5][0-9])",
    "ss": "(?<ss>[0-5][0-9])",
    "[": "(?:",
    "]": ")?",
}


def _parse_slash_timestamp(text: Column, iso_template: str) -> Column:
    return F.regexp_replace(text, _SLASH_TIMESTAMP_PATTERN, iso_template).try_cast(
        "timestamp_ntz"
    )


def day_first_time(text: Column) -> Column:
    """Parse ``day/month/year hour:minute`` as ``timestamp_ntz``."""
    return _parse_slash_timestamp(text, "$3-$2-$1 $4")


def month_first_time(text: Column) -> Column:
    """Parse ``month/day/year hour:minute`` as ``timestamp_ntz``."""
    return _parse_slash_timestamp(text, "$3-$1-$2 $4")


def iso_time(text: Column) -> Column:
    """Parse ``year-month-day hour:minute``, with optional seconds, as ``timestamp_ntz``."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def make_timestamp_parser(formats: Sequence[str]) -> Callable[[Column], Column]:
    """Build a parser that tries ``formats`` in order and returns the first valid timestamp.

    Each format requires ``d``, ``M`` and ``yyyy``; ``H``, ``mm`` and ``ss`` are optional and default to 0. Single-letter
    tokens match one or two digits. Square brackets mark optional sections. All other characters are literals.
    """
    rewrites = []
    for date_format in formats:
        tokens = re.findall("yyyy|mm|ss|.", date_format)
        if any(tokens.count(required) != 1 for required in ("d", "M", "yyyy")):
            raise ValueError(
                f"The date layout {date_format!r} must have each of d, M and yyyy once"
            )
        pattern = "".join(
            _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
        )
        group_refs = (
            f"${{{field}}}" * (field in tokens)
            for field in ("yyyy", "M", "d", "H", "mm", "ss")
        )
        rewrites.append(
            (rf"^{pattern}\z|(?s).+", "{}-{}-{} {}:{}:{}".format(*group_refs))
        )

    def parse_timestamp(text: Column) -> Column:
        iso_candidates = (
            F.regexp_replace(text, pattern, iso_template)
            for pattern, iso_template in rewrites
        )
        zero_filled = (
            F.regexp_replace(candidate, "(?<=[ :])(?![0-9])", "0")
            for candidate in iso_candidates
        )
        return F.coalesce(
            *(candidate.try_cast("timestamp_ntz") for candidate in zero_filled)
        )

    return parse_timestamp


def format_day_first(timestamp: Column) -> Column:
    """Format a timestamp, to the minute, in the format that ``day_first_time`` parses."""
    return F.regexp_replace(
        timestamp.cast("string"), _ISO_TIMESTAMP_PATTERN, "$3/$2/$1 $4"
    )


def price(text: Column) -> Column:
    """Read a decimal number as ``decimal(10,2)``; null if it does not fit.

    The 64-bit float times 100 is rounded half to even, so 0.125 gives 0.12 and 1.015 gives 1.01.
    ``round`` and ``bround`` work on the decimal digits instead and would shift stored prices.
    """
    cents = (
        F.rint(text.try_cast("double") * 100)
        .try_cast("bigint")
        .try_cast("decimal(10,0)")
    )
    return F.when(
        text.rlike(_DECIMAL_PATTERN), (cents * F.expr("0.01")).cast("decimal(10,2)")
    )


def whole_number(text: Column, kind: str) -> Column:
    """Parse an optionally signed number as integer type ``kind``, truncating any fractional part."""
    return F.regexp_extract(text, _INTEGER_PART_PATTERN, 1).try_cast(kind)
