"""Expressions that split CSV text into records and fields.

A field that starts with a double quote extends to the closing quote and may contain commas, line breaks
and doubled quotes. Quotes elsewhere, backslashes and lone carriage returns are treated as literal
characters. All regex quantifiers are possessive, so matching takes linear time even for long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_PLAIN_LINE = r'[^"\r\n]++(?=\r?\n)'
# The first alternative is only a fast path: most records are a single line without quotes.
_RECORD = rf"{_PLAIN_LINE}|(?=[^\r\n]|\r(?!\n|\z)){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def records(text: Column) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record in CSV text, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def ends_in_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted field."""
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES)


def fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, f'^"({_QUOTED_TEXT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
