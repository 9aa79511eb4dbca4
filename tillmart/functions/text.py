"""String cleaning and normalisation expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace (the highest code point is U+3000) and the separator control characters U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Strings that spreadsheets and data tools write to CSV for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def strip_white_space(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` would remove only U+0020."""
    # Trimming by a character set is slow, so skip it in the common case where both ends are visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def null_if_missing(text: Column) -> Column:
    """Replace strings that exactly match a missing-value marker with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def normalise_code(code: Column) -> Column:
    """Normalise a code to match a database collation that ignores ASCII case and trailing spaces."""
    return F.translate(F.rtrim(code), string.ascii_lowercase, string.ascii_uppercase)
