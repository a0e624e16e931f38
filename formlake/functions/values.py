"""Parse values from stored strings. Invalid input returns null and never raises."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate the format first, because Spark's casts also accept 'NaN', 'Infinity', '7d' and '2024-3'.
DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_LEADING_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"


def as_number(text: Column) -> Column:
    """Parse a decimal number, allowing an exponent and surrounding spaces."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def as_boolean(text: Column) -> Column:
    """Parse a stored boolean, which must be exactly ``True`` or ``False``."""
    return F.when(text.isin("True", "False"), text == "True")


def as_date(text: Column) -> Column:
    """Parse the YYYY-MM-DD date at the start of ``text``."""
    return F.regexp_extract(text, _LEADING_DATE, 0).try_cast("date")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, matching the case-insensitivity of hostnames and email addresses."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_non_ascii(text: Column) -> Column:
    return F.octet_length(text) > F.char_length(text)


def url_host(url: Column) -> Column:
    """Extract the host between ``://`` and the path, query, fragment or port, or an empty string if absent."""
    return F.coalesce(
        lower_ascii(F.regexp_extract(url, r"://([^/?#:]*)", 1)), F.lit("")
    )


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase letter sequences (in any script) and emoji."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]++|\p{So}"), 0)
