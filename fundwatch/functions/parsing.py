"""Strict parsing of strings into typed values. Invalid input returns null and never fails the job.

Spark's built-in casts accept values that the source formats do not allow ("NaN", "1d", "2025-1"), so each
value is validated against its format before casting.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    substring,
    try_to_date,
    unix_seconds,
    when,
)

from fundwatch.functions.numbers import finite
from fundwatch.functions.text import as_column, trimmed
from fundwatch.schemas import MONEY

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _extract_match(text: Column | str, pattern: str, suffix: str = "") -> Column:
    """Return the trimmed text without `suffix` if it matches `pattern`, else an empty string, which casts to null."""
    return regexp_extract(text, rf"(?U)\A\s*({pattern}){suffix}\s*\z", 1)


def parse_number(text: Column | str) -> Column:
    """Parse a finite double that uses a dot as the decimal separator."""
    return finite(_extract_match(text, _NUMBER).try_cast("double"))


def parse_money(text: Column | str) -> Column:
    """Parse a monetary amount, rounding to cents with ties away from zero."""
    return _extract_match(text, _NUMBER).try_cast(MONEY)


def parse_count(text: Column | str) -> Column:
    """Parse an integer, accepting forms such as "12.0"."""
    number = _extract_match(text, _NUMBER).try_cast("decimal(38,18)")
    integer = number.try_cast("bigint")
    return when(number == integer, integer)


def parse_id(text: Column | str) -> Column:
    """Parse a numeric id, stripping the ".0" suffix that spreadsheet exports add."""
    return _extract_match(text, "[0-9]+", suffix=r"(?:\.0)?").try_cast("bigint")


def parse_date(text: Column | str, pattern: str | None = None) -> Column:
    """Parse a valid date in yyyy-MM-dd format, or in the given Spark datetime `pattern`."""
    if pattern:
        return try_to_date(trimmed(text), pattern)
    return _extract_match(text, _ISO_DATE).try_cast("date")


def parse_compact_date(text: Column | str) -> Column:
    """Parse a valid date in yyyyMMdd format (exactly eight digits)."""
    text = as_column(text)
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def money_from_cents(cents: Column) -> Column:
    """Convert whole cents to an exact monetary amount."""
    return (cents * lit(Decimal("0.01"))).cast(MONEY)
