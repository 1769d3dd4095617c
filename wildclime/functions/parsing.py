"""Parse numbers and dates from strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"[0-9]{4}"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_LEADING_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Trim Unicode whitespace and return the text if it fully matches, else an empty string."""
    return F.regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1)


def parse_year(text: Column) -> Column:
    return _extract_full_match(text, _YEAR).try_cast("int")


def parse_integer(text: Column) -> Column:
    return _extract_full_match(text, _INTEGER).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = _extract_full_match(text, _DECIMAL).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def local_date(timestamp: Column) -> Column:
    """Extract the date of an ISO timestamp, ignoring the UTC offset, which could shift the day."""
    return F.regexp_extract(timestamp, _LEADING_DATE, 0).try_cast("date")
