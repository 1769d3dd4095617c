"""Cleaning and comparing scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind tries each whitespace run only once, so long interior runs take linear time.
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")


def is_named(name: Column) -> Column:
    """Check that the name is neither null nor empty. Whitespace-only names are accepted."""
    return name.isNotNull() & (name != "")


def has_visible_text(text: Column) -> Column:
    return text.rlike(r"(?U)\S")


def first_item(text: Column, separator: str = ", ") -> Column:
    return F.substring_index(text, separator, 1)


def match_key(text: Column) -> Column:
    """Normalize a place name for matching by lowercasing it and removing spaces."""
    return F.replace(F.lower(text), F.lit(" "), F.lit(""))
