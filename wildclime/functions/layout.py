"""Field formatting for fixed-width text reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a number, rounding half away from zero and avoiding negative zero.

    Casting to nine decimal places first prevents floating-point error in a mean, which depends
    on summation order, from changing how ties are rounded.
    """
    rounded = F.round(value.try_cast("decimal(38,9)"), decimals).cast("string")
    overflow_fallback = F.when(
        value.isNotNull(), F.format_string(f"%.{decimals}f", value)
    )
    return F.coalesce(rounded, overflow_fallback)


def pad_right(value: Column, width: int = 0) -> Column:
    """Right-pad a value to at least ``width`` code points, treating null as an empty string."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    return F.concat(text, F.repeat(F.lit(" "), width - F.length(text)))


def format_table_row(*fields: Column) -> Column:
    return F.concat_ws(" | ", *fields)
