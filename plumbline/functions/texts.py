"""Format metrics for display on dashboard cards."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, try_divide


def format_fraction(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a fraction, e.g. ``5/6``."""
    return concat(numerator.cast("string"), lit("/"), denominator.cast("string"))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio to the nearest percent, e.g. ``83%``; null if the denominator is zero."""
    return concat(
        F.round(try_divide(100 * numerator, denominator)).cast("int").cast("string"),
        lit("%"),
    )
