"""Value validation and arithmetic helpers that return null instead of raising errors."""

import math
import operator
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    transform,
    try_divide,
    when,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def double(value: float | None) -> Column:
    """Create a literal of type double, even if the value is null."""
    return lit(value).cast("double")


def double_array(values: Iterable[float]) -> Column:
    """Create an array literal that is a single query plan node regardless of its length."""
    return lit(np.fromiter(values, np.float64))


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, returning null if it is missing (null, NaN or infinite)."""
    number = to_column(value).cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(number) < math.inf, number)


def is_missing(value: ColumnOrName) -> Column:
    return finite(value).isNull()


def all_finite(values: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.and_, (finite(value).isNotNull() for value in values))


def is_probability(value: ColumnOrName) -> Column:
    return to_column(value).between(0.0, 1.0)


def probability(value: ColumnOrName) -> Column:
    """Return the value if it is in [0, 1], otherwise null."""
    return when(is_probability(value), to_column(value))


def is_label(value: ColumnOrName) -> Column:
    return to_column(value).isin(0, 1)


def label_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is 0 or 1, otherwise null."""
    return when(is_label(value), to_column(value))


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so an undefined metric never triggers an alert."""
    return coalesce(condition, lit(False))


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def add_up(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def clip(
    value: Column,
    lower: Column | float | None = None,
    upper: Column | float | None = None,
) -> Column:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def equal_width_bin(
    value: Column, low: Column | float, high: Column | float, n_bins: int
) -> Column:
    """Return the 0-based bin of a value in [low, high]. The last bin includes ``high``; a zero-width range gives 0."""
    bin_index = floor(null_to_zero(try_divide(n_bins * (value - low), lit(high - low))))
    return when(value.isNotNull(), least(bin_index, lit(n_bins - 1)).cast("int"))


def evaluate_once(expr: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(expr)``, evaluating ``expr`` once regardless of how often or in which branches it is used."""
    return transform(array(expr), function)[0]


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
