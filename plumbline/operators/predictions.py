"""Filter and deduplicate prediction logs and baselines for monitoring."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.functions.periods import start_of_day, start_of_week, utc_date
from plumbline.functions.values import is_label, is_probability, probability
from plumbline.spec import ModelSpec


def deduplicate_predictions(log_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Drop redelivered records, keeping one row per prediction id."""
    return log_df.dropDuplicates([spec.prediction_id])


def scored(df: DataFrame, spec: ModelSpec) -> DataFrame:
    return df.filter(is_probability(spec.score))


def filter_scored_and_labelled(df: DataFrame, spec: ModelSpec) -> DataFrame:
    return df.filter(is_probability(spec.score) & is_label(spec.label))


def nullify_invalid_scores(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Replace scores outside [0, 1] with null, keeping all rows."""
    return df.withColumn(spec.score, probability(spec.score))


def filter_recent_window(
    log_df: DataFrame,
    spec: ModelSpec,
    until: datetime,
    lookback: timedelta = timedelta(days=1),
    date_col: str = "log_date",
) -> DataFrame:
    """Return the rows logged in the half-open interval ``[until - lookback, until)``.

    The bounds are literals, which enables data skipping via file statistics, as well as partition pruning if the log
    has a ``date_col`` column holding the UTC date.
    """
    end = until.astimezone(UTC)
    start = end - lookback
    logged_at = col(spec.logged_at)
    filtered_df = log_df.filter((logged_at >= start) & (logged_at < end))
    last_day = (end - timedelta.resolution).date()
    return (
        filtered_df.filter(col(date_col).between(start.date(), last_day))
        if date_col in log_df.columns
        else filtered_df
    )


def filter_by_days(
    log_df: DataFrame, spec: ModelSpec, days: Sequence[date]
) -> DataFrame:
    """Return the rows logged on the given UTC dates, scanning only the range from the earliest to the latest."""
    if not days:
        return log_df.limit(0)
    date_range_df = filter_by_date_range(
        log_df, spec, min(days), max(days) + timedelta(days=1)
    )
    return date_range_df.filter(utc_date(spec.logged_at).isin(*days))


def filter_by_date_range(
    log_df: DataFrame, spec: ModelSpec, start_date: date, end_date: date
) -> DataFrame:
    """Return the rows logged from ``start_date`` (inclusive) to ``end_date`` (exclusive), in UTC."""
    return filter_recent_window(
        log_df, spec, start_of_day(end_date), end_date - start_date
    )


def filter_by_week(log_df: DataFrame, spec: ModelSpec, day: date | None) -> DataFrame:
    """Return the rows logged in the week (starting Monday) that contains ``day``, or all rows if ``day`` is None."""
    if day is None:
        return log_df
    return filter_by_date_range(
        log_df, spec, start_of_week(day), start_of_week(day) + timedelta(weeks=1)
    )
