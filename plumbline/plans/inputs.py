"""Shared readers for the lender's tables, used by reports, jobs and streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.credit import CREDIT
from plumbline.functions.periods import month_start, utc_date, week_start
from plumbline.operators.frames import BASELINE, CURRENT
from plumbline.operators.labels import labelled_predictions
from plumbline.operators.predictions import filter_scored_and_labelled
from plumbline.operators.scoring import LogisticModel
from plumbline.operators.training import is_trainable
from plumbline.sources.models import get_registered_model
from plumbline.sources.tables import (
    BASELINE_SCORES,
    BUREAU_SAMPLES,
    CREDIT_HISTORY,
    LOAN_OUTCOMES,
    MODEL_REGISTRY,
    PREDICTION_LOG,
)

DAY = "log_date"
WEEK = "week_start"
MONTH = "month_start"

_PERIOD_FUNCTIONS = {DAY: utc_date, WEEK: week_start, MONTH: month_start}


class Inputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def baseline(self) -> DataFrame:
        return BASELINE_SCORES.read(self.spark, self.data_dir)

    def log(self, period: str | None = None) -> DataFrame:
        """Read the prediction log, including duplicates. ``period`` adds a UTC ``DAY``, ``WEEK`` or ``MONTH`` column."""
        log = PREDICTION_LOG.read(self.spark, self.data_dir)
        return (
            log.withColumn(period, _PERIOD_FUNCTIONS[period](CREDIT.logged_at))
            if period
            else log
        )

    def outcomes(self) -> DataFrame:
        return LOAN_OUTCOMES.read(self.spark, self.data_dir)

    def labelled_baseline(self) -> DataFrame:
        return filter_scored_and_labelled(self.baseline(), CREDIT)

    def labelled_log(self, period: str | None = None) -> DataFrame:
        """Return deduplicated predictions with their latest label, excluding unlabelled rows and invalid scores."""
        return labelled_predictions(self.log(period), self.outcomes(), CREDIT)

    def history(self) -> DataFrame:
        return CREDIT_HISTORY.read(self.spark, self.data_dir)

    def trainable_history(self) -> DataFrame:
        return self.history().filter(is_trainable(CREDIT))

    def bureau(self) -> DataFrame:
        return BUREAU_SAMPLES.read(self.spark, self.data_dir)

    def bureau_cohorts(self) -> tuple[DataFrame, DataFrame]:
        """Split the bureau samples into ``(baseline, current)`` cohorts."""
        samples = self.bureau()
        return samples.filter(col("cohort") == BASELINE), samples.filter(
            col("cohort") == CURRENT
        )

    def registry(self) -> DataFrame:
        return MODEL_REGISTRY.read(self.spark, self.data_dir)

    def model(self, version: str) -> LogisticModel:
        return get_registered_model(self.registry(), version)
