"""Isotonic calibration of model scores to observed positive rates (Zadrozny and Elkan 2002)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plumbline.functions.values import double, double_array
from plumbline.operators.curves import with_interpolated, with_floor_index
from plumbline.operators.frames import create_local_df
from plumbline.operators.ranking import aggregate_by_score

KNOT_SCHEMA = "score double, rate double"

# Curves with up to this many knots are inlined as literals in the query plan. Larger ones are split into pages and joined.
MAX_INLINE_KNOTS = 4_096
KNOTS_PER_PAGE = 256


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from score to positive rate, linear between knots and constant outside their range.

    Only the endpoints of each constant segment are knots. The knot count grows roughly as the cube root of the number
    of labelled rows.
    """

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, score: str, label: str) -> "Calibration":
        """Fit an exact least-squares curve. Ties are aggregated, then MLlib pools each score range in its own task."""
        training_df = aggregate_by_score(labelled_df, score, label).selectExpr(
            "score", "positive / n AS rate", "n"
        )
        model = IsotonicRegression(
            featuresCol="score", labelCol="rate", weightCol="n"
        ).fit(training_df)
        return cls(model.boundaries.toArray(), model.predictions.toArray())

    def apply(self, df: DataFrame, score: str, output_col: str) -> DataFrame:
        """Add the calibrated score as ``output_col``. It is null if the training data was empty."""
        n_knots = len(self.scores)
        if n_knots == 0:
            return df.withColumn(output_col, double(None))
        if n_knots <= MAX_INLINE_KNOTS:
            xs = double_array(self.scores)
            ys = double_array(self.rates)
            return with_interpolated(df, xs, ys, col(score), n_knots, output_col)

        # Adjacent pages overlap by one knot, so every interpolation segment lies within a single page.
        page_slices = [
            slice(start, start + KNOTS_PER_PAGE + 1)
            for start in range(0, n_knots, KNOTS_PER_PAGE)
        ]
        rows = [
            (page, self.scores[page_slice], self.rates[page_slice])
            for page, page_slice in enumerate(page_slices)
        ]
        pages_df = create_local_df(
            df.sparkSession,
            rows,
            "_page int, _scores array<double>, _rates array<double>",
        )
        indexed_df = with_floor_index(
            df,
            double_array(self.scores[::KNOTS_PER_PAGE]),
            col(score),
            len(page_slices),
            "_page",
        )
        xs, ys = col("_scores"), col("_rates")
        calibrated_df = with_interpolated(
            indexed_df.join(pages_df, "_page"),
            xs,
            ys,
            col(score),
            KNOTS_PER_PAGE + 1,
            output_col,
        )
        return calibrated_df.drop(*pages_df.columns)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"score": self.scores, "rate": self.rates}), KNOT_SCHEMA
        )

    @classmethod
    def from_frame(cls, knots_df: DataFrame) -> "Calibration":
        knots = knots_df.toArrow().sort_by("score")
        return cls(knots["score"].to_numpy(), knots["rate"].to_numpy())
