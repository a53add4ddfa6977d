"""Multivariate drift detection using PCA reconstruction error.

Correlations between features can change even when each marginal distribution stays the same. Rows then lie further
from the baseline's principal subspace, and their reconstruction error rises.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, posexplode, var_pop, when

from plumbline.kernels.residuals import (
    PRODUCT_SCHEMA,
    RESIDUAL_SCHEMA,
    Projection,
    cross_products,
    residual_sums,
)
from plumbline.operators.frames import (
    cast_to_double,
    collect_column_stats,
    keyed_schema,
    create_local_df,
)
from plumbline.operators.limits import TOLERANCE

EXPLAINED_VARIANCE_RATIO = 0.65

MODEL_SCHEMA = "position int, feature string, center double, spread double, loadings array<double>, explained_share double"


@dataclass(frozen=True)
class ReconstructionModel:
    projection: Projection
    explained_share: float

    @classmethod
    def fit(
        cls,
        baseline: DataFrame,
        columns: Sequence[str],
        variance_threshold: float = EXPLAINED_VARIANCE_RATIO,
    ) -> "ReconstructionModel":
        """Fit PCA, keeping the fewest leading components whose explained variance ratio exceeds ``variance_threshold``.

        Missing values are imputed with the column mean before standardizing. Spark aggregates the cross products, and
        only the resulting feature-by-feature matrix is decomposed on the driver.
        """
        n_cols = len(columns)
        means = np.full(n_cols, np.nan)
        stds = np.ones(n_cols)
        n_rows = baseline.count()
        moments = collect_column_stats(
            baseline,
            columns,
            n=count,
            mean=avg,
            variance=var_pop,
            low=F.min,
            high=F.max,
        )
        for index, name in enumerate(columns):
            if (m := moments.get(name)) and m.low < m.high:
                means[index], stds[index] = m.mean, math.sqrt(m.variance * m.n / n_rows)
            elif m:
                means[index] = m.low

        scaler = Projection(list(columns), means, stds, np.zeros((n_cols, 0)))
        partials = cast_to_double(baseline, columns).mapInArrow(
            lambda batches: cross_products(batches, scaler), PRODUCT_SCHEMA
        )
        cells = (
            partials.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
        )
        gram = np.bincount(
            cells["cell"].to_numpy(), cells["product"].to_numpy(), n_cols**2
        ).reshape(n_cols, n_cols)
        if not gram.any():
            return cls(scaler, 0.0)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        cumulative_ratios = np.cumsum(eigenvalues[::-1]) / eigenvalues.sum()
        k = min(int(np.sum(cumulative_ratios <= variance_threshold)) + 1, n_cols)
        return cls(
            scaler._replace(components=eigenvectors[:, ::-1][:, :k]),
            float(cumulative_ratios[k - 1]),
        )

    def errors(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return ``n_rows`` and the mean ``reconstruction_error`` per group."""
        sums = self._residual_sums(df, by)
        return sums.groupBy(*by).agg(
            expr("sum(n) AS n_rows"),
            expr("sum(error) / sum(n) AS reconstruction_error"),
        )

    def errors_with_culprit(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the mean ``reconstruction_error`` per group and the ``worst_feature`` by mean squared residual."""
        residuals = (
            self._residual_sums(df, by)
            .select(*by, "n", "error", posexplode("squares"))
            .groupBy(*by, "pos")
            .agg(
                expr("sum(error) / sum(n) AS error"),
                expr("sum(col) / sum(n) AS residual"),
            )
            .withColumn(
                "shortfall",
                F.max("residual").over(Window.partitionBy(*by)) - col("residual"),
            )
        )
        feature_name = lit(list(self.projection.columns))[col("pos")]
        return residuals.groupBy(*by).agg(
            F.min("error").alias("reconstruction_error"),
            F.min(when(col("shortfall") <= TOLERANCE, feature_name)).alias(
                "worst_feature"
            ),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per feature, with its ``loadings`` on the retained components."""
        rows = []
        for position, (name, mean, std, loadings) in enumerate(
            zip(*self.projection, strict=True)
        ):
            scale = (None, None) if np.isnan(mean) else (mean, std)
            rows.append(
                (position, name, *scale, loadings.tolist(), self.explained_share)
            )
        return create_local_df(spark, rows, MODEL_SCHEMA)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "ReconstructionModel":
        rows = sorted(model_df.collect(), key=lambda row: row.position)
        projection = Projection(
            [row.feature for row in rows],
            np.array([row.center for row in rows], float),
            np.array([row.spread or 1.0 for row in rows]),
            np.array([row.loadings for row in rows]),
        )
        return cls(projection, rows[0].explained_share)

    def _residual_sums(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        projection = self.projection
        schema = keyed_schema(df, by, RESIDUAL_SCHEMA)
        values = cast_to_double(df, projection.columns, by)
        return values.mapInArrow(
            lambda batches: residual_sums(batches, by, projection), schema
        )
