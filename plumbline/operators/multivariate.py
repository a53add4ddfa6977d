"""Multivariate drift monitoring using a fitted reconstruction model and control limits on its error."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.values import double
from plumbline.operators.chunks import CHUNK, chunk_baseline, chunk_log
from plumbline.operators.frames import join_null_safe
from plumbline.operators.limits import control_limits
from plumbline.operators.reconstruction import ReconstructionModel
from plumbline.spec import ModelSpec


@dataclass(frozen=True)
class MultivariateMonitor:
    spec: ModelSpec
    model: ReconstructionModel
    lower_threshold: float | None
    upper_threshold: float | None

    @classmethod
    def fit(cls, baseline: DataFrame, spec: ModelSpec) -> "MultivariateMonitor":
        model = ReconstructionModel.fit(baseline, spec.names)
        errors_df = model.errors(chunk_baseline(baseline, spec, spec.names), [CHUNK])
        limits = control_limits(errors_df, "reconstruction_error", lowest=0.0).first()
        return cls(spec, model, limits.lower_threshold, limits.upper_threshold)

    def by_chunk(self, log_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Split each group into chunks and return the ``by_group`` metrics and ``start_ts`` per chunk."""
        chunked_df = chunk_log(log_df, self.spec, self.spec.names, by)
        keys = [*by, CHUNK]
        start_times_df = chunked_df.groupBy(*keys).agg(
            F.min(self.spec.logged_at).alias("start_ts")
        )
        return join_null_safe(self.by_group(chunked_df, keys), start_times_df, keys)

    def by_group(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return ``n_rows``, the mean ``reconstruction_error`` and its control limits for groups of any size."""
        limit_cols = {
            "lower_threshold": double(self.lower_threshold),
            "upper_threshold": double(self.upper_threshold),
        }
        return self.model.errors(df, by).withColumns(limit_cols)
