"""Feature importance and score shift attribution for linear models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number

from plumbline.functions.values import double, finite
from plumbline.operators.frames import explode_records
from plumbline.operators.scoring import LogisticModel


def feature_importance(baseline: DataFrame, model: LogisticModel) -> dict[str, float]:
    """Return each feature's mean absolute contribution to the log-odds, in descending order with ties broken by name.

    For a linear model this equals the mean absolute SHAP value (Lundberg and Lee 2017). Features with no values are
    omitted.
    """
    baseline_means = _feature_means(baseline, model).first()
    deviations = baseline.agg(
        *[
            avg(F.abs(finite(name) - double(baseline_means[name])))
            for name in model.features
        ]
    ).first()
    importance = {
        term.feature: abs(term.weight) * deviation / term.spread
        for term, deviation in zip(model.terms, deviations, strict=True)
        if deviation is not None
    }
    return dict(sorted(importance.items(), key=lambda item: (-item[1], item[0])))


def shift_attribution(
    baseline: DataFrame, current: DataFrame, model: LogisticModel, by: Sequence[str]
) -> DataFrame:
    """Decompose each group's change in mean log-odds into a ``contribution`` per feature, with ``rank`` by magnitude."""
    baseline_means = _feature_means(baseline, model).first()
    mean_changes = explode_records(
        {
            "feature": term.feature,
            "mean_change": col(term.feature) - double(baseline_means[term.feature]),
            "weight": term.weight,
            "spread": term.spread,
        }
        for term in model.terms
    )
    rank_window = Window.partitionBy(*by).orderBy(
        F.abs("contribution").desc_nulls_last(), "feature"
    )
    return (
        _feature_means(current, model, by)
        .select(*by, mean_changes)
        .selectExpr(
            *by,
            "feature",
            "mean_change",
            "weight * mean_change / spread AS contribution"
        )
        .withColumn("rank", row_number().over(rank_window))
    )


def _feature_means(
    df: DataFrame, model: LogisticModel, by: Sequence[str] = ()
) -> DataFrame:
    return df.groupBy(*by).agg(
        *[avg(finite(name)).alias(name) for name in model.features]
    )
