"""Compare categorical or binned distributions. Values need no ordering, so only aggregated counts are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from plumbline.operators.frames import (
    broadcast_if_small,
    create_feature_df,
    join_per_feature,
)
from plumbline.operators.profile import value_counts


def compare_categories(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``compare_distributions`` statistics suited to low-cardinality columns, scanning each input once.

    Returns ``n_values``, ``n_baseline``, ``n_distinct``, ``n_new``, ``jensen_shannon`` and ``chi2``. Baseline categories
    absent from a group contribute to both statistics through their total proportion, so groups need no zero-filling.
    """
    group_cols = [*by, "feature"]
    placeholder_df = create_feature_df(baseline.sparkSession, columns).selectExpr(
        "feature", "double(NULL) AS value", "0L AS n"
    )
    baseline_counts_df = broadcast_if_small(value_counts(baseline, columns))
    totals_df = (
        baseline_counts_df.union(placeholder_df)
        .groupBy("feature")
        .agg(F.sum("n").alias("n_baseline"), count("value").alias("known"))
    )

    counts_df = value_counts(current, columns, by, keep_missing=True).withColumn(
        "n", expr("IF(value IS NULL, 0, n)")
    )
    if not by:
        counts_df = counts_df.union(placeholder_df)
    joined_df = counts_df.join(
        baseline_counts_df.withColumnRenamed("n", "m"), ["feature", "value"], "left"
    )
    aggregated_df = (
        join_per_feature(joined_df, totals_df)
        .withColumn("n_values", F.sum("n").over(Window.partitionBy(*group_cols)))
        .selectExpr(
            "*",
            "try_divide(coalesce(m, 0), n_baseline) AS p",
            "try_divide(n, n_values) AS q",
        )
        .groupBy(*group_cols, "n_values", "n_baseline", "known")
        .agg(
            expr("count_if(n > 0 AND m IS NULL) AS n_new"),
            expr("try_divide(n_baseline - coalesce(sum(m), 0), n_baseline) AS absent"),
            expr(f"sum({_entropy_term('p')} + {_entropy_term('q')}) AS divergence"),
            expr("sum(try_divide(pow(q - p, 2), p)) AS fit"),
        )
    )
    is_comparable = "n_values > 0 AND n_baseline > 0"
    return aggregated_df.selectExpr(
        *group_cols,
        "n_values",
        "n_baseline",
        "known + n_new AS n_distinct",
        "n_new",
        f"IF({is_comparable}, sqrt(greatest(divergence + absent * ln(2), 0) / 2), NULL) AS jensen_shannon",
        f"IF({is_comparable} AND n_new = 0, (fit + absent) * n_values, NULL) AS chi2",
    )


def _entropy_term(prob_col: str) -> str:
    return f"IF({prob_col} > 0, {prob_col} * ln(2 * {prob_col} / (p + q)), 0)"
