"""Pearson correlations between columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from plumbline.functions.values import finite
from plumbline.operators.frames import join_per_feature, create_local_df


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``correlation`` of each column pair over the ``n_pairs`` rows where both values are present.

    The result is null if either column is constant on those rows. This is checked by comparing min and max, since the
    computed standard deviation of a constant may not be exactly zero.
    """
    columns = sorted({name for pair in pairs for name in pair})
    stack_args = ", ".join(
        f"{index}, `{a}`, `{b}`" for index, (a, b) in enumerate(pairs)
    )
    values_df = df.select(*by, *[finite(name).alias(name) for name in columns])
    if not by:
        # An all-null row does not affect the statistics, but ensures every pair appears even if the input is empty.
        values_df = values_df.union(
            create_local_df(
                df.sparkSession, [[None] * len(columns)], values_df.schema.toDDL()
            )
        )
    pair_stats_df = (
        values_df.selectExpr(*by, f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .selectExpr(
            *by, "pair", "IF(b IS NULL, NULL, a) AS x", "IF(a IS NULL, NULL, b) AS y"
        )
        .groupBy(*by, "pair")
        .agg(
            expr("count(x) AS n_pairs"),
            expr("min(x) < max(x) AND min(y) < max(y) AS varying"),
            expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS pearson"
            ),
        )
    )
    return pair_stats_df.select(
        *by,
        lit([a for a, _ in pairs])[col("pair")].alias("feature_a"),
        lit([b for _, b in pairs])[col("pair")].alias("feature_b"),
        "n_pairs",
        expr("IF(varying, pearson, NULL) AS correlation"),
    )


def correlation_shift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the change in pairwise correlations from the baseline to each group of current data."""
    pairs = list(combinations(sorted(columns), 2))
    join_keys = ["feature_a", "feature_b"]
    baseline_corr_df = correlations(baseline, pairs).selectExpr(
        *join_keys, "correlation AS baseline_corr"
    )
    return (
        join_per_feature(correlations(current, pairs, by), baseline_corr_df, join_keys)
        .selectExpr(
            *by, *join_keys, "n_pairs", "baseline_corr", "correlation AS current_corr"
        )
        .withColumn("corr_change", expr("current_corr - baseline_corr"))
    )
