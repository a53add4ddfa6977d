"""Data quality checks: missing values, range violations, empty or constant columns, and duplicates.

A value is missing if it is null, NaN or infinite. Without ``by``, the counts cover the whole table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from plumbline.functions.values import (
    add_up,
    finite,
    is_missing,
    names_where,
    null_to_zero,
)
from plumbline.operators.drift import MAX_DISCRETE_VALUES
from plumbline.operators.frames import (
    collect_column_stats,
    join_null_safe,
    melt,
    explode_records,
)
from plumbline.operators.profile import value_counts
from plumbline.spec import Feature, ModelSpec

ALMOST_CONSTANT_SHARE = 0.95


def missing_by_column(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count null, NaN and infinite values per ``feature``, with a total row labelled ``all``."""
    metrics = ["n_cells", "n_null", "n_nan", "n_infinite"]

    def count_missing(name: str) -> Column:
        return expr(
            f"struct(count(*) AS n_cells, count_if(`{name}` IS NULL) AS n_null, count_if(isnan(`{name}`)) AS n_nan, "
            f"count_if(abs(double(`{name}`)) = double('inf')) AS n_infinite) AS `{name}`"
        )

    def build_row(label: str, names: Sequence[str]) -> dict:
        return {
            "feature": label,
            **{
                metric: expr(" + ".join(f"`{name}`.{metric}" for name in names))
                for metric in metrics
            },
        }

    return (
        df.groupBy(*by)
        .agg(*map(count_missing, columns))
        .select(
            *by,
            explode_records(
                [
                    *(build_row(name, [name]) for name in columns),
                    build_row("all", columns),
                ]
            ),
        )
        .withColumn("n_missing", expr("n_null + n_nan + n_infinite"))
        .withColumn("missing_share", try_divide("n_missing", "n_cells"))
    )


def missing_patterns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row count and share for each ``pattern`` of missing columns. Complete rows have the pattern 'none'."""
    patterns = df.groupBy(*by, *[is_missing(name).alias(name) for name in columns]).agg(
        count("*").alias("n_rows")
    )
    totals = patterns.groupBy(*by).agg(F.sum("n_rows").alias("_total"))
    missing_columns = names_where({name: col(name) for name in columns})
    return join_null_safe(
        patterns.withColumn("_names", missing_columns), totals, by
    ).selectExpr(
        *by,
        "IF(size(_names) = 0, 'none', array_join(_names, ',')) AS pattern",
        "size(_names) AS n_missing",
        "n_rows",
        "n_rows / _total AS row_share",
    )


def infer_feature_bounds(baseline: DataFrame, columns: Sequence[str]) -> list[Feature]:
    """Infer bounds from each column's baseline minimum and maximum. A column without values is unbounded."""
    stats = collect_column_stats(baseline, columns, low=F.min, high=F.max)
    return [
        (
            Feature(name, minimum=stats[name].low, maximum=stats[name].high)
            if name in stats
            else Feature(name)
        )
        for name in columns
    ]


def range_violations(
    df: DataFrame, bounds: dict[str, Sequence[Feature]], by: Sequence[str] = ()
) -> DataFrame:
    """Count values below and above the range for each ``feature`` and named set of ``bounds``, in a single pass."""

    def count_violations(bounds_name: str, feature: Feature) -> Column:
        value = col(feature.name)
        return struct(
            lit(feature.name).alias("feature"),
            lit(bounds_name).alias("bounds"),
            count(value).alias("n_values"),
            count_if(feature.too_low(value)).alias("n_below"),
            count_if(feature.too_high(value)).alias("n_above"),
        )

    checks = [
        (bounds_name, feature)
        for bounds_name, features in bounds.items()
        for feature in features
    ]
    return (
        df.withColumns(
            {name: finite(name) for name in {feature.name for _, feature in checks}}
        )
        .groupBy(*by)
        .agg(array(*[count_violations(*check) for check in checks]).alias("checks"))
        .select(*by, inline("checks"))
        .withColumn("violation_share", expr("try_divide(n_below + n_above, n_values)"))
    )


def constant_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's mode (the smallest on a tie) and flag empty, constant and almost constant columns."""
    modes = (
        value_counts(df, columns, by, keep_missing=True)
        .groupBy(*by, "feature")
        .agg(
            expr("sum(IF(value IS NULL, 0, n)) AS n_values"),
            expr(
                "min(struct(-n AS rank, value, n)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
    )
    status = f"""CASE WHEN n_values = 0 THEN 'empty' WHEN top.n = n_values THEN 'constant'
                      WHEN top.n / n_values >= {ALMOST_CONSTANT_SHARE}D THEN 'almost_constant' ELSE 'varying' END"""
    metrics = [
        "n_values",
        "top.value AS top_value",
        "try_divide(top.n, n_values) AS top_share",
    ]
    return modes.selectExpr(*by, "feature", *metrics, f"{status} AS status")


def dataset_summary(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return per-group counts of rows, missing cells, columns by cardinality, and duplicate rows."""
    row_stats = (
        df.groupBy(
            *by, transform(array(*columns), lambda value: finite(value)).alias("cells")
        )
        .agg(count("*").alias("copies"))
        .withColumn("gaps", expr("size(cells) - size(array_compact(cells))"))
        .groupBy(*by)
        .agg(
            expr("sum(copies) AS n_rows"),
            expr("sum(copies * gaps) AS missing_cells"),
            expr("sum(IF(gaps > 0, copies, 0)) AS rows_with_missing"),
            expr("sum(copies - 1) AS duplicate_rows"),
        )
    )
    col_stats = (
        value_counts(df, columns, by, keep_missing=True)
        .groupBy(*by, "feature")
        .agg(count("value").alias("levels"))
        .groupBy(*by)
        .agg(
            expr("count_if(levels = 0) AS empty_columns"),
            expr("count_if(levels = 1) AS constant_columns"),
            expr(
                f"count_if(levels BETWEEN 2 AND {MAX_DISCRETE_VALUES}) AS discrete_columns"
            ),
            expr(f"count_if(levels > {MAX_DISCRETE_VALUES}) AS continuous_columns"),
        )
    )
    return join_null_safe(row_stats, col_stats, by).select(
        *row_stats.columns[:-1], *col_stats.columns[len(by) :], "duplicate_rows"
    )


def group_duplicate_rows(
    df: DataFrame, columns: Sequence[str], row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct combination of column values with its ``first_id``, ``n_rows`` and ``n_ids``.

    All missing values compare equal. More rows than ids indicates redelivery; multiple ids indicate that a record was
    resubmitted under a new id.
    """
    return (
        df.groupBy(*by, *[finite(name).alias(name) for name in columns], row_id)
        .agg(count("*").alias("copies"))
        .groupBy(*by, *columns)
        .agg(
            F.min(row_id).alias("first_id"),
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_ids"),
        )
    )


def summarize_feed_health(
    df: DataFrame, spec: ModelSpec, by: Sequence[str] = (), row_id: str | None = None
) -> DataFrame:
    """Summarize missing and out-of-range cells, empty or constant features, and duplicate rows per group.

    If ``row_id`` is given, also count redelivered rows, at the cost of an extra shuffle.
    """
    if row_id:
        distinct_rows = group_duplicate_rows(df, spec.names, row_id, by)
        redelivery_aggs = [expr("coalesce(sum(n_rows - n_ids), 0) AS redelivered_rows")]
    else:
        values = [finite(name).alias(name) for name in spec.names]
        distinct_rows = df.groupBy(*by, *values).agg(count("*").alias("n_rows"))
        redelivery_aggs = []
    row_count = col("n_rows")

    def count_cells(conditions: Sequence[Column]) -> Column:
        return null_to_zero(
            F.sum(
                row_count
                * add_up(when(condition, 1).otherwise(0) for condition in conditions)
            )
        )

    return distinct_rows.groupBy(*by).agg(
        expr("coalesce(sum(n_rows), 0) AS n_rows"),
        count_cells([isnull(name) for name in spec.names]).alias("missing_cells"),
        count_cells(
            [feature.out_of_range(col(feature.name)) for feature in spec.features]
        ).alias("invalid_cells"),
        names_where({name: F.min(name).isNull() for name in sorted(spec.names)}).alias(
            "empty_features"
        ),
        names_where(
            {name: F.min(name) == F.max(name) for name in sorted(spec.names)}
        ).alias("constant_features"),
        expr("coalesce(sum(n_rows - 1), 0) AS duplicate_rows"),
        *redelivery_aggs,
    )


def identical_columns(
    df: DataFrame, columns: Sequence[str], row_id: str, by: Sequence[str] = ()
) -> DataFrame:
    """Find pairs of columns that are equal in every row of a group, treating missing values as equal.

    The first pass fingerprints each column over (row id, value). The second compares only columns with matching
    fingerprints, so the cost is linear rather than quadratic in the number of columns.
    """
    candidate_pairs = (
        melt(df, columns, [*by, row_id])
        .groupBy(*by, "feature")
        .agg(bit_xor(xxhash64(row_id, finite("value") + 0.0)).alias("fingerprint"))
        .groupBy(*by, "fingerprint")
        .agg(collect_list("feature").alias("names"))
        .withColumn("a", explode("names"))
        .select("a", explode("names").alias("b"))
        .filter("a < b")
        .distinct()
        .collect()
    )
    # With no candidates, compare a column with itself to keep the plan valid; the final filter drops that pair.
    pairs = sorted(candidate_pairs) or [(columns[0], columns[0])]
    checks = [
        struct(
            lit(a).alias("feature_a"),
            lit(b).alias("feature_b"),
            count(a).alias("n_values"),
            expr(f"bool_and(`{a}` <=> `{b}`) AS agree"),
        )
        for a, b in pairs
    ]
    return (
        df.withColumns(
            {name: finite(name) for name in {name for pair in pairs for name in pair}}
        )
        .groupBy(*by)
        .agg(array(*checks).alias("checks"))
        .select(*by, inline("checks"))
        .filter("agree AND feature_a < feature_b")
        .drop("agree")
    )
