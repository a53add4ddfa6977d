"""Classifier training: deterministic train/test split, feature scaling, class weights and logistic regression."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    row_number,
    shiftright,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from plumbline.functions.values import (
    all_finite,
    double,
    finite,
    null_to_false,
    is_label,
)
from plumbline.operators.frames import collect_column_stats
from plumbline.operators.ordering import cumulative_window
from plumbline.operators.scoring import LogisticModel, Term
from plumbline.spec import ModelSpec

TEST_FRACTION = 0.2
SEED = 42
MAX_ITERATIONS = 500

_TOLERANCE = 1e-12
_SPLIT_BUCKET_BITS = 16
_MOMENTS = {"mean": avg, "std": stddev_pop, "low": F.min, "high": F.max}


class Scale(NamedTuple):
    center: float
    spread: float


def is_trainable(spec: ModelSpec) -> Column:
    """Return whether a record has every feature and a known label."""
    return null_to_false(is_label(spec.label)) & all_finite(spec.names)


def stratified_split(
    records: DataFrame,
    record_id: str,
    label: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for ``test_fraction`` of each class (0 and 1), rounded to the nearest row, else 'train'.

    The test records are those with the lowest seeded hash of their unique id, so the split is independent of row order
    and partitioning. The full dataset is never sorted or shuffled. Counts per hash bucket locate each class's boundary,
    only those two buckets are ranked, and each record is then compared with its class's boundary.
    """
    id_hash = xxhash64(lit(seed), record_id)
    hashed = records.withColumns(
        {
            "_draw": struct(id_hash.alias("ticket"), record_id),
            "_bucket": shiftright(id_hash, 64 - _SPLIT_BUCKET_BITS),
        }
    )
    test_size = floor(
        F.sum("count").over(Window.partitionBy(label)) * test_fraction + 0.5
    )
    preceding_count = F.sum("count").over(
        cumulative_window([label], ["_bucket"])
    ) - col("count")
    boundary_buckets = (
        hashed.filter(is_label(label))
        .groupBy(label, "_bucket")
        .count()
        .withColumn("_wanted", test_size - preceding_count)
        .filter("_wanted BETWEEN 1 AND count")
    )
    # Safe to broadcast: there is at most one boundary bucket per class.
    boundaries = (
        hashed.join(broadcast(boundary_buckets), [label, "_bucket"])
        .withColumn(
            "_rank",
            row_number().over(Window.partitionBy(label, "_bucket").orderBy("_draw")),
        )
        .filter("_rank = _wanted")
        .select(label, "_draw.*")
    )
    split = lit("train")
    for value, cutoff_hash, cutoff_id in boundaries.collect():
        within_cutoff = (id_hash < cutoff_hash) | (
            (id_hash == cutoff_hash) & (col(record_id) <= cutoff_id)
        )
        split = when((col(label) == value) & within_cutoff, "test").otherwise(split)
    return records.withColumn("split", split)


def fit_scales(records: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute the mean and population standard deviation of each non-empty column. Constant columns are scaled by 1."""
    return _scales_from_moments(collect_column_stats(records, columns, **_MOMENTS))


def standardize_column(name: str, scales: Mapping[str, Scale]) -> Column:
    """Standardize a column, returning null where the value is missing or no scale could be fitted."""
    return (
        (finite(name) - scales[name].center) / scales[name].spread
        if name in scales
        else double(None)
    )


def count_classes(records: DataFrame, label: str) -> dict[int, int]:
    return dict(records.filter(is_label(label)).groupBy(label).count().collect())


def balanced_weight(label: str, class_counts: Mapping[int, int]) -> Column:
    """Return the sample weight that gives each of the two classes half of the total weight."""
    total = sum(class_counts.values())
    weights = [
        when(col(label) == value, total / (2 * count))
        for value, count in class_counts.items()
    ]
    return coalesce(*weights, double(None))


def fit_classifier(
    records: DataFrame, spec: ModelSpec, version: str
) -> LogisticModel | None:
    """Fit class-balanced logistic regression on standardized features. Return None unless both classes are present.

    The objective is the summed, weighted log loss plus half the sum of squared coefficients; the intercept is not
    regularized. MLlib minimizes the mean loss, so the penalty is divided by the total weight (the number of records).
    """
    moments = collect_column_stats(
        records, [*spec.names, spec.label], n=F.count, total=F.sum, **_MOMENTS
    )
    label_stats = moments.pop(spec.label, None)
    if label_stats is None or label_stats.low == label_stats.high:
        return None
    class_counts = {
        0: label_stats.n - int(label_stats.total),
        1: int(label_stats.total),
    }
    scales = _scales_from_moments(moments)
    train_df = records.select(
        array_to_vector(
            array(*[standardize_column(name, scales) for name in spec.names])
        ).alias("features"),
        col(spec.label).alias("label"),
        balanced_weight(spec.label, class_counts).alias("weight"),
    )
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=1 / sum(class_counts.values()),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(train_df)
    weights = zip(spec.names, model.coefficients.toArray().tolist(), strict=True)
    return LogisticModel(
        version,
        model.intercept,
        tuple(Term(name, *scales[name], w) for name, w in weights),
    )


def _scales_from_moments(moments: Mapping[str, Row]) -> dict[str, Scale]:
    return {
        name: Scale(m.mean, m.std) if m.low < m.high else Scale(m.low, 1.0)
        for name, m in moments.items()
    }
