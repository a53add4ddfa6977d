import math
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, randn
from pytest import approx

from plumbline.operators import comparison, drift
from plumbline.operators.comparison import compare_distributions
from plumbline.operators.frames import create_local_df
from plumbline.session import materialize
from tests import brute_force
from tests.odd_tables import INF, NAN
from tests.support import assert_same_rows, index_by_key, to_records

# Maps each column to its (baseline, current) sampling functions.
DISTRIBUTION_PAIRS = {
    "same": (lambda r: r.gauss(0, 1), lambda r: r.gauss(0, 1)),
    "wider": (lambda r: r.gauss(0, 1), lambda r: r.gauss(0, 4)),
    "disjoint": (lambda r: r.random(), lambda r: 10 + r.random()),
    "inside_a_gap": (lambda r: r.choice([0, 1]), lambda r: r.random()),
    "one_frequent_value": (
        lambda r: r.choice([0, r.gauss(0, 1)]),
        lambda r: r.choice([0, -0.0, r.gauss(1, 1)]),
    ),
    "frequent_but_new": (
        lambda r: r.random(),
        lambda r: r.choice([0.5, 0.5, r.random()]),
    ),
    "far_from_zero": (
        lambda r: 1e12 + r.randrange(100),
        lambda r: 1e12 + r.randrange(110),
    ),
    "gappy": (
        lambda r: r.choice([None, NAN, r.random()]),
        lambda r: r.choice([None, INF, -INF, r.random()]),
    ),
    "no_baseline": (lambda r: None, lambda r: r.random()),
}


def make_single_column_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "x double")


def test_distances_match_brute_force_across_group_sizes(spark, large):
    rng = Random(1)
    baseline = [
        [sampler(rng) for sampler, _ in DISTRIBUTION_PAIRS.values()] for _ in range(500)
    ]
    groups = [None] * 600 + [
        group for group in range(30) for _ in range(1 + group % 10 * group // 10)
    ]
    current = [
        [group, *(sampler(rng) for _, sampler in DISTRIBUTION_PAIRS.values())]
        for group in groups
    ]
    schema = ", ".join(f"{name} double" for name in DISTRIBUTION_PAIRS)

    distances_df = compare_distributions(
        create_local_df(spark, baseline, schema),
        create_local_df(spark, current, f"g int, {schema}"),
        list(DISTRIBUTION_PAIRS),
        ["g"],
    )

    rows = index_by_key(distances_df, "g", "feature")
    assert len(rows) == 31 * len(DISTRIBUTION_PAIRS)
    for (group, name), row in rows.items():
        index = list(DISTRIBUTION_PAIRS).index(name)
        expected = brute_force.distances(
            [r[index] for r in baseline],
            [r[index + 1] for r in current if r[0] == group],
        )
        for metric, value in expected.items():
            assert row[metric] == (
                None if value is None else approx(value, rel=1e-9)
            ), (group, name, metric)


def test_task_size_is_bounded_with_many_small_groups_and_skewed_values(
    spark, large, monkeypatch
):
    original_measure_slice = comparison.measure_slice
    max_task_rows = 6 * comparison.MAX_SLICE_ROWS

    def measure_within_limit(rows, keys, outlines):
        if rows.num_rows > max_task_rows:
            raise MemoryError(f"{rows.num_rows} rows in one task")
        return original_measure_slice(rows, keys, outlines)

    monkeypatch.setattr(comparison, "measure_slice", measure_within_limit)
    baseline = spark.range(1000).selectExpr("id / 999 AS x")
    current = spark.range(3000).selectExpr(
        "id AS g", "explode(array(0D, 0.75 + id / 12000)) AS x"
    )

    rows = index_by_key(compare_distributions(baseline, current, ["x"], ["g"]), "g")

    for group in range(0, 3000, 50):
        expected = brute_force.distances(
            [n / 999 for n in range(1000)], [0, 0.75 + group / 12000]
        )
        assert rows[group]["wasserstein"] == approx(expected["wasserstein"], rel=1e-9)


def test_each_input_is_scanned_once(spark, large):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    baseline, current = (
        spark.range(size).mapInArrow(count_rows, "id bigint") for size in (400, 700)
    )
    compare_distributions(
        baseline, current.withColumn("g", col("id") % 3), ["id"], ["g"]
    ).collect()
    assert rows_scanned.value == 400 + 700


def test_slice_count_does_not_affect_results_or_materialized_size(spark, monkeypatch):
    materialized_dfs, results = [], []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    baseline = spark.range(0, 6000, 1, 2).selectExpr("sin(id) AS x")
    current = spark.range(0, 18_000, 1, 2).selectExpr("1.1 * cos(id) AS x")
    monkeypatch.setattr(comparison, "materialize", materialize_spy)
    for slice_rows in (100_000, 10):
        monkeypatch.setattr(comparison, "MIN_SLICE_ROWS", slice_rows)
        monkeypatch.setattr(comparison, "MAX_SLICE_ROWS", slice_rows)
        results.append(to_records(compare_distributions(baseline, current, ["x"])))

    assert_same_rows(*results)
    assert sorted(df.count() for df in materialized_dfs) == [6000, 6000, 18_000, 18_000]
    assert {df.schema.simpleString() for df in materialized_dfs} == {
        "struct<_column:int,_value:double,_n:bigint>"
    }


def test_identical_inputs_have_zero_distance(spark, large):
    df = spark.range(1000).select(F.round(randn(1), 1).alias("x"))
    (row,) = to_records(compare_distributions(df, df, ["x"]))
    assert [
        row[name] for name in ("ks", "wasserstein", "jensen_shannon", "chi2")
    ] == approx([0] * 4, abs=1e-12)


def test_shifted_samples_have_known_distances(spark):
    baseline = make_single_column_df(spark, [1, 2, 3, 4])
    current = make_single_column_df(spark, [3, 4, 5, 6])
    assert drift.ks_test(baseline, current, ["x"]).first().statistic == 0.5
    result = drift.wasserstein_drift(baseline, current, ["x"]).first()
    assert (result.distance, result.scaled_distance) == approx((2, 2 / math.sqrt(1.25)))


def test_small_proportion_shift_is_significant_but_below_distance_threshold(spark):
    baseline, current = (
        make_single_column_df(
            spark,
            [category for category, count in enumerate(counts) for _ in range(count)],
        )
        for counts in ([350, 400, 200, 50], [250, 450, 250, 50])
    )
    assert drift.chi2_test(baseline, current, ["x"]).first().statistic == approx(
        47.321429
    )
    chi2_result = drift.column_drift(baseline, current, ["x"]).first()
    assert (chi2_result.method, chi2_result.drift_detected) == ("chi2", True)
    distance_result = drift.column_drift(
        baseline, current, ["x"], approach="distances"
    ).first()
    assert (distance_result.score, distance_result.drift_detected) == (
        approx(0.079459, abs=1e-6),
        False,
    )
    larger_baseline = baseline.union(make_single_column_df(spark, [None]))
    assert (
        drift.column_drift(larger_baseline, current, ["x"]).first().method
        == "jensen_shannon"
    )


def test_rejects_unknown_approach(spark):
    with pytest.raises(ValueError, match="approach"):
        drift.column_drift(
            make_single_column_df(spark, [1]),
            make_single_column_df(spark, [1]),
            ["x"],
            approach="guess",
        )
