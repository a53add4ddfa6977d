import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from pytest import approx

from plumbline.llm import mixing
from plumbline.llm.distributions import binomial_cdf, poisson_cdf
from plumbline.llm.mixing import mix_sources, compute_source_rates
from plumbline.operators.frames import create_local_df
from tests.llm.corpus import (
    as_if_large,
    assert_columns_preserved,
    documents,
    edge_case_documents,
)
from tests.support import index_by_key, to_records

WEIGHTS = {"web": 1, "books": 2, None: 1, "absent": 5}


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 9000 THEN 'web' WHEN id < 11000 THEN 'books' WHEN id < 11995 THEN 'spam' END AS source"
    return spark.range(0, 12_000, 1, 3).selectExpr(
        "id AS doc_id", "repeat('é', 5) AS text", source_expr
    )


def poisson_pmf(k: int, mean: float) -> float:
    return (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if mean
        else float(k == 0)
    )


def test_poisson_and_binomial_cdfs_match_reference(spark):
    means_df = create_local_df(
        spark, [(0.0,), (1e-9,), (0.7,), (31.5,), (900.0,)], "mean double"
    )
    for row in to_records(poisson_cdf(means_df, "mean", col("mean"))):
        assert row["cdf"] == approx(
            math.fsum(poisson_pmf(k, row["mean"]) for k in range(row["k"] + 1)),
            abs=1e-11,
        )
    trials_df = create_local_df(spark, [(0,), (1,), (59,), (400,)], "n bigint")
    for row in to_records(binomial_cdf(trials_df, "n", col("n"), 0.05)):
        numerator = sum(
            math.comb(row["n"], k) * 19 ** (row["n"] - k) for k in range(row["k"] + 1)
        )
        assert row["cdf"] == approx(numerator / 20 ** row["n"], rel=1e-11)


def test_copy_counts_follow_poisson_distribution_per_source(docs):
    rates_df = compute_source_rates(docs, WEIGHTS)
    assert {
        source: row["rate"] for source, row in index_by_key(rates_df, "source").items()
    } == approx({"web": 1 / 3, "books": 3, "spam": 0, None: 600})

    rows = to_records(mix_sources(docs, rates_df))

    assert Counter(row["source"] for row in rows) == approx(
        {"web": 3000, "books": 6000, None: 3000}, rel=0.06
    )
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert sorted((row["doc_id"], row["copy"]) for row in rows) == [
        (doc_id, copy_index)
        for doc_id in sorted(copy_counts)
        for copy_index in range(copy_counts[doc_id])
    ]
    for doc_ids, mean in ((range(9000), 1 / 3), (range(9000, 11_000), 3)):
        histogram = Counter(copy_counts[doc_id] for doc_id in doc_ids)
        assert [histogram[k] / len(doc_ids) for k in range(8)] == approx(
            [poisson_pmf(k, mean) for k in range(8)], abs=0.03
        )
    assert Counter(row["source"] for row in rows[:1000]) == approx(
        {"web": 250, "books": 500, None: 250}, abs=60
    )


def test_mixture_depends_on_seed_but_not_on_query_plan(spark, docs):
    rates_df = compute_source_rates(docs, WEIGHTS, epochs=0.2)
    baseline = to_records(mix_sources(docs, rates_df))
    with as_if_large(spark):
        assert to_records(mix_sources(docs.repartition(5), rates_df)) == baseline
    assert to_records(mix_sources(docs, rates_df, seed=1)) != baseline


def test_partition_count_scales_with_mixture_size(docs, monkeypatch):
    monkeypatch.setattr(mixing, "PART_BYTES", 11_000)
    mixed_df = mix_sources(docs, compute_source_rates(docs, WEIGHTS, epochs=2))
    rows = to_records(
        mixed_df.select("shuffle_key", spark_partition_id().alias("part"))
    )
    assert Counter(row["part"] for row in rows) == approx(
        dict.fromkeys(range(22), 1_100), rel=0.15
    )
    assert rows == sorted(rows, key=lambda row: row["shuffle_key"])


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    shares = {
        source: row["target_share"]
        for source, row in index_by_key(compute_source_rates(docs), "source").items()
    }
    assert sum(shares.values()) == approx(1)
    assert shares["web"] / shares["books"] == approx(math.sqrt(4.5))


def test_handles_edge_case_rows(spark):
    edge_case_df = edge_case_documents(spark).withColumn("Copy", lit("replaced"))
    rows = to_records(
        mix_sources(
            edge_case_df, compute_source_rates(edge_case_df, exponent=1, epochs=20)
        ).drop("text")
    )
    assert_columns_preserved(rows)
    assert {row["doc_id"] for row in rows} == {1, 2, 3, 4, 5, 6, 7, None}
    assert set(Counter(row["copy"] for row in rows if row["doc_id"] == 6).values()) == {
        2
    }


@pytest.mark.parametrize("texts", [[], ["", None]])
def test_mixture_is_empty_when_input_has_no_text(spark, texts):
    docs_df = documents(spark, texts)
    assert mix_sources(docs_df, compute_source_rates(docs_df)).count() == 0


def test_rejects_negative_weight(docs):
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(docs, {"web": -1})
