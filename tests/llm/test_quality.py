import math
import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit, sequence
from pytest import approx

from plumbline.llm.quality import (
    COUNT_COLUMNS,
    apply_cutoffs,
    certify_cutoffs,
    measure_quality,
)
from plumbline.llm.queries import LABELS, quality_verdicts
from plumbline.llm.queries_sql import QUALITY_COUNTS
from plumbline.operators.frames import create_local_df
from tests.llm.corpus import (
    as_if_large,
    assert_columns_preserved,
    documents,
    edge_case_documents,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    explain_plan,
    to_records,
    run_sql,
    sample_dir,
)

TWO_RULES = {"first": "a", "second": "b"}


def reference_counts(text: str) -> dict:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for i in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_capitals": sum(map(str.isupper, text)),
    }


def make_holdout(spark, strata: int, size: int):
    """Build a labelled holdout set with two quality signals and `size` rows per stratum.

    Signals are uniform for good documents and skewed towards 1 for bad ones, so the optimal cutoffs are strict.
    """
    signal_exprs = [
        f"pow(rand({seed}), if(quality = 1, 1, 0.1)) AS {name}"
        for seed, name in ((100, "a"), (200, "b"))
    ]
    return (
        spark.range(0, strata * size, 1, 4)
        .selectExpr(
            "id AS doc_id",
            f"nullif(id DIV {size}, 0) AS lang",
            "int(id % 2) AS quality",
        )
        .selectExpr("*", "false AS base_failed", *signal_exprs)
    )


def test_counts_match_reference_for_random_and_edge_case_texts(spark):
    rng = Random(1)
    alphabet = ["a", "b", "É", "🙂", "#", " ", " ", " ", "\n", "\r", "\x0b", "\u00a0"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)
    ] + ["a a a", "a a a a"]
    edge_case_rows = to_records(measure_quality(edge_case_documents(spark)))
    assert_columns_preserved(edge_case_rows)
    for row in to_records(measure_quality(documents(spark, texts))) + edge_case_rows:
        assert {name: row[name] for name in COUNT_COLUMNS} == reference_counts(
            row["text"] or ""
        ), row["text"]


def test_base_rule_boundary_values(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    rows = index_by_key(
        measure_quality(
            documents(
                spark,
                [
                    make_text(49, 0),
                    make_text(50, 0),
                    make_text(30, 30),
                    make_text(30, 31),
                ],
            )
        ),
        "doc_id",
    )
    assert [rows[doc_id]["base_failed"] for doc_id in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_false_rejection_rate_is_bounded_simultaneously_across_strata(spark):
    labelled_df = make_holdout(spark, strata=40, size=2000)
    cutoffs_df = certify_cutoffs(
        labelled_df, labelled_df, max_false_rejection=0.1, rules=TWO_RULES
    )
    with as_if_large(spark):
        good_df = apply_cutoffs(labelled_df, cutoffs_df, rules=TWO_RULES).where(
            "quality = 1"
        )
        rejections_df = (
            good_df.groupBy("lang", expr("get(failed_rules, 0) = 'first' AS by_first"))
            .count()
            .where("by_first")
        )
        max_rejected = rejections_df.agg(F.max("count")).first()[0]

    def binomial_tail(rejections_per_rule: int) -> float:
        return (
            sum(
                math.comb(1000, k) * 9 ** (1000 - k)
                for k in range(2 * (rejections_per_rule + 1))
            )
            / 10**1000
        )

    assert binomial_tail(max_rejected) <= 0.05 / 40 < binomial_tail(max_rejected + 1)
    strata = index_by_key(cutoffs_df, "stratum")
    assert len(strata) == 40 and None in strata
    for row in strata.values():
        false_rejection_rate = 1 - math.prod(dict(row["cutoffs"]).values())
        assert 0.03 < false_rejection_rate <= 0.1
        assert (row["n_good"], row["p_value"]) == (
            1000,
            approx(binomial_tail(max_rejected)),
        )


def test_insufficient_labels_yield_no_cutoffs_even_when_duplicated(spark):
    duplicated_df = make_holdout(spark, strata=1, size=100).withColumn(
        "again", explode(sequence(lit(1), lit(50)))
    )
    (row,) = to_records(certify_cutoffs(duplicated_df, duplicated_df, rules=TWO_RULES))
    assert row == {
        "stratum": None,
        "n_rows": 100,
        "n_good": 50,
        "p_value": None,
        "cutoffs": [],
    }


def test_edge_case_rows_and_labels_fall_back_to_base_rule(spark):
    metrics_df = measure_quality(edge_case_documents(spark)).checkpoint()
    labels_df = create_local_df(
        spark,
        [(5, 1, 0), (5, 0, 0), (6, None, 0), (7, 9, 0), (None, 1, 0)],
        LABELS.schema,
    )
    cutoffs_df = certify_cutoffs(metrics_df, labels_df)
    rows = to_records(apply_cutoffs(metrics_df, cutoffs_df))
    assert_columns_preserved(rows)
    assert len(rows) == 11 and all(row["kept"] != row["base_failed"] for row in rows)
    empty_df = metrics_df.limit(0)
    assert (
        apply_cutoffs(empty_df, certify_cutoffs(empty_df, labels_df.limit(0))).count()
        == 0
    )


def test_report_counts_match_sql_and_plans_have_no_python_udfs(spark, sample):
    report_df = quality_verdicts(spark, sample)
    assert_same_rows(
        report_df.drop("kept", "failed_rules"), run_sql(QUALITY_COUNTS, sample)
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        explain_plan(report_df)
        + explain_plan(measure_quality(documents(spark, ["a"]))),
    )


def test_rules_reject_low_quality_and_keep_high_quality_documents(spark):
    data_dir = sample_dir("sf0.1")
    labelled_df = (
        quality_verdicts(spark, data_dir)
        .where("NOT base_failed")
        .join(LABELS.read(spark, data_dir), "doc_id")
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.15
