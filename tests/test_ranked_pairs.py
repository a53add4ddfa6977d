import re

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from plumbline.kernels import ranked_pairs
from plumbline.operators.chunks import CHUNK, assign_chunks
from plumbline.operators.estimation import chunk_auc
from plumbline.operators.ranking import roc_auc, aggregate_by_score
from tests.support import index_by_key, explain_plan, settings


def count_concordant_pairs(
    scores: np.ndarray, positive: np.ndarray, negative: np.ndarray
) -> float:
    return positive @ ((np.sign(scores[:, None] - scores) + 1) / 2) @ negative


def run_range_aggregation(groups, positive: np.ndarray, negative: np.ndarray) -> dict:
    ranges = pa.table(
        {
            "g": groups,
            "positive": positive,
            "negative": negative,
            "wins": positive * negative / 2,
        }
    )
    return index_by_key(
        pa.Table.from_batches(
            ranked_pairs.merge_score_ranges(ranges.to_batches(3), ["g"])
        ),
        "g",
    )


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_merge_returns_one_row_per_group_for_any_block_size(monkeypatch, block):
    monkeypatch.setattr(ranked_pairs, "_ROWS_PER_BLOCK", block)
    positive, negative = np.random.default_rng(1).integers(0, 4, (2, 60))

    rows = run_range_aggregation([None] * 9 + ["a"] + ["b"] * 50, positive, negative)

    for group, idx in {
        None: np.arange(9),
        "a": np.arange(9, 10),
        "b": np.arange(10, 60),
    }.items():
        expected = [
            group,
            positive[idx].sum(),
            negative[idx].sum(),
            count_concordant_pairs(idx, positive[idx], negative[idx]),
        ]
        assert list(rows[group].values()) == expected


def test_large_weights_do_not_reduce_precision_of_next_group():
    rows = run_range_aggregation(
        ["heavy", "light", "light"],
        np.array([1e15, 0.1, 0.7]),
        np.array([1e15, 0.9, 0.3]),
    )
    assert rows["light"]["wins"] == approx(
        0.1 * 0.9 / 2 + 0.7 * 0.9 + 0.7 * 0.3 / 2, abs=1e-14
    )


def test_chunk_auc_matches_brute_force_pair_count(spark, monkeypatch):
    monkeypatch.setattr(ranked_pairs, "_ROWS_PER_BLOCK", 30)
    df = spark.range(0, 1001, 1, 2).selectExpr(
        "id",
        "round(rand(1), 1) AS p",
        "int(id >= 20 AND id % 3 = 0) AS y",
        "double(NULL) AS unknown",
    )
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "11",
    }
    probability_cols = {"real": "y", "face_value": "p", "undefined": "unknown"}
    with settings(spark, small_batch_conf):
        chunks = index_by_key(
            chunk_auc(
                assign_chunks(df, ["id"], 20), "p", probability_cols, least=["id"]
            ),
            CHUNK,
        )

    pdf = df.toPandas()
    assert len(chunks) == 51 and chunks[0]["real"] is None
    for index, chunk_pdf in pdf.groupby(pdf.id // 20):
        chunk = chunks[index]
        assert (chunk["n_rows"], chunk["id"], chunk["undefined"]) == (
            len(chunk_pdf),
            20 * index,
            None,
        )
        for name, probs in (
            ("real", chunk_pdf.y.to_numpy()),
            ("face_value", chunk_pdf.p.to_numpy()),
        ):
            pairs = probs.sum() * (1 - probs).sum()
            assert chunk[name] == (
                approx(
                    count_concordant_pairs(chunk_pdf.p.to_numpy(), probs, 1 - probs)
                    / pairs
                )
                if pairs
                else None
            )


def test_roc_auc_shuffles_scores_only_to_group_ties_and_sort(spark):
    df = spark.range(0, 100, 1, 2).selectExpr(
        "id % 3 AS g", "id / 100 AS p", "id % 2 AS y"
    )
    plan = explain_plan(roc_auc(aggregate_by_score(df, "p", "y", ["g"]), ["g"]))
    assert re.findall(r"Arguments: (\w+)partitioning\(", plan) == [
        "hash",
        "range",
        "hash",
    ]
    assert not re.search(r"hashpartitioning\(.*_slice", plan)
