from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from plumbline.llm.kernels.hilbert import hilbert_index
from plumbline.llm.sharding import assign_shards, shard_manifest, write_shards
from tests.llm.corpus import assert_columns_preserved, documents, edge_case_documents
from tests.support import assert_same_rows, to_records


def assert_balanced_shards(rows: list[dict], n_shards: int) -> None:
    shard_sizes = Counter(row["shard"] for row in rows)
    assert {shard_sizes[shard] for shard in range(n_shards)} <= {
        len(rows) // n_shards,
        -(-len(rows) // n_shards),
    }
    assignments = sorted(
        (row["shard"], row["slot"], row["curve_index"]) for row in rows
    )
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert [assignment[:2] for assignment in assignments] == expected_slots
    assert [assignment[2] for assignment in assignments] == sorted(
        assignment[2] for assignment in assignments
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_is_bijective_and_preserves_locality(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    path = cells[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    for level in range(1, bits):
        assert not np.ptp(
            (path >> level).reshape(-1, 1 << dimensions * level, dimensions), axis=1
        ).any()


def test_every_dimension_prunes_shards_regardless_of_type_or_skew(spark, tmp_path):
    cluster_cols = ["size", "site", "day"]
    grid_df = spark.range(16**3).selectExpr(
        "exp(id % 16) AS size",
        "chr(97 + id DIV 16 % 16) AS site",
        "date_add(DATE'2025-01-01', int(id DIV 256)) AS day",
    )
    sharded_df = assign_shards(grid_df, cluster_cols, 64)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))

    assert_balanced_shards(to_records(stored_df), 64)
    manifest = to_records(shard_manifest(stored_df, cluster_cols))
    target_row = to_records(grid_df)[1234]
    for column in cluster_cols:
        assert (
            sum(
                stats[f"min_{column}"] <= target_row[column] <= stats[f"max_{column}"]
                for stats in manifest
            )
            == 16
        )


def test_duplicate_rows_are_sharded_evenly_regardless_of_partitioning(spark, large):
    skewed_df = spark.range(1003).selectExpr(
        "if(id < 700, 0, id) AS doc_id", "doc_id % 3 AS lang", "map(1, 2) AS notes"
    )
    baseline, repartitioned = (
        to_records(assign_shards(df, ["lang"], 8))
        for df in (skewed_df, skewed_df.repartition(5))
    )
    assert_balanced_shards(baseline, 8)
    assert_same_rows(baseline, repartitioned)


def test_handles_edge_cases_with_more_shards_than_rows(spark):
    edge_case_df = edge_case_documents(spark).withColumn(
        "unknown", lit(None).cast("int")
    )
    rows = to_records(
        assign_shards(edge_case_df, ["lang", "n_chars", "unknown", "a.b"], 16)
    )
    assert_columns_preserved(rows)
    assert len(rows) == 11
    assert_balanced_shards(rows, 16)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), ["lang"], 8).count() == 0


def test_rejects_curve_index_wider_than_63_bits(spark):
    with pytest.raises(ValueError, match="63 bits"):
        assign_shards(documents(spark, []), ["lang"] * 8, 8)
