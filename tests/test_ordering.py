from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from plumbline.operators.chunks import assign_chunks
from plumbline.operators.frames import create_local_df
from plumbline.operators.ordering import number_rows, running_totals
from plumbline.sources.ordered_files import read_lines, read_numbered_csv
from tests.support import to_records, settings


def test_number_rows_spreads_skewed_key_across_partitions(spark):
    df = spark.range(0, 3000, 1, 1).select(
        when(col("id") % 3 > 0, 1500).otherwise(col("id")).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = to_records(
            number_rows(df, ["key"], has_copies=True).withColumn(
                "task", spark_partition_id()
            )
        )

    numbered.sort(key=lambda row: row["position"])
    assert [row["position"] for row in numbered] == list(range(3000))
    assert [row["key"] for row in numbered] == sorted(row["key"] for row in numbered)
    assert max(Counter(row["task"] for row in numbered).values()) < 3000 / 4


def test_running_totals_span_partitions_and_reset_per_group(spark, large):
    sizes = {None: 400, "a": 1, "b": 37}
    rows = [
        (group, key, key % 7) for group, size in sizes.items() for key in range(size)
    ]
    totals = to_records(
        running_totals(
            create_local_df(spark, rows, "g string, k int, n int"),
            ["n"],
            [desc("k")],
            ["g"],
        )
    )

    for group, size in sizes.items():
        group_rows = sorted(
            (row for row in totals if row["g"] == group), key=lambda row: -row["k"]
        )
        expected = list(accumulate(key % 7 for key in reversed(range(size))))
        assert [row["running_n"] for row in group_rows] == expected
        assert {row["total_n"] for row in group_rows} == {expected[-1]}


@pytest.mark.parametrize(
    ("n_rows", "short_last", "sizes"),
    [
        (450, "keep", [200, 200, 50]),
        (450, "drop", [200, 200]),
        (450, "merge", [200, 250]),
        (50, "merge", [50]),
    ],
)
def test_assign_chunks_handles_partial_last_chunk(spark, n_rows, short_last, sizes):
    chunked_df = assign_chunks(spark.range(n_rows), ["id"], 200, short_last=short_last)
    assert Counter(row["chunk_index"] for row in to_records(chunked_df)) == dict(
        enumerate(sizes)
    )


def test_readers_preserve_row_order_across_file_splits(spark, tmp_path):
    for name, values in {"a.csv": range(300), "b.csv": range(300, 340)}.items():
        (tmp_path / name).write_text("x\n" + "".join(f"{value}\n" for value in values))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        rows = to_records(read_numbered_csv(spark, str(tmp_path), ["x"], "row_id"))
        lines = to_records(read_lines(spark, str(tmp_path)))

    assert sorted((row["row_id"], row["x"]) for row in rows) == [
        (n, n) for n in range(340)
    ]
    file_b_lines = sorted(
        (line["line_no"], line["raw_line"])
        for line in lines
        if line["file_name"].endswith("b.csv")
    )
    assert file_b_lines == list(enumerate(["x", *map(str, range(300, 340))], start=1))
