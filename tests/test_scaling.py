"""Tests for query plan scalability and recovery from task failures and shuffle loss."""

import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id

from plumbline.catalog import catalog
from plumbline.credit import CREDIT
from plumbline.operators.chunk_drift import chunk_js
from plumbline.operators.chunks import CHUNK, assign_chunks, colocate_chunks, chunk_log
from plumbline.operators.ordering import number_rows
from plumbline.operators.predictions import filter_recent_window
from plumbline.plans.inputs import DAY, Inputs
from tests.support import (
    assert_same_rows,
    simulate_shuffle_loss,
    explain_plan,
    to_records,
    run_sql,
    settings,
)
from tests.test_sql_definitions import DEFINITIONS


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    plan = explain_plan(catalog()["confusion_matrix"](spark, sample))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "prob:double,defaulted:int",
        "prediction_id:bigint,prob:double",
        "outcome_id:bigint,prediction_id:bigint,defaulted:int,arrived_at:timestamp",
    }
    assert plan.count("LessThanOrEqual(prob,1.0)") == 2


def test_joining_labels_shuffles_each_side_once(spark, sample, large):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", explain_plan(Inputs(spark, sample).labelled_log())
            )
        )
        == 2
    )


@pytest.mark.parametrize("name", ["stratified_split", "balanced_class_weights"])
def test_records_are_split_and_weighted_without_a_shuffle(spark, sample, name):
    assert "Exchange" not in explain_plan(catalog()[name](spark, sample))


def test_chunk_js_uses_only_broadcast_joins(spark, dirty):
    inputs = Inputs(spark, dirty)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        chunked_df = chunk_log(inputs.log(), CREDIT, CREDIT.names)
        plan = explain_plan(
            chunk_js(inputs.baseline(), chunked_df, CREDIT.names, CREDIT.categorical)
        )
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}


def test_colocate_shuffles_only_chunks_that_span_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        chunked_df = assign_chunks(spark.range(50_000), ["id"], 200)
        chunk_partitions = (
            colocate_chunks(chunked_df)
            .select(CHUNK, spark_partition_id())
            .distinct()
            .collect()
        )
    assert sorted(chunk for chunk, _ in chunk_partitions) == list(range(250))
    assert 0 < sum(partition >= 8 for _, partition in chunk_partitions) < 8


def test_one_day_window_prunes_other_date_partitions(spark, dirty, tmp_path):
    log_path = str(tmp_path / "log")
    Inputs(spark, dirty).log(DAY).write.partitionBy(DAY).parquet(log_path)
    log_df = spark.read.parquet(log_path)
    for file in Path(log_path).glob("*/*.parquet"):
        if file.parent.name != f"{DAY}=2025-01-01":
            file.write_text("made-up damage: reading this file would fail")

    window_df = filter_recent_window(
        log_df, CREDIT, until=datetime(2025, 1, 2, tzinfo=UTC)
    )

    assert (
        window_df.count()
        == run_sql(
            "FROM prediction_log WHERE logged_at::date = '2025-01-01'", dirty
        ).num_rows
    )


@pytest.mark.parametrize(
    "name",
    ["assign_chunks", "broker_drift", "roc_auc", "roc_curve", "feature_status_history"],
)
def test_results_are_correct_after_shuffle_output_loss(spark, dirty, large, name):
    result_df = catalog()[name](spark, dirty)
    result_df.toArrow()
    simulate_shuffle_loss(spark)
    assert_same_rows(result_df, run_sql(DEFINITIONS[name], dirty))


def test_row_numbering_is_correct_when_task_retries_reorder_rows(spark, large):
    def fail_once_then_reverse(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            yield batch[::-1] if is_retry else batch
        if not is_retry:
            raise OSError("lost")

    df = (
        spark.range(0, 900, 1, 3)
        .select((col("id") % 4).alias("key"))
        .mapInArrow(fail_once_then_reverse, "key bigint")
    )
    numbered_rows = to_records(number_rows(df, ["key"], has_copies=True))
    assert sorted((row["position"], row["key"]) for row in numbered_rows) == [
        (n, n // 225) for n in range(900)
    ]
