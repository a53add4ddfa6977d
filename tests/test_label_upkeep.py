"""Tests that incremental label upserts produce correct labels and write only changed rows."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from plumbline.credit import CREDIT
from plumbline.jobs import labels
from plumbline.jobs.labels_sql import MERGE_LATE_LABELS
from plumbline.plans.inputs import WEEK, Inputs
from plumbline.sources.outputs import UpsertTable
from plumbline.streaming.label_join import stream_label_join
from plumbline.streaming.label_join_sql import STREAM_LABEL_JOIN
from tests.odd_tables import START, write_table
from tests.support import assert_same_rows, index_by_key, run_sql


def predictions(ids) -> list[dict]:
    return [
        {
            "prediction_id": id,
            "logged_at": START + timedelta(hours=id),
            "prob": id % 10 / 10,
        }
        for id in ids
    ]


def outcomes(ids, label: int, day: int) -> list[dict]:
    common_fields = {"defaulted": label, "arrived_at": START + timedelta(days=day)}
    return [
        {"outcome_id": 1000 * day + id, "prediction_id": id, **common_fields}
        for id in ids
    ]


def count_stored_rows(directory: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    )


def test_label_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, dirty, outputs, monkeypatch
):
    inputs = Inputs(spark, dirty)
    dates_df = labels.prediction_dates(inputs.log(), CREDIT)

    def apply_batch(batch_id: int) -> None:
        labels.apply_delivery(
            inputs.outcomes().filter(col("outcome_id") % 3 == batch_id),
            dates_df,
            CREDIT,
            outputs,
        )

    apply_batch(2)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(UpsertTable, "record", Mock(side_effect=OSError("stopped")))
        apply_batch(0)
    for batch_id in (1, 0, 2):
        apply_batch(batch_id)

    labels_df = (
        labels.label_table(outputs, CREDIT)
        .read()
        .drop(WEEK)
        .withColumnRenamed(CREDIT.label, "label")
    )
    assert_same_rows(labels_df, run_sql(MERGE_LATE_LABELS, dirty))
    quarantined = index_by_key(
        labels.quarantined_outcomes(outputs, CREDIT), "outcome_id"
    )
    matched_sql = "SELECT DISTINCT outcome_id FROM loan_outcomes JOIN prediction_log USING (prediction_id)"
    assert (
        len(quarantined)
        == 1300 - run_sql(f"{matched_sql} WHERE defaulted IN (0, 1)", dirty).num_rows
    )
    assert {row["reason"] for row in quarantined.values()} == {
        "no_prediction_id",
        "unknown_prediction",
        "undecided",
    }


def test_label_merge_writes_only_changes_and_retries_unmatched_outcomes(
    spark, tmp_path, outputs
):
    data_dir = tmp_path / "data"

    def run_merge() -> tuple[int, int]:
        labels_df = labels.merge_late_labels(
            spark, str(data_dir), outputs.root, deliveries=1
        )
        assert_same_rows(labels_df, run_sql(MERGE_LATE_LABELS, data_dir))
        return (
            count_stored_rows(outputs.root),
            labels.quarantined_outcomes(outputs, CREDIT).count(),
        )

    write_table(data_dir, "prediction_log", predictions(range(500)))
    write_table(
        data_dir, "loan_outcomes", outcomes([*range(400), 900], label=0, day=30)
    )
    assert run_merge() == run_merge() == (400 + 1, 1)

    write_table(
        data_dir, "loan_outcomes", outcomes([3, 250, 450], label=1, day=40), "more"
    )
    assert run_merge() == (401 + 3, 1)

    write_table(data_dir, "prediction_log", predictions([900]), "more")
    inputs = Inputs(spark, str(data_dir))
    labels.apply_delivery(
        inputs.outcomes().limit(0),
        labels.prediction_dates(inputs.log(), CREDIT),
        CREDIT,
        outputs,
    )
    assert (
        labels.label_table(outputs, CREDIT).read().filter("prediction_id = 900").count()
        == 1
    )
    assert run_merge() == (404 + 2, 0)


def test_stream_label_join_writes_only_changed_predictions(spark, tmp_path, outputs):
    data_dir = tmp_path / "data"
    write_table(data_dir, "prediction_log", predictions(range(500)))
    write_table(data_dir, "loan_outcomes", outcomes(range(400), label=0, day=30))
    stream_label_join(spark, str(data_dir), outputs.root)

    unchanged = outcomes(range(100, 200), label=0, day=35)
    changed = outcomes([3, 250, 450], label=1, day=40)
    write_table(data_dir, "loan_outcomes", unchanged + changed, "more")

    assert_same_rows(
        stream_label_join(spark, str(data_dir), outputs.root),
        run_sql(STREAM_LABEL_JOIN, data_dir),
    )
    assert count_stored_rows(outputs.path("labelled_predictions")) == 500 + 3
