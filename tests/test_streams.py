"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name
from pyspark.sql.streaming import DataStreamWriter

from plumbline.credit import CREDIT
from plumbline.plans.inputs import DAY, Inputs
from plumbline.sources.tables import PREDICTION_LOG
from plumbline.streaming import monitors
from tests import odd_tables
from tests.support import assert_same_rows, run_sql
from tests.test_sql_definitions import DEFINITIONS, QUERIES

STREAMS = [
    name for name, query_fn in QUERIES.items() if ".streaming." in query_fn.__module__
]
STREAMED_TABLES = ("prediction_log", "loan_outcomes", "scoring_requests")
N_INPUT_BATCHES = 3


def write_input_batch(data_dir: Path, batch_index: int) -> None:
    """Write a random third of each streamed table to spread duplicates, late rows and early labels across batches."""
    for name, rows in odd_tables.dirty().items():
        if name in STREAMED_TABLES:
            Random(5).shuffle(rows)
            odd_tables.write_table(
                data_dir,
                name,
                rows[batch_index::N_INPUT_BATCHES],
                f"delivery-{batch_index}",
            )
        elif batch_index == 0:
            odd_tables.write_table(data_dir, name, rows)


def fail_after_write(foreach_batch):
    """Wrap foreachBatch so each micro-batch fails after writing its output but before the checkpoint commit."""

    def patched_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("stopped")

        return foreach_batch(writer, write_then_fail)

    return patched_foreach_batch


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory) -> dict[str, dict[str, Future]]:
    """Run all streams after each of three input batches. The second run fails, so the third replays its batch."""
    data_dir = tmp_path_factory.mktemp("arriving")
    output_dir = tmp_path_factory.mktemp("streams")

    def run_streams(batch_index: int) -> dict[str, Future]:
        write_input_batch(data_dir, batch_index)
        with ThreadPoolExecutor(len(STREAMS)) as pool:
            return {
                name: pool.submit(
                    QUERIES[name], spark, str(data_dir), str(output_dir / name)
                )
                for name in STREAMS
            }

    runs = {"first": run_streams(0)}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataStreamWriter,
            "foreachBatch",
            fail_after_write(DataStreamWriter.foreachBatch),
        )
        runs["dying"] = run_streams(1)
    return {**runs, "last": run_streams(2)}


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_do_not_lose_or_duplicate_rows(restarted, dirty, name):
    assert restarted["first"][name].result().count() > 0
    with pytest.raises(StreamingQueryException, match="stopped"):
        restarted["dying"][name].result()
    assert_same_rows(
        restarted["last"][name].result(), run_sql(DEFINITIONS[name], dirty)
    )


def test_drift_stream_reads_baseline_once_across_batches(
    spark, dirty, tmp_path, outputs
):
    rows_read = spark.sparkContext.accumulator(0)
    baseline_df = Inputs(spark, dirty).baseline()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    for batch_index in range(N_INPUT_BATCHES):
        write_input_batch(tmp_path, batch_index)
    log_stream = PREDICTION_LOG.stream(spark, str(tmp_path), bytes_per_batch=1)
    query = monitors.start_daily_drift_stream(
        log_stream,
        baseline_df.mapInArrow(count_rows, baseline_df.schema),
        CREDIT,
        outputs,
    )
    query.awaitTermination()

    assert (query.lastProgress["batchId"], rows_read.value) == (
        N_INPUT_BATCHES - 1,
        baseline_df.count(),
    )


def test_running_stream_updates_only_day_affected_by_late_row(
    spark, dirty, tmp_path, outputs
):
    late_row, *on_time_rows = odd_tables.dirty()["prediction_log"]
    odd_tables.write_table(tmp_path, "prediction_log", on_time_rows)
    log_stream = PREDICTION_LOG.stream(spark, str(tmp_path))
    baseline_df = Inputs(spark, dirty).baseline()

    query = monitors.start_daily_drift_stream(
        log_stream, baseline_df, CREDIT, outputs, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        odd_tables.write_table(tmp_path, "prediction_log", [late_row], "_late")
        (tmp_path / "prediction_log.parquet/_late.parquet").rename(
            tmp_path / "prediction_log.parquet/late.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()

    drift_df = monitors.daily_drift_table(outputs).read()
    assert_same_rows(drift_df, run_sql(DEFINITIONS["stream_daily_drift"], dirty))
    updated_days_df = (
        drift_df.filter(input_file_name().contains("version=2/")).select(DAY).distinct()
    )
    assert [row[DAY] for row in updated_days_df.collect()] == [
        late_row["logged_at"].date()
    ]
