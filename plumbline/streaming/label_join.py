"""Join the prediction stream with the label stream.

Either side can arrive first, with an unbounded delay, and labels can be corrected. A stream-stream join would emit a
row for every duplicate and correction and could never retract one. Instead, the two streams are unioned and aggregated
by prediction ID: the state is one small row per prediction, stored on disk, and each micro-batch emits only the
predictions it updated. Only rows that actually changed are written, and the daily counts are adjusted incrementally
from their old and new labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from plumbline.credit import CREDIT
from plumbline.functions.periods import utc_date
from plumbline.operators.classification import CONFUSION_CELLS, confusion_aggregates
from plumbline.operators.labels import filter_valid_outcomes, outcome_sort_key
from plumbline.operators.predictions import scored
from plumbline.plans.inputs import DAY, WEEK
from plumbline.session import materialize
from plumbline.sources.outputs import PartitionedTable, UpsertTable, Outputs
from plumbline.sources.tables import LOAN_OUTCOMES, PREDICTION_LOG
from plumbline.spec import ModelSpec
from plumbline.streaming.runner import LARGE_STATE, start


def daily_confusion_table(outputs: Outputs) -> PartitionedTable:
    schema = f"{WEEK} date, {DAY} date, tp bigint, fp bigint, tn bigint, fn bigint, n_waiting bigint"
    return outputs.history("daily_confusion", WEEK, schema=schema)


def labelled_predictions_table(outputs: Outputs, spec: ModelSpec) -> UpsertTable:
    schema = f"{spec.prediction_id} bigint, {DAY} date, {spec.score} double, {spec.label} int, {WEEK} date"
    return outputs.ledger("labelled_predictions", [spec.prediction_id], WEEK, schema)


def start_labelled_predictions_stream(
    log: DataFrame,
    outcomes: DataFrame,
    spec: ModelSpec,
    outputs: Outputs,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each scored prediction's latest label into ``labelled_predictions`` and update ``daily_confusion``."""
    predictions = scored(log, spec).select(
        spec.prediction_id, utc_date(spec.logged_at).alias(DAY), spec.score
    )
    labels = filter_valid_outcomes(outcomes, spec).select(
        spec.prediction_id, outcome_sort_key(spec).alias("outcome")
    )
    merged_df = (
        predictions.unionByName(labels, allowMissingColumns=True)
        .groupBy(spec.prediction_id)
        .agg(
            F.max(DAY).alias(DAY),
            F.max(spec.score).alias(spec.score),
            F.max("outcome")[spec.label].alias(spec.label),
        )
        .withColumn(WEEK, trunc(DAY, "week"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = labelled_predictions_table(outputs, spec)
        updates_df = materialize(batch_df.filter(col(DAY).isNotNull()))
        existing_df = table.read_keys_of(updates_df)
        # Write the counts first. A batch replayed after both writes produces no deltas, so the counts are preserved.
        _update_confusion_counts(existing_df, updates_df, batch_id, spec, outputs)
        table.record(updates_df.subtract(existing_df))

    return start(
        merged_df,
        write_batch,
        outputs,
        "labelled_predictions",
        every,
        "update",
        LARGE_STATE,
    )


def stream_label_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return daily confusion matrix counts from incoming predictions, delayed labels and corrections."""
    outputs = Outputs(spark, output_dir)
    log, outcomes = (
        table.stream(spark, data_dir) for table in (PREDICTION_LOG, LOAN_OUTCOMES)
    )
    start_labelled_predictions_stream(log, outcomes, CREDIT, outputs).awaitTermination()
    return daily_confusion_table(outputs).read().drop(WEEK)


def _update_confusion_counts(
    old_df: DataFrame,
    new_df: DataFrame,
    batch_id: int,
    spec: ModelSpec,
    outputs: Outputs,
) -> None:
    """Store a batch's daily count deltas, then recompute the affected weeks by summing all their stored deltas."""
    count_cols = [*CONFUSION_CELLS, "n_waiting"]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]

    def compute_signed_counts(predictions: DataFrame, sign: int) -> DataFrame:
        unlabelled_count = count_if(col(spec.label).isNull()).alias("n_waiting")
        daily_counts = predictions.groupBy(WEEK, DAY).agg(
            *confusion_aggregates(spec), unlabelled_count
        )
        return daily_counts.withColumns({name: sign * col(name) for name in count_cols})

    deltas = (
        compute_signed_counts(new_df, 1)
        .union(compute_signed_counts(old_df, -1))
        .groupBy(WEEK, DAY)
        .agg(*sum_exprs)
    )
    deltas = deltas.filter(" OR ".join(f"{name} != 0" for name in count_cols))
    deltas = materialize(deltas.withColumn("batch", lit(batch_id).cast("bigint")))
    changelog = outputs.history(
        "daily_confusion_steps", WEEK, "batch"
    ).replace_partitions(deltas)
    daily_confusion_table(outputs).replace_partitions(
        changelog.read_periods_of(deltas).groupBy(WEEK, DAY).agg(*sum_exprs)
    )
