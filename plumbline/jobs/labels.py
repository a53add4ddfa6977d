"""Maintain a table of the latest label per prediction through incremental batch upserts."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, trunc, unix_micros, when

from plumbline.credit import CREDIT
from plumbline.functions.periods import utc_date, week_start
from plumbline.functions.values import null_to_false, is_label
from plumbline.operators.frames import broadcast_if_small
from plumbline.operators.labels import (
    as_label_records,
    filter_valid_outcomes,
    merge_label_records,
)
from plumbline.operators.predictions import deduplicate_predictions
from plumbline.plans.inputs import DAY, WEEK, Inputs
from plumbline.session import materialize, run_concurrently
from plumbline.sources.outputs import AppendOnlyTable, UpsertTable, Outputs
from plumbline.spec import ModelSpec

_ARRIVAL_WEEK = "arrival_week"


def label_table(outputs: Outputs, spec: ModelSpec) -> UpsertTable:
    schema = (
        f"{spec.prediction_id} bigint, {DAY} date, {spec.label} int, outcome_id bigint, arrived_at timestamp, "
        f"first_arrived_at timestamp, disputed boolean, {WEEK} date"
    )
    return outputs.ledger("labels", [spec.prediction_id], WEEK, schema)


def quarantined_outcomes(outputs: Outputs, spec: ModelSpec) -> DataFrame:
    """Return invalid outcomes and outcomes with no matching prediction yet, each with a ``reason``."""
    pending = _read_pending_outcomes(outputs, spec).withColumn(
        "reason", lit("unknown_prediction")
    )
    return _unusable_table(outputs, spec).read().unionByName(pending)


def prediction_dates(log: DataFrame, spec: ModelSpec) -> DataFrame:
    return materialize(
        deduplicate_predictions(
            log.select(spec.prediction_id, utc_date(spec.logged_at).alias(DAY)), spec
        )
    )


def apply_delivery(
    outcomes: DataFrame, known_predictions: DataFrame, spec: ModelSpec, outputs: Outputs
) -> None:
    """Upsert one batch of outcomes into ``labels``, writing only new or changed rows.

    ``known_predictions`` is the result of ``prediction_dates``. Outcomes with no matching prediction are stored in
    ``pending_outcomes`` and retried with every batch. Outcomes without a prediction id or a valid label go to
    ``unusable_outcomes``. All writes are idempotent, so an interrupted batch can safely be reapplied.
    """
    key = spec.prediction_id
    outcomes = outcomes.withColumn(_ARRIVAL_WEEK, week_start("arrived_at"))
    prev_pending = materialize(_read_pending_outcomes(outputs, spec))
    candidates = prev_pending.union(
        filter_valid_outcomes(outcomes, spec).select(*prev_pending.columns)
    )
    incoming_labels = merge_label_records(as_label_records(candidates), spec)
    dated_labels = materialize(
        incoming_labels.join(known_predictions, key, "left").withColumn(
            WEEK, trunc(DAY, "week")
        )
    )

    reason = when(col(key).isNull(), "no_prediction_id").when(
        ~null_to_false(is_label(spec.label)), "undecided"
    )
    unusable = (
        outcomes.filter(reason.isNotNull())
        .select(*prev_pending.columns, reason.alias("reason"))
        .distinct()
    )
    run_concurrently(
        outputs.spark,
        lambda: _upsert_labels(
            dated_labels.filter(col(DAY).isNotNull()), spec, outputs
        ),
        lambda: _unusable_table(outputs, spec).append_new(unusable),
    )

    # Clear an outcome's pending flag only after its label is committed, so a failure cannot lose it.
    unmatched_keys = broadcast_if_small(
        dated_labels.filter(col(DAY).isNull()).select(key)
    )
    pending = candidates.join(unmatched_keys, key, "left_semi").select(
        *prev_pending.columns
    )
    newly_pending = pending.subtract(prev_pending)
    resolved = prev_pending.subtract(pending)
    changes = newly_pending.withColumn("waiting", lit(True)).union(
        resolved.withColumn("waiting", lit(False))
    )
    _pending_table(outputs, spec).record(changes)


def merge_late_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Merge late-arriving outcomes into the label table and return it.

    The backlog is split into ``deliveries`` batches covering equal arrival-time intervals, each committed separately.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    outcomes = inputs.outcomes()
    arrived_at = col("arrived_at")
    known_predictions = prediction_dates(inputs.log(), CREDIT)
    min_ts, max_ts = outcomes.select(
        unix_micros(F.min(arrived_at)), unix_micros(F.max(arrived_at))
    ).first()
    if min_ts is not None:
        bounds = [
            timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * i // deliveries))
            for i in range(deliveries + 1)
        ]
        for start, end in pairwise(bounds):
            apply_delivery(
                outcomes.filter((arrived_at >= start) & (arrived_at < end)),
                known_predictions,
                CREDIT,
                outputs,
            )
    return (
        label_table(outputs, CREDIT)
        .read()
        .drop(WEEK)
        .withColumnRenamed(CREDIT.label, "label")
    )


def _upsert_labels(updates: DataFrame, spec: ModelSpec, outputs: Outputs) -> None:
    table = label_table(outputs, spec)
    existing = table.read_keys_of(updates)
    merged = merge_label_records(updates.unionByName(existing), spec, [DAY, WEEK])
    table.record(merged.select(*existing.columns).subtract(existing))


def _outcome_schema(spec: ModelSpec) -> str:
    label_fields = f"{spec.prediction_id} bigint, {spec.label} int"
    return (
        f"outcome_id bigint, {label_fields}, arrived_at timestamp, {_ARRIVAL_WEEK} date"
    )


def _unusable_table(outputs: Outputs, spec: ModelSpec) -> AppendOnlyTable:
    schema = f"{_outcome_schema(spec)}, reason string"
    return outputs.journal("unusable_outcomes", ["outcome_id"], _ARRIVAL_WEEK, schema)


def _pending_table(outputs: Outputs, spec: ModelSpec) -> UpsertTable:
    schema = f"{_outcome_schema(spec)}, waiting boolean"
    return outputs.ledger("pending_outcomes", ["outcome_id"], _ARRIVAL_WEEK, schema)


def _read_pending_outcomes(outputs: Outputs, spec: ModelSpec) -> DataFrame:
    return _pending_table(outputs, spec).read().filter("waiting").drop("waiting")
