"""Lightweight hourly metrics, computed as streaming aggregations with one state row per hour regardless of volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if
from pyspark.sql.streaming import StreamingQuery

from plumbline.credit import CREDIT
from plumbline.functions.periods import SECONDS_PER_HOUR, hour_start, month_start
from plumbline.functions.scores import RISK_LEVELS, risk_level
from plumbline.functions.values import double
from plumbline.operators.chunks import summary_stats
from plumbline.operators.frames import broadcast_if_small
from plumbline.operators.limits import TOLERANCE, is_outside_limits
from plumbline.operators.monitor_state import fit_summary_limits
from plumbline.operators.predictions import scored
from plumbline.plans.inputs import MONTH, Inputs
from plumbline.session import materialize
from plumbline.sources.outputs import PartitionedTable, Outputs
from plumbline.sources.tables import PREDICTION_LOG
from plumbline.spec import ModelSpec
from plumbline.streaming.runner import (
    SMALL_STATE_PARTITIONS,
    start,
    state_partitions_conf,
)

ROLLING_HOURS = 24

_ALERT_COLUMNS = {
    "mean": "mean_alert",
    "std": "std_alert",
    "missing_rate": "missing_alert",
}


def hourly_stats_table(outputs: Outputs) -> PartitionedTable:
    schema = (
        "hour_start timestamp, feature string, n_rows bigint, mean double, std double, missing_rate double, "
        f"mean_alert boolean, std_alert boolean, missing_alert boolean, {MONTH} date"
    )
    return outputs.history("hourly_stats", MONTH, schema=schema)


def risk_mix_table(outputs: Outputs) -> PartitionedTable:
    schema = (
        "window_end timestamp, n_low bigint, n_medium bigint, n_high bigint, high_share double, "
        f"high_share_change double, {MONTH} date"
    )
    return outputs.history("rolling_risk_mix", MONTH, schema=schema)


def start_hourly_stats_stream(
    log: DataFrame,
    limits: DataFrame,
    spec: ModelSpec,
    outputs: Outputs,
    every: str | None = None,
    state_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Upsert each feature's hourly mean, standard deviation, missing rate and alert flags into ``hourly_stats``.

    ``limits`` comes from ``fit_summary_limits`` or from a saved ``MonitorState``.
    """
    bounds_expr = (
        "struct(metric, struct(lower_threshold AS low, upper_threshold AS high))"
    )
    feature_limits = limits.groupBy("feature").agg(
        F.expr(f"map_from_entries(collect_list({bounds_expr})) AS limits")
    )
    feature_limits = broadcast_if_small(feature_limits)
    alert_exprs = {
        alert_col: is_outside_limits(
            metric, f"limits.{metric}.low", f"limits.{metric}.high", TOLERANCE
        )
        for metric, alert_col in _ALERT_COLUMNS.items()
    }
    table = hourly_stats_table(outputs)

    def write_batch(updated_stats: DataFrame, _: int) -> None:
        flagged_df = updated_stats.join(feature_limits, "feature", "left").withColumns(
            alert_exprs
        )
        updates_df = flagged_df.withColumn(MONTH, month_start("hour_start")).select(
            *table.schema.names
        )
        table.upsert(materialize(updates_df), ["hour_start", "feature"])

    hourly_stats = summary_stats(
        log.withColumn("hour_start", hour_start(spec.logged_at)),
        spec.names,
        ["hour_start"],
    )
    return start(
        hourly_stats,
        write_batch,
        outputs,
        "hourly_stats",
        every,
        "update",
        state_partitions_conf(state_partitions),
    )


def start_rolling_risk_mix_stream(
    log: DataFrame,
    baseline: DataFrame,
    spec: ModelSpec,
    outputs: Outputs,
    every: str | None = None,
    state_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Start a stream that maintains risk level counts in ``rolling_risk_mix`` over a 24-hour window sliding hourly.

    Rows are pre-aggregated by hour, so only the hourly counts are exploded into the 24 windows that contain them.
    """
    level = risk_level(spec.score, spec.risk_cuts)
    baseline_high_share = baseline.select(avg((level == "HIGH").cast("int"))).first()[0]
    count_exprs = {f"n_{name.lower()}": count_if(level == name) for name in RISK_LEVELS}
    window_end_expr = f"timestamp_seconds(unix_seconds(hour_start) + {SECONDS_PER_HOUR} * hours_ahead) AS window_end"

    def write_batch(all_hourly_counts: DataFrame, _: int) -> None:
        windowed_df = (
            all_hourly_counts.withColumn(
                "hours_ahead", F.expr(f"explode(sequence(1, {ROLLING_HOURS}))")
            )
            .groupBy(F.expr(window_end_expr))
            .agg(*[F.sum(name).alias(name) for name in count_exprs])
            .withColumn("high_share", F.expr("n_high / (n_low + n_medium + n_high)"))
            .withColumn(
                "high_share_change", col("high_share") - double(baseline_high_share)
            )
        )
        risk_mix_table(outputs).replace_partitions(
            windowed_df.withColumn(MONTH, month_start("window_end"))
        )

    grouped_by_hour = scored(log, spec).groupBy(
        hour_start(spec.logged_at).alias("hour_start")
    )
    hourly_counts = grouped_by_hour.agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return start(
        hourly_counts,
        write_batch,
        outputs,
        "rolling_risk_mix",
        every,
        "complete",
        state_partitions_conf(state_partitions),
    )


def stream_hourly_summary_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return each feature's hourly mean, standard deviation, missing rate and alert flags.

    Alert limits are fitted on the baseline at first startup, saved as ``hourly_limits`` and reloaded on restart.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    limits = outputs.snapshot("hourly_limits").read_or_make(
        lambda: fit_summary_limits(inputs.baseline(), CREDIT)
    )
    start_hourly_stats_stream(
        PREDICTION_LOG.stream(spark, data_dir), limits, CREDIT, outputs
    ).awaitTermination()
    return hourly_stats_table(outputs).read().drop(MONTH)


def stream_rolling_risk_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each hour, compare the share of HIGH-risk predictions over the trailing 24 hours with the baseline share."""
    outputs = Outputs(spark, output_dir)
    baseline = Inputs(spark, data_dir).baseline()
    start_rolling_risk_mix_stream(
        PREDICTION_LOG.stream(spark, data_dir), baseline, CREDIT, outputs
    ).awaitTermination()
    return risk_mix_table(outputs).read().drop(MONTH)
