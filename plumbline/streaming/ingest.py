"""Ingestion streams that turn at-least-once deliveries into deduplicated tables.

These streams keep no state in Spark. Duplicates have the same timestamp, so each micro-batch is checked only against
the stored IDs in the date partitions it touches, no matter how late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from plumbline.credit import CREDIT, LIVE_MODEL
from plumbline.functions.periods import utc_date
from plumbline.functions.values import probability
from plumbline.jobs.scoring import load_serving_model, request_log, serve_requests
from plumbline.operators.predictions import deduplicate_predictions
from plumbline.operators.scoring import LogisticModel
from plumbline.plans.inputs import DAY, Inputs
from plumbline.sources.outputs import Outputs
from plumbline.sources.tables import PREDICTION_LOG, SCORING_REQUESTS
from plumbline.spec import ModelSpec
from plumbline.streaming.runner import start

PREDICTIONS = "predictions"


def start_scoring_stream(
    requests: DataFrame,
    model: LogisticModel,
    spec: ModelSpec,
    outputs: Outputs,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that scores valid requests into ``scored_requests`` and routes others to ``rejected_requests``."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        serve_requests(batch_df, model, spec, outputs)

    return start(requests, write_batch, outputs, "scored_requests", every)


def start_predictions_stream(
    log: DataFrame, spec: ModelSpec, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming predictions and append them unmodified to ``predictions``, partitioned by date."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        outputs.journal(PREDICTIONS, [spec.prediction_id], DAY).append_new(
            deduplicate_predictions(batch_df, spec)
        )

    return start(
        log.withColumn(DAY, utc_date(spec.logged_at)),
        write_batch,
        outputs,
        PREDICTIONS,
        every,
    )


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_version: str = LIVE_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming requests and return the request log, which contains each valid request exactly once.

    The version ``trained`` selects the latest model published to ``model_dir``, which defaults to ``output_dir``.
    """
    outputs = Outputs(spark, output_dir)
    model = load_serving_model(
        Inputs(spark, data_dir), model_version, model_dir or outputs.root
    )
    start_scoring_stream(
        SCORING_REQUESTS.stream(spark, data_dir), model, CREDIT, outputs
    ).awaitTermination()
    return request_log(outputs, CREDIT).read().drop("broker_id")


def stream_log_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream predictions into a deduplicated, date-partitioned table and return a daily summary of it."""
    outputs = Outputs(spark, output_dir)
    start_predictions_stream(
        PREDICTION_LOG.stream(spark, data_dir), CREDIT, outputs
    ).awaitTermination()
    stored_df = outputs.journal(
        PREDICTIONS, [CREDIT.prediction_id], DAY, f"{PREDICTION_LOG.schema}, {DAY} date"
    ).read()
    return stored_df.groupBy(DAY).agg(
        count("*").alias("n_predictions"),
        count(probability(CREDIT.score)).alias("n_scored"),
        count_if(utc_date("shipped_at") > col(DAY)).alias("n_late"),
        avg(probability(CREDIT.score)).alias("mean_prob"),
        F.min(CREDIT.logged_at).alias("first_logged_at"),
        F.max(CREDIT.logged_at).alias("last_logged_at"),
    )
