"""Jobs that transform raw requests and service logs into typed, scored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from plumbline.credit import CANDIDATE_MODEL, CREDIT, LIVE_MODEL
from plumbline.functions.periods import utc_date
from plumbline.functions.scores import risk_level
from plumbline.functions.values import probability
from plumbline.jobs.training import (
    TRAINED_MODEL,
    model_status,
    publish_model,
    load_published_model,
)
from plumbline.operators.predictions import deduplicate_predictions
from plumbline.operators.scoring import (
    LOGGED_DECIMALS,
    LogisticModel,
    predict,
    rescore,
    with_expected_score,
)
from plumbline.operators.validation import validate_bodies
from plumbline.plans.inputs import DAY, Inputs
from plumbline.session import materialize, ensure_min_partitions
from plumbline.sources.outputs import AppendOnlyTable, Outputs
from plumbline.sources.service_log import parse_log_lines
from plumbline.sources.tables import SCORING_REQUESTS, SERVICE_LOG_LINES
from plumbline.spec import ModelSpec

_REQUEST_COLUMNS = ("request_id", "received_at", "broker_id")


def request_log(outputs: Outputs, spec: ModelSpec) -> AppendOnlyTable:
    schema = (
        f"request_id bigint, received_at timestamp, broker_id bigint, {DAY} date, {spec.feature_schema}, "
        f"{spec.score} double, risk_level string, model_version string"
    )
    return outputs.journal("scored_requests", ["request_id"], DAY, schema)


def rejected_requests(outputs: Outputs) -> AppendOnlyTable:
    schema = f"{SCORING_REQUESTS.schema}, errors array<string>, {DAY} date"
    return outputs.journal("rejected_requests", ["request_id"], DAY, schema)


def load_serving_model(inputs: Inputs, version: str, model_dir: str) -> LogisticModel:
    """Load a model from the registry, or from ``model_dir`` for versions ``trained-N`` and ``trained`` (the latest)."""
    if version.partition("-")[0] == TRAINED_MODEL:
        return load_published_model(Outputs(inputs.spark, model_dir), version)
    return inputs.model(version)


def validate_and_quarantine_requests(
    requests: DataFrame, spec: ModelSpec, outputs: Outputs
) -> DataFrame:
    """Validate and deduplicate requests, and quarantine the invalid ones with their body and errors.

    Bodies can be large, so they are set to null for valid requests before the shuffle that deduplicates retries.
    """
    validated = validate_bodies(ensure_min_partitions(requests), spec).withColumn(
        "body", expr("IF(is_valid, NULL, body)")
    )
    deduplicated = materialize(validated.dropDuplicates(["request_id"])).withColumn(
        DAY, utc_date("received_at")
    )
    quarantine = rejected_requests(outputs)
    quarantine.append_new(
        deduplicated.filter("NOT is_valid").select(*quarantine.schema.names)
    )
    return deduplicated


def serve_requests(
    requests: DataFrame, model: LogisticModel, spec: ModelSpec, outputs: Outputs
) -> DataFrame:
    """Validate, score and idempotently log requests. Returns one row per request; invalid requests have no score."""
    if missing_features := set(model.features) - set(spec.names):
        raise ValueError(
            f"Model {model.version} needs features that requests do not carry: {sorted(missing_features)}"
        )
    responses = predict(
        validate_and_quarantine_requests(requests, spec, outputs), model, spec
    )
    log = request_log(outputs, spec)
    log.append_new(responses.filter("is_valid").select(*log.schema.names))
    return responses


def load_service_lines(
    lines: DataFrame, key_cols: Sequence[str], spec: ModelSpec, outputs: Outputs
) -> DataFrame:
    """Append valid lines to ``service_log`` and malformed ones to ``rejected_lines``. Returns all lines, parsed."""
    fields = [*spec.names, spec.score, spec.logged_at]
    parsed = parse_log_lines(ensure_min_partitions(lines), spec)
    parsed = materialize(
        parsed.withColumn("raw_line", expr("IF(status = 'rejected', raw_line, NULL)"))
    )

    valid_lines = parsed.filter("status = 'loaded'").select(
        *key_cols, *fields, utc_date(spec.logged_at).alias(DAY)
    )
    outputs.journal("service_log", key_cols, DAY).append_new(valid_lines)
    outputs.journal("rejected_lines", key_cols).append_new(
        parsed.filter("status = 'rejected'").select(*lines.columns)
    )
    return parsed.select(*key_cols, "status", *fields)


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all validation errors for each request. Writes typed ``valid_requests`` and ``rejected_requests``."""
    outputs = Outputs(spark, output_dir)
    validated = validate_and_quarantine_requests(
        SCORING_REQUESTS.read(spark, data_dir), CREDIT, outputs
    )
    valid_requests = validated.filter("is_valid").select(
        *_REQUEST_COLUMNS, *CREDIT.names, DAY
    )
    outputs.journal("valid_requests", ["request_id"], DAY).append_new(valid_requests)
    return validated.select("request_id", "errors", "is_valid")


def score_requests_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_version: str = LIVE_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Score a table of requests. Appends to ``scored_requests`` and ``rejected_requests``, both partitioned by date.

    The version ``trained`` resolves to the latest model published to ``model_dir``, which defaults to ``output_dir``.
    """
    outputs = Outputs(spark, output_dir)
    model = load_serving_model(
        Inputs(spark, data_dir), model_version, model_dir or outputs.root
    )
    return serve_requests(
        SCORING_REQUESTS.read(spark, data_dir), model, CREDIT, outputs
    ).selectExpr(
        "request_id",
        "IF(is_valid, 'scored', 'rejected') AS status",
        CREDIT.score,
        "risk_level",
        "IF(is_valid, model_version, NULL) AS model_version",
    )


def train_and_serve_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and publish a model, then load it to score requests. Each row includes its version and training ROC-AUC."""
    outputs = Outputs(spark, output_dir)
    publish_model(Inputs(spark, data_dir).history(), CREDIT, outputs)
    model_info = model_status(spark, outputs.root).first()
    return score_requests_job(
        spark, data_dir, outputs.root, model_info.model_version
    ).withColumns(
        {
            "model_version": lit(model_info.model_version),
            "roc_auc_train": lit(model_info.roc_auc_train).cast("double"),
        }
    )


def ingest_service_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the scoring service's CSV log lines and return each line with its status.

    Appends valid lines to ``service_log``, partitioned by date, and malformed lines to ``rejected_lines`` with their
    source metadata.
    """
    lines = SERVICE_LOG_LINES.read(spark, data_dir)
    return load_service_lines(lines, ["line_id"], CREDIT, Outputs(spark, output_dir))


def rescore_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_version: str = CANDIDATE_MODEL,
) -> DataFrame:
    """Rescore the log with a candidate model and flag risk level changes. Writes the CSV table ``rescored``."""
    inputs = Inputs(spark, data_dir)
    predictions = deduplicate_predictions(
        inputs.log().select(CREDIT.prediction_id, *CREDIT.names, CREDIT.score), CREDIT
    )
    rescored = rescore(predictions, inputs.model(model_version), CREDIT).drop(
        CREDIT.score
    )
    return (
        Outputs(spark, output_dir)
        .snapshot("rescored", "csv")
        .replace(rescored)
        .read()
        .drop(*CREDIT.names)
    )


def logged_score_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute each score from its logged features and model version, and count mismatches per day and version.

    A mismatch indicates a scoring service fault rather than a change in the applicant data. Mismatched predictions are
    written to ``score_mismatches``.
    """
    inputs = Inputs(spark, data_dir)
    key = CREDIT.prediction_id
    score_col = CREDIT.score
    predictions = deduplicate_predictions(
        inputs.log(DAY).select(key, DAY, "model_version", *CREDIT.names, score_col),
        CREDIT,
    )
    audited = materialize(
        with_expected_score(predictions, inputs.registry(), CREDIT).drop(*CREDIT.names)
    )
    abs_diff = F.abs(probability(score_col) - col("expected_score"))
    is_score_mismatch = abs_diff > 1 / 10**LOGGED_DECIMALS
    Outputs(spark, output_dir).snapshot("score_mismatches").replace(
        audited.filter(is_score_mismatch)
    )
    is_level_mismatch = risk_level(score_col, CREDIT.risk_cuts) != risk_level(
        "expected_score", CREDIT.risk_cuts
    )
    return audited.groupBy(DAY, "model_version").agg(
        count("*").alias("n_predictions"),
        count_if(probability(score_col).isNull()).alias("n_unscored"),
        count(abs_diff).alias("n_checked"),
        count_if(is_score_mismatch).alias("n_mismatched"),
        F.max(when(is_score_mismatch, abs_diff)).alias("max_gap"),
        count_if(is_score_mismatch & is_level_mismatch).alias("n_wrong_level"),
    )
