"""The lender's input tables. Each is stored at ``<data_dir>/<name>.parquet`` as a single file or a directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plumbline.credit import BUREAU_ATTRIBUTES, CREDIT
from plumbline.sources.files import escape_glob, is_directory


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema inferred from its files, whereas ``read`` fills missing columns with nulls."""
        return spark.read.parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, bytes_per_batch: int = 64 << 30
    ) -> DataFrame:
        """Read the table as a file stream, processing any backlog in micro-batches of about ``bytes_per_batch``."""
        source_path = self.path(data_dir)
        if not is_directory(spark, source_path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            source_path = f"{escape_glob(str(data_dir))}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(source_path)
        )


# Scored applications. Delivery is at-least-once: rows with the same prediction_id are duplicates.
PREDICTION_LOG = InputTable(
    "prediction_log",
    "prediction_id bigint, logged_at timestamp, shipped_at timestamp, broker_id bigint, model_version string, "
    f"{CREDIT.feature_schema}, prob double",
)

# The live model's training data, with scores and labels.
BASELINE_SCORES = InputTable(
    "baseline_scores",
    f"row_id bigint, {CREDIT.feature_schema}, prob double, defaulted int",
)

# Labels that arrive weeks after the prediction, including duplicates and corrections.
LOAN_OUTCOMES = InputTable(
    "loan_outcomes",
    "outcome_id bigint, prediction_id bigint, defaulted int, arrived_at timestamp",
)

# Labelled training records.
CREDIT_HISTORY = InputTable(
    "credit_history", f"record_id bigint, {CREDIT.feature_schema}, defaulted int"
)

# Unscored requests, whose body should be a JSON object of the features. Retries produce duplicate rows.
SCORING_REQUESTS = InputTable(
    "scoring_requests",
    "request_id bigint, received_at timestamp, broker_id bigint, body string",
)

# The scoring service's raw CSV logs, one row per line.
SERVICE_LOG_LINES = InputTable(
    "service_log_lines",
    "line_id bigint, file_name string, line_no bigint, raw_line string",
)

# Historical drift and estimate summaries per broker, as JSON strings.
REPORT_ARCHIVE = InputTable(
    "report_archive",
    "report_id bigint, broker_id bigint, kind string, written_at timestamp, body string",
)

# The second model's features, split into 'baseline' and 'current' cohorts.
BUREAU_SAMPLES = InputTable(
    "bureau_attributes",
    "sample_id bigint, cohort string, "
    + ", ".join(f"{name} double" for name in BUREAU_ATTRIBUTES),
)

# Saved logistic regression models, one per row.
MODEL_REGISTRY = InputTable(
    "model_registry",
    "model_version string, published_at timestamp, intercept double, "
    "terms array<struct<feature: string, center: double, spread: double, weight: double>>",
)
