"""Monitoring jobs for text files without record ids: CSV exports and scoring service logs.

An input path can be a file, a directory or a glob pattern. Records are ordered by file name, then by position in the file.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from plumbline.credit import CREDIT
from plumbline.jobs.checks import (
    publish_drift_check,
    publish_estimate,
    read_published_status,
)
from plumbline.jobs.scoring import load_service_lines
from plumbline.operators.estimation import AucEstimator
from plumbline.session import run_concurrently
from plumbline.sources.ordered_files import read_lines, read_numbered_csv
from plumbline.sources.outputs import Outputs

_LINE_KEY = ("file_name", "line_no")


def monitor_files(
    spark: SparkSession,
    baseline_csv: str,
    batch_csv: str | None = None,
    service_logs: str | None = None,
    output_dir: str | None = None,
    label: str = "default",
) -> DataFrame:
    """Check drift and estimate performance for a scored batch, service logs, or both. Returns one row per source.

    The CSV files must have a header, the features and the score; the baseline also needs the ``label`` column. Drift
    and estimation outputs are written to a separate subdirectory for each source, ``batch`` or ``service``.
    """
    if not (batch_csv or service_logs):
        raise ValueError("Name a scored batch, the service's logs, or both")
    outputs = Outputs(spark, output_dir)
    spec = replace(CREDIT, label=label)
    baseline = read_numbered_csv(
        spark, baseline_csv, [*spec.names, spec.score, label], spec.baseline_id
    )
    sources = {}
    if batch_csv:
        sources["batch"] = read_numbered_csv(
            spark, batch_csv, [*spec.names, spec.score], spec.prediction_id
        )
    if service_logs:
        lines = ingest_service_files(spark, service_logs, outputs.path("service"))
        sources["service"] = lines.filter("status = 'loaded'").withColumn(
            spec.prediction_id, struct(*_LINE_KEY)
        )
    estimator = AucEstimator.fit(baseline, spec)

    def monitor_source(source: str) -> DataFrame:
        records = sources[source].withColumn(
            spec.logged_at, lit(None).cast("timestamp")
        )
        drift = publish_drift_check(baseline, records, spec, outputs.within(source))
        estimate = (
            publish_estimate(estimator, records, outputs.within(source))
            .select(struct("*"))
            .scalar()
        )
        metadata_cols = lit(source).alias("source"), lit(records.count()).cast(
            "bigint"
        ).alias("n_rows")
        return drift.withColumn("estimate", estimate).select(
            *metadata_cols, *drift.columns, "estimate.*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(monitor_source, source) for source in sources]
        ),
    )


def check_csv_files(
    spark: SparkSession,
    baseline_csv: str,
    current_csv: str,
    output_dir: str | None = None,
    label: str = CREDIT.label,
) -> DataFrame:
    """Check drift and estimate performance from two CSV exports, and return the dashboard with each feature's status."""
    outputs = Outputs(spark, output_dir)
    monitor_files(
        spark, baseline_csv, current_csv, output_dir=outputs.root, label=label
    )
    return read_published_status(outputs.within("batch"))


def ingest_service_files(
    spark: SparkSession, service_logs: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest scoring service log files, which may have grown since the last run, and return each line with its status.

    Appends valid lines to ``service_log``, partitioned by date, and malformed lines to ``rejected_lines`` with their
    source metadata.
    """
    return load_service_lines(
        read_lines(spark, service_logs), _LINE_KEY, CREDIT, Outputs(spark, output_dir)
    )
