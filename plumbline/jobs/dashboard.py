"""Build each broker's dashboard cards from the archive of JSON summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plumbline.operators import dashboard
from plumbline.session import materialize, ensure_min_partitions
from plumbline.sources.outputs import Outputs
from plumbline.sources.summaries import parse_summaries
from plumbline.sources.tables import REPORT_ARCHIVE


def dashboard_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each broker's current dashboard cards: drift status, drifted features, estimated ROC-AUC and alert flag.

    Malformed reports are quarantined in ``unreadable_reports`` instead of failing the job.
    """
    archive = REPORT_ARCHIVE.read(spark, data_dir)
    parsed = parse_summaries(ensure_min_partitions(archive))
    reports = materialize(parsed.withColumn("body", expr("IF(readable, NULL, body)")))
    malformed_reports = reports.filter("NOT readable").select(*archive.columns)
    Outputs(spark, output_dir).snapshot("unreadable_reports").replace(malformed_reports)
    return dashboard.build_status_cards(reports, ["broker_id"])
