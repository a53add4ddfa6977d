"""Schemas and parser for the drift and estimate JSON summaries that the monitors publish and the dashboard reads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, transform
from pyspark.sql.types import AtomicType, StructType

from plumbline.functions.strict_json import (
    parse_entries_native,
    last_value,
    parse_oversized_json,
    parse_typed_value,
    mark_string_values,
    deduplicate_entries,
)

DRIFT_SUMMARY_SCHEMA = (
    "dataset_drift_detected boolean, number_of_drifted_columns bigint, share_of_drifted_columns double, "
    "drift_by_column map<string,boolean>"
)
ESTIMATE_SUMMARY_SCHEMA = "chunks bigint, estimated_auc_mean double, estimated_auc_min double, alert_threshold double, alert_detected boolean"


def parse_summaries(reports_df: DataFrame, text_column: str = "body") -> DataFrame:
    """Parse possibly malformed JSON reports and add the fields of both summary schemas as columns.

    ``readable`` is true if the text is one complete JSON object. Missing keys and values of the wrong JSON type become
    null. ``verdicts`` lists the entries of ``drift_by_column`` as (feature, drifted), or is empty if it is missing.
    """
    entries = col("_entries")
    scalar_columns = {
        field.name: parse_typed_value(
            last_value(entries, field.name), field.dataType.simpleString()
        )
        for field in StructType.fromDDL(
            f"{DRIFT_SUMMARY_SCHEMA}, {ESTIMATE_SUMMARY_SCHEMA}"
        )
        if isinstance(field.dataType, AtomicType)
    }
    drift_flags = transform(
        deduplicate_entries(
            coalesce(parse_entries_native(col("_by_column")), "_reread.member_entries")
        ),
        lambda entry: struct(
            entry["key"].alias("feature"),
            parse_typed_value(entry["value"], "boolean").alias("drifted"),
        ),
    )
    # The parser references its input several times, so project each input as a column first to evaluate it only once.
    return (
        reports_df.withColumn("_marked", mark_string_values(col(text_column)))
        .withColumn("_reread", parse_oversized_json(col("_marked"), "drift_by_column"))
        .withColumn(
            "_entries",
            coalesce(parse_entries_native(col("_marked")), "_reread.entries"),
        )
        .withColumn("_by_column", last_value(entries, "drift_by_column"))
        .withColumns(
            {
                "readable": entries.isNotNull(),
                **scalar_columns,
                "verdicts": coalesce(drift_flags, array()),
            }
        )
        .drop("_marked", "_reread", "_entries", "_by_column")
    )
