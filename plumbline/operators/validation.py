"""Record validation against the features' declared types and ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    arrays_overlap,
    col,
    count,
    count_if,
    lit,
    rint,
    size,
    struct,
    when,
)

from plumbline.functions.strict_json import (
    last_value,
    parse_object_entries,
    parse_json_number,
)
from plumbline.spec import Feature, ModelSpec

MALFORMED = "body:malformed"
ERROR_REASONS = ("missing", "type", "range")


def validate_records(records: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add ``errors`` and ``is_valid`` to records with numeric or string feature columns.

    ``errors`` has at most one ``feature:reason`` entry per feature, in model order. The reason is ``missing`` for a
    null, ``type`` for anything but a finite number (an integer if the feature requires one; 45.0 qualifies), and
    ``range`` for an out-of-bounds number. Features are cast to their declared types, and are null in invalid records.
    """
    numeric_cols = {
        f"_number_{name}": parse_json_number(col(name).cast("string"))
        for name in spec.names
    }
    parsed = dict(zip(spec.features, map(col, numeric_cols), strict=True))
    is_valid = size("errors") == 0
    return (
        records.withColumns(numeric_cols)
        .withColumn(
            "errors",
            array_compact(
                array(*[_validation_error(*pair) for pair in parsed.items()])
            ),
        )
        .withColumns(
            {
                f.name: when(is_valid, number.try_cast(f.sql_type))
                for f, number in parsed.items()
            }
        )
        .withColumn("is_valid", is_valid)
        .drop(*numeric_cols)
    )


def validate_bodies(
    requests: DataFrame, spec: ModelSpec, body_col: str = "body"
) -> DataFrame:
    """Parse JSON request bodies and validate them with ``validate_records``.

    Top-level keys are matched case-sensitively, and the last value is used for duplicate keys. Numbers may be quoted.
    A body that is not exactly one strict JSON object gets the single error ``body:malformed``.
    """
    entries = col("_entries")
    parsed = requests.withColumn(
        "_entries", parse_object_entries(col(body_col))
    ).withColumns({name: last_value(entries, name) for name in spec.names})
    errors = when(entries.isNull(), array(lit(MALFORMED))).otherwise(col("errors"))
    return validate_records(parsed, spec).withColumn("errors", errors).drop("_entries")


def summarize_rejections(
    validated: DataFrame, spec: ModelSpec, by: Sequence[str]
) -> DataFrame:
    """Count rejected records per group and find the feature with the most errors (the first by name on a tie)."""
    feature_ranks = [
        struct(
            (
                -count_if(
                    arrays_overlap(
                        "errors", lit([f"{name}:{reason}" for reason in ERROR_REASONS])
                    )
                )
            ).alias("rank"),
            lit(name).alias("name"),
        )
        for name in spec.names
    ]
    counts = validated.groupBy(*by).agg(
        count("*").alias("n_requests"),
        count_if(~col("is_valid")).alias("n_rejected"),
        count_if(array_contains("errors", MALFORMED)).alias("n_malformed"),
        array_min(array(*feature_ranks)).alias("worst"),
    )
    return counts.selectExpr(
        *by,
        "n_requests",
        "n_rejected",
        "try_divide(n_rejected, n_requests) AS rejected_share",
        "n_malformed",
        "IF(worst.rank < 0, worst.name, NULL) AS worst_feature",
    )


def _validation_error(feature: Feature, number: Column) -> Column:
    missing_error, type_error, range_error = (
        f"{feature.name}:{reason}" for reason in ERROR_REASONS
    )
    has_wrong_type = (
        number.isNull() | (number != rint(number)) if feature.whole else number.isNull()
    )
    return (
        when(col(feature.name).isNull(), missing_error)
        .when(has_wrong_type, type_error)
        .when(
            feature.out_of_range(number) | number.try_cast(feature.sql_type).isNull(),
            range_error,
        )
    )
