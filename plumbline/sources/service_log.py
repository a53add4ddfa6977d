"""Parser for the scoring service's CSV log. Each line holds the features, the score and a UTC timestamp, unquoted.

Service instances append without locking and repeat the header on restart, so each line is classified individually
instead of relying on a CSV reader.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    btrim,
    coalesce,
    col,
    concat,
    get,
    lit,
    split,
    struct,
    when,
)

from plumbline.functions.strict_json import JSON_NUMBER
from plumbline.spec import ModelSpec

_INTEGER_PATTERN = r"-?[0-9]{1,9}"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{6})?"
)


def parse_log_lines(
    lines_df: DataFrame, spec: ModelSpec, text_column: str = "raw_line"
) -> DataFrame:
    """Add a ``status`` (blank, header, loaded or rejected) and the typed fields, which are null unless loaded.

    Empty numeric fields become null, and ranges are not checked. A valid timestamp is required.
    """
    types = {
        **{feature.name: feature.sql_type for feature in spec.features},
        spec.score: "double",
    }
    header = ",".join([*types, "timestamp"])
    fields_pattern = "".join(
        f"(?:{_INTEGER_PATTERN if sql_type == 'int' else JSON_NUMBER})?,"
        for sql_type in types.values()
    )

    line = col("_line")
    fields = col("_fields")
    record = col("_record")
    typed_fields = [
        get(fields, index).try_cast(types[name]).alias(name)
        for index, name in enumerate(types)
    ]
    timestamp = (
        concat(get(fields, len(types)), lit("Z"))
        .try_cast("timestamp")
        .alias(spec.logged_at)
    )
    has_overflow = array_max(
        array(*[F.abs(record[name]) for name in types])
    ).eqNullSafe(float("inf"))
    status = (
        when(line == "", "blank")
        .when(line == header, "header")
        .when(record[spec.logged_at].isNotNull() & ~has_overflow, "loaded")
        .otherwise("rejected")
    )
    is_loaded = col("status") == "loaded"
    return (
        lines_df.withColumn("_line", btrim(coalesce(text_column, lit("")), lit(" \r")))
        .withColumn(
            "_fields",
            when(
                line.rlike(rf"\A{fields_pattern}{_TIMESTAMP_PATTERN}\z"),
                split(line, ","),
            ),
        )
        .withColumn("_record", struct(*typed_fields, timestamp))
        .withColumn("status", status)
        .withColumns(
            {name: when(is_loaded, record[name]) for name in [*types, spec.logged_at]}
        )
        .drop("_line", "_fields", "_record")
    )
