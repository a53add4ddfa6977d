"""Readers for text files whose rows have no id and can only be ordered by their position in the file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from plumbline.operators.frames import cast_to_double, require_columns
from plumbline.operators.ordering import number_rows
from plumbline.sources.files import read_files

_FILE_POSITION_COLUMNS = ["file_name", "_block", "_row"]


def read_numbered_csv(
    spark: SparkSession, path: str, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Read numeric ``columns`` from CSV files by header name. A missing column or non-numeric value raises an error.

    ``id_column`` holds a zero-based row number, ordered by file name and then by position in the file.
    """
    df = read_files(spark, path, "csv", inferSchema="false")
    require_columns(df, columns, f"file {path}")
    numbered_df = number_rows(
        cast_to_double(_with_file_position(df), columns, _FILE_POSITION_COLUMNS),
        _FILE_POSITION_COLUMNS,
    )
    return numbered_df.select(col("position").alias(id_column), *columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, one-based ``line_no`` and ``raw_line``, ready for ``parse_log_lines``."""
    lines_df = number_rows(
        _with_file_position(spark.read.text(path, lineSep="\n")),
        _FILE_POSITION_COLUMNS[1:],
        ["file_name"],
    )
    return lines_df.selectExpr(
        "file_name", "position + 1 AS line_no", "value AS raw_line"
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    """Add file position columns. Large files are split across tasks, each of which reads its block's rows in order."""
    file_path = expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    position_exprs = [
        file_path,
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    ]
    return df.withColumns(
        dict(zip(_FILE_POSITION_COLUMNS, position_exprs, strict=True))
    )
