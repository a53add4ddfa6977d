"""Read, write and list Parquet, CSV and JSON files on any file system that Spark supports."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = StructType | str

# The text formats preserve microseconds and explicit nulls, so tables round-trip exactly.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "timeZone": "UTC",
        "timestampFormat": _TIMESTAMP_FORMAT,
    },
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": _TIMESTAMP_FORMAT,
    },
}


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    format: str = "parquet",
    schema: Schema | None = None,
    **options: str,
) -> DataFrame:
    """Read Parquet, CSV with a header, or JSON. If no schema is given it is inferred, which costs an extra pass.

    Records that do not match the schema raise an error. Pass ``multiLine="true"`` for pretty-printed JSON.
    """
    read_options = {
        **FORMAT_OPTIONS[format],
        "mode": "FAILFAST",
        "inferSchema": "true",
        **options,
    }
    return spark.read.load(paths, format, schema, **read_options)


def write_files(
    df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to ``path``, failing if the path already exists."""
    df.write.save(
        path, format, "errorifexists", list(partition_by), **FORMAT_OPTIONS[format]
    )


def glob_paths(
    spark: SparkSession, base_dir: str, pattern: str
) -> list[tuple[str, ...]]:
    """Return the paths matching a glob pattern, each as a tuple of components relative to ``base_dir``."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    return [
        tuple(status.getPath().toString().split("/")[-depth:])
        for status in file_system.globStatus(path) or []
    ]


def is_directory(spark: SparkSession, location: str) -> bool:
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isDirectory(path)


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
