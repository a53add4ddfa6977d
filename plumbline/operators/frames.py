"""DataFrame helpers for reshaping, joining, and collecting small, bounded results used to build query plans."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.values import finite

BASELINE = "baseline"
CURRENT = "current"

BROADCAST_ROWS = 500_000


def union_sides(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Union both DataFrames by name, tagged with a leading ``side`` column. Missing columns are filled with null."""
    tagged_baseline = baseline.select(lit(BASELINE).alias("side"), "*")
    return tagged_baseline.unionByName(
        current.select(lit(CURRENT).alias("side"), "*"), allowMissingColumns=True
    )


def side(df: DataFrame, name: str) -> DataFrame:
    return df.where(col("side") == name)


def cast_to_double(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return df.selectExpr(*keep, *[f"double(`{name}`) AS `{name}`" for name in columns])


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` (cast to double), with ``keep`` as identifier columns."""
    return df.unpivot(list(keep), list(columns), "feature", "value").withColumn(
        "value", col("value").cast("double")
    )


def melt_sides(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union and unpivot the baseline and current data.

    Adds a null placeholder row (``is_row`` is false) per side and feature, so that an empty side still appears.
    """
    long_df = melt(
        union_sides(baseline.select(*columns), current.select(*columns)),
        columns,
        ["side"],
    )
    placeholder_rows = [
        (name, column, None, False)
        for name in (BASELINE, CURRENT)
        for column in columns
    ]
    return long_df.withColumn("is_row", lit(True)).union(
        create_local_df(
            long_df.sparkSession,
            placeholder_rows,
            "side string, feature string, value double, is_row boolean",
        )
    )


def explode_records(records: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Build an expression that explodes each input row into one row per record. Non-Column values become literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and reads it without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_feature_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    return create_local_df(spark, [(name,) for name in columns], "feature string")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Collect ``df`` and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows; otherwise return it as is."""
    head = df.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def join_per_feature(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str] = ("feature",)
) -> DataFrame:
    """Left join a lookup table that has a fixed number of rows per feature.

    Its size is bounded by the number of features, so it is safe to broadcast.
    """
    lookup_cols = [name for name in lookup_df.columns if name not in join_keys]
    return df.join(broadcast(lookup_df), list(join_keys), "left").select(
        *df.columns, *lookup_cols
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so that null keys match each other."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def keyed_schema(df: DataFrame, keys: Sequence[str], columns: str) -> StructType:
    """Build a nullable schema from the ``keys`` fields of ``df`` followed by those in the DDL string ``columns``."""
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(columns)]
    ).toNullable()


def collect_column_stats(
    df: DataFrame, columns: Sequence[str], **agg_funcs: Callable[[Column], Column]
) -> dict[str, Row]:
    """Collect aggregates of each column's finite values in one pass. Columns with no finite values are omitted."""
    finite_df = melt(df, columns).where(finite("value").isNotNull())
    agg_exprs = [
        agg_func(col("value")).alias(name) for name, agg_func in agg_funcs.items()
    ]
    column_stats = {
        row["feature"]: row
        for row in finite_df.groupBy("feature").agg(*agg_exprs).collect()
    }
    return {name: column_stats[name] for name in columns if name in column_stats}


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"The {dataset_name} lacks required columns: {', '.join(missing_cols)}"
        )
