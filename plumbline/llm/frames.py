"""DataFrame utilities shared by the corpus operators: row packing, checkpointing and size-aware joins."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from plumbline.operators.frames import join_null_safe
from plumbline.session import materialize

ROW = "row"
KEY = ["doc", "variant"]

BROADCAST_BYTES = 16 << 20
# A group is hot if it holds more than 1 / HOT_GROUPS of all rows, so there are fewer than HOT_GROUPS hot groups.
HOT_GROUPS = 2_000

_LAST_ID = 2**63 - 1
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(quoted_column(name).cast("string"), lit(""))


def utf8(name: str) -> Column:
    return text_or_empty(name).cast("binary")


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each input row into the ``ROW`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias(ROW),
        *[value.alias(name) for name, value in extra_cols.items()],
    )


def packed_utf8(name: str) -> Column:
    """Like ``utf8``, for a field of ``ROW``. Avoids shuffling a second copy of the text."""
    return coalesce(col(ROW)[name].cast("string"), lit("")).cast("binary")


def unpack_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Reverse ``pack_rows``: select the input columns, then ``added_cols``, which replace any of the same name."""
    input_cols = [
        name for name in df.schema[ROW].dataType.names if name.lower() not in added_cols
    ]
    return df.select(*[col(ROW)[name].alias(name) for name in input_cols], *added_cols)


def pack_documents(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pack documents with ``pack_rows``, adding their ``id``, UTF-8 ``body`` and a non-null ``KEY``.

    The key sorts by id, nulls last. A hash of the text distinguishes different texts that share an id.
    """
    doc_id = quoted_column(id_col).cast("long")
    body = utf8(text_col)
    return pack_rows(
        docs_df,
        id=doc_id,
        doc=coalesce(doc_id, lit(_LAST_ID)),
        variant=xxhash64(body),
        body=body,
    )


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files immediately, so they do not accumulate in long jobs."""
    with dropping_shuffles(df.sparkSession):
        # Spark reads the setting when a DataFrame is created, so create a new one here.
        return materialize(df.select("*"))


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of DataFrames created in this context as soon as they are computed."""
    conf = spark.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, serialized as JSON, fits within ``BROADCAST_BYTES``. Triggers a full scan."""
    return (df.agg(F.sum(_json_row_size())).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def join_group_metadata(rows: DataFrame, metadata_df: DataFrame, key: str) -> DataFrame:
    """Left-join one metadata row per group, such as a source or a host, using a null-safe join on ``key``.

    ``metadata_df`` must hold each group's size in ``n_rows``. If it is too large to broadcast, only the hot groups are
    broadcast. The remaining groups are too small to cause skew and use a shuffle join.
    """
    metadata_df = materialize(metadata_df)
    if fits_broadcast(metadata_df):
        return join_null_safe(rows, broadcast(metadata_df), [key], "left")
    total_rows = metadata_df.agg(F.sum("n_rows")).first()[0]
    hot_groups_df = broadcast(
        metadata_df.filter(col("n_rows") > total_rows / HOT_GROUPS)
    )
    remaining_df = join_null_safe(rows, hot_groups_df, [key], "left_anti")
    return join_null_safe(rows, hot_groups_df, [key]).unionByName(
        join_null_safe(remaining_df, metadata_df, [key], "left")
    )


def search_in_blocks(
    rows: DataFrame,
    text: Column,
    lookup_df: DataFrame,
    block_bytes: int,
    search: Callable[[pa.Table], Column],
) -> DataFrame:
    """Add ``found``: all matches for each row's non-null ``text`` in a lookup table of any size.

    The lookup table is collected in blocks of about ``block_bytes``, and ``search`` returns the array of matches for
    one block. A single block needs no shuffle or checkpoint. Otherwise the texts are scanned once per block and only
    the matches are materialized, so no process holds two blocks. The matches are joined back once, and adaptive query
    execution handles any skew from frequently repeated texts.
    """
    n_blocks = math.ceil(
        (lookup_df.agg(F.sum(_json_row_size())).first()[0] or 1) / block_bytes
    )
    if n_blocks == 1:
        return rows.withColumn("found", search(lookup_df.distinct().toArrow()))

    hashed_df = rows.withColumn("digest", unhex(sha2(text, 256)))
    match_dfs = []
    for block_id in range(n_blocks):
        block = (
            lookup_df.filter(
                pmod(xxhash64(*lookup_df.columns), lit(n_blocks)) == block_id
            )
            .distinct()
            .toArrow()
        )
        match_dfs.append(
            materialize(
                hashed_df.select("digest", explode(search(block)).alias("match"))
            )
        )
    all_matches_df = checkpoint_and_clean_shuffles(
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(collect_set("match").alias("found"))
    )
    joined_df = hashed_df.join(broadcast_if_fits(all_matches_df), "digest", "left")
    return joined_df.select(*rows.columns, coalesce("found", array()).alias("found"))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition, which is not installed on the executors."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _json_row_size() -> Column:
    return octet_length(to_json(struct("*")))
