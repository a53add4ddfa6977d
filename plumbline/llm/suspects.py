"""Candidate generation for exact substring deduplication, with no false negatives.

Identical windows have identical anchors (minimizers; Roberts et al. 2004), and adjacent windows usually share an
anchor. Only one narrow row per run of windows is shuffled, and runs with a unique anchor can be safely ruled out.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct, when

from plumbline.llm.frames import KEY, checkpoint_and_clean_shuffles
from plumbline.llm.kernels.anchors import ToSymbols, list_runs

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def anchor_length(window: int) -> int:
    """Return an anchor length long enough to make chance matches rare, but short enough to keep runs long."""
    return max(window // 3, 1)


def find_candidate_windows(
    texts: DataFrame, to_symbols: ToSymbols, window: int
) -> DataFrame:
    """Return ``suspects``, spans of start offsets covering all repeated windows, for each document with candidates."""
    # Sort within partitions so that task retries mark the same runs as surplus.
    runs = (
        texts.select(*KEY, "body")
        .sortWithinPartitions(*KEY)
        .mapInArrow(
            partial(
                list_runs,
                to_symbols=to_symbols,
                window=window,
                gram=anchor_length(window),
            ),
            "doc long, variant long, start int, end int, anchor long, surplus boolean",
        )
    )
    # Surplus runs are already known to share an anchor, so salt them to spread hot anchors across all partitions.
    salt = when(col("surplus"), F.hash(*KEY, "start"))
    counted = runs.withColumn(
        "peers", count("*").over(Window.partitionBy("anchor", salt))
    )
    return checkpoint_and_clean_shuffles(
        collect_spans_by_document(counted.filter("surplus OR peers > 1"), "suspects")
    )


def collect_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    """Collect distinct (``start``, ``end``) spans into one array per document, bounded by the document's length."""
    return spans.groupBy(*KEY).agg(
        collect_set(struct("start", "end")).alias(output_col)
    )


def join_documents(
    texts: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join one row of annotations per document, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(annotations.hint("shuffle_hash"), KEY, how)
