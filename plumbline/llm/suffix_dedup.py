"""Exact byte-level deduplication with suffix arrays, keeping only the first occurrence of each repeated substring.

A global suffix array would be eight times the size of the corpus, and most of its ordering is not needed. Only suffixes
that could share their first ``min_bytes`` need to be compared, and those have the same anchor. The steps are:

1. Filter out runs of windows whose anchor is unique. Extract the remaining runs as segments.
2. Deduplicate segments before the shuffle, keeping the earliest, so that duplicates cannot cause partition skew.
3. Bucket segments by anchor, and build a suffix array per bucket by Lyndon grouping to find each window's first
   occurrence. Split oversized buckets using longer anchors, up to the full window length.
4. Remove every candidate window that is not a first occurrence.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct, when

from plumbline.llm.frames import (
    KEY,
    ROW,
    broadcast_if_fits,
    packed_utf8,
    pack_documents,
    unpack_rows,
    checkpoint_and_clean_shuffles,
)
from plumbline.llm.kernels.segments import (
    cut_segments,
    first_windows,
    remove_duplicate_windows,
    suspect_stretches,
)
from plumbline.llm.kernels.symbols import byte_symbols
from plumbline.llm.suspects import (
    SPANS_SCHEMA,
    anchor_length,
    join_documents,
    collect_spans_by_document,
    find_candidate_windows,
)

BUCKET_SEGMENTS = 32

_PLACE = [*KEY, "start"]
_PLACE_SCHEMA = "doc long, variant long, start int"


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by id, then by offset within the document. Matches may overlap but never span documents, and
    are computed on the original input. Adds ``kept_bytes`` and the maximal ``removed_spans``. A removal may split a
    multi-byte character, so decode ``kept_bytes`` leniently.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Null ids sort last. Different texts
    with the same id are ordered by hash. Identical rows count as one document and all receive the same result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = pack_documents(docs, id_col, text_col)
    candidates = find_candidate_windows(texts, byte_symbols, min_bytes)
    regions = join_documents(texts.select(*KEY, "body"), candidates).mapInArrow(
        partial(suspect_stretches, window=min_bytes), f"{_PLACE_SCHEMA}, body binary"
    )
    first_occurrences = collect_spans_by_document(
        _find_first_occurrences(checkpoint_and_clean_shuffles(regions), min_bytes),
        "firsts",
    )
    annotated = join_documents(
        texts.select(ROW, *KEY),
        checkpoint_and_clean_shuffles(candidates.join(first_occurrences, KEY, "left")),
        "left",
    )

    @arrow_udf(f"kept binary, removed {SPANS_SCHEMA}")
    def remove_duplicates_udf(bodies, candidates, first_occurrences):
        return remove_duplicate_windows(
            bodies, candidates, first_occurrences, min_bytes
        )

    body = packed_utf8(text_col)
    candidate_body = when(col("suspects").isNotNull(), body)
    result = annotated.withColumn(
        "cut", remove_duplicates_udf(candidate_body, "suspects", "firsts")
    ).select(
        ROW,
        coalesce("cut.kept", body).alias("kept_bytes"),
        col("cut.removed").alias("removed_spans"),
    )
    return unpack_rows(result, "kept_bytes", "removed_spans")


def _find_first_occurrences(regions: DataFrame, window: int) -> DataFrame:
    """Return spans of start offsets for windows that are the first occurrence of their bytes across all regions."""
    segments = _deduplicate_segments(regions, window, anchor_length(window))
    finalized_segments = []
    for gram in (window - window // 5, window):
        hot_anchors = checkpoint_and_clean_shuffles(
            segments.groupBy("anchor").count().filter(col("count") > BUCKET_SEGMENTS)
        )
        if hot_anchors.isEmpty():
            break
        hot_anchors = broadcast_if_fits(hot_anchors)
        finalized_segments.append(segments.join(hot_anchors, "anchor", "left_anti"))
        segments = _deduplicate_segments(
            segments.join(hot_anchors, "anchor", "left_semi"), window, gram
        )
    # Process buckets of similar size together so that small ones do not wait on a much larger one.
    return (
        reduce(DataFrame.unionByName, finalized_segments, segments)
        .withColumn("bucket_size", count("*").over(Window.partitionBy("anchor")))
        .sortWithinPartitions("bucket_size", "anchor", *_PLACE)
        .mapInArrow(
            partial(first_windows, window=window, gram=anchor_length(window)),
            f"{_PLACE_SCHEMA}, end int",
        )
    )


def _deduplicate_segments(regions: DataFrame, window: int, gram: int) -> DataFrame:
    """Split regions into segments and keep the earliest occurrence of each distinct segment."""
    segments = regions.mapInArrow(
        partial(cut_segments, window=window, gram=gram),
        f"{_PLACE_SCHEMA}, body binary, anchor long",
    )
    earliest = segments.groupBy("anchor", "body").agg(
        F.min(struct(*_PLACE)).alias("place")
    )
    return checkpoint_and_clean_shuffles(earliest.select("anchor", "body", "place.*"))
