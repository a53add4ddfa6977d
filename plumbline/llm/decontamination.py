"""Detect benchmark contamination in a corpus, including items that were retyped, reformatted or lightly edited.

The benchmark's character q-grams are indexed and broadcast, and each task scans its own documents: it counts shared
q-grams in overlapping diagonal bands and aligns only the bands that meet the q-gram lemma threshold. The filter has no
false negatives, and the corpus is not shuffled.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from plumbline.llm.frames import (
    broadcast_object,
    packed_utf8,
    pack_rows,
    quoted_column,
    unpack_rows,
    search_in_blocks,
    utf8,
)
from plumbline.llm.kernels.qgrams import LEAKS, PassageIndex

# Larger benchmarks are indexed in blocks of this size, and each block is matched against the whole corpus.
INDEX_BYTES = 1 << 19


def find_benchmark_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    q: int = 8,
    passage_chars: int = 64,
    min_chars: int = 20,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and minimum ``edits`` of each benchmark item found in the full text, sorted by id.

    Both sides are lowercased, and each run of punctuation or whitespace is collapsed to one space. A passage is a whole
    item, or an excerpt of at least ``passage_chars`` characters at any offset. It matches if some substring of the text
    is within ``error_rate`` edits per character, rounded down and capped below one edit per ``q`` characters, as the
    q-gram lemma requires. A passage of at least twice ``passage_chars`` is matched by its better-matching half.
    ``edits`` is the edit distance of the best-matching passage.

    Null items and items shorter than ``min_chars`` are not evidence of contamination and never match. Null or empty
    text has no leaks. Duplicate rows get the same result. Items that share an id, even a null one, are reported as one.
    """
    if not (1 <= q <= min_chars <= passage_chars and 0 <= error_rate < 0.5):
        raise ValueError(
            "Need 1 <= q <= min_chars <= passage_chars, and an error_rate from 0 to under 0.5"
        )

    body = packed_utf8(text_col)

    def find_block_leaks(items: pa.Table) -> Column:
        index = PassageIndex(
            *items.to_pydict().values(), q, error_rate, passage_chars, min_chars
        )
        broadcast_index = broadcast_object(docs_df.sparkSession, index)

        @arrow_udf(from_arrow_type(LEAKS))
        def search(bodies):
            return broadcast_index.value.search(bodies)

        return search(body)

    items_df = benchmark.select(
        quoted_column(item_id_col).cast("long").alias("id"),
        utf8(item_text_col).alias("body"),
    )
    matches_df = search_in_blocks(
        pack_rows(docs_df), body, items_df, INDEX_BYTES, find_block_leaks
    ).withColumn("found", sort_array("found"))
    best_match_per_item = expr(
        "filter(found, (leak, at) -> at = 0 OR NOT leak.item_id <=> get(found, at - 1).item_id)"
    )
    return unpack_rows(matches_df.withColumn("leaks", best_match_per_item), "leaks")
