"""Remove repeated passages by compacting a word-level De Bruijn graph.

Each k-mer (a sequence of k words) is an edge from its first k - 1 words to its last k - 1, and each document is a walk.

1. Filter out windows whose anchors show that they are unique. Count the remaining k-mers and keep the repeated ones.
2. Find the graph's branch points with a join. Every walk traverses the paths between them in full, so each path is
   compacted to its first edge and its length.
3. Map each occurrence of that first edge to a span in the source text. Verify the actual words, once per span rather
   than once per k-mer, so that a k-mer hash collision cannot cause a false removal.

The number of Spark jobs is independent of passage length.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    inline,
    lead,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
)

from plumbline.llm.frames import (
    KEY,
    ROW,
    packed_utf8,
    pack_documents,
    unpack_rows,
    checkpoint_and_clean_shuffles,
)
from plumbline.llm.kernels.kmers import digest_spans, list_walks, remove_spans
from plumbline.llm.kernels.symbols import word_symbols
from plumbline.llm.suspects import (
    SPANS_SCHEMA,
    join_documents,
    collect_spans_by_document,
    find_candidate_windows,
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within a document. Matches are computed on the original
    input. Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``kept_text`` (the
    remaining words, joined by single spaces) and the maximal ``removed_spans``, as word offsets.

    Null text is treated as empty, and a text shorter than ``min_words`` keeps all its words. Ids do not affect the
    result and may be null or non-unique. Identical rows count as duplicates, like any other identical texts.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = pack_documents(docs, id_col, text_col)
    bodies = texts.select(*KEY, "body")
    candidates = checkpoint_and_clean_shuffles(
        join_documents(bodies, find_candidate_windows(texts, word_symbols, min_words))
    )
    walks = checkpoint_and_clean_shuffles(
        candidates.mapInArrow(
            partial(list_walks, k=min_words),
            "doc long, variant long, start int, kmers array<long>",
        )
    )
    paths = checkpoint_and_clean_shuffles(
        compact_paths(checkpoint_and_clean_shuffles(find_repeated_edges(walks)))
    )
    repeated_spans = verify_spans(candidates, _find_path_spans(walks, paths, min_words))

    @arrow_udf(f"n_words long, kept binary, removed {SPANS_SCHEMA}")
    def remove_spans_udf(bodies, spans):
        return remove_spans(bodies, spans)

    annotated = join_documents(
        texts.select(ROW, *KEY),
        checkpoint_and_clean_shuffles(
            collect_spans_by_document(repeated_spans, "spans")
        ),
        "left",
    )
    result = annotated.withColumn(
        "cut", remove_spans_udf(packed_utf8(text_col), "spans")
    ).selectExpr(
        ROW,
        "cut.n_words",
        "string(cut.kept) AS kept_text",
        "cut.removed AS removed_spans",
    )
    return unpack_rows(result, "n_words", "kept_text", "removed_spans")


def find_repeated_edges(walks: DataFrame) -> DataFrame:
    """Return each repeated ``kmer`` with its count (``copies``), ``successor`` and minimum ``address``.

    ``successor`` is null unless all occurrences share it. Addresses number the k-mers along the walks, and ``walk`` is
    the walk containing the minimum address. ``walks`` must be checkpointed so that task retries assign the same ids.
    """
    row_id = monotonically_increasing_id()
    transitions = inline(arrays_zip("kmers", F.slice("kmers", 2, size("kmers")))).alias(
        "kmer", "next"
    )
    # The last k-mer of a walk points to itself. No edge can always be its own successor, so this counts as a branch.
    return (
        walks.withColumn("walk", row_id)
        .select("walk", transitions)
        .withColumns({"address": row_id, "next": coalesce("next", "kmer")})
        .groupBy("kmer")
        .agg(
            count("*").alias("copies"),
            expr(
                "if(min(next) = max(next), nullif(min(next), kmer), NULL) AS successor"
            ),
            F.min("walk").alias("walk"),
            F.min("address").alias("address"),
        )
        .filter("copies > 1")
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``kmer`` and the length (``n_edges``) of each maximal non-branching path.

    An edge is merged with its successor if their counts match, since no walk can then enter or leave between them. Such
    edges have consecutive addresses, so a path's length follows from its first and last edge.
    """
    position_expr = "struct(walk, address)"
    incoming_edges = edges.filter("successor IS NOT NULL").selectExpr(
        "successor AS kmer", "copies", f"{position_expr} AS came_from"
    )
    endpoints = (
        edges.join(incoming_edges, ["kmer", "copies"], "full")
        .withColumn("place", expr(f"if(address IS NULL, came_from, {position_expr})"))
        .selectExpr(
            "kmer",
            "place.*",
            "came_from IS NULL AS opens",
            "successor IS NULL AS closes",
        )
        .filter("opens OR closes")
    )
    walk_window = Window.partitionBy("walk").orderBy("address", "closes")
    last_address = when(col("closes"), col("address")).otherwise(
        lead("address").over(walk_window)
    )
    return (
        endpoints.withColumn("last", last_address)
        .filter("opens")
        .selectExpr("kmer", "int(last - address + 1) AS n_edges")
    )


def verify_spans(bodies: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the spans whose words in the source document match those of at least one other span."""
    candidates = join_documents(
        bodies.select(*KEY, "body"),
        checkpoint_and_clean_shuffles(collect_spans_by_document(spans, "spans")),
    )
    span_digests = checkpoint_and_clean_shuffles(
        candidates.mapInArrow(
            digest_spans, "doc long, variant long, start int, end int, digest binary"
        )
    )
    unmatched_digests = (
        span_digests.groupBy("digest").count().filter("count = 1").select("digest")
    )
    return span_digests.join(
        checkpoint_and_clean_shuffles(unmatched_digests), "digest", "left_anti"
    )


def _find_path_spans(walks: DataFrame, paths: DataFrame, k: int) -> DataFrame:
    """Return the word span of each path occurrence. AQE handles join skew when a path appears in many walks."""
    kmer_positions = walks.select(
        *KEY, "start", posexplode("kmers").alias("step", "kmer")
    )
    path_starts = kmer_positions.selectExpr(*KEY, "start + step AS start", "kmer").join(
        paths.hint("shuffle_hash"), "kmer"
    )
    return path_starts.selectExpr(*KEY, "start", f"start + n_edges + {k - 1} AS end")
