"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints are within Hamming distance r only if flipping up to ceil(r / 2) bits in each can make them equal. Each
distinct fingerprint therefore emits all such variants (2,081 for r = 4). The variants are shuffled, and fingerprints
that share one are verified and linked. The search is exact.

Variants are partitioned by *cell*, a linear hash of their bits. A fingerprint's variants fall into few cells and can be
regenerated after the shuffle, so only one row per fingerprint and cell is shuffled: 56 rows instead of 2,081 for a
small corpus, and about 400 for the largest. Fingerprints are deduplicated first, and the number that share a variant is
bounded by the size of the Hamming ball, so no group of documents can cause partition skew.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from plumbline.llm.components import connected_components, rename
from plumbline.llm.frames import (
    KEY,
    pack_documents,
    unpack_rows,
    checkpoint_and_clean_shuffles,
)
from plumbline.llm.kernels.hamming import HammingBall, fingerprint
from plumbline.session import get_shuffle_parallelism

# Target number of variants per cell and per task. The cell and task counts scale to match.
CELL_VARIANTS = 1 << 19
TASK_VARIANTS = 1 << 28
MIN_CELL_BITS = 10


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) for each input row.

    Text is split on ASCII whitespace, and A-Z is lowercased. The XXH64 hash of every shingle in the text contributes to
    the fingerprint, including repeats; a text shorter than a shingle counts as one shingle. Fingerprints within Hamming
    distance ``max_distance`` are linked, and each connected component is a group.

    Null or empty text has fingerprint 0 and is linked like any other. Tied bits are set to 0. Rows with a null id are
    linked but never supply the group id, so a group with only null ids has a null ``component_id``. Identical rows are
    treated as duplicates.
    """
    members = _assign_groups(
        pack_documents(docs, id_col, text_col), shingle_words, max_distance
    )
    component_ids = checkpoint_and_clean_shuffles(
        members.groupBy("label").agg(F.min("id").alias("component_id"))
    )
    return members.join(component_ids, "label").select(
        col("id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Keep exactly one unchanged row per ``near_duplicate_groups`` group: the one with the lowest id, nulls last."""
    texts = pack_documents(docs, id_col, text_col)
    min_keys = (
        _assign_groups(texts, shingle_words, max_distance)
        .groupBy("label")
        .agg(F.min(struct(*KEY)).alias("first"))
    )
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy("id"))
    deduplicated = (
        texts.drop("body").withColumn("repeat", row_number).filter("repeat = 1")
    )
    return unpack_rows(
        deduplicated.join(
            min_keys.select("first.*").hint("shuffle_hash"), KEY, "left_semi"
        )
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all ``fingerprint`` pairs within ``max_distance``."""
    distinct = checkpoint_and_clean_shuffles(
        fingerprints.select("fingerprint").distinct()
    )
    n_variants = distinct.count() * sum(
        math.comb(64, n_flips) for n_flips in range((max_distance + 1) // 2 + 1)
    )
    ball = HammingBall(
        max_distance, max(MIN_CELL_BITS, (n_variants // CELL_VARIANTS).bit_length())
    )
    # Packed rows are small but expensive to process, so Spark must not size the partitions by bytes.
    n_partitions = max(
        get_shuffle_parallelism(fingerprints.sparkSession),
        math.ceil(n_variants / TASK_VARIANTS),
    )
    return (
        distinct.repartition(n_partitions, "fingerprint")
        .mapInArrow(ball.emit, "cell long, fingerprint long")
        .repartition(n_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(ball.collide, "a long, b long")
    )


def _assign_groups(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``id``, key, ``fingerprint`` and connected component ``label``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive, and max_distance must not be negative"
        )

    @arrow_udf("long")
    def simhash_udf(bodies):
        return pa.array(
            [fingerprint(body.as_py(), shingle_words) for body in bodies], pa.int64()
        )

    fingerprints = checkpoint_and_clean_shuffles(
        texts.select("id", *KEY, simhash_udf("body").alias("fingerprint"))
    )
    labels = connected_components(find_near_duplicate_edges(fingerprints, max_distance))
    return checkpoint_and_clean_shuffles(
        rename(fingerprints.withColumn("label", col("fingerprint")), "label", labels)
    )
