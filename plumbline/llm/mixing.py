"""Mix sources to target weights by Poisson resampling.

A source's *rate* is the expected number of copies of each document needed for the source to reach its target share of
the text. Each document's copy count is sampled from a Poisson distribution with that mean, by evaluating the inverse
CDF at a hash. Samples are independent, so large sources need no ranking and task retries are deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    size,
    xxhash64,
)

from plumbline.llm.distributions import poisson_cdf
from plumbline.llm.frames import (
    ROW,
    pack_rows,
    quoted_column,
    join_group_metadata,
    unpack_rows,
    text_or_empty,
)
from plumbline.operators.frames import join_null_safe, create_local_df
from plumbline.session import materialize, get_shuffle_parallelism

# Target bytes of text per output partition.
PART_BYTES = 256 << 20


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per ``source`` with its ``n_rows``, ``n_bytes``, ``target_share`` and sampling ``rate``.

    The expected size of the mixture is ``epochs`` times the UTF-8 bytes of the input. Shares are ``weights`` normalized
    over the sources that have text; unlisted sources get a share of 0. Without ``weights``, shares are proportional to
    source size raised to ``exponent``, which upsamples small sources. Null is treated as a regular source, and a source
    with no text has rate 0.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("epochs and weights must be finite and not negative")
    source_stats = docs.groupBy(
        quoted_column(source_col).cast("string").alias("source")
    ).agg(
        count("*").alias("n_rows"),
        F.sum(octet_length(text_or_empty(text_col))).alias("n_bytes"),
    )
    if weights is None:
        source_stats = source_stats.withColumn("weight", F.pow("n_bytes", exponent))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
        source_stats = join_null_safe(source_stats, weights_df, ["source"], "left")
    source_stats = materialize(
        source_stats.withColumn(
            "weight", expr("if(n_bytes > 0, coalesce(weight, 0), 0)")
        )
    )
    total_weight, total_bytes = source_stats.agg(
        F.sum("weight"), F.sum("n_bytes")
    ).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_bytes or 0)) / greatest("n_bytes", lit(1))
    return source_stats.select(
        "source", "n_rows", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, possibly zero, and shuffle all copies globally.

    ``rates`` comes from ``compute_source_rates``; documents from other sources are dropped. Adds the source's ``rate``,
    the document's ``n_copies``, a zero-based ``copy`` index, and the ``shuffle_key`` by which the result is sorted.

    Counts and order depend only on the seed, rate, id and text. Documents with a null id or with null or empty text are
    therefore sampled normally, and duplicate rows each get the same count.
    """
    doc_hash = xxhash64(lit(seed), quoted_column(id_col), text_or_empty(text_col))
    rows = pack_rows(
        docs, source=quoted_column(source_col).cast("string"), identity=doc_hash
    )
    with_draws = join_group_metadata(
        rows, _inverse_cdf_tables(rates), "source"
    ).withColumn("draw", _hash_to_uniform(col("identity")))
    n_copies = col("fewest") + size(F.filter("steps", lambda cdf: cdf <= col("draw")))
    copies = (
        with_draws.select(ROW, "identity", "rate", n_copies.alias("n_copies"))
        .withColumn(
            "copy", explode(expr("if(n_copies > 0, sequence(0, n_copies - 1), NULL)"))
        )
        .withColumn("shuffle_key", shiftrightunsigned(xxhash64("identity", "copy"), 1))
    )
    # The keys are uniform, so equal-width range partitions give a global sort without orderBy's sampling pass.
    expected_bytes = rates.agg(expr("sum(rate * n_bytes)")).first()[0] or 0
    n_partitions = max(
        get_shuffle_parallelism(docs.sparkSession),
        math.ceil(expected_bytes / PART_BYTES),
    )
    partition_id = expr(
        f"int(shiftright(shuffle_key, 32) * {n_partitions} DIV {1 << 31})"
    )
    mixed = unpack_rows(copies, "rate", "n_copies", "copy", "shuffle_key")
    return mixed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _inverse_cdf_tables(rates: DataFrame) -> DataFrame:
    """Return each source's Poisson CDF values (``steps``), starting from the minimum copy count (``fewest``)."""
    return (
        poisson_cdf(rates, "source", col("rate"))
        .groupBy("source", "n_rows", "rate")
        .agg(
            F.min("k").alias("fewest"),
            collect_list(expr("if(cdf < 1, cdf, NULL)")).alias("steps"),
        )
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map the top 53 bits of a hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
