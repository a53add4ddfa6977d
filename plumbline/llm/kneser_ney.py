"""Interpolated Kneser-Ney bigram models of ordinary and toxic text, with shared backoff counts.

A ``distinctive`` bigram is discounted by ``discount`` and adds one to its word's continuation count; any other bigram
adds its full count (Siivola et al. 2007). Likewise, a distinctive word is discounted by ``discount`` and any other word
by its full count. The discounted mass of both classes is pooled into one backoff distribution, so n-grams too rare to
discriminate between the classes add no noise to the likelihood ratio.

Both models are stored in one table, which can be arbitrarily large. In backoff form a log-likelihood is a sum over a
text's words and bigrams, so frequent n-grams can use a broadcast lookup and the rest a join.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from plumbline.llm.frames import (
    ROW,
    broadcast_object,
    packed_utf8,
    checkpoint_and_clean_shuffles,
)
from plumbline.llm.kernels.expressions import (
    CLASSES,
    BLOOM_FILTER_BITS,
    WORD_BITS,
    BloomFilter,
    WeightLookup,
)
from plumbline.operators.frames import explode_records

# Maximum number of n-grams to broadcast, at 24 bytes each. Affects only the query plan, not the result.
BROADCAST_EXPRESSIONS = 1_000_000

IS_WORD = f"shiftright(expression, {WORD_BITS}) = 0"


@dataclass(frozen=True)
class KneserNeyPair:
    """The fitted ordinary and toxic models. ``terms`` has one row per n-gram (``expression``), with its count ``n``.

    For each class, ``log P(word | previous)`` is the sum of four terms: the class's ``unknown``, the previous word's
    ``backoff_<class>``, and the ``gain_<class>`` of the word and of the bigram. Terms missing from the table are 0.
    """

    terms: DataFrame
    unknown: Mapping[str, float]


def estimate(
    counts: DataFrame,
    n_tokens: Mapping[str, int],
    discount: float,
    min_word_share: float,
) -> KneserNeyPair:
    """Fit both models by smoothing the ``n_<class>`` counts of all words and of the ``distinctive`` bigrams.

    Words with a relative frequency below ``min_word_share`` that appear in no distinctive n-gram are mapped to a single
    unknown word. This raises both likelihoods by the same factor, so their ratio is unchanged.
    """
    bigrams = counts.filter(f"distinctive AND NOT {IS_WORD}").withColumns(
        {
            "previous": shiftrightunsigned("expression", WORD_BITS),
            "word": col("expression").bitwiseAND((1 << WORD_BITS) - 1),
            **_per_class(discounted=f"greatest(n_$ - {discount}D, 0)"),
        }
    )
    words = checkpoint_and_clean_shuffles(
        _continuation_counts(
            counts.filter(IS_WORD),
            bigrams,
            discount,
            min_word_share * sum(n_tokens.values()),
        )
    )
    words, unknown_probs = _with_backoff_probabilities(words, n_tokens)

    word_terms = words.withColumns(
        _per_class(
            gain="ln(chance_$ / unknown_$)", backoff="ln(left_$ / greatest(n_$, 1))"
        )
    )
    bigram_terms = (
        bigrams.join(
            words.selectExpr("expression AS previous", *_names("left")), "previous"
        )
        .join(words.selectExpr("expression AS word", *_names("chance")), "word")
        .withColumns(
            _per_class(gain="log1p(discounted_$ / (left_$ * chance_$))", backoff="0D")
        )
    )
    columns = ["expression", "n_ordinary + n_toxic AS n", *_names("gain", "backoff")]
    terms = checkpoint_and_clean_shuffles(
        word_terms.selectExpr(*columns).union(bigram_terms.selectExpr(*columns))
    )
    return KneserNeyPair(
        terms,
        {class_name: math.log(prob) for class_name, prob in unknown_probs.items()},
    )


def log_likelihoods(rows: DataFrame, text_col: str, models: KneserNeyPair) -> DataFrame:
    """Return each packed row with its ``n_words`` and mean log-probability per token, ``<class>_log_likelihood``."""
    weights = models.terms.selectExpr(
        "expression", "n", *[f"gain_{c} + backoff_{c} AS {c}" for c in CLASSES]
    )
    broadcast_weights = weights
    fits_in_broadcast = weights.count() <= BROADCAST_EXPRESSIONS
    if not fits_in_broadcast:
        broadcast_weights = checkpoint_and_clean_shuffles(
            weights.orderBy(desc("n"), "expression").limit(BROADCAST_EXPRESSIONS)
        )
    lookup = broadcast_object(
        rows.sparkSession, WeightLookup(broadcast_weights.drop("n").toArrow())
    )

    @arrow_udf("n_tokens long, ordinary double, toxic double")
    def sum_weights(bodies):
        return lookup.value.add_up(bodies)

    body = packed_utf8(text_col)
    sums = rows.withColumn("sums", sum_weights(body)).select(ROW, "sums.*")
    if not fits_in_broadcast:
        sums = _add_joined_weights(
            sums,
            body,
            checkpoint_and_clean_shuffles(
                weights.join(broadcast_weights, "expression", "left_anti")
            ),
        )
    means = [
        (col(c) / col("n_tokens") + models.unknown[c]).alias(f"{c}_log_likelihood")
        for c in CLASSES
    ]
    return sums.select(ROW, expr("n_tokens - 1 AS n_words"), *means)


def _continuation_counts(
    words: DataFrame, bigrams: DataFrame, discount: float, min_count: float
) -> DataFrame:
    """Compute the backoff mass (``left``) and continuation counts (``own`` and ``pooled``) per word and class."""
    as_context = {
        "expression": col("previous"),
        **_per_class(taken="discounted_$", repeats="0L"),
    }
    as_continuation = {
        "expression": col("word"),
        **_per_class(taken="0D", repeats="greatest(n_$ - 1, 0)"),
    }
    bigram_totals = (
        bigrams.select(explode_records([as_context, as_continuation]))
        .groupBy("expression")
        .agg(*_sum_columns("taken", "repeats"))
    )
    return (
        words.join(bigram_totals, "expression", "left")
        .filter(
            f"distinctive OR taken_toxic IS NOT NULL OR n_ordinary + n_toxic >= {min_count}D"
        )
        .fillna(0)
        .withColumns(
            _per_class(
                own=f"if(distinctive, greatest(n_$ - repeats_$ - {discount}D, 0), 0)"
            )
        )
        .withColumns(
            _per_class(
                left="greatest(n_$, 1) - taken_$", pooled="n_$ - repeats_$ - own_$"
            )
        )
        .select("expression", *_names("n", "left", "own", "pooled"))
    )


def _with_backoff_probabilities(
    words: DataFrame, n_tokens: Mapping[str, int]
) -> tuple[DataFrame, dict[str, float]]:
    """Add the backoff probability of each word (``chance``) and of the ``unknown`` word. Also return the latter."""
    totals = words.agg(*_sum_columns("n", "own", "pooled")).fillna(0).first()
    # A pseudocount of one reserves probability mass for unseen words.
    n_unknown = {c: n_tokens[c] - totals[f"n_{c}"] + 1 for c in CLASSES}
    pooled = {c: totals[f"pooled_{c}"] + n_unknown[c] for c in CLASSES}
    unknown_probs, prob_columns = {}, {}
    for c in CLASSES:
        pool_share = pooled[c] / sum(pooled.values())
        mass = pooled[c] + totals[f"own_{c}"]
        unknown_probs[c] = pool_share * sum(n_unknown.values()) / mass
        prob_columns[f"chance_{c}"] = (
            col(f"own_{c}") + pool_share * expr("pooled_ordinary + pooled_toxic")
        ) / mass
        prob_columns[f"unknown_{c}"] = lit(unknown_probs[c])
    return words.withColumns(prob_columns), unknown_probs


def _add_joined_weights(sums: DataFrame, body: Column, weights: DataFrame) -> DataFrame:
    """Add the weights that were not broadcast. Only n-grams that pass a fixed-size Bloom filter are shuffled."""
    bloom_blocks = (
        weights.selectExpr(f"int(pmod(expression, {BLOOM_FILTER_BITS})) AS bit")
        .groupBy(expr("bit DIV 64 AS block"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
    )
    bloom_filter = broadcast_object(
        sums.sparkSession, BloomFilter(bloom_blocks.toArrow())
    )

    def extract_candidate_ngrams(batches):
        return bloom_filter.value.sift(batches)

    sums_with_id = checkpoint_and_clean_shuffles(
        sums.withColumn("serial", monotonically_increasing_id())
    )
    joined_sums = (
        sums_with_id.select("serial", body.alias("body"))
        .mapInArrow(extract_candidate_ngrams, "serial long, expression long")
        .join(weights, "expression")
        .groupBy("serial")
        .agg(*[F.sum(c).alias(f"more_{c}") for c in CLASSES])
    )
    total_columns = {c: expr(f"{c} + coalesce(more_{c}, 0)") for c in CLASSES}
    return sums_with_id.join(
        joined_sums.hint("shuffle_hash"), "serial", "left"
    ).withColumns(total_columns)


def _per_class(**templates: str) -> dict[str, Column]:
    """Expand each SQL template into one ``<name>_<class>`` column per class, substituting the class name for ``$``."""
    return {
        f"{name}_{c}": expr(template.replace("$", c))
        for name, template in templates.items()
        for c in CLASSES
    }


def _names(*prefixes: str) -> list[str]:
    return [f"{prefix}_{c}" for prefix in prefixes for c in CLASSES]


def _sum_columns(*prefixes: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in _names(*prefixes)]
