"""Toxicity classification with two Kneser-Ney language models, one trained on toxic text and one on ordinary text.

A document is toxic if its per-token likelihood is higher under the toxic model. Spark counts the unigrams and bigrams
of all labelled documents. An n-gram keeps per-class counts only if its frequency differs significantly between the
classes. All other n-grams, especially rare ones, are smoothed using backoff counts shared by both models.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exp,
    expr,
    log,
    row_number,
    when,
)

from plumbline.llm.frames import (
    KEY,
    broadcast_if_fits,
    pack_rows,
    pack_documents,
    quoted_column,
    unpack_rows,
    checkpoint_and_clean_shuffles,
)
from plumbline.llm.kernels.expressions import CLASSES, count_expressions, describe_texts
from plumbline.llm.kneser_ney import IS_WORD, KneserNeyPair, estimate, log_likelihoods

# Scores are normalized to this token count so that document length alone does not affect them.
NOMINAL_TOKENS = 200

_COUNT_COLUMNS = ("n_ordinary", "n_toxic", "docs_ordinary", "docs_toxic")


@dataclass(frozen=True)
class ToxicityModel:
    language_models: KneserNeyPair
    prior_log_odds: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    discount: float = 0.75,
    min_evidence: float = 10.83,
    min_word_share: float = 1e-5,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the model on the full text of all documents labelled 1 (toxic) or 0 (ordinary).

    ``min_evidence`` is the minimum G statistic for an n-gram to be distinctive; the default is the 0.1% significance
    level. All distinctive n-grams are retained, with no limit. Other words with a relative frequency below
    ``min_word_share`` map to a single unknown token, which does not affect scores.

    Texts with the same word sequence, ignoring case and punctuation, are deduplicated so that one document's rare words
    do not appear significant. Texts that differ in any word are all counted. Other labels and null ids are ignored, and
    a document with both labels is treated as toxic. Without toxic examples, nothing is classified as toxic.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie strictly between 0 and 1")
    texts = pack_documents(docs, id_col, text_col).select("id", *KEY, "body")
    typed_labels = labels.select(
        quoted_column(id_col).cast("long").alias("id"),
        quoted_column(label_col).cast("int").alias("label"),
    )
    doc_labels = (
        typed_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(expr("max(label) = 1 AS toxic"))
    )
    examples = checkpoint_and_clean_shuffles(
        _deduplicate_examples(
            texts.join(
                broadcast_if_fits(checkpoint_and_clean_shuffles(doc_labels)), "id"
            )
        )
    )

    n_docs, n_tokens = [0, 0], [0, 0]
    for is_toxic, doc_count, token_count in (
        examples.groupBy("toxic").agg(count("*"), F.sum("n_tokens")).collect()
    ):
        n_docs[is_toxic], n_tokens[is_toxic] = doc_count, token_count

    ngram_counts = checkpoint_and_clean_shuffles(
        examples.select("body", "toxic")
        .mapInArrow(
            count_expressions,
            ", ".join(["expression long", *(f"{name} int" for name in _COUNT_COLUMNS)]),
        )
        .groupBy("expression")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .withColumn(
            "distinctive",
            _g_statistic(n_tokens[True] / max(sum(n_tokens), 1)) >= min_evidence,
        )
        .filter(f"distinctive OR {IS_WORD}")
        .select("expression", "n_ordinary", "n_toxic", "distinctive")
    )
    language_models = estimate(
        ngram_counts,
        dict(zip(CLASSES, n_tokens, strict=True)),
        discount,
        min_word_share,
    )
    return ToxicityModel(
        language_models, math.log((n_docs[True] + 0.5) / (n_docs[False] + 1))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the full text's mean per-token log-likelihood under each class, and a ``toxicity`` score from 0 to 1.

    The score is the toxic class posterior for a text of ``NOMINAL_TOKENS`` tokens with these means. It depends only on
    the text, so duplicate rows get the same score. Text that is null, empty or has no words gets the prior.
    """
    log_likelihood_ratio = expr(
        "if(n_words > 0, toxic_log_likelihood - ordinary_log_likelihood, 0)"
    )
    toxicity = 1 / (
        1 + exp(-(model.prior_log_odds + NOMINAL_TOKENS * log_likelihood_ratio))
    )
    scored = log_likelihoods(
        pack_rows(docs), text_col, model.language_models
    ).withColumn("toxicity", toxicity)
    return unpack_rows(
        scored, "ordinary_log_likelihood", "toxic_log_likelihood", "toxicity"
    )


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate by word sequence and label, returning the first document's ``body``, label and ``n_tokens``."""

    @arrow_udf("n_tokens long, digest binary")
    def describe_texts_udf(bodies):
        return describe_texts(bodies)

    rank = row_number().over(Window.partitionBy("digest", "toxic").orderBy(*KEY))
    with_digests = labelled.withColumn(
        "description", describe_texts_udf("body")
    ).select("*", "description.*")
    return (
        with_digests.withColumn("rank", rank)
        .filter("rank = 1")
        .select("body", "toxic", "n_tokens")
    )


def _g_statistic(toxic_share: float) -> Column:
    """Compute the G statistic of an n-gram's per-class document counts against each class's share of all tokens."""
    terms = []
    for name, share in (
        ("docs_ordinary", 1 - toxic_share),
        ("docs_toxic", toxic_share),
    ):
        observed = col(name)
        expected = expr("docs_ordinary + docs_toxic") * share
        terms.append(
            when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
        )
    return 2 * (terms[0] + terms[1])
