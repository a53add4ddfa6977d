import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from plumbline.llm import kneser_ney
from plumbline.llm.kernels.expressions import (
    BOUNDARY,
    CLASSES,
    count_expressions,
    tokenize,
)
from plumbline.llm.queries import LABELS, toxicity_scores
from plumbline.llm.toxicity import fit_toxicity_model, score_toxicity
from plumbline.operators.frames import create_local_df
from tests import brute_force
from tests.llm.corpus import (
    INSULTS,
    as_if_large,
    assert_columns_preserved,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import index_by_key, to_records, sample_dir


def tokenize_texts(*texts: str) -> list[int]:
    return tokenize(pa.array([text.encode() for text in texts])).tolist()


def train_and_score(
    spark, texts: list[str], labels: list[int], **fit_options
) -> np.ndarray:
    """Train on the first `len(labels)` texts and return toxicity scores for the rest."""
    docs_df = documents(spark, texts)
    labels_df = create_local_df(spark, enumerate(labels), "doc_id bigint, toxic int")
    rows = index_by_key(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df, **fit_options)),
        "doc_id",
    )
    return np.array(
        [rows[doc_id]["toxicity"] for doc_id in range(len(labels), len(texts))]
    )


def reference_likelihood_ratios(
    texts: list[str], labels: list[int], min_evidence: float
) -> list[float]:
    """Return the per-token log-likelihood ratio (toxic minus ordinary) for every text.

    The class models are fitted on the first `len(labels)` texts, using their full vocabulary.
    """
    discount, classes = 0.75, (0, 1)
    bigrams_by_doc = [list(pairwise(["|", *text.split(), "|"])) for text in texts]
    counts = [Counter(), Counter()]
    doc_freqs = [Counter(), Counter()]
    n_tokens = [0, 0]
    for doc, label in zip(bigrams_by_doc, labels, strict=False):
        ngrams = doc + [word for _, word in doc]
        counts[label].update(ngrams)
        doc_freqs[label].update(set(ngrams))
        n_tokens[label] += len(doc)

    def is_distinctive(ngram) -> bool:
        observed = [doc_freqs[c][ngram] for c in classes]
        g_statistic = 2 * sum(
            n * math.log(n / sum(observed) * sum(n_tokens) / n_tokens[c])
            for c, n in enumerate(observed)
            if n
        )
        return g_statistic >= min_evidence

    vocab = {*counts[0], *counts[1]}
    words = [word for word in vocab if isinstance(word, str)]
    selected_bigrams = [
        bigram
        for bigram in vocab
        if isinstance(bigram, tuple) and is_distinctive(bigram)
    ]
    class_mass = [{None: 0}, {None: 0}]
    pooled_mass = [{None: 1}, {None: 1}]
    for c in classes:
        for word in words:
            continuations = counts[c][word] - sum(
                max(counts[c][bigram] - 1, 0)
                for bigram in selected_bigrams
                if bigram[1] == word
            )
            class_mass[c][word] = max(continuations - discount, 0) * is_distinctive(
                word
            )
            pooled_mass[c][word] = continuations - class_mass[c][word]
    class_totals, pooled_totals = (
        [sum(mass[c].values()) for c in classes] for mass in (class_mass, pooled_mass)
    )

    def get_prob(c: int, context: str, word: str) -> float:
        bigram_probs = {
            b: max(counts[c][a, b] - discount, 0) / max(counts[c][a], 1)
            for a, b in selected_bigrams
            if a == context
        }
        word = word if word in vocab else None
        pooled_prob = (pooled_mass[0][word] + pooled_mass[1][word]) / sum(pooled_totals)
        unigram_prob = (class_mass[c][word] + pooled_totals[c] * pooled_prob) / (
            class_totals[c] + pooled_totals[c]
        )
        return (
            bigram_probs.get(word, 0) + (1 - sum(bigram_probs.values())) * unigram_prob
        )

    return [
        np.mean(
            [math.log(get_prob(1, *bigram) / get_prob(0, *bigram)) for bigram in doc]
        )
        for doc in bigrams_by_doc
    ]


def test_tokenize_ignores_case_and_punctuation():
    assert tokenize_texts("Été, DOLT!!", "", "...") == [
        *tokenize_texts("été dolt"),
        BOUNDARY,
        BOUNDARY,
    ]
    assert len(set(tokenize_texts("ab ba a b aab"))) == 6


def test_counts_ngram_term_and_document_frequencies():
    _, a, b, _ = tokenize_texts("a b")
    batch = pa.record_batch(
        {"body": [b"a b a b", b"a b", b"b a"], "toxic": [True, False, False]}
    )
    rows = index_by_key(pa.Table.from_batches(count_expressions([batch])), "expression")
    bigram_key = int((np.array([a]) << 32 | b)[0])
    assert list(rows[a].values())[1:] == [2, 2, 2, 1]
    assert list(rows[bigram_key].values())[1:] == [1, 2, 1, 1]


def test_kneser_ney_probabilities_match_hand_computed_values(spark):
    you, dolt, fine, unknown = 2, 3, 4, 5
    ngram_counts = {
        "expression": [you, dolt, fine, you << 32 | dolt],
        "n_ordinary": [5, 0, 4, 0],
        "n_toxic": [4, 5, 1, 3],
        "distinctive": [False, True, False, True],
    }
    models = kneser_ney.estimate(
        spark.createDataFrame(pa.table(ngram_counts)),
        dict.fromkeys(CLASSES, 10),
        0.5,
        0.0,
    )
    terms = index_by_key(models.terms, "expression")

    def get_probs(context: int, word: int) -> np.ndarray:
        lookups = [("backoff", context), ("gain", word), ("gain", context << 32 | word)]
        log_weights = [
            sum(
                terms[key][f"{prefix}_{name}"]
                for prefix, key in lookups
                if key in terms
            )
            for name in CLASSES
        ]
        return np.exp(np.add(log_weights, [models.unknown[name] for name in CLASSES]))

    # "dolt" has 3 of the 9 toxic continuations, or 2.5 after discounting. The toxic class contributes 6.5 of the 17.5 pooled mass.
    pooled_prob = 0.5 / 17.5
    unigram_prob = (2.5 + 6.5 * pooled_prob) / 9
    assert get_probs(fine, dolt) == approx([pooled_prob, unigram_prob])
    assert get_probs(you, dolt) == approx(
        [pooled_prob, 2.5 / 4 + 1.5 / 4 * unigram_prob]
    )
    for context in (you, dolt, unknown):
        total = sum(get_probs(context, word) for word in (you, dolt, fine, unknown))
        assert total == approx([1, 1])


@pytest.mark.parametrize("broadcast", [0, 20, 10_000])
def test_likelihood_ratios_match_full_model_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(kneser_ney, "BROADCAST_EXPRESSIONS", broadcast)
    rng = Random(4)
    labels = [int(doc_id % 4 == 0) for doc_id in range(60)]
    texts = [
        f"{random_text(rng, 30)} {f'you {rng.choice(INSULTS)}' * toxic}"
        for toxic in [*labels, 0, 1]
    ]
    texts += ["", "never seen", "you dolt " * 500, texts[-1]]
    docs_df = documents(spark, texts)
    labels_df = create_local_df(spark, enumerate(labels), "doc_id bigint, toxic int")

    model = fit_toxicity_model(
        docs_df, labels_df, min_evidence=2.0, min_word_share=0.01
    )
    rows = index_by_key(score_toxicity(docs_df, model), "doc_id")

    ratios = [
        row["toxic_log_likelihood"] - row["ordinary_log_likelihood"]
        for _, row in sorted(rows.items())
    ]
    assert ratios == approx(reference_likelihood_ratios(texts, labels, 2.0))


def test_classifies_unseen_texts_regardless_of_length(spark):
    rng = Random(2)

    def make_text(n_words: int, toxic: int) -> str:
        return " ".join(
            f"{random_text(rng, 39)} {rng.choice(INSULTS) * toxic}"
            for _ in range(n_words // 40)
        )

    labels = [int(doc_id % 5 == 0) for doc_id in range(300)]
    holdout_cases = [
        (n_words, toxic) for n_words in (40, 400, 40_000) for toxic in (0, 1)
    ]
    texts = [make_text(160, toxic) for toxic in labels] + [
        make_text(*case) for case in holdout_cases
    ]
    with as_if_large(spark):
        scores = train_and_score(spark, texts, labels)
    assert (scores >= 0.5).tolist() == [bool(toxic) for _, toxic in holdout_cases]


def test_learns_toxic_bigram_of_benign_words_and_ignores_duplicates(spark):
    rng = Random(3)

    def make_text(phrase: str) -> str:
        return f"{random_text(rng, 20)} {phrase} {random_text(rng, 20)}"

    texts = (
        [make_text("drop dead") for _ in range(40)]
        + [make_text("dead drop") for _ in range(160)]
        + [make_text("teapot")] * 100
    )
    holdout_texts = [
        make_text("drop dead"),
        make_text("dead drop"),
        make_text("teapot"),
    ]
    scores = train_and_score(
        spark, texts + holdout_texts, [1] * 40 + [0] * 160 + [1] * 100
    )
    assert (scores >= 0.5).tolist() == [True, False, False]


def test_training_drops_duplicates_but_keeps_documents_sharing_a_passage(spark):
    rng = Random(5)
    passage = random_text(rng, 60)
    texts = [f"{random_text(rng, 40)} {passage}" for _ in range(50)]
    texts += [f"{text.upper()}!" for text in texts]
    labels_df = create_local_df(
        spark, enumerate(([1] * 10 + [0] * 40) * 2), "doc_id bigint, toxic int"
    )
    assert fit_toxicity_model(
        documents(spark, texts), labels_df
    ).prior_log_odds == approx(math.log(10.5 / 41))


@pytest.mark.parametrize("broadcast", [5, 10_000])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast):
    monkeypatch.setattr(kneser_ney, "BROADCAST_EXPRESSIONS", broadcast)
    edge_case_df = edge_case_documents(spark)
    label_rows = [
        (1, 1, 0),
        (5, 1, 0),
        (6, 1, 0),
        (6, 1, 1),
        (7, 1, None),
        (4, 1, 7),
        (None, 1, 1),
    ]
    model = fit_toxicity_model(
        edge_case_df, create_local_df(spark, label_rows, LABELS.schema)
    )
    rows = to_records(score_toxicity(edge_case_df, model))
    assert_columns_preserved(rows)
    assert len(rows) == 11 and all(0 <= row["toxicity"] <= 1 for row in rows)
    assert model.prior_log_odds == approx(math.log(1.5 / 3))
    assert [row["toxicity"] for row in rows if row["doc_id"] in (1, 2, 3)] == approx(
        [1 / 3] * 3
    )


@pytest.mark.parametrize("texts", [[], ["dolt", ""]])
def test_predicts_non_toxic_without_training_labels(spark, texts):
    assert (train_and_score(spark, texts, []) < 0.5).tolist() == [True] * len(texts)


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.1")
    holdout_pdf = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(LABELS.read(spark, data_dir), "doc_id")
        .toPandas()
    )
    # Some low-quality documents are labelled toxic but no longer contain an insult, so compute AUC on high-quality ones only.
    high_quality_pdf = holdout_pdf[holdout_pdf.quality == 1]
    assert (
        brute_force.auc(
            high_quality_pdf.score.to_numpy(), high_quality_pdf.toxic.to_numpy()
        )
        > 0.98
    )
    positive_rates = holdout_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9
