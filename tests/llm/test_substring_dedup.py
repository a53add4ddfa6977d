from collections import Counter
from random import Random

import pytest

from plumbline.llm.frames import pack_documents
from plumbline.llm.queries import repeated_passages_report
from plumbline.llm.queries_sql import REPEATED_PASSAGES_REPORT
from plumbline.llm.substring_dedup import (
    compact_paths,
    remove_repeated_passages,
    find_repeated_edges,
    verify_spans,
)
from plumbline.operators.frames import create_local_df
from tests.llm.corpus import (
    as_if_large,
    assert_columns_preserved,
    documents,
    edge_case_documents,
)
from tests.support import assert_same_rows, index_by_key, to_records, run_sql


def reference_dedup(texts: list[str], min_words: int) -> list[str]:
    tokenized = [text.split() for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduped_texts = []
    for words, ngrams in zip(tokenized, ngrams_by_doc, strict=True):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(min_words)
        }
        deduped_texts.append(
            " ".join(word for i, word in enumerate(words) if i not in removed_positions)
        )
    return deduped_texts


def run_dedup(spark, texts: list[str], min_words: int) -> list[str]:
    rows = index_by_key(
        remove_repeated_passages(documents(spark, texts), min_words=min_words), "doc_id"
    )
    return [rows[doc_id]["kept_text"] for doc_id in range(len(rows))]


def test_compact_paths_splits_where_walks_merge_or_diverge(spark):
    long_walk = list(range(100, 5100))
    walks = [
        [1, 2, 3, 4, 5, 6],
        [1, 2, 3, 4, 5, 7],
        [9, 3, 4],
        [20, 20, 20],
        [30, 31, 30, 31],
        long_walk,
        long_walk,
    ]
    kmers_df = (
        create_local_df(spark, [(walk,) for walk in walks], "kmers array<bigint>")
        .repartition(3)
        .checkpoint()
    )
    assert dict(compact_paths(find_repeated_edges(kmers_df)).collect()) == {
        1: 2,
        3: 2,
        5: 1,
        20: 1,
        30: 2,
        100: 5000,
    }


def test_verify_spans_drops_candidates_without_a_duplicate(spark):
    packed_df = pack_documents(
        documents(spark, ["a b\nc d", "a  b c e", "a b x d"]), "doc_id", "text"
    )
    candidates_df = packed_df.selectExpr("doc", "variant", "0 AS start", "3 AS end")
    assert sorted(
        row.doc for row in verify_spans(packed_df, candidates_df).collect()
    ) == [0, 1]


@pytest.mark.parametrize("size", [1, 8, 35])
def test_matches_reference_with_branches_cycles_and_shared_passages(spark, size):
    rng = Random(7)

    def make_noise(length: int) -> list[str]:
        return rng.choices(["a", "A", "é"], k=length)

    passages = [make_noise(length) for length in (size - 1, size, 4 * size)] + [
        ["x"] * 3 * size,
        ["x", "y", "z"] * size,
    ]
    tokenized = [
        make_noise(rng.randrange(30))
        + rng.choice(passages)[rng.choice([0, 0, 5]) :]
        + make_noise(rng.randrange(30))
        for _ in range(150)
    ]
    tokenized += [
        *rng.choices(tokenized, k=20),
        [],
        ["q"] * size,
        ["r"] * (size + 1),
        *[["s"] * (size - 1)] * 2,
    ]
    texts = [rng.choice([" ", "\t\n"]).join(words) for words in tokenized]
    with as_if_large(spark):
        assert run_dedup(spark, texts, size) == reference_dedup(texts, size)


def test_removes_words_only_from_duplicated_edge_case_row(spark):
    rows = to_records(remove_repeated_passages(edge_case_documents(spark)))
    assert_columns_preserved(rows)
    assert len(rows) == 11
    for row in rows:
        words = (row["text"] or "").encode().split()
        expected = (
            ("", [{"start": 0, "end": 80}])
            if row["doc_id"] == 6
            else (b" ".join(words).decode(), [])
        )
        assert (row["n_words"], row["kept_text"], row["removed_spans"]) == (
            len(words),
            *expected,
        )


def test_handles_empty_input(spark):
    assert run_dedup(spark, [], 35) == []


def test_report_matches_reference_sql(spark, sample):
    assert_same_rows(
        repeated_passages_report(spark, sample),
        run_sql(REPEATED_PASSAGES_REPORT, sample),
    )
