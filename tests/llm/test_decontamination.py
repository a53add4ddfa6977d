import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm import decontamination
from plumbline.llm.decontamination import find_benchmark_leaks
from plumbline.llm.kernels import qgrams
from plumbline.llm.queries import BENCHMARK, DOCUMENTS, benchmark_leaks
from plumbline.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
)
from tests.support import index_by_key, explain_plan, to_records, run_sql


def prefix_edit_distances(passage: str, text: str) -> list[int]:
    """Return each passage prefix's minimum edit distance to any substring of the text, using the full DP table."""
    characters = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    min_distances = [0]
    for character in passage:
        costs = np.minimum(
            costs + 1, np.append(costs[0] + 1, costs[:-1] + (characters != character))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
        min_distances.append(costs.min())
    return min_distances


def min_edit_distance(passage: str, text: str) -> int:
    return prefix_edit_distances(passage, text)[-1]


def apply_random_edits(rng: Random, text: str, n_edits: int, alphabet: str) -> str:
    """Apply random edits, biased toward one edit type so that alignments drift far from the diagonal."""
    dominant_edit = rng.choice([(0, 1), (1, 0), (1, 1)])
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(text)), rng.choice(
            [dominant_edit, dominant_edit, (1, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def collect_leaks(spark, texts, items) -> list[list]:
    rows = index_by_key(
        find_benchmark_leaks(
            documents(spark, texts), create_local_df(spark, items, BENCHMARK.schema)
        ),
        "doc_id",
    )
    return [
        [tuple(leak.values()) for leak in rows[doc_id]["leaks"]]
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("alphabet", "q", "rate"),
    [("ab", 4, 0.2), ("abcd", 3, 0.3), ("abcdefghé", 8, 0.1), ("ab", 5, 0)],
)
def test_qgram_search_has_no_false_negatives_or_positives(
    monkeypatch, alphabet, q, rate
):
    for name, value in {
        "_STRETCH": 500,
        "_MAX_HITS": 300,
        "_ALIGNMENTS": 200,
        "_PORTION_BYTES": 3000,
    }.items():
        monkeypatch.setattr(qgrams, name, value)
    rng = Random(4)

    def random_string(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    items = [random_string(60, 20) for _ in range(7)] + ["a" * 40]
    sampled = rng.choices(items, k=100)
    mutated = [
        apply_random_edits(
            rng, item, rng.randint(0, int(len(item) * rate) + 3), alphabet
        )
        for item in sampled
    ]
    texts = [
        random_string(rng.choice([0, 90])) + item + random_string(3) for item in mutated
    ]
    index = qgrams.PassageIndex(
        range(len(items)), [item.encode() for item in items], q, rate, 60, 20
    )

    actual = index.search(pa.array([text.encode() for text in texts])).to_pylist()

    max_edits = [min(int(len(item) * rate), len(item) // q - 1) for item in items]
    distances = [[min_edit_distance(item, text) for item in items] for text in texts]
    expected = [
        {
            item_id: edits
            for item_id, edits in enumerate(row)
            if edits <= max_edits[item_id]
        }
        for row in distances
    ]
    assert [
        {leak["item_id"]: leak["edits"] for leak in leaks} for leaks in actual
    ] == expected
    assert 10 < sum(map(bool, expected)) < 100


@pytest.mark.parametrize("index_bytes", [1 << 19, 1500])
def test_detects_exact_fuzzy_and_partial_matches(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = Random(5)
    question = (
        "Which river flows through the capital of the smallest landlocked country?"
    )
    essay = " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(300))
    texts = [
        f"{random_text(rng, 50)} {question}",
        re.sub(" ", " ,\n", question.upper()),
        question.replace("river", "rivr").replace("smallest", "smalllest"),
        f"{random_text(rng, 9)} {essay[700:900]} {question}",
        question[:36],
        question[36:],
        essay[:50],
        essay[:100],
        random_text(rng, 500) + " yes",
    ]
    items = [
        (1, question),
        (1, question + "!"),
        (None, essay),
        (3, "yes"),
        (4, None),
        (5, ""),
    ]
    expected = [
        [(1, 0)],
        [(1, 0)],
        [(1, 2)],
        [(None, 0), (1, 0)],
        [],
        [],
        [],
        [(None, 0)],
        [],
    ]
    assert collect_leaks(spark, texts, items) == expected


@pytest.mark.parametrize("length", [64, 128])
def test_detects_excerpt_at_every_offset(spark, length):
    item = "".join(Random(6).choices("abcdefghijklmnop", k=700))
    texts = [item[start : start + length] for start in range(len(item) - length + 1)]
    assert collect_leaks(spark, texts, [(1, item)]) == [[(1, 0)]] * len(texts)


def test_detects_item_with_clustered_edits_at_any_position(spark):
    rng = Random(7)
    items = [
        (length, "".join(rng.choices("abcdefghijklmnop", k=length)))
        for length in (70, 100, 140, 190)
    ]
    # Synthetic test data: overwrite a contiguous 10% of each item.
    mutated = [
        (length, item[:pos] + "z" * (length // 10) + item[pos + length // 10 :])
        for length, item in items
        for pos in range(length - length // 10 + 1)
    ]
    actual = collect_leaks(spark, [text for _, text in mutated], items)
    assert [[item_id for item_id, _ in leaks] for leaks in actual] == [
        [item_id] for item_id, _ in mutated
    ]


@pytest.mark.parametrize(
    ("alphabet", "q", "rate"),
    [("ab", 3, 0.15), ("abcd", 3, 0.2), ("abcdefghé", 5, 0.1)],
)
def test_excerpt_search_matches_brute_force(monkeypatch, alphabet, q, rate):
    for name, value in {
        "_STRETCH": 500,
        "_MAX_HITS": 300,
        "_ALIGNMENTS": 50,
        "_PORTION_BYTES": 1000,
    }.items():
        monkeypatch.setattr(qgrams, name, value)
    rng, min_length = Random(8), 20
    item = "".join(rng.choices(alphabet, k=130))
    # Synthetic test data: excerpts with random typos.
    excerpts = [item[rng.randrange(110) :][: rng.randint(15, 70)] for _ in range(30)]
    texts = [
        apply_random_edits(
            rng, text, rng.randint(0, int(len(text) * rate) + 5), alphabet
        )
        for text in excerpts
    ]
    texts += ["".join(rng.choices(alphabet, k=length)) for length in range(10, 30)]

    def brute_force_min_edits(text: str) -> list[int]:
        passages = [
            item[start:][: int(len(text) / (1 - rate)) + 1]
            for start in range(len(item) - min_length + 1)
        ]
        candidates = (
            pair
            for passage in passages
            for pair in enumerate(prefix_edit_distances(passage, text))
        )
        return sorted(
            edits
            for length, edits in candidates
            if length >= min_length and edits <= int(length * rate)
        )[:1]

    index = qgrams.PassageIndex([1], [item.encode()], q, rate, min_length, min_length)
    actual = index.search(pa.array([text.encode() for text in texts])).to_pylist()

    assert [[leak["edits"] for leak in leaks] for leaks in actual] == list(
        map(brute_force_min_edits, texts)
    )
    assert 5 < sum(map(bool, actual)) < 40


def test_handles_edge_case_rows(spark):
    items = [(5, edge_case_rows()[4][1][-100:]), (6, edge_case_rows()[5][1])]
    rows = to_records(
        find_benchmark_leaks(
            edge_case_documents(spark), create_local_df(spark, items, BENCHMARK.schema)
        )
    )
    assert_columns_preserved(rows)
    assert len(rows) == 11
    assert sorted(
        (row["doc_id"], leak["item_id"]) for row in rows for leak in row["leaks"]
    ) == [(5, 5), (6, 6), (6, 6)]


def test_handles_empty_tables(spark):
    assert collect_leaks(spark, ["some text"], []) == [[]]
    assert collect_leaks(spark, [], [(1, "a question that is long enough")]) == []


def test_report_flags_verbatim_leaks(spark, sample):
    report = benchmark_leaks(spark, sample)
    exact_matches = run_sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
        sample,
    )
    assert (
        index_by_key(report.filter("contaminated"), "doc_id").keys()
        == index_by_key(exact_matches, "doc_id").keys()
    )


def test_does_not_shuffle_corpus(spark, sample):
    assert "Exchange" not in explain_plan(
        find_benchmark_leaks(
            DOCUMENTS.read(spark, sample), BENCHMARK.read(spark, sample)
        )
    )
