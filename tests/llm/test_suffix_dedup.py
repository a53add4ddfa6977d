from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import suffix_dedup
from plumbline.llm.kernels import anchors
from plumbline.llm.kernels.suffix_array import suffix_arrays
from plumbline.llm.kernels.symbols import byte_symbols
from plumbline.llm.queries import repeated_bytes_report
from plumbline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    as_if_large,
    assert_columns_preserved,
    documents,
    edge_case_documents,
    table,
)
from tests.support import index_by_key, to_records, run_sql, sample_dir

small_alphabet_texts = st.lists(
    st.lists(st.sampled_from(b"\x00aab\xff"), max_size=60).map(bytes),
    min_size=1,
    max_size=6,
)


def reference_dedup(texts: list[str], min_bytes: int) -> list[tuple[bytes, list[dict]]]:
    seen, results = set(), []
    for text in map(str.encode, texts):
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            is_duplicate[start : start + min_bytes] |= (
                text[start : start + min_bytes] in seen
            )
            seen.add(text[start : start + min_bytes])
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                np.frombuffer(text, np.uint8)[~is_duplicate].tobytes(),
                [{"start": a, "end": b} for a, b in spans],
            )
        )
    return results


def run_dedup(
    spark, texts: list[str], min_bytes: int
) -> list[tuple[bytes, list[dict]]]:
    rows = index_by_key(
        remove_repeated_bytes(documents(spark, texts), min_bytes=min_bytes), "doc_id"
    )
    return [
        (rows[doc_id]["kept_bytes"], rows[doc_id]["removed_spans"])
        for doc_id in range(len(rows))
    ]


@given(small_alphabet_texts)
@settings(max_examples=300, database=None, deadline=None)
def test_suffix_arrays_are_sorted(texts):
    symbols, offsets = byte_symbols(texts)
    expected = [
        sorted(range(len(text)), key=lambda start: text[start:]) for text in texts
    ]
    assert suffix_arrays(symbols, offsets).tolist() == [
        offsets[i] + pos for i, order in enumerate(expected) for pos in order
    ]


@given(small_alphabet_texts, st.integers(1, 5), st.integers(0, 7))
@settings(max_examples=300, database=None, deadline=None)
def test_identical_windows_map_to_runs_with_same_anchor(texts, ngram_size, extra_bytes):
    window_size = ngram_size + extra_bytes
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_CACHE_BLOCK", 16)
        runs = anchors.find_anchor_runs(*byte_symbols(texts), window_size, ngram_size)
    actual = [
        (doc_id, pos, anchor)
        for doc_id, start, end, anchor in zip(*runs, strict=True)
        for pos in range(start, end)
    ]
    expected_windows = [
        (doc_id, pos)
        for doc_id, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    ]
    assert [entry[:2] for entry in actual] == expected_windows
    anchor_counts = Counter(runs.anchor)
    anchor_by_content = {}
    for doc_id, pos, anchor in actual:
        content = texts[doc_id][pos : pos + window_size]
        assert content not in anchor_by_content or (
            anchor_by_content[content] == anchor and anchor_counts[anchor] > 1
        )
        anchor_by_content[content] = anchor


@pytest.mark.parametrize("size", [1, 12, 100])
def test_matches_reference_with_overlapping_periodic_and_frequent_passages(
    spark, monkeypatch, size
):
    monkeypatch.setattr(suffix_dedup, "BUCKET_SEGMENTS", 3)
    rng = Random(6)

    def make_noise(length: int) -> str:
        return "".join(rng.choices("abé", k=length))

    passages = [
        make_noise(length) for length in (size // 2, size - 1, size, 3 * size)
    ] + ["x" * 4 * size, "xyz" * size]
    texts = [
        make_noise(rng.randrange(90))
        + rng.choice(passages)
        + make_noise(rng.randrange(90))
        for _ in range(150)
    ]
    texts += [
        *rng.choices(texts, k=20),
        "",
        "q" * size,
        "r" * (size + 1),
        "s" * (size - 1),
        "s" * (size - 1),
    ]
    with as_if_large(spark):
        assert run_dedup(spark, texts, size) == reference_dedup(texts, size)


def test_edge_case_rows_are_unchanged(spark):
    rows = to_records(remove_repeated_bytes(edge_case_documents(spark)))
    assert_columns_preserved(rows)
    assert [row["kept_bytes"] for row in rows] == [
        (row["text"] or "").encode() for row in rows
    ]
    assert [row["removed_spans"] for row in rows] == [[]] * 11


def test_keeps_text_for_lowest_doc_id_with_nulls_last(spark):
    duplicates_df = table(
        spark,
        [(doc_id, "0123456789", "en", "web", 10) for doc_id in (None, 2**62, -5, -5)],
    )
    rows = to_records(remove_repeated_bytes(duplicates_df, min_bytes=10))
    assert [row["doc_id"] for row in rows if row["kept_bytes"]] == [-5, -5]


def test_handles_empty_input(spark):
    assert run_dedup(spark, [], 100) == []


def test_report_matches_reference(spark):
    data_dir = sample_dir("sf0.001")
    docs = to_records(run_sql("FROM documents ORDER BY doc_id", data_dir))
    report = index_by_key(repeated_bytes_report(spark, data_dir), "doc_id")
    for doc, (kept_bytes, spans) in zip(
        docs, reference_dedup([doc["text"] for doc in docs], 100), strict=True
    ):
        n_bytes = len(doc["text"].encode())
        digest = sha256(kept_bytes).hexdigest()
        assert list(report[doc["doc_id"]].values())[1:] == [
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            digest,
        ]
