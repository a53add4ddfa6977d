from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from plumbline.llm import simhash
from plumbline.llm.components import connected_components
from plumbline.llm.kernels.hamming import fingerprint
from plumbline.llm.queries import near_duplicates
from plumbline.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from plumbline.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
)
from tests.support import index_by_key, to_records, run_sql, sample_dir

MASK_64 = (1 << 64) - 1


def reference_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def distance(a: int, b: int) -> int:
    return ((a ^ b) & MASK_64).bit_count()


def test_fingerprint_matches_reference(spark):
    for text in [
        "a",
        "A b\tC",
        "a b c d e",
        "É é",
        "a " * 40_000,
        *(row[1] or "" for row in edge_case_rows()),
    ]:
        assert fingerprint(text.encode(), 4) & MASK_64 == reference_fingerprint(text)
    assert (
        fingerprint(b"One  two", 4)
        == spark.range(1).select(xxhash64(lit("one two"))).first()[0]
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_edges_yield_same_components_as_brute_force(spark, radius):
    rng = Random(9)
    fingerprints = [0, MASK_64, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        base = rng.choice([fingerprints[2], rng.choice(fingerprints)])
        fingerprints.append(
            base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        )
    signed = [value - (value >> 63 << 64) for value in fingerprints]

    edges = find_near_duplicate_edges(
        create_local_df(spark, zip(signed), "fingerprint bigint"), radius
    ).collect()

    expected_edges = [
        pair for pair in combinations(signed, 2) if distance(*pair) <= radius
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected_edges)


def test_partitions_are_sized_by_variant_count_not_bytes(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_VARIANTS", 10 * 2_081)
    fingerprints_df = spark.range(200).select(xxhash64("id").alias("fingerprint"))
    assert find_near_duplicate_edges(fingerprints_df, 4).rdd.getNumPartitions() == 20


def test_connected_components_on_large_path_and_star_graphs(spark, large):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, 1001 + n) for n in range(500)]
        + [(-1, -2), (-2, -1)]
    )
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert sorted(Counter(labels.values()).values()) == [2, 151, 501]
    assert reference_connected_components(
        labels, labels.items()
    ) == reference_connected_components(labels, edges)


def test_handles_edge_case_rows(spark):
    edge_case_df = edge_case_documents(spark)
    assignments = Counter(
        (row["doc_id"], row["component_id"])
        for row in to_records(near_duplicate_groups(edge_case_df))
    )
    empty_text_assignments = [(1, 1), (2, 1), (3, 1), (None, 1)]
    assert assignments == Counter(
        [
            *empty_text_assignments,
            (4, 4),
            (5, 5),
            (6, 6),
            (6, 6),
            (7, 7),
            (7, 7),
            (None, None),
        ]
    )
    deduped_rows = to_records(drop_near_duplicates(edge_case_df))
    assert_columns_preserved(deduped_rows)
    assert Counter(row["doc_id"] for row in deduped_rows) == Counter(
        [1, 4, 5, 6, 7, 7, None]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_report_matches_reference(spark):
    data_dir = sample_dir("sf0.001")
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in to_records(run_sql("FROM documents", data_dir))
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    labels = reference_connected_components(fingerprints, edges)
    assert index_by_key(near_duplicates(spark, data_dir), "doc_id") == {
        doc_id: {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": labels[doc_id],
        }
        for doc_id in fingerprints
    }
