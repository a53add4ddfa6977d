from collections import Counter
from random import Random
from zlib import crc32

import pytest

import corpus_pipeline
from plumbline.llm import queries
from plumbline.sources.outputs import Outputs
from tests import odd_tables
from tests.llm.corpus import INSULTS, documents, edge_case_documents, random_text
from tests.support import assert_same_rows, index_by_key, to_records

TOXIC_IDS = set(range(0, 200, 5))
COPY, NEAR_COPY, LEAK = 201, 202, 203


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    """Write a synthetic corpus and return its directory.

    The corpus contains clean and toxic documents, an exact duplicate, a near-duplicate and a document
    contaminated with benchmark text. Documents with doc_id >= 150 are unlabelled.
    """
    rng = Random(10)
    question = "How many moons does the fourth planet of our solar system have?"
    texts = [
        f"{random_text(rng, 100)} {' '.join(INSULTS) * (doc_id in TOXIC_IDS)}"
        for doc_id in range(200)
    ]
    texts.append(random_text(rng, 5000))
    texts += [
        texts[1],
        texts[200].upper() + " postscript",
        f"{random_text(rng, 80)} {question}",
    ]
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "en",
                "source": "rare" if doc_id % 9 == 0 else "web",
                "n_chars": len(text),
            }
            for doc_id, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": doc_id, "quality": 1, "toxic": int(doc_id in TOXIC_IDS)}
            for doc_id in range(150)
        ],
        "benchmark": [{"item_id": 0, "text": question}],
    }
    return odd_tables.write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_each_stage_consumes_previous_stage_output(spark, planted, tmp_path):
    rows = to_records(corpus_pipeline.run(spark, planted, str(tmp_path)))

    stage_dfs = [
        Outputs(spark, str(tmp_path)).snapshot(name).read()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == list(corpus_pipeline.COLUMNS) for df in stage_dfs[:-1])
    non_toxic, deduped, decontaminated, mixed, sharded = (
        Counter(row["doc_id"] for row in to_records(df)) for df in stage_dfs
    )
    assert non_toxic == Counter(set(range(204)) - TOXIC_IDS)
    assert non_toxic - deduped == Counter([COPY, NEAR_COPY])
    assert deduped - decontaminated == Counter([LEAK])
    assert mixed.keys() < decontaminated.keys() and max(mixed.values()) > 1
    assert sharded == mixed
    assert len(index_by_key(rows, "shard", "slot")) == mixed.total() and {
        row["shard"] for row in rows
    } == set(range(8))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_and_empty_input(spark, planted, stage):
    input_df = edge_case_documents(spark)
    before, after = (
        set(df.select(*corpus_pipeline.COLUMNS).collect())
        for df in (input_df, stage(spark, input_df, planted))
    )
    assert after and after <= before
    assert stage(spark, documents(spark, []), planted).count() == 0


def test_training_labels_exclude_holdout(spark, planted):
    train_labels = index_by_key(queries.training_labels(spark, planted), "doc_id")
    assert train_labels.keys() == {
        doc_id for doc_id in range(150) if crc32(b"%d" % doc_id) % 5
    }


def test_shard_report_has_size_and_checksum_per_document(spark, planted):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in to_records(queries.DOCUMENTS.read(spark, planted))
    }
    report = index_by_key(queries.shard_assignment(spark, planted), "doc_id")
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in report.items()
    } == {doc_id: (len(text) + 1, crc32(text)) for doc_id, text in texts.items()}


def test_shard_report_reads_from_shards_containing_full_documents(spark, planted):
    report_df = queries.shard_assignment(spark, planted)
    (shards_dir,) = {path.rpartition("/shard=")[0] for path in report_df.inputFiles()}
    shards_df = spark.read.parquet(shards_dir)
    assignment_cols = ["doc_id", "shard", "slot"]
    assert_same_rows(
        to_records(shards_df.select(*corpus_pipeline.COLUMNS)),
        to_records(queries.DOCUMENTS.read(spark, planted)),
    )
    assert_same_rows(
        to_records(shards_df.select(*assignment_cols)),
        to_records(report_df.select(*assignment_cols)),
    )


def test_shard_report_is_empty_for_empty_input(spark, tmp_path):
    assert (
        to_records(
            queries.shard_assignment(
                spark, odd_tables.write_tables(tmp_path, {"documents": []})
            )
        )
        == []
    )


def test_mixed_corpus_upsamples_rare_source(spark, planted):
    rates = {
        row["source"]: row["rate"]
        for row in to_records(queries.mixed_corpus(spark, planted))
    }
    assert rates["web"] < 1 < rates["rare"]
