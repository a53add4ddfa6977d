"""Small test corpora. All texts here, including the insults, are synthetic test data."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plumbline.llm import frames, kneser_ney
from plumbline.llm.queries import DOCUMENTS
from plumbline.operators.frames import create_local_df
from tests.support import settings

INSULTS = ("dolt", "numbskull", "blockhead", "nincompoop")

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "body",
    "id",
    "start",
    "count",
    "position",
    "label",
    "n_rows",
    "a.b",
    "_slice",
)


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(f"w{int(3000 ** rng.random())}" for _ in range(n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENTS.schema).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and an ID collision."""
    rng = Random(0)
    duplicate_row = (6, random_text(rng, 80), "en", "web", 1)
    return [
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \t\n\x0b\x0c\r", "en", None, 6),
        (4, "Ünïcode 🙂 with\u00a0NBSP, NUL \x00 and \uffff", "de", "books", 1),
        (5, random_text(rng, 60_000), "en", "books", 1),
        duplicate_row,
        duplicate_row,
        (7, random_text(rng, 70), "en", "web", 1),
        (7, random_text(rng, 90), "en", "web", 1),
        (None, random_text(rng, 60), "en", "web", 1),
        (None, None, None, None, None),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, edge_case_rows()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate a large dataset by disabling broadcast joins and using small Arrow batches."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, conf_overrides):
        patch.setattr(frames, "BROADCAST_BYTES", 0)
        patch.setattr(frames, "HOT_GROUPS", 3)
        patch.setattr(kneser_ney, "BROADCAST_EXPRESSIONS", 50)
        yield
