"""Build training shards from raw documents: filter toxic content, deduplicate, decontaminate, mix sources and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and ``benchmark`` tables, and processes
the full output of the previous stage. All but the last return only the ``documents`` columns. Null text is treated as
empty, other nulls pass through, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from plumbline.llm.decontamination import find_benchmark_leaks
from plumbline.llm.mixing import mix_sources, compute_source_rates
from plumbline.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    N_SHARDS,
    SHARD_DIMENSIONS,
    TOXICITY_THRESHOLD,
    read_repartitioned,
    training_labels,
)
from plumbline.llm.sharding import assign_shards
from plumbline.llm.simhash import drop_near_duplicates
from plumbline.llm.toxicity import fit_toxicity_model, score_toxicity
from plumbline.sources.outputs import Outputs

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels and drop documents scoring 0.5 or higher. Empty text scores the prior."""
    model = fit_toxicity_model(docs, training_labels(spark, sf_dir))
    return (
        score_toxicity(docs, model)
        .filter(col("toxicity") < TOXICITY_THRESHOLD)
        .select(*COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest ID per group. Exact duplicates and empty texts are deduplicated too."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Empty texts are kept, and duplicate rows get the same result."""
    docs_with_leaks = find_benchmark_leaks(docs, BENCHMARK.read(spark, sf_dir))
    return docs_with_leaks.filter(size("leaks") == 0).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source's share is proportional to the square root of its size, then shuffle.

    Copies keep their ID. Null is treated as a separate source, and duplicate rows each get the same number of copies.
    """
    return mix_sources(docs.select(*COLUMNS), compute_source_rates(docs)).select(
        *COLUMNS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including copies, a unique (shard, slot) along a curve over language, source and length."""
    return assign_shards(docs.select(*COLUMNS), SHARD_DIMENSIONS, N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet and read back as the next stage's input.

    Results are written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_repartitioned(DOCUMENTS, spark, sf_dir)
    for name, stage in STAGES:
        docs = outputs.snapshot(name).replace(stage(spark, docs, sf_dir)).read()
    return docs
