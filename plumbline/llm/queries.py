"""Report queries that run each operator on its full input table with production settings, one row per result.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark`` and raw web ``pages`` tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from plumbline.llm.decontamination import find_benchmark_leaks
from plumbline.llm.frames import dropping_shuffles, text_or_empty, utf8
from plumbline.llm.html_extraction import select_host_paths, extract_main_text
from plumbline.llm.mixing import mix_sources, compute_source_rates
from plumbline.llm.quality import (
    COUNT_COLUMNS,
    apply_cutoffs,
    certify_cutoffs,
    measure_quality,
)
from plumbline.llm.sharding import assign_shards, write_shards
from plumbline.llm.simhash import near_duplicate_groups
from plumbline.llm.substring_dedup import remove_repeated_passages
from plumbline.llm.suffix_dedup import remove_repeated_bytes
from plumbline.llm.toxicity import fit_toxicity_model, score_toxicity
from plumbline.llm.url_filter import ALLOW, BLOCK, classify_urls, create_url_rules
from plumbline.session import materialize, new_run_dir, get_shuffle_parallelism
from plumbline.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
PAGES = InputTable("pages", "page_id bigint, url string, html string")

TOXICITY_THRESHOLD = 0.5
N_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_repartitioned(
    table: InputTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read a table for expensive processing. A single file may have only one row group, so repartition it by id."""
    df = table.read(spark, data_dir)
    return (
        df.repartition(get_shuffle_parallelism(spark), df.columns[0])
        if len(df.inputFiles()) == 1
        else df
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out of toxicity training for model evaluation."""
    return crc32(utf8("doc_id")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return LABELS.read(spark, data_dir).filter(~is_held_out())


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, weighting each source by the square root of its size."""
    docs = DOCUMENTS.read(spark, data_dir)
    return mix_sources(docs, compute_source_rates(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it is kept under the cutoffs certified for its language."""
    metrics = measure_quality(read_repartitioned(DOCUMENTS, spark, data_dir))
    metrics = materialize(
        metrics.select("doc_id", "lang", *COUNT_COLUMNS, "base_failed")
    )
    return apply_cutoffs(
        metrics, certify_cutoffs(metrics, LABELS.read(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label, and whether it was held out of training."""
    docs = read_repartitioned(DOCUMENTS, spark, data_dir)
    return score_toxicity(
        docs, fit_toxicity_model(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size (including a separator) and text checksum.

    Writes the shards to a new directory under ``spark.checkpoint.dir`` and builds the report from those files.
    """
    with dropping_shuffles(spark):
        sharded = assign_shards(
            DOCUMENTS.read(spark, data_dir), SHARD_DIMENSIONS, N_SHARDS
        )
    path = new_run_dir(spark)
    write_shards(sharded, path)
    stored = spark.read.schema(sharded.schema).parquet(path)
    integrity_columns = {
        "size": octet_length(text_or_empty("text")).cast("long") + 1,
        "text_crc32": crc32(utf8("text")),
    }
    return stored.withColumns(integrity_columns).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_repartitioned(PAGES, spark, data_dir)
    articles = extract_main_text(pages, select_host_paths(pages))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which benchmark items it matches."""
    docs_with_leaks = find_benchmark_leaks(
        read_repartitioned(DOCUMENTS, spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return docs_with_leaks.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_items", "leaks"
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte windows that occurred earlier; report each document's removal counts and a hash of the rest."""
    return remove_repeated_bytes(
        read_repartitioned(DOCUMENTS, spark, data_dir), min_bytes=100
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        _total_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, and which rule matched."""
    classified = classify_urls(
        PAGES.read(spark, data_dir).select("page_id", "url"),
        create_url_rules(spark, URL_RULES),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word passage; report each document's removed word count and a hash of the rest."""
    return remove_repeated_passages(
        read_repartitioned(DOCUMENTS, spark, data_dir), min_words=35
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed_spans").alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_repartitioned(DOCUMENTS, spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
