"""URL allowlists and blocklists using a broadcast trie. Pages are not shuffled, so large hosts cause no skew."""

from collections.abc import Iterable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrow_udf,
    col,
    concat,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from plumbline.llm.frames import (
    broadcast_object,
    pack_rows,
    unpack_rows,
    search_in_blocks,
    text_or_empty,
)
from plumbline.llm.kernels.url_trie import MATCH_TYPE, UrlTrie
from plumbline.llm.urls import url_host, url_path
from plumbline.operators.frames import create_local_df

ALLOW, BLOCK = "allow", "block"

# About 130,000 rules. Larger rule sets are split across several tries, and the best match among them is used.
TRIE_BYTES = 8 << 20


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    return create_local_df(spark, rules, "verdict string, host string, path string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule`` (its host and path), and the ``verdict``.

    A rule matches URLs on its host or any subdomain by path prefix. The longest host takes precedence, then the longest
    path, then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null or empty host or path in a rule is a wildcard, and a verdict other than ``allow`` or ``block`` is an error. A
    URL that is null or has no ``://`` has an empty host and path. The host includes any port. Duplicate rows get the
    same verdict.
    """
    if (
        default not in (ALLOW, BLOCK)
        or not rules.where(~text_or_empty("verdict").isin(ALLOW, BLOCK)).isEmpty()
    ):
        raise ValueError(f"A verdict is either {ALLOW!r} or {BLOCK!r}")
    entries = rules.select(
        translate(text_or_empty("host"), ascii_uppercase, ascii_lowercase).alias(
            "host"
        ),
        text_or_empty("path").alias("path"),
        (col("verdict") == BLOCK).alias("blocks"),
    )
    url = text_or_empty(url_col)
    packed = pack_rows(pages, host=url_host(url), path=url_path(url))
    match_rule = partial(_longest_matching_rule, pages.sparkSession)
    with_matches = search_in_blocks(
        packed, concat("host", "path"), entries, TRIE_BYTES, match_rule
    )
    with_best_match = with_matches.withColumn("match", array_max("found"))
    verdict = (
        when(col("match.blocks"), BLOCK)
        .when(~col("match.blocks"), ALLOW)
        .otherwise(default)
    )
    output_cols = {"rule": col("match.rule"), "verdict": verdict}
    return unpack_rows(
        with_best_match.withColumns(output_cols), "host", "path", *output_cols
    )


def _longest_matching_rule(spark: SparkSession, entries: pa.Table) -> Column:
    """Return an array holding the best match for each ``host`` and ``path``, or an empty array if no rule matches."""
    trie = broadcast_object(
        spark, UrlTrie(zip(*entries.to_pydict().values(), strict=True))
    )

    @arrow_udf(from_arrow_type(MATCH_TYPE))
    def longest_match_udf(hosts, paths):
        return pa.array(
            list(map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())),
            MATCH_TYPE,
        )

    return array_compact(array(longest_match_udf("host", "path")))
