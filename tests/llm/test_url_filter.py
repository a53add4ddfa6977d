"""URL filter tests. All URLs are synthetic."""

from collections import Counter
from random import Random

import pytest

from plumbline.llm import url_filter
from plumbline.llm.queries import URL_RULES, url_verdicts
from plumbline.llm.queries_sql import URL_VERDICTS
from plumbline.llm.url_filter import classify_urls, create_url_rules
from plumbline.operators.frames import create_local_df
from tests.llm.corpus import (
    as_if_large,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, explain_plan, to_records, run_sql

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "https://M.Example.ORG/es/x?q=/en/#top": (
        "m.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/es": ("example.org", "/es", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/19/x": (
        "example.org",
        "/en/19/x",
        "example.org/en/1",
        "block",
    ),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
    "x://com/de/\n"
    + "y" * 100_000: ("com", "/de/\n" + "y" * 100_000, "com/de/", "block"),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url string")


def test_classifies_edge_case_urls_and_preserves_columns(spark):
    rows = to_records(
        classify_urls(
            with_conflicting_columns(pages(spark, [*CASES] * 2)),
            create_url_rules(spark, URL_RULES),
        )
    )
    assert_columns_preserved(rows)
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == [*CASES.values()] * 2


def test_classifies_edge_case_urls_with_sharded_trie(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "TRIE_BYTES", 80)
    with as_if_large(spark):
        rows = to_records(
            classify_urls(
                with_conflicting_columns(pages(spark, [*CASES] * 2)),
                create_url_rules(spark, URL_RULES),
            )
        )
    assert_columns_preserved(rows)
    result_counts = Counter(
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    )
    assert result_counts == Counter([*CASES.values()] * 2)


def test_sharded_trie_does_not_materialize_pages(spark, sample, monkeypatch):
    monkeypatch.setattr(url_filter, "TRIE_BYTES", 80)
    report = url_verdicts(spark, sample)
    assert_same_rows(report, run_sql(URL_VERDICTS, sample))
    assert "pages.parquet" in explain_plan(report)


@pytest.mark.parametrize("trie_bytes", [1 << 20, 1000])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(url_filter, "TRIE_BYTES", trie_bytes)
    rng = Random(8)

    def random_host_and_path(max_length: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("/ab", k=rng.randint(0, max_length)))
        return ".".join(
            rng.choices(["a", "ab"], k=rng.randint(0, max_length))
        ), rng.choice([path] * 9 + [""])

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3)) for _ in range(60)
    ]
    urls = ["http://" + "".join(random_host_and_path(5)) for _ in range(500)]
    for row in to_records(
        classify_urls(
            pages(spark, urls), create_url_rules(spark, rules), default="block"
        )
    ):
        matching_rules = [
            (len(host), len(path), verdict, host + path)
            for verdict, host, path in rules
            if (not host or f".{row['host']}".endswith(f".{host}"))
            and row["path"].startswith(path)
        ]
        assert (row["verdict"], row["rule"]) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:], row["url"]


def test_handles_empty_tables_and_null_rule_fields(spark):
    assert (
        classify_urls(pages(spark, []), create_url_rules(spark, URL_RULES)).count() == 0
    )
    assert (
        classify_urls(pages(spark, ["http://a/"]), create_url_rules(spark, []))
        .first()
        .verdict
        == "allow"
    )
    assert (
        classify_urls(
            pages(spark, [None]), create_url_rules(spark, [("block", None, None)])
        )
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages(spark, []), create_url_rules(spark, [(None, "a", "/")]))


def test_report_matches_sql_without_shuffle(spark, sample):
    report = url_verdicts(spark, sample)
    assert_same_rows(report, run_sql(URL_VERDICTS, sample))
    assert "Exchange" not in explain_plan(report) and "html" not in explain_plan(report)
