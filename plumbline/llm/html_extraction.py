"""Main-text extraction using per-host voting on content paths.

Single-page extraction often fails on a page with a short article and a long sidebar, but pages on the same site share
templates. Each page therefore votes for the generalised tag-and-class path of its highest-scoring container. Spark
aggregates the votes by host, and a second pass extracts each page's text using the paths selected for its host.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from plumbline.llm.frames import (
    ROW,
    packed_utf8,
    pack_rows,
    join_group_metadata,
    unpack_rows,
    text_or_empty,
    utf8,
)
from plumbline.llm.kernels.page import Page, main_text
from plumbline.llm.urls import url_host
from plumbline.session import materialize


def select_host_paths(
    pages: DataFrame,
    *,
    min_share: float = 0.2,
    url_col: str = "url",
    html_col: str = "html"
) -> DataFrame:
    """Return each ``host`` with its page count ``n_rows`` and selected ``paths``, by descending vote count.

    A path is selected if it gets at least ``min_share`` of the host's votes, so a site can have several templates. Ties
    are ordered by path. Pages without a host or without text do not vote. Duplicate rows each count as a vote.
    """

    @arrow_udf("string")
    def best_path(documents):
        return pa.array(
            [
                Page(html.as_py().decode(errors="replace")).best_path()
                for html in documents
            ],
            pa.string(),
        )

    page_paths = pages.select(
        url_host(text_or_empty(url_col)).alias("host"),
        best_path(utf8(html_col)).alias("path"),
    )
    votes = materialize(
        page_paths.groupBy("host", expr("if(host = '', NULL, path) AS path")).count()
    )
    host_totals = votes.groupBy("host").agg(
        F.sum("count").alias("n_rows"),
        expr("sum(count) FILTER (WHERE path IS NOT NULL) AS n_votes"),
    )
    is_selected = col("path").isNotNull() & (col("count") >= min_share * col("n_votes"))
    ranked = sort_array(
        collect_list(when(is_selected, struct((-col("count")).alias("rank"), "path")))
    )
    return (
        join_group_metadata(votes, host_totals, "host")
        .groupBy("host", "n_rows")
        .agg(ranked["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame,
    host_paths: DataFrame,
    *,
    url_col: str = "url",
    html_col: str = "html"
) -> DataFrame:
    """Add each page's article as ``text``, along with the ``content_path`` it was extracted from.

    Uses the first of the host's selected paths that exists in the page, falling back to the page's own best path.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in document order. A line break ends a block. Comments inside code listings are preserved.

    Null or empty HTML, or a page containing only boilerplate, produces empty text. A page with a null URL uses its own
    best path. Duplicate rows get the same text, and long pages are never truncated.
    """

    @arrow_udf("text string, content_path string")
    def extract(documents, selected_paths):
        results = [
            main_text(html.as_py().decode(errors="replace"), paths or ())
            for html, paths in zip(documents, selected_paths.to_pylist(), strict=True)
        ]
        return pa.array(
            results, pa.struct([("text", pa.string()), ("content_path", pa.string())])
        )

    joined = join_group_metadata(
        pack_rows(pages, host=url_host(text_or_empty(url_col))), host_paths, "host"
    )
    extracted = joined.withColumn(
        "found", extract(packed_utf8(html_col), "paths")
    ).select(ROW, "found.*")
    return unpack_rows(extracted, "text", "content_path")
