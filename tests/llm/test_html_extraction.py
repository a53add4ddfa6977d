"""Tests for HTML main-text extraction. All test pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm.html_extraction import select_host_paths, extract_main_text
from plumbline.llm.kernels.page import main_text
from plumbline.llm.queries import PAGES, page_texts
from plumbline.operators.frames import create_local_df
from tests.llm.corpus import (
    as_if_large,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import index_by_key, to_records, run_sql

LONG_TEXT = "Words that go on and on. " * 20

ARTICLES = {
    "": "",
    "just text": "just text",
    "<nav><a href=/>Home</a></nav><footer>All rights reserved</footer>": "",
    "<p> a \n\t b&nbsp;&amp;&#233;&lt;p&gt; </p><p></p><p>un<b>bro</b>ken<br>line": "a b &é<p>\nunbroken\nline",
    '<P title="a > b">1 < 2</P><!-- <p>no</p> --><SCRIPT>"</p>"</SCRIPT><style>p {}</style>': "1 < 2",
    "<article><p>cut off <a href='x": "cut off",
    "<article></div></b><p>a<p>b<ul><li>c<li>d</ul>e</article>f": "a\nb\nc\nd\ne",
    "<article><header><h1>Title</h1><p>By us</p></header><div><p>Body</p></div></article>": "Title\nBody",
    f"<div><h1>Site</h1></div><div><h1>Title</h1><div><p>{LONG_TEXT}</p></div></div>": f"Title\n{LONG_TEXT.strip()}",
    f"<div class=part>{LONG_TEXT}</div><div class=x>No</div><div class=part>End</div>": f"{LONG_TEXT.strip()}\nEnd",
    "<article><h2 id=related-work>Related work</h2></article>": "Related work",
    f"<div class='sidebar'>{LONG_TEXT}</div><div class='post'><p>Short</p></div><div id=comments>{LONG_TEXT}</div>": "Short",
    "<article><p>a<span class=ad>Buy <span>now</span>!</span>b</p><div class='ad-slot'>Buy</div></article>": "ab",
    "<article><p>a</p><form><p>Sign up</p></form><aside>Also</aside><p hidden>x</p><p>b</p></article>": "a\nb",
    "<article><p>A <a href=1>link</a></p><ul><li><a>1</a><li><a>2</a><li><a>3</a></ul></article>": "A link",
    "<form><div class='has-sidebar'><main><h1>Title</h1><p>Body</p></main></div></form>": "Title\nBody",
    f"<article><p>Mine</p><section class=userComments><article>{LONG_TEXT}</article></section></article>": "Mine",
    "<article><pre>x = 1 <span class='token comment'># why</span></pre></article>": "x = 1 # why",
    "<article><pre><div class='line comment'># why</div><button>Copy</button></pre></article>": "# why",
    "<article><h2 class=section-header>Method</h2><p>Body</p></article>": "Method\nBody",
    "<article><table><tr class=header><th>Year<tr><td>1999</table></article>": "Year\n1999",
    "<article><p>Before <svg viewBox='0 0 1 1'/> after</p></article>": "Before after",
    "<article><p>Read <a class=sponsored href=/buy>Buy</a> <a class=ref href=/on/>on</a></p></article>": "Read on",
    "<article><p>Body</p><cookie-banner><p>Accept all</p></cookie-banner><my-note>Mine</my-note>": "Body\nMine",
    "<article><p>a</p><p style='DISPLAY: None'>x</p><p style='visibility:\thidden'>y</p></article>": "a",
    "<div><a href=1>Products</a><a href=2>Services</a><a href=3>Contact</a><main><p>Hi</p></main></div>": "Hi",
    "<article><h2><a class=header href=#x>Setup</a></h2><p>See <a class=related>this</a></article>": "Setup\nSee this",
    "<sidebar-layout><main><p>Body</p></main></sidebar-layout>": "Body",
}


def make_site_page(page_id: int, article: str) -> str:
    return f"<div class=page><div class='x{page_id + 100} q'>{article}</div><div class=z><p>{LONG_TEXT}</p></div></div>"


def run_extraction(pages_df) -> list[dict]:
    return to_records(extract_main_text(pages_df, select_host_paths(pages_df)))


@pytest.mark.parametrize("html", ARTICLES, ids=range(len(ARTICLES)))
def test_extracts_main_text_without_host_paths(html):
    assert main_text(html, [])[0] == ARTICLES[html]


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<", "<a b='", "<!--", "<script ", "</p>", "<span class=ad>", "&#9"],
)
def test_handles_long_and_deeply_nested_pages(piece):
    assert (
        "kept"
        in main_text(
            f"<article>kept</article>{piece * 50_000}&#{'9' * 5000};", ["body article"]
        )[0]
    )


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' \nx", *re.findall("<.*?>", "".join(ARTICLES))])
    ).map("".join)
)
@settings(max_examples=300, database=None, deadline=None)
def test_normalizes_whitespace_for_arbitrary_markup(html):
    text, _ = main_text(html, ["body div"])
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("scale", ["small", "large"])
def test_host_content_path_overrides_per_page_heuristic(spark, scale):
    html_pages = [
        make_site_page(page_id, f"<p>{LONG_TEXT * 3}</p>") for page_id in range(8)
    ]
    html_pages += [
        make_site_page(8, "<p>Brief</p>"),
        make_site_page(9, ""),
        "<section><p>Another template</p></section>",
    ]
    rows = [
        (page_id, f"https://News.example/{page_id}", html)
        for page_id, html in enumerate(html_pages)
    ]
    df = create_local_df(
        spark,
        [
            *rows,
            (11, "https://alone.example/", html_pages[8]),
            (12, None, html_pages[8]),
        ],
        PAGES.schema,
    )
    if scale == "large":
        with as_if_large(spark):
            actual = index_by_key(run_extraction(df), "page_id")
    else:
        actual = index_by_key(run_extraction(df), "page_id")
    assert [actual[page_id]["text"] for page_id in range(8, 13)] == [
        "Brief",
        "",
        "Another template",
        *[LONG_TEXT.strip()] * 2,
    ]
    assert actual[8]["content_path"] == "body div.page div.q.x*"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "no scheme", "<p>a"),
        (3, "://", ""),
        *[(4, "http://h/", f"<p>{LONG_TEXT}" * 2000)] * 2,
    ]
    actual = run_extraction(
        with_conflicting_columns(create_local_df(spark, rows, PAGES.schema))
    )
    assert_columns_preserved(actual)
    assert sorted(len(row["text"]) for row in actual) == [0, 0, 1, 999_999, 999_999]
    assert run_extraction(create_local_df(spark, [], PAGES.schema)) == []


def test_extracts_article_text_from_sample_pages(spark, sample):
    actual = index_by_key(page_texts(spark, sample), "page_id")
    for page in to_records(run_sql("FROM pages", sample)):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        article = "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert (
            actual[page["page_id"]]["text"],
            actual[page["page_id"]]["n_chars"],
        ) == (article, len(article))
