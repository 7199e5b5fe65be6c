"""Tests for main text extraction. The pages and reader comments defined here are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rarescore.llm.extraction import Page, elect_host_paths, extract_main_text
from rarescore.llm.queries import page_texts
from tests.llm.corpus import sort_tuples, random_text, with_conflicting_columns
from tests.support import load, collect_sorted_tuples

BOILERPLATE_HTML = """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><aside><p>See also</aside>
    <div class="cookie-notice">We bake.</div><div role=navigation>Up</div><form>Name <input></form>
    <ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul><p hidden>Unseen</p>
    <section id=comments><article><p>A reader's long, long, long remark.</article></section>
    <script>let end = "</p></div>"</script><style>p {}</style><!-- <p>x</p> -->
    <footer>Fine print</footer>"""


def make_pages(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            f"{BOILERPLATE_HTML}<article><h1>T</h1><div><p>One<p>Two</div></article>",
            ["T", "One", "Two"],
        ),
        (
            f"<div class=x><h1>T</h1><div><p>One<p>Two</div></div>{BOILERPLATE_HTML}",
            ["T", "One", "Two"],
        ),
        (f"<main><p>One</p>{BOILERPLATE_HTML}<p>Two</main>", ["One", "Two"]),
        (
            "<article><header><h1>T</h1></header>One<div class=ad>Buy</div>Two",
            ["T", "One", "Two"],
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>One<p>Two</div></form>",
            ["T", "One", "Two"],
        ),
        (
            "<P id='a>b'> a &amp;lt; <B>b</b>c\n&#233;<br>1 < 2<i class=ad>x",
            ["a &lt; bc é 1 < 2"],
        ),
        (
            "<article><p><b>One<br><p><a href=x/>Two</a></article><footer>End",
            ["One", "Two"],
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            list("abcde"),
        ),
        (BOILERPLATE_HTML, []),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("plain text<script>never closed", ["plain text"]),
    ],
    ids=lambda value: str(value)[-20:],
)
def test_extracts_main_text_from_single_page(html, blocks):
    assert Page(html).main_text() == "\n\n".join(blocks)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.from_regex(r"</?(p|div|a|b|svg|li|nav|article)/?>|[x <>\"]", fullmatch=True)
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = Page("".join(fragments)).main_text()
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.usefixtures("as_if_large")
def test_host_content_path_overrides_page_heuristic(spark, rng):
    def make_html(page_id, story, comments):
        return f"<div class='story-{page_id} x'><p>{story}</div><div class=talk><p>{comments}</div>"

    stories = [
        "Short.",
        "",
        *(random_text(rng, 80) for _ in range(17)),
        random_text(rng, 50_000),
    ]
    rows = [
        (n, f"https://News.example:8/{n}", make_html(n, story, random_text(rng, 20)))
        for n, story in enumerate(stories)
    ]
    edge_cases = [
        (20, "http://news.example/other", "<td>Other template", "Other template"),
        (
            21,
            "http://lone.example/",
            make_html(0, "Short.", "The longer text"),
            "The longer text",
        ),
        (22, None, "<div class=a>Tie</div><div class=b>Too</div>", "Tie\n\nToo"),
        (23, "no url", "", ""),
        (23, "no url", "", ""),
        (None, None, None, ""),
    ]
    pages_df = make_pages(spark, rows + [row[:3] for row in edge_cases])
    assert Page(rows[0][2]).main_text() != "Short."
    assert collect_sorted_tuples(elect_host_paths(pages_df)) == [
        ("news.example", "body div.story-")
    ]
    expected = [
        *enumerate(stories),
        *((page_id, text) for page_id, *_, text in edge_cases),
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages_df), "page_id", "text"
    ) == sort_tuples(expected)


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages(spark, [])).isEmpty()


def test_extracts_articles_from_supplied_pages(spark, supplied_dir):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = (
            unescape(block.replace("<b>", "").replace("<br>", " ")) for block in blocks
        )
        return "\n\n".join(filter(None, (" ".join(text.split()) for text in texts)))

    pages = load(supplied_dir, "pages").itertuples(index=False)
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert collect_sorted_tuples(page_texts(spark, supplied_dir)) == sorted(expected)
