"""Test main text extraction on synthetic pages and the sample dataset."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom import runtime
from landloom.llm import queries, site_templates
from landloom.llm.html_pages import Page
from landloom.operators import joins
from tests.llm import samples
from tests.support.compare import assert_same_rows

ARTICLES = {
    "<p>a &amp; b&#233;&#x21;<br>c\n\t d<p>un<b>bro</b>ken &lt;p&gt;": "a & bé!|c d|unbroken <p>",
    '<script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><p title="a>b">1 < 2': "1 < 2",
    "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>Body</article>": "T|Body",
    "<article><h1>T</h1><p>A<aside>x</aside><div class='top-ad'>y</div><p>B</article>": "T|A|B",
    "<article><p>A</article><div id=comments><article><p>A longer comment</article></div>": "A",
    "<form><div class='has-sidebar'><h1>T</h1><p>Body</div><footer>f</footer></form>": "T|Body",
    "<div><a href=a>Home</a> | <a href=b>News</a></div><p>See <a href=c>this</a>.": "See this.",
    "<h1>T</h1><section><h2>A</h2><p>one</section><section><p>two two</section>": "T|A|one|two two",
    "<div><h1>T</h1><p>Body.<p>More.</div><div><div><p>Reply one</div></div>": "T|Body.|More.",
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p hidden>x</article>": "a|b|c|d",
    "<div class=post-header><h1>T</h1></div><div><p>Body</div><p class=header>Site": "T|Body",
    "<div><p>A long text beside</div><div role=main><h2>T</h2><p>Body</div>": "T|Body",
    "<table><tr><td><p>Left<td><h1>T</h1><p>The body<td><p>Right</table>": "T|The body",
    "<div class=c1><h1>T</h1><p>The body</div><div class=c2><p>Other</div>": "T|The body",
    "<article><h1>T</h1><p>A<div><h3>2 Comments</h3><p>x</div><article>y</article>": "T|A",
    "just text": "just text",
    "<nav>only a menu</nav>": "",
}


def make_site_page(host, page_id, article_id=None):
    """Return HTML whose markup does not identify the boilerplate, and its expected article text."""
    article_id = page_id if article_id is None else article_id
    blocks = [
        f"Story {article_id}",
        *samples.make_prose(f"{host}{article_id}", 3).split("\n"),
    ]
    if article_id % 5 == 0:
        blocks.append("Some articles share this paragraph.")
    paragraphs = [f"<p>{block}</p>" for block in blocks[1:]]
    paragraphs.insert(
        1, f"<p>Please support {host}.</p><div><p>Offer {page_id % 4}!</p></div>"
    )
    source = f"""<div>{samples.make_sentence(host, 90)}</div><h1>{blocks[0]}</h1>{"".join(paragraphs)}
        <div data-page={page_id}>Made by {host}</div>"""
    return source, " ".join(blocks)


def extract_articles(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    conflicting_df = pages_df.selectExpr(
        "*", "1 AS host", "2 AS text", "3 AS fixed", "4 AS page"
    )
    return site_templates.extract_text(conflicting_df, separator=" ").collect()


@pytest.mark.parametrize("source", ARTICLES)
def test_extracts_article_using_only_markup(source):
    assert "|".join(Page(source).article()) == ARTICLES[source]


@settings(max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a\thref> </a> <h1> </h2> <article> <td> <b> <nav> "
            '<!-- --> < > " = x y &# <script> <svg/> </body>'.split(" ")
        )
    )
)
def test_parses_arbitrary_markup_without_error(parts):
    page = Page("".join(parts))
    page.article(set(page.subtrees()[::2]), set(page.subtrees()[::4]))


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_removes_recurring_subtrees_and_preserves_shared_prose(
    spark, monkeypatch, is_broadcast
):
    if not is_broadcast:
        monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "LANE_ROWS", 10)
    pages = [
        (host, *make_site_page(host, n))
        for host in ("a.example", "b.example")
        for n in range(20)
    ]
    pages += [("a.example", *make_site_page("a.example", 1))] * 30
    rows = [
        (i, f"HTTP://{host.upper()}:80/{i}", *page)
        for i, (host, *page) in enumerate(pages)
    ]
    assert "Made by" in " ".join(Page(rows[0][2]).article())
    assert_same_rows(
        extract_articles(spark, [row[:3] for row in rows]),
        [(*r[:2], r[3]) for r in rows],
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_removes_infrequent_notice_on_large_host(spark, request, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("at_scale")
    rows = []
    for n in range(400):
        source, text = make_site_page("a.example", n)
        if n < 3:
            source = source.replace(
                "</h1>", "</h1><div><p>Rare notice</p></div><p>Rare prose.</p>"
            )
            text = text.replace(f"Story {n}", f"Story {n} Rare prose.")
        rows.append((n, f"http://a.example/{n}", source, text))
    assert_same_rows(
        extract_articles(spark, [row[:3] for row in rows]),
        [(*r[:2], r[3]) for r in rows],
    )


def test_extraction_handles_edge_cases(spark):
    paragraphs = samples.make_prose("long", 5000).split("\n")
    rows = [
        (1, "http://a.example/", None, ""),
        (2, None, "<p>No address", "No address"),
        (None, "", "", ""),
        (3, "::", "<div>" * 50_000 + "deep", "deep"),
        (4, "http://a.example/long", "<p>".join(paragraphs), " ".join(paragraphs)),
        *[(5, "http://b.example/", "<p>Again", "Again")] * 9,
    ]
    assert_same_rows(
        extract_articles(spark, [row[:3] for row in rows]),
        [(*r[:2], r[3]) for r in rows],
    )
    assert extract_articles(spark, []) == []


def test_query_extracts_articles_from_sample_data(spark, sample_folder):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    assert_same_rows(
        queries.main_text(spark, sample_folder).collect(),
        map(build_expected_row, pages),
    )
