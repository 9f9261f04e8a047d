"""Tests for main text extraction from HTML. All test pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orecart.llm import queries
from orecart.llm.corpus import read_table
from orecart.llm.html_extraction import extract_main_text, main_text
from orecart.session import create_local_df
from tests.llm.support import collect_by_id, get_executed_plan
from tests.support import collect_sorted_rows

TITLE = "Harbour reopens"
FIRST_PARAGRAPH = "The harbour reopened on Monday, three weeks after the storm. Boats returned, and the market was busy again."
SECOND_PARAGRAPH = "Repairs cost less than feared, the council said. Work on the pier, however, will go on until the spring."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><h2>Costs</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Pier<li>Wall</ul><p>More soon</p>"
EXPECTED_TEXT = (
    f"{TITLE} {FIRST_PARAGRAPH} Costs {SECOND_PARAGRAPH} Pier Wall More soon"
)
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">Another story, number {n}.</a></li>' for n in range(30)
    )
    + "</ul>"
)
COMMENT_HTML = "<p>I was there, and I must say that it took far too long. Who pays for all this? We do, of course!</p>"
COMMENT_THREAD_HTML = COMMENT_HTML * 9
DEMOTED_HEADINGS_HTML = ARTICLE_HTML.replace("h2", "h3").replace("h1", "h2")

LAYOUTS = {
    "semantic": f"<header><h1>The Daily</h1><p>All the news.</p></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"<footer>Filed under ports.</footer></article><section>{COMMENT_THREAD_HTML}</section></main><aside>{COMMENT_THREAD_HTML}</aside>",
    "named boxes": f'<div id="header"><h1>The Daily</h1></div><div class="cookieNotice">{COMMENT_THREAD_HTML}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div id="comments"><article>{COMMENT_THREAD_HTML}</article></div>',
    "nameless boxes": f'<div class="a">{LINKS_HTML}</div><div class="b">Buy now.</div><div class="c">{ARTICLE_HTML}</div>'
    '<div class="d"><p>All rights reserved.</p></div>',
    "numbered boxes": f'<div class="c1"><p>We use cookies, as all do.</div><div class="c2">{ARTICLE_HTML}</div>'
    f'<section class="c3">{COMMENT_HTML}</section>',
    "bare boxes": f"<div><h1>The Daily</h1></div><div>{LINKS_HTML}</div><div>Buy now, pay later.</div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>Readers</h3><div>{COMMENT_HTML}</div></div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td><p>Buy now, pay later.<tr><td>Imprint</table>",
    "in two boxes": f'<div class="x">{ARTICLE_HTML}</div>'.replace(
        "<ul>", '</div><div>Buy now.</div><div class="x"><ul>'
    ),
    "remarks inside": f"<div>{ARTICLE_HTML}<div><h3>Readers</h3><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div></div>",
    "table of data": f"<div>{ARTICLE_HTML}</div>".replace(
        "<ul><li>Pier<li>Wall</ul>", "<table><tr><td>Pier<td>Wall</table>"
    ),
    "wrapped in a form": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">Hi.</div></form>',
    "open for comments": f'<article class="has-comments">{ARTICLE_HTML}</article><div>{COMMENT_THREAD_HTML}</div>',
    "interrupted": f"<article>{ARTICLE_HTML}</article>".replace(
        "<h2>",
        f'<div class="ad">Buy now, pay later.</div><form><label>Mail</label></form><div>{LINKS_HTML}</div><h2>',
    ),
    "headline apart": f'<div class="top">{ARTICLE_HTML}</div>'.replace(
        "</h1>", '</h1></div><div class="text">'
    ),
    "headline in a header": f"<article><header>{ARTICLE_HTML}</article>".replace(
        "</h1>", "</h1></header>"
    ),
    "header in a plain box": f"<div><header>{ARTICLE_HTML}</div>".replace(
        "</h1>", "</h1></header>"
    ),
    "main by its role": f'<div role="main">{ARTICLE_HTML}</div><div class="x">{COMMENT_THREAD_HTML * 4}</div>',
    "list of comments": f'<div>{ARTICLE_HTML}</div><ol class="commentlist">{f"<li>{COMMENT_HTML}" * 30}</ol>',
    "comments by their heading": f"<div>{ARTICLE_HTML}</div><div><h3>36 Comments</h3>{COMMENT_THREAD_HTML * 4}</div>",
    "h1 for the site": f"<header><h1>The Daily</h1></header><article>{DEMOTED_HEADINGS_HTML}</article><div>{COMMENT_THREAD_HTML * 4}</div>",
    "h2 in a header": f"<article><header>{DEMOTED_HEADINGS_HTML}</article>".replace(
        "</h2>", "</h2></header>"
    ),
    "described boxes": f'<div class="has-sidebar"><div class="post category-social">{DEMOTED_HEADINGS_HTML}</div>'
    f'<div class="sidebar">{COMMENT_HTML}</div></div>',
}
BOILERPLATE_SNIPPETS = {
    "inline advert": '<ins class="adsbygoogle">Buy now, pay later.</ins>',
    "share link": '<p><a class="share" href="/share">Share</a></p>',
    "custom element": f"<cookie-banner>{COMMENT_HTML}</cookie-banner>",
    "labelled section": f'<section aria-label="Comments">{COMMENT_THREAD_HTML}</section>',
    "microdata": f'<section><h2>Readers</h2><div itemprop="comment">{COMMENT_THREAD_HTML}</div></section>',
    "inner articles": f"<article>{COMMENT_HTML}</article>" * 2,
    "links under a heading": f"<div><h3>Read on</h3>{LINKS_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>The Daily</title><style>p{}</style><script>var end = "</p>";</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("insert", BOILERPLATE_SNIPPETS)
def test_removes_boilerplate_inside_article(insert):
    assert (
        main_text(
            f"<article>{ARTICLE_HTML}</article>".replace(
                "<h2>", BOILERPLATE_SNIPPETS[insert] + "<h2>"
            )
        )
        == EXPECTED_TEXT
    )


def test_removes_inline_elements_only_if_boilerplate():
    page = '<p>Run <code>x <span class="comment"># once</span></code><span class="ad">Buy now.</span> and wait.'
    assert main_text(page) == "Run x # once and wait."


def test_keeps_article_next_to_much_longer_generic_div():
    assert main_text(
        f'<div class="a">{ARTICLE_HTML}</div><div class="b">{COMMENT_THREAD_HTML * 4}</div>'
    ).startswith(EXPECTED_TEXT)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;lt; b &eacute;&#233;&#xE9; &bogus; 1 < 2",
            "a &lt; b ééé &bogus; 1 < 2",
        ),
        (
            "<p> un<b>believ</b>able\n\t words<br>here </p><p>too",
            "unbelievable words here too",
        ),
        ("<P><B>open<br><p>next</b> one<!-- <p>no</p> -->", "open next one"),
        (
            '<p>shown<span hidden>no</span><i style="display: none">no</i><img alt="no">',
            "shown",
        ),
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
        ("<p>a<![odd]>b&#" + "9" * 5000 + ";", "ab�"),
    ],
    ids=["references", "spaces", "unclosed", "hidden", "bare", "no content", "hostile"],
)
def test_converts_markup_to_plain_text(page, text):
    assert main_text(page) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}") == " ".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    assert main_text("<div>" * 5000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH


@pytest.mark.parametrize(
    "parts",
    [
        ("<a ",),
        ("</a ",),
        ("<!-- >",),
        ("<?",),
        ("<b><div>", "<i>", "</b>"),
        ("<svg>", "<div>"),
    ],
    ids="".join,
)
def test_parses_malformed_markup_within_time_limit(parts):
    start_time = time.process_time()
    assert (
        main_text(f"<p>{FIRST_PARAGRAPH}" + "".join(part * 20_000 for part in parts))
        == FIRST_PARAGRAPH
    )
    assert time.process_time() - start_time < 10


def test_strips_unterminated_tags():
    assert main_text('<p>before <a href="/open>after</a> R&D') == "before after R&D"
    assert main_text('<p>cut off <img src="/pic') == "cut off"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <li> <td> <a> </a> <div </div> <svg> <!-- <![ &# x ' = \0".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_text(parts):
    text = main_text("".join(parts))
    assert text == " ".join(text.split())


def test_preserves_all_rows_and_passthrough_columns(spark):
    rows = [(1, None, "old"), (1, "", "old"), (None, "<p>Some text.", "old")]
    pages_df = create_local_df(spark, rows, "page_id long, html string, text string")
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (None, "Some text."),
        (1, ""),
        (1, ""),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_article_from_every_sample_page(spark, data_dir):
    def expected_text_and_length(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return text, len(text)

    corpus_dir = str(data_dir / "sf0.1")
    extracted_df = queries.html_extraction(spark, corpus_dir)
    pages = collect_by_id(read_table(spark, corpus_dir, "pages"), "html", key="page_id")
    assert collect_by_id(extracted_df, "text", "n_chars", key="page_id") == {
        page_id: expected_text_and_length(page) for page_id, page in pages.items()
    }
    assert "Exchange" not in get_executed_plan(extracted_df)
