"""Tests for main-text extraction on synthetic sites with known article text."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rosterlake.llm import queries
from rosterlake.llm.dom import Page
from rosterlake.llm.style_tree import extract_main_text
from rosterlake.operators.reshape import create_local_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_prose

NAV_MENU_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/a">All our other stories</a></ul>'
)
LEGAL_BOILERPLATE = "Use of this site is subject to terms that go on and on. " * 30
TEMPLATES = {
    "semantic": (
        "<html><head><title>{other}</title><script>var p = '</p>';</script></head><body>"
        f"<header><h1>The Site</h1></header><nav>{NAV_MENU_HTML}</nav>"
        '<div class="ad">{other}</div><main><article><header><h1>{title}</h1></header>{body}'
        '<div class="shareBox">{other}</div></article><section id="comments"><article><p>{other}'
        "</article></section></main><aside>{other}</aside><form>{other}</form><footer>{other}"
    ),
    "wrapped": (
        '<form id="page"><div class="sidebar-layout has-menu"><div class="sidebar">{other}</div>'
        "<div class=story><h1>{title}</h1><div class=text>{body}</div></div></div></form>"
    ),
    "generated": (
        '<div class="q1"><h1 id="related-work">{title}</h1>{body}<p hidden>{other}</div>'
        '<div class="x7ad3"><div class="z"><p>{comments}</div></div>'
    ),
    # In these two templates, boilerplate is only detectable by comparing pages of the same site.
    "nameless": (
        f"<div>{NAV_MENU_HTML}</div><div>{LEGAL_BOILERPLATE}</div><div>{{other}}</div>"
        "<div><h1>{title}</h1>{body}<div>Tell a friend about this.</div></div>"
    ),
    "tabular": f"<table><tr><td>{LEGAL_BOILERPLATE}<td><h2>{{title}}</h2>{{body}}<td>{NAV_MENU_HTML}</table>",
}


def page(rng, template):
    """Generate a page's markup and expected main text. All articles share one paragraph."""
    title = generate_prose(rng, 1)
    paragraphs = [generate_prose(rng, 4) for _ in range(rng.randint(3, 6))]
    paragraphs.append("Thanks for reading.")
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    filler = {"other": generate_prose(rng, 1), "comments": generate_prose(rng, 15)}
    markup = TEMPLATES[template].format(title=title, body=body, **filler)
    return markup, " ".join([title, *paragraphs])


def assert_extracts_main_text(spark, cases):
    """Check extraction for each (page_id, url, markup, expected_text) tuple in ``cases``."""
    schema = "page_id long, url string, html string"
    pages_df = create_local_dataframe(spark, (case[:3] for case in cases), schema)
    conflicting_columns = dict.fromkeys(["text", "site", "layout"], lit(1))
    actual_df = extract_main_text(pages_df.withColumns(conflicting_columns))
    assert_rows_equal(
        actual_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_removes_site_specific_boilerplate(spark, any_size):
    rng = random.Random(14)
    url_templates = [
        "https://{}.example/",
        "http://me@{}.EXAMPLE:8080/?",
        "//{}.example#",
    ]
    cases = [
        (n, f"{rng.choice(url_templates).format(name)}{n}", *page(rng, name))
        for name in TEMPLATES
        for n in range(12)
    ]
    assert_extracts_main_text(spark, cases + [cases[-1]] * 30)


def test_extracts_full_articles_from_sample_pages(spark, sample_export):
    def extract_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.read_table(spark, sample_export("0.01"), "pages").collect()
    actual_df = queries.page_texts(spark, sample_export("0.01")).select(
        "page_id", "text"
    )
    assert_rows_equal(
        actual_df, [(row.page_id, extract_article_text(row.html)) for row in pages]
    )


def test_handles_single_page_sites_and_edge_cases(spark):
    rng = random.Random(15)
    lines = [f"Line {n}." for n in range(40_000)]
    shared_template = (
        "<div>{}</div><article><h1>Same</h1><ul><li>on every page</ul></article>"
    )
    assert_extracts_main_text(
        spark,
        [
            (1, "https://one.example/", *page(rng, "semantic")),
            (1, None, *page(rng, "wrapped")),
            (None, None, None, ""),
            (2, "", "", ""),
            (3, "no url", "Just &lt;text&gt; &#x1F642;", "Just <text> 🙂"),
            (4, None, f"<nav>{NAV_MENU_HTML}", ""),
            (5, None, "<p>".join(lines), " ".join(lines)),
            (6, None, "<div>" * 3000 + "deep", "deep"),
            *(
                (
                    7,
                    "http://same.example",
                    shared_template.format(n),
                    "Same on every page",
                )
                for n in range(3)
            ),
        ],
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<P>a<B>b</B>\n\t c<br>d<p>e", ["ab c", "d", "e"]),
        ("a<!-- <p>x --> b<SCRIPT>'<p>'</SCRIPT > c<style>p{}", ["a b c"]),
        ('<a title="1 > 0" href=x>1 < 2</a> &amp;lt; &nbsp;', ["1 < 2 &lt;"]),
        ("<b><p>a</b>b</p></div>c<p", ["ab", "c"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=["blocks", "hidden", "brackets", "misnested", "huge reference"],
)
def test_html_parsing_matches_browser_behavior(markup, blocks):
    assert [text for _, text in Page(markup, 1).blocks] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("x <p> </p> <li> <td> <a> </a> <svg/> </body> </div>".split())
    )
)
def test_preserves_text_in_malformed_html(fragments):
    markup = " ".join(fragments).replace("<a>", "<a href>")
    assert sum(
        text.count("x") for _, text in Page(markup, 1).blocks
    ) == fragments.count("x")
