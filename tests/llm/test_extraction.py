"""Tests for main-content extraction from semantic, non-semantic and malformed HTML."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from viewtrail.llm import queries
from viewtrail.llm.corpus import read_corpus_table
from viewtrail.llm.extraction import extract_main_text, main_text, two_means_threshold

FIRST = ("The river rose all night. " * 12).strip()
SECOND = ("By noon it fell. " * 15).strip()
COMMENT_TEXT = "I was there and saw the whole thing myself. " * 3
BODY = f"<p>{FIRST}</p><h2>Later</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE_HTML = f"<h1>Flood</h1>{BODY}"
EXPECTED_TEXT = f"Flood\n{FIRST}\nLater\n{SECOND}\nThe end."
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ["Home", "News", "About us"]
)
COMMENTS_HTML = f"<div><b>Ann</b><p>{COMMENT_TEXT}</p></div><div><b>Bo</b><p>{COMMENT_TEXT}</p></div>"
TAGS = "p div a li td h1 br svg nav html head body main article section form".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for slash in ("", "/") for tag in TAGS]
HTML_FRAGMENTS += ["<div hidden>", "<p hidden>", "<![", "<", "&#", "x", COMMENT_TEXT]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        <header><h1>Flood</h1></header>{BODY}<footer>Filed under weather</footer></article>
        <section id="comments"><article><p>{COMMENT_TEXT * 9}</p></article></section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><form><label>Mail</label><input></form>""",
    "named": f"""<div class="page has-sidebar"><div class="topNav"><ul>{NAV_LINKS_HTML}</ul></div>
        <div class="cookie-bar">{COMMENT_TEXT}</div><div class="post">{ARTICLE_HTML}</div>
        <div class="comment_list">{COMMENTS_HTML * 5}</div><div id="footer">{COMMENT_TEXT}</div></div>""",
    "unnamed": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>We use cookies. <a href="/">OK</a></div>
        <div><div>{ARTICLE_HTML}</div><div><h3>Popular</h3><ul>{NAV_LINKS_HTML}</ul></div></div>
        <div>{COMMENTS_HTML}</div><div>Copyright by the site.</div>""",
    "flat": f"<body><ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML}<div>Copyright by the site.</div></body>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Copyright by the site.</table>",
    "breaks": f"<ul>{NAV_LINKS_HTML}</ul><div>{'<br><br>'.join(EXPECTED_TEXT.splitlines())}</div><div>Bye</div>",
    "title apart": f"<div><ul>{NAV_LINKS_HTML}</ul><h1>Flood</h1><div class='x'>{BODY}</div>{COMMENTS_HTML}</div>",
    "interrupted": f"""<div><h1>Flood</h1><div class="t"><p>{FIRST}</p><h2>Later</h2></div>
        <div class="ad">{COMMENT_TEXT}</div><div class="t"><p>{SECOND}</p><p>The end.</p></div></div>""",
    "comments inside": f"<article>{ARTICLE_HTML}<div><h3>Replies</h3>{COMMENTS_HTML}</div></article>",
    "sections": f"""<ul>{NAV_LINKS_HTML}</ul><div><h2>Flood</h2><div class="a"><p>{FIRST}<h2>Later</h2>
        </div><div><a href="/">Buy now</a></div><div><p>{SECOND}<p>The end.</div></div>""",
    "form around all": f"<form><ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}</div><div>Bye</div></form>",
    "unclosed menu": f"<nav><ul>{NAV_LINKS_HTML}</ul><article>{ARTICLE_HTML}</article><footer>Bye",
    "hidden": f"""<article>{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}<div style="display: none">{COMMENT_TEXT}</div>
        <script>a = "</p>"</script><!-- {COMMENT_TEXT} --><![odd]><a href="cut""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_decodes_html_entities_and_collapses_whitespace():
    page = f"<p> a &amp;\n\t b<i>c</i>&#233; &lt;p&gt; <a href='/'>d</a>&#{'9' * 5000};</p>"
    assert main_text(page) == "a & bcé <p> d\N{REPLACEMENT CHARACTER}"


def test_prefers_short_article_over_longer_surrounding_text():
    assert (
        main_text(
            f"<div>{COMMENT_TEXT}</div><article><h1>A</h1><p>B.</p></article>{COMMENTS_HTML}"
        )
        == "A\nB."
    )


def test_threshold_separates_two_clusters():
    assert two_means_threshold(np.array([1.0, 40.0, 2.0, 0.0, 55.0])) == 40.0


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_handles_edge_case_pages(table):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{COMMENT_TEXT}</footer>": "",
        "bare text": "bare text",
        "<p>|</p>": "|",
        f'<a name="top">{ARTICLE_HTML}': EXPECTED_TEXT,
        "<div>" * 20_000 + ARTICLE_HTML: EXPECTED_TEXT,
        f"<article>{f'<p>{FIRST}' * 5_000}": "\n".join([FIRST] * 5_000),
    }
    pages_df = table(
        [(None, page, 5) for page in expected_by_html] * 2,
        "page_id long, html string, text int",
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [(None, t, len(t)) for t in expected_by_html.values()] * 2,
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, large_site):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_corpus_table(spark, large_site, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert_same_rows(queries.page_main_texts(spark, large_site), expected)
