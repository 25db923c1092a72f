"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import jobs
from loanlake.llm.html_extraction import extract_main_text, main_text
from tests.llm.samples import (
    generate_prose,
    read_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
    write_tables,
)

ONE, TWO, THREE = (generate_prose(n, 32) for n in range(3))
NOISE_TEXT = generate_prose("noise", 38)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
NOISE_HTML = f"<p>{NOISE_TEXT}</p>" * 8
LINKS_HTML = "".join(
    f"<li><a href='/{n}'>{generate_prose(('link', n), 8)}</a>" for n in range(9)
)
FUZZ_FRAGMENTS = [
    *"<>/='\" x",
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a>",
    "&#" + "9" * 5000,
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{NOISE_TEXT}</p></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article>{ARTICLE_HTML}<footer>{NOISE_TEXT}</footer></article><aside>{NOISE_HTML}</aside></main>""",
    "labels": f"""<div id=cookieNotice>{NOISE_TEXT}</div><div class="page has-sidebar"><div>{ARTICLE_HTML}</div>
        <div class='left sidebar'>{NOISE_HTML}</div></div><div role="contentinfo">{NOISE_TEXT}</div>""",
    "no hints at all": f"""<div><ul>{LINKS_HTML}</ul></div><div>Buy now, it is cheap.</div>
        <div>{ARTICLE_HTML}</div><div><p><a href=/x>{NOISE_TEXT}</a></p></div><div>© Site</div>""",
    "longer comments": f"""<div>{ARTICLE_HTML}</div>
        <section id=comments><article>{NOISE_HTML}</article><article>{NOISE_HTML}</article></section>""",
    "unlabelled comments": f"<article>{ARTICLE_HTML}</article><div>{NOISE_HTML}</div>",
    "unlabelled thread": f"<div>{ARTICLE_HTML}</div><section>{f'<div><p>{NOISE_TEXT}</div>' * 4}</section>",
    "furniture within": f"""<article><p>{ONE}</p><div class="ad-slot">{NOISE_TEXT}</div><p>{TWO}
        <span hidden>no</span></p><ul>{LINKS_HTML}</ul><form><p>{NOISE_TEXT}</p></form><script>"</p>"</script>
        <style>p {{}}</style><p style="display: none">no</p><!-- <p>no --><p>{THREE}</article>""",
    "siblings": f"""<div><div class=part><p>{ONE}</p><p>{TWO}</p></div>
        <div class=promo>{NOISE_TEXT}</div><div class=part><p>{THREE}</p></div></div>""",
    "sections": f"""<article><section><div><p>{ONE}</p><p>{TWO}</p></div></section>
        <div><div><div><p>{THREE}</p></div></div></div></article>""",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td>{ONE}<br><br>{TWO}<br>{THREE}
        <tr><td>© Site</table>""",
    "form around the page": f"<form><nav>{NOISE_TEXT}</nav><main>{ARTICLE_HTML}</main></form>",
    "frame without a headline": f"<form><div id=content>{ARTICLE_HTML}</div></form>",
    "unclosed": f"<DIV><P><b>{ONE}<p><i>{TWO}</b></span><p title='a > b'>{THREE}<a href=",
    "deep": "<div>" * 20_000 + ARTICLE_HTML,
}

HEADLINE = "Fish &amp; chips are back"
SHORT_ARTICLE_HTML = f"<h1>{HEADLINE}</h1><p>{ONE}</p><p>No.</p>"
SHORT_ARTICLE_H2_HTML = SHORT_ARTICLE_HTML.replace("h1", "h2")
REPLIES_HTML = f"<article>{NOISE_HTML}</article>" * 3

HEADLINE_LAYOUTS = {
    "articles beside it": f"<main><article>{SHORT_ARTICLE_HTML}</article><section>{REPLIES_HTML}</section></main>",
    "articles within it": f"<article>{SHORT_ARTICLE_HTML}<section>{REPLIES_HTML}</section></article>",
    "more prose beside it": f"<main><article>{SHORT_ARTICLE_HTML}</article><div>{NOISE_HTML * 9}</div></main>",
    "announced comments": f"<div>{SHORT_ARTICLE_HTML}</div><div><h3>Comments (8)</h3>{NOISE_HTML}</div>",
    "glued labels": f"""<div>{SHORT_ARTICLE_HTML}<div class=adbox>{NOISE_TEXT}</div></div>
        <ol class=commentlist><li>{NOISE_HTML}</ol><div id=rightsidebar>{NOISE_HTML}</div>""",
    "headline apart": f"<div><div><h1>{HEADLINE}</h1></div><div><p>{ONE}<p>No.</div></div>",
    "wrapped paragraphs": f"""<div><h1>{HEADLINE}</h1><div><div>{ONE}</div></div><div>No.</div>
        </div><div>© Site</div>""",
    "headline in a sidebar": f"<div id=sidebar><h1>About</h1>{NOISE_HTML}</div><div>{SHORT_ARTICLE_HTML}</div>",
    "site name on top": f"<div><h1>Site</h1><p>All the news</p></div><div>{SHORT_ARTICLE_H2_HTML}</div>",
    "form around the page": f"<form><div><ul>{LINKS_HTML}</ul></div><div>{SHORT_ARTICLE_H2_HTML}</div></form>",
    "labelled frame": f"""<div class="page sidebar-right"><div>{SHORT_ARTICLE_H2_HTML}</div>
        <div class=sidebar>{NOISE_HTML}</div></div>""",
    "frame named for its footer": f"<div class=sticky-footer><article>{SHORT_ARTICLE_HTML}</article></div>",
}


@pytest.mark.parametrize("layout", HEADLINE_LAYOUTS)
def test_locates_short_article_by_headline(layout):
    page = f"<html><head><title>{HEADLINE} | Site</title></head><body>{HEADLINE_LAYOUTS[layout]}"
    assert main_text(page) == f"Fish & chips are back\n{ONE}\nNo."


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
    )
    assert main_text(page) == f"{ONE}\n{TWO}\n{THREE}"


def test_keeps_short_blocks_headings_lists_and_links_in_article():
    page = f"""<article><header><h1>Fish &amp; chips</h1></header><p>No.</p><div>{ARTICLE_HTML}</div>
        loose <em>te</em>xt<ul><li>1 &lt; 2<li>a < b</ul><p><a href="/">A source</a></p>
        <pre> x\n\t y&nbsp;&#233;&#x1F600; &amp;lt;</pre></article>"""
    blocks = [
        "Fish & chips",
        "No.",
        ONE,
        TWO,
        THREE,
        "loose text",
        "1 < 2",
        "a < b",
        "A source",
    ]
    assert main_text(page).split("\n") == [*blocks, "x y é😀 &lt;"]


def test_keeps_headline_and_paragraph_siblings_of_best_container():
    page = f"<div><h1>Title</h1><div>{ARTICLE_HTML}</div><p>The end.</p><p><a href=/>Next</a></p></div>"
    assert main_text(page).split("\n") == ["Title", ONE, TWO, THREE, "The end."]


@pytest.mark.parametrize(
    "start", ["<", "<a ", "<a b='", "<!--", "<script ", "</x>", "&#0", "<li>"]
)
def test_repeated_malformed_markup_does_not_take_quadratic_time(start):
    assert main_text(f"<p>{ONE}</p>" + start * 50_000).startswith(ONE)


@settings(deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def extract_article_element_text(html):
    inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    blocks = (
        re.sub("<[^>]*>", "", block)
        for block in re.split("</?(?:p|h1|br)>", inner_html)
    )
    return "\n".join(
        filter(None, (" ".join(unescape(block).split()) for block in blocks))
    )


def test_returns_one_row_per_page(spark, sample_dir, tmp_path):
    edge_cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        *[(2, "u", "bare 😀", "bare 😀")] * 2,
    ]
    edge_cases += [
        (3, "u", "<nav>only</nav>", ""),
        (4, "u", "<p>Long." * 9999, "Long.\n" * 9999),
    ]
    pages = [
        (*page, extract_article_element_text(page[2]))
        for page in read_rows(sample_dir, "pages")
    ] + edge_cases
    result = jobs.page_articles(spark, write_tables(tmp_path, pages=pages))
    assert collect_sorted(result) == collect_sorted(
        (page_id, url, text.strip(), len(text.strip()))
        for page_id, url, _, text in pages
    )


def test_replaces_only_text_column(spark):
    pages = with_conflicting_columns(table(spark, "pages", [(1, "u", "<p>Hi")]), "text")
    assert collect_sorted(extract_main_text(pages)) == [
        (1, "u", "<p>Hi", "Hi", "mine", "mine")
    ]
