"""Tests for HTML main text extraction. All pages, including their notices and reader comments, are synthetic."""

import re
from html import unescape
from math import e, log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetfolio.llm import plans
from fleetfolio.llm.html_extraction import (
    compute_densities,
    extract_main_text,
    html_to_main_text,
)
from fleetfolio.llm.html_tree import parse_blocks
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)

A, B, C = (generate_text(seed, 70) for seed in "abc")
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{index}">{generate_text(index, 3)}</a>' for index in range(8)
)
BOILERPLATE_TEXT = generate_text("noise", 25)
ARTICLE_HTML = f"<p>{A}<p>Short.<p>{B}</p><p>{C}</p>"
COMMENTS_HTML = "".join(
    f"<div><a href=/u>reader</a> <time>noon</time><p>{generate_text(seed, 20)}</p></div>"
    for seed in "xyz"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article><header><h1>Title</h1></header>"
    f"{ARTICLE_HTML}<footer>{BOILERPLATE_TEXT}</footer></article><aside>{BOILERPLATE_TEXT}</aside></main><footer>{BOILERPLATE_TEXT}</footer>",
    "bare boxes": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{BOILERPLATE_TEXT}</div><div><div><h1>Title</h1>{ARTICLE_HTML}</div>"
    f"<div><ul>{NAV_LINKS_HTML}</ul></div></div><div>{COMMENTS_HTML}</div><div>{BOILERPLATE_TEXT}</div>",
    "layout table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h1>Title</h1>{ARTICLE_HTML}<td>{BOILERPLATE_TEXT}<tr><td>{BOILERPLATE_TEXT}</table>",
    "line breaks": f"<ul>{NAV_LINKS_HTML}</ul><div><b>Title</b><br>{A}<br><br>Short.<br>{B}<br>{C}</div><p>{BOILERPLATE_TEXT}",
    "boxes as paragraphs": f"<ul>{NAV_LINKS_HTML}</ul><div><h2>Title</h2><div>{A}</div><div>Short.</div><div>{B}</div>"
    f"<div>{C}</div></div>",
    "split by an advert": f"<ul>{NAV_LINKS_HTML}</ul><div><h1>Title</h1><div class=x><p>{A}<p>Short.</div><div class=y>{BOILERPLATE_TEXT}"
    f"<a href=/buy>buy</a></div><div class=x><p>{B}<p>{C}</div></div>",
    "sections": f"<nav>{NAV_LINKS_HTML}</nav><div><h1>Title</h1><section><p>{A}</section><section><h2>Short.</h2></section>"
    f"<section><p>{B}<p>{C}</section></div>",
    "long comments": f"<div class='post has-comments'><h1>Title</h1>{ARTICLE_HTML}</div><div id=comments>{COMMENTS_HTML * 20}</div>",
    "inside a form": f"<form><div class=menu>{NAV_LINKS_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div><button>Go</button></form>",
    "clutter within": f"<article><h1>Title</h1><p>{A}<span class=ad>{BOILERPLATE_TEXT}</span><div hidden>{BOILERPLATE_TEXT}</div><p>Short."
    f"<script>if (a<b) w('</p>')</script><!-- <p>{BOILERPLATE_TEXT} --><form><p>{BOILERPLATE_TEXT}</form><p title='a>b'>{B}<p>{C}"
    f"<ul>{NAV_LINKS_HTML}</ul></article>",
    "beside a teaser": f"<article><h1>Teaser</h1><p>{BOILERPLATE_TEXT}</article><div><h1>Title</h1>{ARTICLE_HTML}</div>",
    "split over articles": f"<article><h1>Title</h1><p>{A}<p>Short.<p>{B}</article><article><p>{C}</article>",
    "going on after the article": f"<div><article><h1>Title</h1><p>{A}<p>Short.<p>{B}</article><p>{C}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><HTML><head><title>{BOILERPLATE_TEXT}</title><style>p{{}}</style></head><BODY>{LAYOUTS[layout]}"
    assert html_to_main_text(page) == f"Title\n{A}\nShort.\n{B}\n{C}"


def test_keeps_lower_density_section_and_drops_adjacent_teaser():
    sections = [
        f"<h1>Title</h1><p>{A}<p>{B}<p>{C}",
        f"<h2>More</h2><p>{C}<p>Short.<p>{A}",
        f"<h1>Teaser</h1><p>{BOILERPLATE_TEXT}",
    ]
    page = "".join(f"<article>{section}</article>" for section in sections)
    assert html_to_main_text(page) == f"Title\n{A}\n{B}\n{C}\nMore\n{C}\nShort.\n{A}"


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a\n\t<b>b</b>c <a href=x>&lt;d&gt;</a> &amp;amp; &#233;&#x41; 1 < 2 </p><ul><li>e<li>f</ul>"
    assert html_to_main_text(page) == "a bc <d> &amp; éA 1 < 2\ne\nf"


def test_computes_composite_density_and_density_sum():
    nodes = parse_blocks(
        f"<div><p>{'x' * 80}<a href=y>{'y' * 20}</a><p>{'z' * 100}</div>",
        lambda *_: False,
    )
    densities = compute_densities(nodes)
    div_node = nodes[1]
    expected = 200 / 3 * log(200 / 20 * 3 / 1, log(200 / 180 * 20 + 20 / 200 * 200 + e))
    assert densities[div_node].density == pytest.approx(expected)
    assert densities[div_node].total == pytest.approx(
        sum(densities[child].density for child in div_node.children)
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<table><td>", "</p>", "<div class=x><p>", "<ul><li>"]
)
def test_deeply_nested_pages_take_linear_time(unit):
    assert html_to_main_text(unit * 20_000 + A) == A


@given(
    st.lists(
        st.sampled_from(
            re.split("(?=[<>])", "".join(LAYOUTS.values())) + ["&#" + "9" * 5000]
        ),
        max_size=40,
    )
)
@settings(deadline=None, max_examples=300)
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(split_words(block)) for block in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    pages_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, f"<nav>{NAV_LINKS_HTML}</nav>")]
    ).withColumn("html", F.col("text"))
    result = collect_and_check_passthrough(extract_main_text(pages_df))
    assert len(result) == len(EDGE_CASE_ROWS) + 1
    assert all(
        row["text"]
        == ("" if row["doc_id"] == 1 else " ".join(split_words(row["html"])))
        for row in result
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_plan_extracts_article_from_each_page(spark, sample_dir):
    result = {row.page_id: row for row in plans.page_texts(spark, sample_dir).collect()}
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(split_words(unescape(block)))
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(result[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_density_finds_most_articles_without_semantic_tags(sample_dir):
    pages = [page["html"] for page in read_table_rows(sample_dir, "pages")]
    stripped_pages = [
        re.sub(r"(</?)(?:nav|article|footer|div)[^>]*", r"\1div", page)
        for page in pages
    ]
    assert sum(
        html_to_main_text(page) == html_to_main_text(stripped)
        for page, stripped in zip(pages, stripped_pages)
    ) >= 0.95 * len(pages)
