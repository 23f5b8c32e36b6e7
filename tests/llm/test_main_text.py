"""Tests that main text extraction returns the full article without boilerplate."""

from __future__ import annotations

import html
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratechart.llm import jobs
from ratechart.llm.main_text import extract_main_text, extract_article
from tests.building import make_df

FIRST_PARAGRAPH = "The river rose overnight, and by dawn the lower town, its mills and its market, was cut off."
SECOND_PARAGRAPH = "Crews worked in shifts, moving sand, pumps and people. By noon, the water had begun to fall."
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News, sport, weather.</a></ul>'
COMMENT = f"<p>I was there, and I disagree. {SECOND_PARAGRAPH} {FIRST_PARAGRAPH} Really, truly, I do.</p>"


@pytest.mark.parametrize(
    ("page", "article"),
    [
        (
            f"<header><h1>Site</h1></header><nav>{MENU}</nav><article><header><h1>Flood</h1>"
            f"</header><div><p>{FIRST_PARAGRAPH}<h2>Later</h2><p>{SECOND_PARAGRAPH}<ul><li>sand<li>pumps</ul></div>"
            f'<div class="ad-slot">Buy now.</div><form>Sign up.</form></article><aside>{FIRST_PARAGRAPH}'
            f'</aside><section id="comments"><article>{COMMENT * 9}</article></section><footer>Us.',
            f"Flood {FIRST_PARAGRAPH} Later {SECOND_PARAGRAPH} sand pumps",
        ),
        (
            f'<div class="a1">{MENU}</div><div class="a2">We use biscuits.</div><div class="a3">'
            f"<h2>Flood</h2><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><table><tr><td>7<td>m</table><p>{SECOND_PARAGRAPH}</p></div>"
            f'<div class="a4"><p>Also read</p>{MENU}</div><div class="a5">All rights kept.</div>',
            f"Flood {FIRST_PARAGRAPH} Yes. 7 m {SECOND_PARAGRAPH}",
        ),
        (
            f"<table><tr><td>{MENU}</td><td class=x>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</td></tr></table><p>2020",
            f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        ),
        (
            f'<body class="sidebar"><form><div class="has-sidebar"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p></div>'
            '<div class="sideBar sidebar">More, and more.</div></form>',
            f"Flood {FIRST_PARAGRAPH}",
        ),
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><p>A &amp;\n\tB&#233; "
            '<b>bo</b>ld <a href="x">link</a>, <span hidden>no</span>1 < 2.<!-- c --><![if x]>',
            "A & Bé bold link, 1 < 2.",
        ),
        (
            f"<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>"
            + f"<div><p>No! {SECOND_PARAGRAPH}</div>" * 30,
            f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        ),
        (
            f"<main><article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</article><article>{COMMENT}</article></main>",
            f"Flood {FIRST_PARAGRAPH}",
        ),
        (
            f"<h1>Flood</h1><p>By Al</p><div><div>{FIRST_PARAGRAPH}</div><ul><li>sand</ul><div>{SECOND_PARAGRAPH}</div>",
            f"Flood {FIRST_PARAGRAPH} sand {SECOND_PARAGRAPH}",
        ),
        (
            "<div class=ad>A long, long, long advert.</div><article><p>Ö.</article>",
            "Ö.",
        ),
        (f"<nav>{MENU}</nav><article></article><footer>{FIRST_PARAGRAPH}</footer>", ""),
        ("plain words", "plain words"),
    ],
)
def test_extracts_article_across_layouts(page, article):
    assert extract_article(page) == article


TAGS = "<p> </p> <div> </div> <b> </b> <li> <td> <tr> <svg> <h1> <main> <article> <! <![".split()


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([*TAGS, "<a href>", "<p/>", "&#", "x.", " ", "<"])).map(
        "".join
    )
)
def test_handles_malformed_html(page):
    assert extract_article(page) == " ".join(extract_article(page).split())


@pytest.mark.parametrize("opening", ["<p>", "<div>", "<b><p>"])
def test_long_or_deeply_nested_page_is_not_truncated(opening):
    assert extract_article(
        "<article>" + f"{opening}{FIRST_PARAGRAPH}" * 20_000
    ) == " ".join([FIRST_PARAGRAPH] * 20_000)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "x"), (None, "", "x"), (2, "<p>A.", "x"), (2, "<p>A.", None)]
    result_df = extract_main_text(
        make_df(spark, rows, "page_id long, html string, text string")
    )
    assert sorted(row.text for row in result_df.collect()) == ["", "", "A.", "A."]


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet").set_index("page_id").html
    rows = jobs.page_texts(spark, sample_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]+>", " ", article)).split()
        )
        assert row.n_chars == len(row.text)
