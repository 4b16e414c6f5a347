"""Tests for main-text extraction on synthetic page layouts, and for its minimum cut against a brute-force search."""

import re
from dataclasses import replace
from html import unescape
from itertools import combinations, product
from random import Random

import pytest

from tests.llm.support import read_parquet_rows, table, with_conflicting_columns
from tests.support import to_multiset
from tillwatch.llm.extraction import Weights, extract_main_text, fit_weights, main_text
from tillwatch.llm.min_cut import find_min_cut
from tillwatch.llm.queries import page_texts

FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs, and the first ferries left before dawn."
SECOND_PARAGRAPH = "Fishermen said that the new wall had already kept out the worst of the weekend's storm, as promised."
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>Ok.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED = f"Harbour reopens\n{FIRST_PARAGRAPH}\nOk.\n{SECOND_PARAGRAPH}"
COMMENT_TEXT = "I have lived here for forty years and have never seen anything like it, believe me or not."
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World news", "Sport", "Weather")
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Daily Tide</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}</article>
        <section id=comments><article><p>{COMMENT_TEXT * 9}</article></section></main><aside><p>{COMMENT_TEXT}</aside>
        <footer>{COMMENT_TEXT}</footer>""",
    "class names": f"""<div class="cookieBanner"><p>{COMMENT_TEXT}</div><div id="top-menu"><ul>{LINKS}</ul></div>
        <div class="post category-social">{ARTICLE_HTML}</div><div class="sidebar"><p>{COMMENT_TEXT}</div>
        <div class="comment"><div class="content"><p>{COMMENT_TEXT * 9}</div></div>""",
    "no hints at all": f"""<div class=a1><ul>{LINKS}</ul></div><div class=a2><div class=a3>{ARTICLE_HTML}</div>
        <div class=a4><div><b>Kim</b><p>Nice one.</div><div><b>Lee</b><p>{COMMENT_TEXT}</div></div></div>
        <div class=a5>&copy; Daily Tide. All rights reserved.</div>""",
    "far more unmarked comment than story": f"""<div><h1>Daily Tide</h1><ul>{LINKS}</ul></div><div>
        {ARTICLE_HTML.replace("</h1>", "</h1><div>")}</div><div>{f"<div><b>Lee</b><p>{COMMENT_TEXT * 2}</div>" * 8}</div></div>""",
    "an article named after its author": f'<article class="post author-kim">{ARTICLE_HTML}</article><p>{COMMENT_TEXT * 5}',
    "each paragraph in wrappers of its own": f"""<div class=a1><h1>Harbour reopens</h1>
        {"".join(f"<div class=row><div class=col><p>{text}</div></div>" for text in (FIRST_PARAGRAPH, "Ok.", SECOND_PARAGRAPH))}</div>
        <div class=a2><p>{COMMENT_TEXT * 3}</div>""",
    "an unmarked advert between paragraphs": ARTICLE_HTML.replace(
        "<p>Ok.", f"<div><a href=/buy>{COMMENT_TEXT}</a></div><p>Ok."
    ),
    "layout table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td colspan=2>&copy; Daily Tide</table>",
    "paragraphs as divs": f"""<div><ul>{LINKS}</ul></div><div><h1>Harbour reopens</h1><div class=x>{FIRST_PARAGRAPH}</div>
        <div class=x>Ok.</div><div class=x>{SECOND_PARAGRAPH}</div></div><div>Imprint</div>""",
    "line breaks only": f"<ul>{LINKS}</ul><div><h1>Harbour reopens</h1>{FIRST_PARAGRAPH}<br><br>Ok.<br/>{SECOND_PARAGRAPH}</div>",
    "furniture inside the article": f"""<article><header><h1>Harbour reopens</h1><p>By our reporter</header><p>{FIRST_PARAGRAPH}
        <div class="ad-slot">{COMMENT_TEXT}</div><p>Ok.<form><label>{COMMENT_TEXT}</label><button>Go</button></form><p>{SECOND_PARAGRAPH}
        <ul>{LINKS}</ul><footer>{COMMENT_TEXT}</footer></article>""",
    "misleading wrappers": f"""<body class="sidebar"><form><div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div>
        <div class=sidebar>{COMMENT_TEXT}</div></div></form>""",
    "teasers declared as articles": f"<div>{ARTICLE_HTML}</div><div><article><a href=/x>Storm ahead</a> More.</article></div>",
    "unseen text": f"""\ufeff<?xml version="1.0"?><title>{COMMENT_TEXT}</title><script>a = "<p>{COMMENT_TEXT}</p>"</script>
        <ARTICLE data-x='a > b'><!-- <p>{COMMENT_TEXT} --><style>p {{}}</style>{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}</p><svg/>
        <div style="display: none"><div>{COMMENT_TEXT}</div>{COMMENT_TEXT}</div><noscript>{COMMENT_TEXT}</noscript>
        <script>never closed""",
    "nothing but the story": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = "<article><p> 1 < 2 &amp;amp;\n\t<b>caf</b>&eacute;&nbsp;&#x1F600; &lt;p&gt; </p><p> </p><li>next</article>"
    assert main_text(html) == "1 < 2 &amp; café 😀 <p>\nnext"
    assert main_text(f"<p>&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"


def test_smoothing_keeps_a_block_the_classifier_alone_would_drop():
    html = f"<article><p>{FIRST_PARAGRAPH}<p><a href=/report>Full report</a><p>{SECOND_PARAGRAPH}</article>"
    assert main_text(html) == f"{FIRST_PARAGRAPH}\nFull report\n{SECOND_PARAGRAPH}"
    assert (
        main_text(html, replace(Weights(), smoothness=0))
        == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_classifier_learns_to_keep_link_lists_from_labelled_pages(spark):
    html = f"<nav>{LINKS}</nav><article>{ARTICLE_HTML}<ul>{LINKS}</ul></article>"
    text = f"{EXPECTED}\nHome\nWorld news"
    train_df = table(
        spark,
        [(html, f"{text}\nSport\nWeather")] * 50 + [(html, None)],
        "html string, text string",
    )
    assert main_text(html) == EXPECTED
    assert (
        main_text(html.replace("Sport", "Arts"), fit_weights(train_df))
        == f"{text}\nArts\nWeather"
    )
    assert fit_weights(train_df.limit(0)) == Weights()


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_minimizes_cost_and_breaks_ties_by_fewest_selected_nodes(seed):
    rng = Random(seed)
    terminals = [rng.randint(-6, 6) for _ in range(rng.randint(0, 9))]
    edges = [
        (*pair, rng.randint(0, 5))
        for pair in combinations(range(len(terminals)), 2)
        if rng.random() < 0.35
    ]

    def cut_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        terminal_cost = sum(
            abs(capacity)
            for capacity, label in zip(terminals, labels)
            if label != (capacity > 0)
        )
        return terminal_cost + sum(
            capacity for src, dst, capacity in edges if labels[src] != labels[dst]
        ), sum(labels)

    assert tuple(find_min_cut(terminals, edges)) == min(
        product([False, True], repeat=len(terminals)), key=cut_cost
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a href=x>", "<", '<a b="', "<!--", "</div>", "<p a=1 ", "<div>word "],
)
def test_handles_long_runs_of_malformed_markup(piece):
    assert main_text(f"<article>{ARTICLE_HTML}</article>{piece * 20_000}").startswith(
        EXPECTED
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium_tables):
    def extract_article(html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_parquet_rows(medium_tables, "pages")
    ]
    assert to_multiset(page_texts(spark, medium_tables)) == to_multiset(
        (*row, len(row[2])) for row in expected
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    long_text = "\n".join([f"{FIRST_PARAGRAPH} 😀"] * 20_000)
    long_page = f"<article><p>{long_text.replace(chr(10), '<p>')}</article>"
    rows = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
        (3, f"<nav>{COMMENT_TEXT}</nav>"),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, html string"), "TEXT", "n_chars", "computed"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, EXPECTED),
        (None, EXPECTED),
        (3, ""),
        (4, long_text),
    ]
    actual_df = extract_main_text(pages_df).select(
        "page_id", "text", "n_chars", "computed"
    )
    assert to_multiset(actual_df) == to_multiset(
        (page_id, text, len(text), "clash") for page_id, text in expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
