"""Tests for main text extraction. All HTML pages are synthetic."""

import numpy as np
import pytest

from skyledger.llm.extraction.dom import Page
from skyledger.llm.extraction.forest import ARTICLE, FURNITURE, WRAPPER, DomForest
from skyledger.llm.extraction.layouts import composed_page
from skyledger.llm.extraction.main_text import (
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from tests.llm.corpus import collect_multiset, documents, generate_text

SCHEMA = "page_id long, url string, html string"
PARAGRAPHS = [
    generate_text(seed, num_words) for seed, num_words in enumerate((60, 3, 45, 80))
]
ARTICLE_HTML = "<h1>Tide tables</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS
)
ARTICLE_TEXT = " ".join(["Tide tables", *PARAGRAPHS])
MENU_HTML = "<ul>" + '<li><a href="/x">Harbour news</a></li>' * 6 + "</ul>"
COMMENTS_HTML = "".join(
    f"<div><b>reader{i}</b><p>{generate_text(10 + i, 90)}</p></div>" for i in range(5)
)
BLURB = generate_text(20, 25)

ARTICLE_ELEMENT = f"<article>{ARTICLE_HTML}</article>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1>{MENU_HTML}</header>
        <main>{ARTICLE_ELEMENT}<aside><p>{BLURB}</aside></main><footer>{BLURB}</footer>""",
    "named": f"""<div id="cookieBanner">{BLURB}</div>
        <div class="post-body">{ARTICLE_HTML}</div><div class="comments">{COMMENTS_HTML}</div>""",
    "unnamed": f"""<div class="x1">{MENU_HTML}</div>
        <div class="x2"><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div></div><div>{BLURB}</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>All rights reserved</table>",
    "misleading wrapper": f'<form><div class="page has-sidebar"><nav>{MENU_HTML}</nav>{ARTICLE_ELEMENT}</div></form>',
    "furniture inside": f"""<article>{ARTICLE_HTML}<div class="ad">{BLURB}</div><form><p>Your name<input></form>
        <section id="comments">{COMMENTS_HTML}</section></article>""",
    "comments as articles": f'{ARTICLE_ELEMENT}<section class="comments">{COMMENTS_HTML.replace("div", "article")}</section>',
    "interrupted": ARTICLE_ELEMENT.replace(
        "</p>", f'</p></article><div class="ad">{BLURB}</div><article>', 1
    ),
    "no container": f"<nav>{MENU_HTML}</nav>{ARTICLE_HTML}<footer>{BLURB}</footer>",
    "nested deeply": "<div>" * 3000 + f"<article>{ARTICLE_HTML}</article>",
}


@pytest.fixture(scope="module")
def model(spark):
    htmls = [
        "<nav><a>Home</a></nav><article><p>A short one.</article>",
        "<p>Unlabelled",
        None,
    ]
    rows = [(i, None, html) for i, html in enumerate(htmls)]
    return train_extractor(documents(spark, rows, SCHEMA))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert predict_main_texts(
        [f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body>"], model
    ) == [ARTICLE_TEXT]


def test_character_precision_and_recall_on_held_out_layouts(model):
    pages, labels = zip(*map(composed_page, range(10**6, 10**6 + 300)))
    forest = DomForest(pages)
    predicted_mask = (
        forest.decode(model.log_probabilities(forest.features())) == ARTICLE
    )
    expected_mask = np.concatenate(labels) == ARTICLE
    true_positives = forest.chars[predicted_mask & expected_mask].sum()
    assert (
        true_positives >= 0.99 * forest.chars[expected_mask].sum()
        and true_positives >= 0.99 * forest.chars[predicted_mask].sum()
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b&nbsp;&lt;i&gt; &#x1F600;&eacute;\n\t c", "a&b <i> 😀é c"),
        ("<p>un<b>broken</b><br>line<p>next</P><DIV>last", "unbroken line next last"),
        (
            '<p title="a > b">1 < 2<!-- <p>gone --><script>x = "</p>"</script><style>p{}</style>!',
            "1 < 2!",
        ),
        (
            '<p>seen<span hidden>no</span><svg/><button>no</button><i style="display: none">no</i> too',
            "seen too",
        ),
        ("&#" + "9" * 5000 + '; cut<a href="', "\ufffd cut"),
    ],
    ids=["references", "implied ends", "not text", "hidden", "broken"],
)
def test_html_parsing_matches_browser_behaviour(html, text):
    page = Page(html)
    assert page.text([True] * len(page.tags)) == text


def test_decoder_overrides_node_label_that_conflicts_with_ancestor():
    forest = DomForest([Page("<div><p>one</p></div><div><p>two</p></div>")])
    probabilities = [
        [0.9, 0.05, 0.05],
        [0.01, 0.01, 0.98],
        [0.1, 0.6, 0.3],
        [0.1, 0.4, 0.5],
        [0.01, 0.98, 0.01],
    ]
    assert forest.decode(np.log(probabilities)).tolist() == [
        WRAPPER,
        FURNITURE,
        FURNITURE,
        ARTICLE,
        ARTICLE,
    ]


def test_handles_edge_case_rows_and_very_long_page(spark, model):
    long_html = f"<nav>{MENU_HTML}</nav><article>{f'<p>{BLURB}</p>' * 10_000}</article>"
    htmls = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav><footer>{BLURB}</footer>",
        "Only text.",
        long_html,
    ]
    rows = [
        *((i, "u", html) for i, html in enumerate(htmls)),
        *[(None, None, LAYOUTS["semantic"])] * 2,
    ]
    assert collect_multiset(
        extract_main_text(documents(spark, rows, SCHEMA), model), "page_id", "text"
    ) == {
        **{
            (i, text): 1
            for i, text in enumerate(
                ["", "", "", "Only text.", " ".join([BLURB] * 10_000)]
            )
        },
        (None, ARTICLE_TEXT): 2,
    }


def test_empty_input(spark):
    pages_df = documents(spark, [], SCHEMA)
    assert (
        extract_main_text(pages_df, train_extractor(pages_df, composed_pages=5)).count()
        == 0
    )
