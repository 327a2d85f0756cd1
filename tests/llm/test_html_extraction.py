"""Tests for main-text extraction: block parsing, the CRF and accuracy on held-out pages."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.crf import CHAIN_TYPE, ChainLikelihood, ChainModel
from skyledger.llm.html_blocks import parse_page
from skyledger.llm.html_extraction import (
    bootstrap_extractor,
    extract_main_text,
    label_by_annotation,
    label_by_markup,
    train_extractor,
)
from skyledger.llm.html_features import extract_block_features
from skyledger.llm.html_layouts import layout_page
from skyledger.llm.queries import read_table
from tests.builders import table, values

TITLE = "Rain returns to the valley"
FIRST_PARAGRAPH = "After three dry months the river rose overnight, and farmers went back to their fields."
SECOND_PARAGRAPH = "The council expects the reservoir to be full again by the end of the coming spring."
BOILERPLATE = (
    "Nobody needs to read this sentence, which goes on for quite a while all the same."
)
NAV_LINKS = "<a href=/a>Home</a> <a href=/b>World</a> <a href=/c>Sport</a>"
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

HANDWRITTEN_PAGES = {
    "semantic": f"<header><h1>Gazette</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE_HTML}"
    f"</article><section id=comments><article><p>{BOILERPLATE}</p></article></section></main>"
    f"<aside><p>{BOILERPLATE}</p></aside><footer>{BOILERPLATE}</footer>",
    "named": f"<div id=cookieBar>{BOILERPLATE}</div><div class='page has-sidebar'><div class=top-menu>"
    f"{NAV_LINKS}</div><div class=post-body>{ARTICLE_HTML}</div><div class=sidebar><p>{BOILERPLATE}</div></div>",
    "interrupted": f"<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div class=ad-slot>{BOILERPLATE}</div><aside>"
    f"{BOILERPLATE}</aside><p>{SECOND_PARAGRAPH}<form><p>{BOILERPLATE}</p><input><button>Send</button></form>"
    f"<div class=comments><p>{BOILERPLATE} {BOILERPLATE}<p>{BOILERPLATE} {BOILERPLATE}</div></article>",
    "unnamed": f"<div class=a1>{NAV_LINKS}</div><div class=b2>{BOILERPLATE}</div><div class=c3>{ARTICLE_HTML}</div>"
    f"<div class=d4><h3>Voices</h3><div><b>Kim</b><p>{BOILERPLATE}</p></div><div><b>Lou</b><p>{BOILERPLATE}"
    f"</p></div></div><div class=e5>{BOILERPLATE}</div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<td>{BOILERPLATE}<tr><td>&copy; Gazette</table>",
    "line breaks": f"<div>{NAV_LINKS}</div><div><h2>{TITLE}</h2>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div>"
    f"<div>{NAV_LINKS}</div>",
    "header in article": f"<nav>{NAV_LINKS}</nav><article><header><h1>{TITLE}</h1></header><div>"
    f"<div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><footer>{BOILERPLATE}</footer></article>",
    "inside a form": f"<form><div role=navigation>{NAV_LINKS}</div><div role=main>{ARTICLE_HTML}</div></form>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir) -> ChainModel:
    return bootstrap_extractor(
        read_table(spark, corpus_dir, "pages").filter("page_id % 2 = 0")
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        ("<li>a<li>b</ul></b></div>c", ["a", "bc"]),
        ("x &amp;lt; &#233;&nbsp;&am < 3", ["x &lt; é &am < 3"]),
        ('<script>var t="</p><p>";</script><!-- <p>no --><p title="a>b">yes', ["yes"]),
        (
            "a<span hidden><span>b</span>c</span>d<svg><text>e</text></svg>f<svg/>g",
            ["adfg"],
        ),
        ('<div style="display: none"><p>a</div><template>b</template>c<style>d', ["c"]),
        ("a<p class='never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parses_blocks_from_malformed_html(source, expected):
    assert [block.text for block in parse_page(source)[1]] == expected


def test_viterbi_likelihood_and_gradient_match_brute_force():
    chain = [(["a"], 0), (["a", "b"], 1), ([], 0), (["b"], 1), (["a"], 1)]
    labels = [True, False, False, True, True]
    parameters = np.random.default_rng(3).normal(size=10)
    weights = dict(zip("ab", parameters.tolist()))
    transitions = parameters[2:].reshape(2, 2, 2)

    def score_path(path) -> float:
        return sum(
            transitions[edge_type, int(previous), int(label)]
            + label * sum(map(weights.get, features))
            for (features, edge_type), (previous, label) in zip(
                chain, pairwise([False, *path])
            )
        )

    paths = list(product([False, True], repeat=len(chain)))
    decoded = ChainModel(weights, transitions.tolist()).decode(chain)
    assert decoded == list(max(paths, key=score_path))
    likelihood = ChainLikelihood(
        pa.array([chain] * 2, CHAIN_TYPE), pa.array([labels] * 2), 2
    )
    value, gradient = likelihood(parameters)
    log_normalizer = np.logaddexp.reduce([score_path(path) for path in paths])
    assert value == pytest.approx(2 * (score_path(labels) - log_normalizer))
    finite_diffs = [
        (likelihood(parameters + 1e-6 * unit)[0] - value) / 1e-6 for unit in np.eye(10)
    ]
    assert gradient == pytest.approx(finite_diffs, abs=1e-4)


def test_extracts_exact_article_text_from_held_out_pages(spark, sample_dir, model):
    pages = read_table(spark, sample_dir, "pages").filter("page_id % 2 = 1")
    for page in extract_main_text(pages, model, separator=" ").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert page.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


@pytest.mark.parametrize("layout", HANDWRITTEN_PAGES)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    title, blocks = parse_page(
        f"<title>{TITLE} - Gazette</title>{HANDWRITTEN_PAGES[layout]}"
    )
    labels = model.decode(extract_block_features(title, blocks))
    text = " ".join(block.text for block, is_main in zip(blocks, labels) if is_main)
    assert text == f"{TITLE} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_label_accuracy_on_held_out_layouts(model):
    is_correct = []
    for seed in range(-200, 0):
        title, blocks = parse_page(layout_page(1_000_000 + seed))
        labels = model.decode(extract_block_features(title, blocks))
        is_correct += [
            block.element.label == label for block, label in zip(blocks, labels)
        ]
    assert np.mean(is_correct) > 0.97


def test_handles_edge_case_pages(spark, model):
    long_page = "<article><h1>Title</h1>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    nested_page = "<div>" * 20_000 + ARTICLE_HTML
    no_article = f"<nav>{NAV_LINKS}</nav><div class=ad>{BOILERPLATE}</div><footer>{BOILERPLATE}</footer>"
    htmls = [
        None,
        "",
        no_article,
        ARTICLE_HTML,
        ARTICLE_HTML,
        long_page,
        nested_page,
        FIRST_PARAGRAPH,
    ]
    rows = [(n, page, "replaced") for n, page in enumerate(htmls)]
    pages = table(spark, rows, "n int, html string, text string")
    article = f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    expected = [
        "",
        "",
        "",
        article,
        article,
        "Title" + f"\n{FIRST_PARAGRAPH}" * 20_000,
        article,
        FIRST_PARAGRAPH,
    ]
    assert values(extract_main_text(pages, model), "n", "text") == list(
        enumerate(expected)
    )
    assert extract_main_text(pages.limit(0), model).isEmpty()


def test_derives_labels_from_annotations_or_markup(spark):
    annotated_html = (
        '<p>a<div data-main-text="true">b<p data-main-text="false">c</p>d</div>'
    )
    semantic_html = "<p>a<article><h1>b</h1><div class=ad>c</div><p>d</article>"
    pages = table(spark, [(annotated_html,), (semantic_html,), (None,)], "html string")
    assert label_by_annotation(pages).first().labels == [False, True, False, True]
    markup_labels = [row.labels for row in label_by_markup(pages).collect()]
    assert markup_labels == [None, [False, True, False, True], None]
    untrained_model = train_extractor(label_by_markup(pages.filter("html IS NULL")))
    assert values(extract_main_text(pages, untrained_model), "text") == [""] * 3
