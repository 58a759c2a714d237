"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import dom, html_extraction, queries
from tallystar.llm.html_extraction import UNTRAINED_MODEL, extract_main_texts
from tallystar.llm.tree_crf import Forest, TreeCrf
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import read_table

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
ASIDE = generate_text(3, 30)
BODY = f"<p>{FIRST}</p><h2>Next</h2><ul><li>one<li>two</ul><p>See <a href=/x>this</a>: {SECOND}</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
MAIN_TEXT = f"Title\n{FIRST}\nNext\none\ntwo\nSee this: {SECOND}"
LINKS = "<ul>" + "<li><a href='/'>A section</a></li>" * 6 + "</ul>"
COMMENTS = (
    f"<article class=c><div class=content><p>{generate_text(4, 90)}</p></div></article>"
    * 30
)
HTML_FRAGMENTS = (
    "< > </ = ' <p> </p> <li> <div> </div> <h1> <nav> <svg> <!-- & x".split()
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE}</article>"
    f"<aside><p>{ASIDE}</aside><section id=comments>{COMMENTS}</section></main><footer>{ASIDE}",
    "furniture within": f"<article><header><h1>Title</h1></header>{BODY}"
    f"<div class='ad-slot'>{ASIDE}</div>"
    f"<form><label>Mail</label><p>{ASIDE}</form><div>{LINKS}</div><p hidden>x</p></article>",
    "named": f"<div class=cookieNotice>{ASIDE}</div><div class='page has-sidebar'><div id=menu>"
    f"{LINKS}</div><div class=post><h1>Title</h1><div class=post-body>{BODY}</div></div>"
    f"<div class=sidebar><p>{ASIDE}</div><div class=comment-list>{COMMENTS}</div></div>",
    "nameless": f"<div>{LINKS}</div><div><div>{ARTICLE}</div></div><div><p>Rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>All rights reserved.</table>",
    "all in a form": f"<form><nav>{LINKS}</nav><article>{ARTICLE}</article><div>{ASIDE}</div></form>",
    "teasers": f"<article>{ARTICLE}</article><div>"
    + f"<article><p>{ASIDE}</article>" * 2,
}


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    sample = html_extraction.sample_pages(
        queries.read_table(spark, sample_dir, "pages")
    )
    return html_extraction.fit(html_extraction.label_by_markup(sample))


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P title='a>b'> one\n <b>tw</B>o&nbsp;&amp;lt; &#233;", ["one two &lt; é"]),
        ("<p>1<p>3 < 4", ["1", "3 < 4"]),
        (
            "<script>x='</p>'</script><!-- <p>no --><style>p{}</style><title>t</title>a",
            ["a"],
        ),
        (
            "<div>a<p>b</p>c<br>d<br> <br>e</div></div></p>f",
            ["a", "b", "c d", "e", "f"],
        ),
        ("<p>a <button>go</button>b", ["go", "a b"]),
        ("<p>cut <a href='x", ["cut"]),
        ("&#" + "9" * 5000, ["�"]),
    ],
)
def test_parses_text_blocks(markup, blocks):
    assert [node.text for node in dom.parse(markup) if node.text] == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert len(extract_main_texts(["".join(fragments), ""], UNTRAINED_MODEL)) == 2


def test_message_passing_computes_exact_marginals():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 0, 1, 1, 3, 5, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    forest = Forest(
        parents, depths, rng.integers(3, size=8), rng.integers(5, size=(8, 2))
    )
    model = TreeCrf(rng.normal(size=5), rng.normal(size=(3, 2, 2)))
    states = np.array(list(product((0, 1), repeat=8)))
    edge_scores = model.edge_weights[forest.roles, states[:, parents], states][
        :, depths > 0
    ].sum(axis=1)
    weights = np.exp(
        states @ model.node_weights[forest.features].sum(axis=1) + edge_scores
    )
    assert np.allclose(model.marginals(forest), weights @ states / weights.sum())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(trained, layout):
    assert extract_main_texts([LAYOUTS[layout]], trained) == [MAIN_TEXT]


def test_zero_initialized_model_learns_from_labelled_pages(spark):
    zero_model = TreeCrf(
        UNTRAINED_MODEL.node_weights * 0, UNTRAINED_MODEL.edge_weights * 0
    )
    *train_pages, held_out_page = LAYOUTS.values()
    labelled = spark.createDataFrame(
        [(page, MAIN_TEXT) for page in train_pages], ["html", "main_text"]
    )
    assert extract_main_texts([held_out_page], zero_model) == [""]
    assert extract_main_texts(
        [held_out_page], html_extraction.fit(labelled, zero_model)
    ) == [MAIN_TEXT]


def test_handles_edge_case_rows(spark, trained):
    paragraphs = [generate_text(seed, 20) for seed in range(10_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
        (FIRST, FIRST),
        ("<div>" * 3000 + FIRST, FIRST),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    df = pages(
        spark,
        [(page_id or None, None, page) for page_id, (page, _) in enumerate(cases)] * 2,
    )
    actual = html_extraction.extract(
        with_conflicting_columns(df, ["text", "main_text"]), trained
    ).collect()
    assert len(actual) == 2 * len(cases)
    assert all(row.text == cases[row.page_id or 0][1] for row in actual)


def test_empty_table_skips_training_and_returns_no_rows(spark):
    labelled = html_extraction.label_by_markup(
        html_extraction.sample_pages(pages(spark, []))
    )
    assert html_extraction.fit(labelled) is UNTRAINED_MODEL
    assert html_extraction.extract(pages(spark, []), UNTRAINED_MODEL).collect() == []


def test_page_texts_query_extracts_every_article(spark, sample_dir):
    actual = {
        row.page_id: row[1:] for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page in read_table(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert actual.pop(page["page_id"]) == (page["url"], text, len(text))
    assert not actual
