"""Tests for belief propagation against brute force, and main-text extraction from unseen pages.

All pages are synthetic.
"""

from itertools import product

import numpy as np
import pytest

from stowline.llm.html_extraction import (
    extract_main_texts,
    train_extractor,
    with_main_text,
)
from stowline.llm.page_layouts import generate_labelled_layouts
from stowline.llm.tree_field import Trees, sum_product
from tests.llm.corpus import generate_text
from tests.support import make_df, collect_sorted_rows

FIRST, SECOND, THIRD, ASIDE = (generate_text(n, 45) for n in range(4))
ARTICLE_HTML = f"<h1>Tides &amp; moons</h1><p>{FIRST}<p>So it goes.</p>"
ARTICLE_HTML += f"<h2>Why</h2><p>{SECOND}</p><p>{THIRD}</p>"
EXPECTED_TEXT = f"Tides & moons {FIRST} So it goes. Why {SECOND} {THIRD}"
LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>World news</a><li><a href=/b>About us</a></ul>"
PAGES = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <aside>{ASIDE}</aside><footer>Filed under sea</footer></article><section id=comments>
        <article><p>{ASIDE}</p></article></section></main><footer>{generate_text(5, 20)}</footer>""",
    "named": f"""<div class=cookie-bar>{generate_text(6, 25)}</div><div id=topNav>{LINKS_HTML}</div>
        <div class="wrap with-sidebar"><div class=post-body>{ARTICLE_HTML}
        <div class=ad>{generate_text(7, 12)}</div>
        <form><p>{generate_text(8, 15)}</p><input></form></div><div class=sidebar><p>{ASIDE}</p></div></div>
        <div class=comments>{f"<div class=comment><p>{ASIDE}</p></div>" * 6}</div>""",
    "anonymous": f"""<div class=x1>{LINKS_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div>
        <div class=x4><h3>More</h3>{LINKS_HTML}</div></div><div class=x5>© 2024 The Gazette</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>The Gazette</a><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}
        <tr><td colspan=2>Copyright The Gazette</table>""",
    "bare": f"<title>Tides</title>{ARTICLE_HTML}",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_df(spark, "html string", []))


def test_marginals_match_brute_force_enumeration():
    parents = np.array([-1, 0, 0, 1, 1, -1, 5])
    depths = np.array([0, 1, 1, 2, 2, 0, 1])
    rng = np.random.default_rng(1)
    potentials = rng.normal(size=(7, 3))
    coupling = rng.normal(size=(3, 3))
    node_beliefs = np.zeros((7, 3))
    edge_beliefs = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edges = states[parents[parents >= 0]], states[parents >= 0]
        weight = np.exp(potentials[range(7), states].sum() + coupling[edges].sum())
        node_beliefs[range(7), states] += weight
        np.add.at(edge_beliefs, edges, weight)
    actual = sum_product(Trees(parents, depths, []), potentials, coupling)
    assert actual[0] == pytest.approx(node_beliefs / node_beliefs[0].sum())
    assert actual[1] == pytest.approx(edge_beliefs / node_beliefs[0].sum())


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert extract_main_texts(model, [PAGES[layout]]) == [EXPECTED_TEXT]


def test_most_unseen_layouts_are_extracted_exactly(model):
    pages, blocks = zip(*generate_labelled_layouts(200, seed=99))
    exact_matches = [
        text == " ".join(expected)
        for text, expected in zip(extract_main_texts(model, pages), blocks)
    ]
    assert np.mean(exact_matches) >= 0.9


def test_decodes_entities_repairs_markup_and_skips_hidden_text(model):
    page = """<em><article><h1>A</em>&nbsp;&#66;\n c</h1><p>un<b>broken</b><br>line <i>open
        <p hidden>no<p>1 &lt; 2<script>var p = "</p>";</script><!-- no --><![odd[x]]></span> end"""
    assert extract_main_texts(model, [page]) == ["A B c unbroken line open 1 < 2 end"]


def test_learns_site_specific_conventions_from_labels(spark):
    def make_labelled_page(n):
        body = f"<h1>{generate_text(n, 5)}</h1><p>{generate_text(n + 1, 50)}</p><p class=kq>{generate_text(n + 2, 50)}</p>"
        return f"<article>{body}</article>", [
            generate_text(n, 5),
            generate_text(n + 1, 50),
        ]

    labelled_df = make_df(
        spark,
        "html string, main_blocks array<string>",
        map(make_labelled_page, range(0, 60, 3)),
    )
    html, blocks = make_labelled_page(100)
    assert extract_main_texts(train_extractor(labelled_df, layouts=40), [html]) == [
        " ".join(blocks)
    ]


def test_extracts_text_from_edge_case_pages(spark, model):
    long_page = f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML * 500}</article>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        (long_page, " ".join([EXPECTED_TEXT] * 500)),
    ]
    cases += [
        ("<div>" * 3000 + f"<article>{ARTICLE_HTML}", EXPECTED_TEXT),
        *[(PAGES["semantic"], EXPECTED_TEXT)] * 2,
    ]
    cases += [(f"<article>{ARTICLE_HTML}<p>&#{'9' * 5000};", f"{EXPECTED_TEXT} \ufffd")]
    pages_df = make_df(
        spark,
        "page_id long, html string, text int",
        [(None, html, 1) for html, _ in cases],
    )
    assert collect_sorted_rows(
        with_main_text(pages_df, model).drop("page_id")
    ) == collect_sorted_rows(cases)
    assert with_main_text(pages_df.limit(0), model).collect() == []
