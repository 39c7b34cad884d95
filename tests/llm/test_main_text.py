"""Main-text extraction tests. The pages are synthetic and independent of the training layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.llm import queries
from caseledger.llm.boosted_trees import BoostedTrees
from caseledger.llm.corpus import load
from caseledger.llm.dom import Forest
from caseledger.llm.dom_features import ForestArrays
from caseledger.llm.main_text import (
    bootstrap_extractor,
    extract_main_text,
    extract_page_texts,
)
from caseledger.llm.page_layouts import compose_pages
from caseledger.schemas import LONG, STRING, build_schema
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df, collect_rows, read_table_rows, collect_tuples

PAGE = build_schema(page_id=LONG, url=STRING, html=STRING)

A, B, C, CHAT = (prose(seed, n_words) for seed, n_words in enumerate([60, 45, 80, 70]))
BODY = f"<h1>The title</h1><p>{A}</p><p>{B}</p><p>Short.</p><p>{C}</p>"
ARTICLE = f"The title\n{A}\n{B}\nShort.\n{C}"
LINKS = "".join(f'<li><a href="/{n}">Item {n}</a></li>' for n in range(5))
LAYOUTS = {
    "semantic": f"""<header><h2>Site</h2><nav><ul>{LINKS}</ul></nav></header><main><article>{BODY}
        </article><section id="comments"><article><p>{CHAT}</p></article></section></main>
        <aside><p>{CHAT}</p></aside><footer>All rights reserved.</footer>""",
    "named boxes": f"""<div id="cookieBar">We use cookies to make this site work.</div>
        <div class="wrap has-sidebar"><div class="sidebar"><p>{CHAT}</p></div>
        <div class="entry-content">{BODY}</div><div class="comment-list">
        <div><p>{CHAT}</p><p>{CHAT}</p><p>{CHAT}</p></div></div></div>""",
    "nameless boxes": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{BODY}</div>
        <div class="x3">Copyright by somebody. <a href="/">Imprint</a></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Printed by somebody</table>",
    "insets": f"""<article><h1>The title</h1><p>{A}<div class="ad-slot">Buy more things today</div>
        <p>{B}<form><p>Join our list</p><button>Go</button></form><p>Short.<aside>{CHAT}</aside>
        <p style="display: none">{CHAT}<p>{C}<div class="comments"><p>{CHAT}</div></article>""",
    "sections and teasers": f"""<main><article><header><h1>The title</h1></header><section>
        <p>{A}<p>{B}</section><section><p>Short.<p>{C}</section></article></main>
        <div><article><h3><a href="/">Read on</a></h3><p>{CHAT}</p></article></div>""",
    "states": f'<div class="story ad-free comments-open">{BODY.replace("h1", "h2")}</div>',
    "bare": f"<title>Site</title><script>var a = '<p>no</p>'</script>{BODY}<!-- <p>no</p> -->",
}


@pytest.fixture(scope="module")
def extractor(spark, data_dir):
    return bootstrap_extractor(load(spark, data_dir, "pages"))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(4, size=(3, 2000)).astype(np.float32)
    labels = (features[0] > 1) ^ (features[2] > 0)
    model = BoostedTrees.fit(features[:, :1000], labels[:1000], trees=10, depth=3)
    assert ((model.log_odds(features) > 0) == labels).all()


def test_decoding_never_selects_node_without_its_ancestors():
    forest = ForestArrays(
        Forest.parse(["<div><p>comment</p></div><div><p>one</p><p>two</p></div>"])
    )
    selected_mask = forest.decode(np.array([1, -9, 2, 2, -1, 2, 2, -3, 1]))
    assert np.flatnonzero(selected_mask).tolist() == [0, 4, 5, 6]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    assert extract_page_texts(
        [f"<html><body>{LAYOUTS[layout]}</body></html>"], extractor
    ) == [ARTICLE]


def test_decodes_entities_and_normalizes_whitespace(extractor):
    page = f"<article><p> Fish &amp;\n\t<b>chi</b>ps &#x41;&lt;p&gt; {A}<br>{B}<ul><li>One<li>Two"
    assert extract_page_texts([page], extractor) == [
        f"Fish & chips A<p> {A}\n{B}\nOne\nTwo"
    ]


def test_precision_and_recall_on_held_out_layouts(extractor):
    forest = ForestArrays(
        Forest.parse(compose_pages([prose(n, 10 + n) for n in range(90)], 300, seed=1))
    )
    predictions = forest.decode(extractor.log_odds(forest.features()))
    labels = forest.labels()
    true_positive_chars = forest.chars[predictions & labels].sum()
    assert (
        true_positive_chars / forest.chars[predictions].sum() > 0.98
        and true_positive_chars / forest.chars[labels].sum() > 0.98
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&#;x -!?[", "<p>", "</p>", "<![", "<a ", "<td>", "<svg>"])
    )
)
def test_malformed_html_does_not_raise(extractor, fragments):
    assert len(extract_page_texts(["".join(fragments)], extractor)) == 1


def test_handles_edge_case_pages(spark, extractor):
    pages = [None, "", "<div>" * 3000, f"<article>{f'<p>{A}' * 3000}", BODY, BODY]
    rows = [
        {"page_id": min(n, 4) or None, "html": page} for n, page in enumerate(pages)
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGE, rows), "text", "carried"),
        extractor,
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "\n".join([A] * 3000)),
        *[(4, ARTICLE)] * 2,
    ]
    assert collect_tuples(result_df, "page_id", "text") == expected
    empty_df = make_df(spark, PAGE, [])
    assert (
        collect_rows(
            extract_main_text(empty_df, bootstrap_extractor(empty_df, layouts=20))
        )
        == []
    )


def test_main_text_of_crawled_pages_matches_article_elements(spark, data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_tuples(read_table_rows(data_dir, "pages"), "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    result_df = queries.page_main_texts(spark, data_dir)
    assert collect_tuples(result_df, "page_id", "url", "text", "n_chars") == expected
