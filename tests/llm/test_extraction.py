"""Tests for exact tree CRF inference and main-text extraction from unseen pages.

All pages are synthetic, and some are deliberately malformed.
"""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.llm import queries
from skerry.llm.dom import parse_pages
from skerry.llm.extraction import extract_main_text, fit_extractor, node_features
from skerry.llm.layouts import CLASSES, SEMANTIC, generate_pages, build_synthetic_pages
from skerry.llm.tree_crf import Forest, TreeCrf
from skerry.sources.tables import literal_table
from tests.helpers import as_dict, table_rows
from tests.llm.corpora import doc_table, generate_text

SCHEMA = "page_id bigint, url string, html string"
FIRST = generate_text(50, 1)
SECOND = generate_text(30, 2)
CHATTER = generate_text(120, 3)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nYes.\n{SECOND}"
NAV_LINKS_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">About us</a></ul>'

LAYOUTS = [
    f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article></main><footer>Us",
    f"<article>{ARTICLE_HTML}<aside><p>{CHATTER}</aside><footer>Filed under news</footer></article>",
    f'<article>{ARTICLE_HTML}<section id="comments"><article><p>{CHATTER}</article></section></article>',
    f'<div id="topNav">{NAV_LINKS_HTML}</div><div class="post-body">{ARTICLE_HTML}</div><div class="side">{FIRST}',
    f'<div class="cookie-bar"><p>{SECOND}</div><div>{ARTICLE_HTML}<div class="ad">Buy now</div></div>',
    f'<form id="page"><div class="has-sidebar">{ARTICLE_HTML}</div><div id="footer">Us</div></form>',
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All about us, since 1999</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All about us</table>",
    f"<div><p>{SECOND}</p></div><article>{ARTICLE_HTML}</article><div><p>{CHATTER}</p></div>",
    f"<main>{ARTICLE_HTML}<form><p>Leave your address</p><input><button>Send</button></form></main>",
    ARTICLE_HTML,
]

MARKUP_CASES = {
    "<p>a &amp; b&#33; &lt;p&gt;&nbsp; c\n\td <p>e<br>f": "a & b! <p> c d\ne f",
    "<p>un<b>bro</b>ken <i>and <p>open</i> still": "unbroken and\nopen still",
    '<title>no</title><script>"</p><p>no"</script><style>p{}</style><p>yes<!-- no -->': "yes",
    '<p>a <span hidden>no<span>no</span>no</span>b <span class="ad">no</span> c': "a b c",
    "<article><p>List:<ul><li>one<li>two</ul>end</article>": "List:\none\ntwo\nend",
    "<![if odd]><![?><p>text</div></span>": "text",
    "<div>" * 3000 + f"<p>{FIRST}": FIRST,
    "no markup at all": "no markup at all",
    f"<nav>{NAV_LINKS_HTML}</nav><footer>{FIRST}</footer>": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(build_synthetic_pages(spark))


def extract_texts(spark, model, htmls) -> list[str]:
    pages_df = doc_table(spark, [(None, None, html) for html in htmls], SCHEMA)
    return [row.text for row in extract_main_text(pages_df, model).collect()]


@settings(max_examples=30, deadline=None, database=None)
@given(seed=st.integers(0, 10**6), size=st.integers(1, 7))
def test_marginals_match_brute_force_enumeration(seed, size):
    rng = np.random.default_rng(seed)
    parent = np.array([-1, *map(rng.integers, range(1, size))])
    depth = np.zeros(size, int)
    for node in range(1, size):
        depth[node] = depth[parent[node]] + 1
    features = rng.normal(size=(size, 3))
    edge_types = rng.integers(2, size=size)
    crf = TreeCrf(rng.normal(size=3), rng.normal(size=2))

    labellings = np.array(list(product([0, 1], repeat=size)))
    matches_parent = (labellings == labellings[:, parent])[:, 1:]
    weights = np.exp(
        labellings @ features @ crf.weights
        + matches_parent @ crf.couplings[edge_types[1:]]
    )
    content_probs, agreement_probs = crf.marginals(
        Forest(parent, depth), features, edge_types
    )
    assert content_probs == pytest.approx(weights @ labellings / weights.sum())
    assert agreement_probs[1:] == pytest.approx(
        weights @ matches_parent / weights.sum()
    )


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert extract_texts(spark, model, LAYOUTS) == [ARTICLE_TEXT] * len(LAYOUTS)


def test_handles_markup_edge_cases_and_empty_input(spark, model):
    assert (
        extract_texts(spark, model, [*MARKUP_CASES, *MARKUP_CASES])
        == list(MARKUP_CASES.values()) * 2
    )
    assert extract_texts(spark, model, []) == []


def test_long_article_is_not_truncated(spark, model):
    lines = [f"line {number} of {SECOND}" for number in range(6000)]
    page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(lines)}</article>"
    assert extract_texts(spark, model, [page, ARTICLE_HTML]) == [
        "\n".join(lines),
        ARTICLE_TEXT,
    ]


def test_accuracy_on_held_out_pages(spark, model):
    htmls, texts = zip(*generate_pages(300, seed=1, styles=(SEMANTIC, CLASSES)))
    expected, actual = (
        {
            (page_idx, line)
            for page_idx, text in enumerate(page_texts)
            for line in text.splitlines()
        }
        for page_texts in (texts, extract_texts(spark, model, htmls))
    )
    assert len(expected & actual) > 0.97 * len(expected | actual)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "p div li td tr ul svg button h1 a span form br".split()
        ).flatmap(
            lambda tag: st.sampled_from(
                [f"<{tag}>", f"</{tag}>", f"<{tag} class=ad>", *"x<&"]
            )
        )
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    pages = parse_pages(["".join(fragments)])
    assert (pages.forest.parent < np.arange(len(pages.kind))).all()
    assert np.isfinite(node_features(pages)).all()


def test_training_labels_determine_extracted_content(spark):
    pages = [
        (f"<article><p>{n} a</article><footer>{n} b</footer>", f"{n} b")
        for n in range(20)
    ]
    labelled_df = literal_table(
        spark, [*pages, (None, "x")], "html string, main_text string"
    )
    assert extract_texts(spark, fit_extractor(labelled_df), [pages[0][0]]) == ["0 b"]
    with pytest.raises(ValueError):
        fit_extractor(labelled_df.limit(0))


def test_query_returns_one_line_per_article_block(spark, small_crawl):
    actual = as_dict(queries.page_texts(spark, small_crawl))
    for page_id, url, html in table_rows(
        small_crawl, "pages", "page_id", "url", "html"
    ):
        actual_url, text, n_chars = actual.pop(page_id)
        assert (actual_url, n_chars) == (url, len(text))
        assert (
            len(text.split("\n")) == html.count("<p>") + html.count("<h1>")
            and "©" not in text
        )
    assert not actual
