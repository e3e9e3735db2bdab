"""Extract the main text of web pages with a tree-structured conditional random field (CRF).

Each node in a page's tree (:mod:`.dom`) is classified as content or boilerplate from its markup,
text and position. Parent-child potentials (:mod:`.tree_crf`) let a short line inherit the label of
its enclosing article. Text is kept if its marginal probability of being content is at least 0.5.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from skerry.llm.dom import Hint, Kind, ParsedPages, TextRun, parse_pages
from skerry.llm.texts import SLICE_BYTES, clean_text, map_text_batches, slice_by_bytes
from skerry.llm.tree_crf import Forest, TreeCrf, fit_tree_crf

WRAPPER_SHARE = 0.3
"""Ignore boilerplate hints on elements with a headline and at least this share of the page text."""


def fit_extractor(
    labelled: DataFrame, max_pages: int = 1000, max_page_bytes: int = 2**18
) -> TreeCrf:
    """Train an extractor on pages with ``html`` and ``main_text`` (one line per content block).

    Training uses a deterministic sample of up to ``max_pages`` pages, each no larger than
    ``max_page_bytes``. Rows with a null in either column are skipped, and at least one usable row
    is required.
    """
    columns = ["html", "main_text"]
    sample = (
        labelled.filter(sum(map(octet_length, columns)) <= max_page_bytes)
        .select(*(clean_text(name).alias(name) for name in columns))
        .orderBy(xxhash64(*columns))
        .limit(max_pages)
        .toArrow()
    )
    if not sample.num_rows:
        raise ValueError("there is no labelled page to learn from")
    pages = parse_pages(sample["html"].to_pylist())
    labels = _node_labels(pages, sample["main_text"].to_pylist())
    return fit_tree_crf(
        pages.forest, node_features(pages), pages.kind, labels, len(Kind)
    )


def extract_main_text(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Extract ``(page_id, url, text, certainty)`` from each row's full ``html`` without a shuffle.

    Character references are decoded, whitespace and ``<br>`` within a block collapse to one space,
    and the trimmed blocks are joined with newlines in document order. Text with a marginal of
    exactly 0.5 is kept. ``certainty`` is the marginal of the page's least confident prediction.

    Null pages, empty pages and pages without content produce an empty string. Malformed markup is
    parsed as in a browser. Duplicate rows and rows with null ids or URLs are preserved.
    """
    extracted = map_text_batches(
        partial(_extract, model), "html", "text string, certainty double"
    )
    return pages.select("page_id", "url", extracted.alias("found")).select(
        "page_id", "url", "found.*"
    )


def node_features(pages: ParsedPages) -> np.ndarray:
    """Build one feature row per node from its kind, text and position relative to landmarks."""
    forest, kind = pages.forest, pages.kind
    chars = forest.subtree_sums(pages.chars)
    link_density = forest.subtree_sums(pages.link_chars) / np.maximum(chars, 1)
    in_boilerplate = forest.within(_find_boilerplate(pages))
    in_header = forest.within((kind == Kind.HEADER) | (pages.hints & Hint.HEADER > 0))
    in_headline = forest.within(kind == Kind.HEADLINE)

    prose_chars = (pages.chars - pages.link_chars) * ~(in_boilerplate | in_header)
    subtree_prose_chars = forest.subtree_sums(prose_chars)
    is_titled_article = (
        (kind == Kind.ARTICLE)
        & (subtree_prose_chars > 0)
        & (forest.subtree_sums(in_headline) > 0)
    )
    article_scores = subtree_prose_chars * np.where(
        forest.tree_max(is_titled_article), is_titled_article, kind == Kind.ARTICLE
    )
    landmarks = [
        (article_scores > 0) & (article_scores >= forest.tree_max(article_scores) / 2),
        (subtree_prose_chars > 0) & (kind == Kind.MAIN),
        (subtree_prose_chars > 0) & (pages.hints & Hint.CONTENT > 0),
    ]
    in_landmark = forest.within(np.any(landmarks, axis=0))
    is_title_candidate = (
        (kind == Kind.HEADLINE) & ~in_boilerplate & (in_landmark | ~in_header)
    )
    is_title = _mark_top_scoring(
        forest, is_title_candidate * (1 + in_landmark + (link_density < 0.5))
    )
    is_content_root = _find_content_root(pages, prose_chars, is_title)

    features = [
        *(kind == node_kind for node_kind in Kind),
        np.log1p(chars) / 5,
        link_density,
        link_density > 0.6,
        in_boilerplate,
        in_header,
        in_header & in_headline & in_landmark,
        forest.within(is_title),
        forest.within(kind == Kind.PARAGRAPH),
        forest.within(kind == Kind.HEADING),
        link_density[forest.nearest(forest.subtree_sums(pages.chars > 0) > 1)],
        forest.tree_max(in_landmark) & ~in_landmark,
        *(
            mask
            for landmark in landmarks
            for mask in _inside_and_outside_masks(forest, landmark)
        ),
        *_inside_and_outside_masks(forest, is_content_root),
        *_inside_and_outside_masks(
            forest, _lowest_common_ancestor(forest, is_content_root | is_title)
        ),
        _inside_and_outside_masks(forest, is_title)[1] & _precedes(forest, is_title),
    ]
    return np.array(features, float).T


def _find_boilerplate(pages: ParsedPages) -> np.ndarray:
    """Flag boilerplate such as menus and sidebars, ignoring wrapper classes like "has-sidebar"."""
    forest, kind = pages.forest, pages.kind

    def has_descendant(mask: np.ndarray) -> np.ndarray:
        return forest.subtree_sums(mask) > mask

    non_link_chars = forest.subtree_sums(pages.chars - pages.link_chars)
    text_share = non_link_chars / np.maximum(forest.tree_max(non_link_chars), 1)
    has_boilerplate_tag = kind == Kind.FURNITURE
    has_boilerplate_hint = pages.hints & Hint.FURNITURE > 0
    has_content = (text_share >= WRAPPER_SHARE) | (
        forest.subtree_sums(kind == Kind.ARTICLE) > 0
    )
    is_wrapper = (
        (has_content & has_descendant(kind == Kind.HEADLINE))
        | (
            (text_share == 1)
            & has_descendant(has_boilerplate_tag | has_boilerplate_hint)
            & has_descendant(pages.hints == Hint.CONTENT)
        )
        | (forest.subtree_sums(kind == Kind.MAIN) > 0)
    )
    return has_boilerplate_tag | (has_boilerplate_hint & ~is_wrapper)


def _find_content_root(
    pages: ParsedPages, prose_chars: np.ndarray, is_title: np.ndarray
) -> np.ndarray:
    """Flag the element on each page with the most prose in its own paragraphs.

    Elements near the title get a higher weight.
    """
    forest = pages.forest
    is_container = (forest.subtree_sums(pages.chars > 0) > 1) & (
        pages.kind != Kind.PARAGRAPH
    )
    is_title_parent = np.zeros(len(is_title), bool)
    is_title_parent[forest.parent[is_title]] = True
    container_chars = np.bincount(
        forest.nearest(is_container), prose_chars, len(prose_chars)
    )
    return _mark_top_scoring(
        forest, container_chars * (1 + 3 * forest.within(is_title_parent))
    )


def _mark_top_scoring(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """Flag the first node with the highest score on each page, if that score is positive."""
    priority = (
        (scores > 0)
        * (scores == forest.tree_max(scores))
        * np.arange(len(scores), 0, -1)
    )
    return (priority > 0) & (priority == forest.tree_max(priority))


def _lowest_common_ancestor(forest: Forest, mask: np.ndarray) -> np.ndarray:
    subtree_counts = forest.subtree_sums(mask)
    is_common_ancestor = (subtree_counts > 0) & (
        subtree_counts == forest.tree_max(subtree_counts)
    )
    return _mark_top_scoring(
        forest, is_common_ancestor * np.arange(1, len(subtree_counts) + 1)
    )


def _inside_and_outside_masks(
    forest: Forest, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the nodes inside and outside the subtrees of the flagged nodes.

    The outside mask excludes ancestors of flagged nodes and pages with no flagged node.
    """
    inside = forest.within(mask)
    return inside, forest.tree_max(mask) & ~inside & (forest.subtree_sums(mask) == 0)


def _precedes(forest: Forest, mask: np.ndarray) -> np.ndarray:
    position = np.arange(len(mask))
    return position < forest.tree_max(position * mask)


def _node_labels(pages: ParsedPages, main_texts: list[str]) -> np.ndarray:
    """Label each node as content or boilerplate for training.

    A text run is content if its block matches a line of the main text. An element is content if
    more than half of its characters are.
    """
    is_content = np.zeros(len(pages.kind), bool)
    for runs, main_text in zip(pages.runs, main_texts):
        content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
        for line, block_runs in _iter_text_blocks(runs):
            is_content[[run.node for run in block_runs]] = line in content_lines
    subtree_sums = pages.forest.subtree_sums
    return 2 * subtree_sums(pages.chars * is_content) > subtree_sums(pages.chars)


def _iter_text_blocks(runs: list[TextRun]) -> Iterator[tuple[str, list[TextRun]]]:
    for _, group in groupby(runs, attrgetter("block")):
        block_runs = list(group)
        if line := " ".join("".join(run.text for run in block_runs).split()):
            yield line, block_runs


def _extract(model: TreeCrf, htmls: pa.Array) -> Iterator[dict]:
    for batch in slice_by_bytes(htmls, SLICE_BYTES):
        pages = parse_pages(batch.to_pylist())
        content_probs, _ = model.marginals(
            pages.forest, node_features(pages), pages.kind
        )
        is_content = (content_probs >= 0.5).tolist()
        content_runs = (
            [run for run in runs if is_content[run.node]] for runs in pages.runs
        )
        uncertainty = np.minimum(content_probs, 1 - content_probs) * (pages.chars > 0)
        yield {
            "text": [
                "\n".join(line for line, _ in _iter_text_blocks(runs))
                for runs in content_runs
            ],
            "certainty": 1 - pages.forest.tree_max(uncertainty)[pages.forest.roots],
        }
