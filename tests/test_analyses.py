"""Check built-in queries against hand-computed results, using both small- and large-graph plans."""

import pytest

from skerry.queries import components, edges, files, mirrors, reports
from tests.helpers import as_dict, rows
from tests.odd_crawl import NAN, at, write_odd_crawl

pytestmark = pytest.mark.usefixtures("at_both_scales")

# Node 50 is a hub with these neighbours in every table. All rows are synthetic test data.
SPOKES = range(100, 125)

LINKS = (
    [(spoke, 50) for spoke in SPOKES]
    + [(100, 50)] * 9
    + [(50, 100), (100, 101), (50, 7)]
)
LINKS += [(1, 2), (2, 3), (4, 4), (5, None), (None, None)]

PAGES = [(spoke, "big", 1, at(1)) for spoke in SPOKES] + [(50, "Hub", None, None)]
PAGES += [(1, "small", None, None), (2, None, None, None), (3, "small", None, None)]
PAGES += [(4, "alone", 9, at(2))]

LINES = [("a", spoke, f"{spoke}\t50") for spoke in SPOKES] + [
    ("a", 1, "9\t8"),
    ("a", 2, "# 1\t9"),
]
LINES += [("b", 1, "100\t9"), ("b", 2, "4\t3"), ("b", 3, "3 9"), ("c", 1, "5\t5")]

PURCHASES = [(order, 100, 46.0) for order in SPOKES] + [
    (100, 100, 50.0),
    (7, 101, 47.0),
]
PURCHASES += [(7, 100, 45.0), (8, None, 50.0), (9, 100, None), (9, 100, NAN)]

# The hub keeps 25 spokes at a threshold of 70 and five at 80.
SCORED_PAIRS = [(50, spoke, 80 if spoke < 105 else 70, None) for spoke in SPOKES]
SCORED_PAIRS += [
    (110, 111, None, 0),
    (111, 110, 10, 0),
    (100, 101, 10, 1),
    (50, 50, 99, 0),
]
SCORED_PAIRS += [(1, 2, 69, 1), (2, 1, 50, None), (3, 4, None, None)]


@pytest.fixture(scope="module")
def crawl(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("hub-crawl")
    pairs = [
        (pair_id, *pair[:3], *[0.5] * 4, pair[3])
        for pair_id, pair in enumerate(SCORED_PAIRS)
    ]
    tables = {"edge_lines": LINES, "lineitem": PURCHASES, "scored_pairs": pairs}
    write_odd_crawl(data_dir, web_links=LINKS, web_nodes=PAGES, **tables)
    return str(data_dir)


def test_simplify_edges_and_degree_distribution(spark, crawl):
    assert rows(edges.simplify_edges(spark, crawl)) == sorted(
        [(2, 1, 1), (3, 2, 1), (50, 7, 1), (101, 100, 1)]
        + [(spoke, 50, 11 if spoke == 100 else 1) for spoke in SPOKES]
    )
    assert rows(edges.degree_distribution(spark, crawl)) == [(1, 26), (2, 3), (26, 1)]


def test_component_page_rollup(spark, crawl):
    actual = as_dict(reports.component_page_rollup(spark, crawl))
    assert actual == {1: (3, 1, None, 1), 7: (26, 2, 25, 100)}


def test_components_within_and_between_hosts(spark, crawl):
    assert as_dict(components.components_per_host(spark, crawl)) == {
        "big": (25, 24, 2),
        "Hub": (1, 1, 1),
        "small": (2, 2, 1),
        "alone": (1, 1, 1),
    }
    assert as_dict(components.host_graph_components(spark, crawl)) == {
        "big": ("Hub", 2),
        "Hub": ("Hub", 2),
        "small": ("small", 1),
        "alone": ("alone", 1),
    }


def test_order_and_part_with_same_id_are_distinct_nodes(spark, crawl):
    assert rows(components.mixed_id_components(spark, crawl)) == [
        ("order", 7, 7),
        *(("order", order, 100) for order in SPOKES),
        ("part", 100, 100),
        ("part", 101, 7),
    ]


def test_merges_labels_across_files(spark, crawl):
    expected = [("a", 8, 2, 8), ("a", 50, 26, 8), ("b", 3, 2, 3), ("b", 9, 2, 8)]
    assert rows(files.merge_file_labels(spark, crawl)) == expected


def test_threshold_components_and_conflicts(spark, crawl):
    singletons = {node: (node, 1) for node in (1, 2, 3, 4)}
    actual = as_dict(mirrors.threshold_components(spark, crawl))
    assert actual == singletons | dict.fromkeys([50, *SPOKES], (50, 26))
    assert rows(mirrors.conflicting_components(spark, crawl)) == [(50, 26, 2, 25)]


def test_threshold_sweep(spark, crawl):
    assert as_dict(mirrors.threshold_sweep(spark, crawl)) == {
        50: (26, 28, 2, 26),
        60: (26, 28, 2, 26),
        70: (25, 26, 1, 26),
        80: (5, 6, 1, 6),
        90: (0, 0, 0, 0),
    }


def test_size_cap_raises_threshold_only_for_oversized_cluster(spark, crawl):
    assert as_dict(mirrors.size_capped_components(spark, crawl)) == {
        **dict.fromkeys([1, 2], (50, 1, 2)),
        **{node: (50, node, 1) for node in (3, 4)},
        **dict.fromkeys([50, *SPOKES[:5]], (80, 50, 6)),
        **{node: (80, node, 1) for node in SPOKES[5:]},
    }


def test_tuning_breaks_ties_by_higher_threshold(spark, crawl):
    assert as_dict(mirrors.tune_link_threshold(spark, crawl)) == {
        50: (2, 3, 0, 4 / 7, False),
        60: (2, 3, 0, 4 / 7, True),
        70: (1, 3, 1, 2 / 6, False),
        80: (1, 1, 1, 2 / 4, False),
        90: (0, 1, 2, 0.0, False),
    }
