"""Test that incrementally maintained labels match a full recomputation."""

import random
from collections import Counter
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path

import pytest

from skerry.jobs.maintenance import LabelTable, StoredGraph
from skerry.operators import lineage, timeline
from skerry.operators.changes import apply_change_feed
from skerry.plans.joins import prefilter_by_bitmap
from skerry.sources import folders
from skerry.sources.feed import FEED_SCHEMA
from skerry.sources.tables import literal_table
from tests import brute_force
from tests.helpers import as_dict, edge_table, messy_edges, path, random_edges, rows
from tests.odd_crawl import at


def make_change_feed(spark, changes):
    """Build a change feed DataFrame from ``(src, dst, op, day)`` tuples."""
    events = [(day, src, dst, op, at(day), at(day)) for src, dst, op, day in changes]
    return literal_table(spark, events, FEED_SCHEMA).coalesce(1)


@pytest.fixture
def only_measured_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def stop(*_, **__):
    raise InterruptedError


def test_incremental_merges_match_full_recomputation(spark, as_if_large, tmp_path):
    edges = messy_edges()
    random.Random(0).shuffle(edges)
    table = LabelTable(spark, str(tmp_path))
    for end in (50, 100, 150):
        table.merge(edge_table(spark, edges[end - 50 : end]))
        assert as_dict(table.read()) == brute_force.labels(edges[:end])


def test_merge_upserts_only_changed_labels(spark, tmp_path):
    table = LabelTable(spark, str(tmp_path))
    table.merge(edge_table(spark, [(1, 2), (3, 4), (5, 6)]))
    batch_df = edge_table(spark, [(2, 4), (6, 7), (2, 1)])
    table.merge(batch_df)
    assert as_dict(table.upserts_after(0)) == {3: 1, 4: 1, 7: 5}
    table.merge(batch_df)
    assert rows(table.upserts_after(1)) == []


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file that the session has not yet cleaned up."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def test_small_batch_does_not_shuffle_stored_graph(
    spark, only_measured_broadcasts, tmp_path
):
    graph = StoredGraph(spark, str(tmp_path))
    graph.create(spark.range(20_000).selectExpr("2 * id AS src", "2 * id + 1 AS dst"))
    graph.apply(make_change_feed(spark, [(1, 2, "add", 1)]), "first")
    feed_df = make_change_feed(spark, [(3, 4, "add", 2), (8, 9, "remove", 2)])
    existing_files = get_shuffle_file_sizes(spark)
    graph.apply(feed_df, "second")
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
    assert 0 < shuffle_bytes < 20_000, "less than a byte for each stored link"
    assert as_dict(graph.labels.read().filter("node < 10")) == {
        **dict.fromkeys(range(6), 0),
        **dict.fromkeys([6, 7], 6),
    }


def test_removing_one_direction_of_bidirectional_edge_skips_relabelling(
    spark, tmp_path, caplog
):
    graph = StoredGraph(spark, str(tmp_path))
    graph.create(edge_table(spark, [*path(range(9)), (4, 3)]))
    with caplog.at_level("INFO", "skerry"):
        caplog.clear()
        graph.apply(make_change_feed(spark, [(3, 4, "remove", 1)]), "first")
    assert [message.split(",")[0] for message in caplog.messages] == [
        "contraction level 1: 0 rows"
    ]
    assert as_dict(graph.labels.read()) == dict.fromkeys(range(9), 0)


def test_apply_change_feed_returns_edges_sorted_by_source(spark, as_if_large):
    edges = [(src, dst) for src in range(50) for dst in range(40)]
    feed_df = make_change_feed(spark, [(0, 0, "remove", 1)])
    actual = apply_change_feed(
        edge_table(spark, [*edges[::-1], *edges[:9], (1, None)]), feed_df
    )
    assert list(map(tuple, actual.collect())) == edges[1:]


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 100)
    candidates = set(rows(prefilter_by_bitmap(spark.range(100_000), keys_df)))
    assert candidates >= set(rows(keys_df)) and len(candidates) < 1100


def test_interrupted_merge_preserves_previous_labels(spark, tmp_path, monkeypatch):
    table = LabelTable(spark, str(tmp_path))
    table.merge(edge_table(spark, [(2, 3)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "rename", stop)
        table.merge(edge_table(spark, [(1, 2)]))
    assert as_dict(table.read()) == {2: 2, 3: 2}
    table.merge(edge_table(spark, [(1, 2)]))
    assert as_dict(table.read()) == {1: 1, 2: 1, 3: 1}


def test_merge_rejects_mismatched_id_type(spark, tmp_path):
    table = LabelTable(spark, str(tmp_path))
    table.merge(edge_table(spark, [(9, 10)]))
    with pytest.raises(TypeError):
        table.merge(edge_table(spark, [("9", "10")]))


def test_removals_split_components_and_drop_nodes(spark, at_both_scales, tmp_path):
    graph = StoredGraph(spark, str(tmp_path))
    graph.create(
        edge_table(spark, path(range(1, 7)) + [(6, 5), (10, 11), (20, 21), (30, 31)])
    )
    changes = [
        (3, 4, "remove", 2),
        (5, 6, "remove", 2),
        (10, 11, "remove", 2),
        (6, 21, "add", 2),
    ]
    feed_df = make_change_feed(spark, [*changes, (1, 2, "touch", 2)])
    expected = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 20: 4, 21: 4, 30: 30, 31: 30}
    graph.apply(feed_df, "first")
    assert as_dict(graph.labels.read()) == expected

    graph.apply(
        feed_df.unionByName(make_change_feed(spark, [(3, 4, "add", 1)])), "first"
    )
    assert as_dict(graph.labels.read()) == expected
    assert (
        rows(graph.links.upserts_after(1)) == rows(graph.labels.upserts_after(1)) == []
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine_df.select("op", "reason")) == [("touch", "unknown op")]


def test_labels_recover_after_failure_between_link_and_label_commits(
    spark, tmp_path, monkeypatch
):
    graph = StoredGraph(spark, str(tmp_path))
    graph.create(edge_table(spark, path(range(1, 5))))
    monkeypatch.setattr(graph.labels, "commit", stop)
    with pytest.raises(InterruptedError):
        graph.apply(make_change_feed(spark, [(2, 3, "remove", 1)]), "first")

    graph = StoredGraph(spark, str(tmp_path))
    graph.apply(make_change_feed(spark, [(4, 5, "add", 2)]), "second")
    assert as_dict(graph.labels.read()) == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3}
    with pytest.raises(FileExistsError):
        graph.create(edge_table(spark, []))


def test_lineage_and_inherited_ids_after_many_way_component_split(spark, as_if_large):
    old = dict.fromkeys(range(30), 0) | {40: 40, 41: 40, 42: 40}
    new = {node: node // 2 * 2 for node in range(30)} | {40: 0, 41: 0, 42: 0}
    schema = "node int, component int"
    old, new = (literal_table(spark, labels.items(), schema) for labels in (old, new))
    assert rows(lineage.component_lineage(old, new)) == [
        *((0, component, 2, True, component == 0) for component in range(0, 30, 2)),
        (40, 0, 3, False, True),
    ]
    inherited_ids = as_dict(lineage.carry_component_ids(old, new))
    assert inherited_ids == {component: (2, None) for component in range(2, 30, 2)} | {
        0: (5, 40)
    }


def test_history_and_growth_when_days_span_multiple_runs(spark, monkeypatch):
    monkeypatch.setattr(timeline, "DAYS_PER_RUN", 3)
    days = [date(2025, 3, 1) + timedelta(days=2 * step) for step in range(8)]
    edges = [
        (*edge, days[index % 7]) for index, edge in enumerate(random_edges(50, 49))
    ]
    edges += [(*edges[0][:2], days[7]), (1, 2, None)]
    edges_df = literal_table(spark, edges, "src bigint, dst bigint, day date")
    history = timeline.label_history(edges_df).collect()
    growth = as_dict(timeline.growth_by_day(edges_df))

    assert len({(row.node, row.component) for row in history}) == len(history)
    assert sorted(growth) == days
    for day in days:
        graph = [
            (src, dst) for src, dst, added_on in edges if added_on and added_on <= day
        ]
        labels = brute_force.labels(graph)
        snapshot = [
            row for row in history if row.valid_from <= day < (row.valid_to or date.max)
        ]
        assert sorted((row.node, row.component) for row in snapshot) == sorted(
            labels.items()
        )
        sizes = Counter(labels.values()).values()
        assert growth[day] == (
            len(labels),
            len(brute_force.simple_edges(graph)),
            len(sizes),
            max(sizes),
        )
