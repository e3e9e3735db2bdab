"""Tests for publishing merged links, shards and the run history."""

from collections import Counter

import pytest

from skerry.cli import main
from skerry.jobs.history import read_run_history, label_graphs
from skerry.jobs.publishing import merge_nodes, write_shards
from skerry.queries.iterations import logged_component_runs
from tests import brute_force
from tests.helpers import as_dict, edge_table, messy_edges, rows, table_rows


def test_merge_nodes_remaps_links_to_surviving_nodes(spark, tmp_path):
    links_df = edge_table(
        spark, [(1, 9), (3, 9), (3, 9), (9, 2), (2, 3), (8, 9), (3, None)]
    )
    matches_df = edge_table(spark, [(3, 2), (2, 1)])
    merged_df = merge_nodes(
        links_df, matches_df, str(tmp_path / "survivors"), str(tmp_path / "links")
    )
    assert rows(merged_df) == [(1, 9, 3, 2), (8, 9, 1, 0), (9, 1, 1, 1)]
    assert rows(spark.read.parquet(str(tmp_path / "survivors"))) == [(2, 1), (3, 1)]


def test_shards_are_balanced_deterministic_and_do_not_split_components(spark, tmp_path):
    edges = messy_edges()
    output_dir = str(tmp_path / "shards")
    shard_rows = rows(write_shards(edge_table(spark, edges), output_dir, 4))
    labels = brute_force.labels(edges)
    simple_edges = brute_force.simple_edges(edges)
    assert [row[:3] for row in shard_rows] == sorted(
        (a, b, labels[a]) for a, b in simple_edges
    )
    edge_counts = [
        Counter(row[2] for row in shard_rows if row[3] == shard) for shard in range(4)
    ]
    assert sum(map(len, edge_counts)) == len(set(labels.values()))
    min_shard_size = min(shard.total() for shard in edge_counts)
    assert all(
        shard.total() - max(shard.values()) <= min_shard_size for shard in edge_counts
    )
    assert spark.read.parquet(f"{output_dir}/shard=2").count() == edge_counts[2].total()

    edge_table(spark, [edge[::-1] for edge in edges[::-1]]).write.parquet(
        str(tmp_path / "table")
    )
    assert main(["shard", str(tmp_path / "table"), output_dir, "--shards", "4"]) == 0
    assert rows(spark.read.parquet(output_dir)) == shard_rows


def test_resumed_run_skips_completed_graphs_and_levels(
    spark, odd_crawl, caplog, capsys
):
    with caplog.at_level("INFO", "skerry"):
        reports = as_dict(logged_component_runs(spark, odd_crawl))
    assert caplog.text.count("contraction level 1:") == len(reports) == 3
    assert len(capsys.readouterr().out.splitlines()) == 3
    for graph, (*counts, seconds) in reports.items():
        sizes = Counter(
            brute_force.labels(table_rows(odd_crawl, graph, "src", "dst")).values()
        )
        assert (
            counts == [sizes.total(), len(sizes), max(sizes.values())] and seconds > 0
        )


def test_history_records_each_run_once(spark, odd_crawl, tmp_path):
    for run_id in ("2025-03-03", "007", "007"):
        assert (
            main(["label-graphs", odd_crawl, str(tmp_path), run_id, "chain_links"]) == 0
        )
    assert rows(read_run_history(spark, str(tmp_path)).drop("seconds")) == [
        (run_id, "chain_links", 5, 2, 3) for run_id in ("007", "2025-03-03")
    ]
    with pytest.raises(ValueError, match="folder"):
        label_graphs(spark, {}, str(tmp_path), "../elsewhere")
