"""Tests for scratch tables, skewed joins and chunked lists."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, spark_partition_id

from skerry import are_connected
from skerry.plans import chunks, joins
from skerry.plans.scratch import scratch_scope, shared_folder, store
from skerry.sources import folders
from skerry.sources.tables import literal_table
from tests.helpers import final_plan, rows


def make_mock_session(master: str, checkpoint_dir: str | None):
    spark_context = Mock(master=master)
    spark_context.getCheckpointDir.return_value = None
    conf = {"spark.checkpoint.dir": checkpoint_dir}
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session(master, None))


def test_local_session_falls_back_to_temp_dir():
    session = make_mock_session("local[4]", None)
    shared_folder(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_store_collects_metrics_and_truncates_lineage(spark, capsys):
    df = literal_table(spark, [(1, "é"), (2, None), (2, None)], "n bigint, text string")
    stored = store(df.distinct(), top=F.max("n"))
    assert (stored.rows, stored.size, stored.metrics) == (2, 2 * 16 + 2, {"top": 2})
    assert folders.contains(spark, shared_folder(spark), stored.folder.path)
    assert "Exchange" not in final_plan(stored.frame, capsys)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_table = store(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        scoped_table = store(spark.range(3))
        raise ZeroDivisionError
    assert not Path(urlparse(scoped_table.folder.path).path).exists()
    assert outer_table.frame.count() == 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_standard_join(spark, at_both_scales, how):
    keys = [1] * 40 + [2] * 30 + [None] * 20 + [3, 4, 4]
    left_df = literal_table(spark, enumerate(keys), "n bigint, key bigint")
    right_df = literal_table(
        spark, [(1, "a"), (1, "b"), (4, "c"), (5, "d")], "key int, text string"
    )
    joined_df = joins.lookup(left_df, right_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    left_df = spark.range(90_000).withColumn(
        "key", greatest(col("id") - 30_000, lit(0))
    )
    joined_df = joins.lookup(left_df, spark.range(60_000).toDF("key"), "key")
    by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    hot_key_counts = [
        count for _, count in by_partition.agg(count_if(col("key") == 0)).collect()
    ]
    assert sum(hot_key_counts) == 30_001
    assert max(hot_key_counts) < 18_000


def test_are_connected_distributes_duplicate_pairs_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    pairs_df = spark.range(30_001).selectExpr(
        "id div 30000 AS src", "id div 30000 + 5 AS dst"
    )
    result_df = are_connected(
        pairs_df, spark.range(6).selectExpr("id AS node", "0L AS component")
    )
    by_partition = result_df.withColumn("task", spark_partition_id()).groupBy("task")
    connected_counts = [
        count for _, count in by_partition.agg(count_if("connected")).collect()
    ]
    assert (result_df.count(), sum(connected_counts)) == (30_001, 30_000)
    assert max(connected_counts) < 18_000


def test_lookup_broadcasts_only_when_known_size_is_within_threshold(
    spark, as_if_large, capsys
):
    left_df, right_df = spark.range(5), spark.range(5)
    plans = {
        size: final_plan(joins.lookup(left_df, right_df, "id", table_size=size), capsys)
        for size in (joins.BROADCAST_BYTES, joins.BROADCAST_BYTES + 1, None)
    }
    assert [size for size in plans if "Broadcast" in plans[size]] == [
        joins.BROADCAST_BYTES
    ]


def test_hot_key_detection_counts_duplicate_rows(spark, as_if_large):
    df = literal_table(spark, [(1,)] * 30 + [(2,)] * 3, "key bigint")
    assert joins.find_hot_values(df, "key") == [1]


def test_sorted_chunks_handles_long_lists_and_repeated_values(
    spark, at_both_scales, monkeypatch
):
    monkeypatch.setattr(chunks, "CHUNKS_PER_SECTION", 2)
    monkeypatch.setattr(chunks, "VALUES_PER_SLICE", 50)
    rng = random.Random(0)
    values_by_key = {
        "hub": [rng.randrange(900) for _ in range(1000)] + [450] * 100,
        "exact": list(range(14)),
        "single": [5],
    }
    records = [
        (key, value) for key, values in values_by_key.items() for value in values
    ]
    df = literal_table(spark, records, "key string, value int")
    assert rows(chunks.sorted_chunks(df, "key", "value", 7)) == sorted(
        (key, start // 7, sorted(values)[start : start + 7], len(values))
        for key, values in values_by_key.items()
        for start in range(0, len(values), 7)
    )
