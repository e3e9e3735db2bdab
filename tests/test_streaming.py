"""Tests for exactly-once streaming output across restarts, including mid-batch failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from skerry.cli import main
from skerry.sources import folders
from skerry.sources.edge_files import escape_file_name, watch_lines
from skerry.sources.feed import FEED_SCHEMA, watch_feed
from skerry.sources.tables import literal_table
from skerry.streaming.daily import ComponentMerges, DailyComponents
from skerry.streaming.edges import DistinctEdges, EdgeFileLoader, LiveLinks
from skerry.streaming.nodes import LiveComponents, MinNeighbors
from tests.helpers import as_dict, rows
from tests.odd_crawl import at


class StreamingHarness:
    """Run a streaming job against a landing directory, restarting the job for each run."""

    def __init__(self, spark, tmp_path, job_class, read_stream=watch_feed):
        self.spark = spark
        self.job_class = job_class
        self.watch = read_stream
        self.landing = tmp_path / "landing"
        self.folder = tmp_path / "job"
        self.landing.mkdir()

    def new_job(self):
        return self.job_class(self.spark, str(self.folder))

    def land(self, *events):
        """Append ``(src, dst, op, event_time, arrived_at)`` rows to the landing directory."""
        feed_df = literal_table(
            self.spark, [(1, *event) for event in events], FEED_SCHEMA
        )
        feed_df.coalesce(1).write.mode("append").parquet(str(self.landing))

    def run(self, job=None):
        job = job or self.new_job()
        job.catch_up(self.watch(self.spark, str(self.landing)))
        return job.result()

    def run_with_replay(self):
        """Fail after the batch is written but before it is committed, then restart to replay it."""
        job = self.new_job()
        original_process = job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        job.process = process_then_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            self.run(job)
        return self.run()

    def table(self, name):
        return self.spark.read.parquet(str(self.folder / name))


def add(src, dst, day=1, hour=12):
    return src, dst, "add", at(day, hour), at(day, hour)


def march_date(day):
    return date(2025, 3, day)


def test_edge_files_are_loaded_exactly_once(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, EdgeFileLoader, watch_lines)
    (harness.landing / "a 1.txt").write_text("# header\n1\t2\n1\t2\n")
    assert harness.run().count() == 2
    # The malformed line is synthetic test data.
    (harness.landing / "b.txt").write_text("3\t3\noops\n")
    assert rows(harness.run_with_replay()) == [
        ("a 1.txt", 1, 2),
        ("a 1.txt", 1, 2),
        ("b.txt", 3, 3),
    ]
    assert rows(harness.table("quarantine").select("file_name", "line")) == [
        ("b.txt", "oops")
    ]


def test_loader_preserves_hidden_and_special_character_file_names(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, EdgeFileLoader, watch_lines)
    names = [
        "_b.txt",
        ".c.txt",
        "50% a+b.txt",
        "x:y._COPYING_",
        "é[1].gz",
        escape_file_name("_b.txt"),
    ]
    for index, name in enumerate(names):
        (harness.landing / escape_file_name(name)).write_text(f"{index}\t9\n")
        if index == 2:
            assert harness.run().count() == 3
    assert rows(harness.run_with_replay()) == sorted(
        (name, names.index(name), 9) for name in names
    )


def test_edges_are_deduplicated_across_batches(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, DistinctEdges)
    harness.land(add(1, 2), add(2, 1), add(3, 3), (4, 5, "remove", at(1), at(1)))
    assert rows(harness.run()) == [(2, 1)]
    harness.land(add(1, 2, day=300), (6, 7, "add", None, at(300)))
    assert rows(harness.run_with_replay()) == [(2, 1), (7, 6)]
    harness.land(add(7, 6, day=301))
    assert rows(harness.run()) == [(2, 1), (7, 6)]


def test_live_links_ignore_stale_add_events(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, LiveLinks)
    harness.land(add(1, 2), add(2, 1), (3, 4, "remove", at(2), at(2)))
    assert rows(harness.run().select("src", "dst")) == [(1, 2), (2, 1)]
    harness.land(
        (3, 4, "add", at(1), at(3)),
        (1, 2, "remove", at(1), at(3)),
        add(5, None),
        add(6, 6),
    )
    assert rows(harness.run_with_replay().select("src", "dst")) == [(2, 1), (6, 6)]
    assert rows(harness.table("quarantine").select("src", "reason")) == [
        (5, "missing end")
    ]


def test_min_neighbors_update_incrementally(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, MinNeighbors)
    harness.land(add(5, 9, day=2))
    harness.run()
    harness.land(add(5, 7, day=1), (9, 1, "add", None, at(3)))
    result_df = harness.run_with_replay().selectExpr(
        "node", "min_neighbor", "unix_seconds(last_seen)"
    )
    day1_ts = at(1).timestamp()
    day2_ts = at(2).timestamp()
    assert rows(result_df) == [
        (1, 9, None),
        (5, 7, day2_ts),
        (7, 5, day1_ts),
        (9, 1, day2_ts),
    ]


def test_labels_are_correct_after_each_batch(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, LiveComponents)
    harness.land(add(8, 8))
    assert as_dict(harness.run()) == {}
    harness.land(add(3, 4), add(5, 6))
    assert as_dict(harness.run()) == {3: 3, 4: 3, 5: 5, 6: 5}
    harness.land(add(6, 4), add(1, 5), (3, 4, "remove", at(2), at(2)))
    assert as_dict(harness.run_with_replay()) == dict.fromkeys([1, 3, 4, 5, 6], 1)


def test_daily_labels_are_emitted_after_cutoff(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, DailyComponents)
    harness.land(add(2, 3), add(3, 4, day=2, hour=5))
    assert rows(harness.run()) == []
    harness.land((1, 2, "add", at(1), at(2, 5.99)), (0, 1, "add", at(1), at(2, 6)))
    day1_labels = [(march_date(1), node, 1) for node in (1, 2, 3)]
    assert rows(harness.run_with_replay()) == day1_labels

    harness.land(add(7, 8, day=1))
    command = [
        "stream",
        "daily-components",
        str(harness.landing),
        str(harness.folder),
        "--finish",
    ]
    assert main(command) == main(command) == 0
    assert rows(harness.new_job().result()) == [
        *day1_labels,
        (march_date(2), 3, 3),
        (march_date(2), 4, 3),
    ]
    assert rows(harness.table("late").select("src", "dst")) == [(0, 1), (7, 8)]


def test_merges_are_logged_once_per_day_regardless_of_batching(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, ComponentMerges)
    harness.land(add(5, 6), add(6, 7), add(8, 9), add(4, 5, day=2, hour=1))
    assert rows(harness.run()) == []

    harness.land(add(2, 7, day=2, hour=23), add(9, 7, day=3))
    job = harness.new_job()
    job.labels.commit = lambda *_, **__: 1 / 0
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        harness.run(job)
    assert rows(harness.run_with_replay()) == [(5, march_date(2), 2, 3)]

    harness.new_job().finish()
    assert rows(harness.new_job().result()) == [
        (5, march_date(2), 2, 3),
        (8, march_date(3), 2, 2),
    ]


def test_closed_days_are_not_rescanned_and_late_events_are_recorded(
    spark, tmp_path, monkeypatch
):
    harness = StreamingHarness(spark, tmp_path, ComponentMerges)
    harness.land(*(add(10 * day, 10 * day + 1, day) for day in range(1, 10)))
    harness.run()
    # Add conflicting partition directories so that Spark fails if it lists a closed day.
    for day in range(1, 9):
        invalid_partition = (
            harness.folder / "pending" / f"day={march_date(day)}" / "trap=1"
        )
        invalid_partition.mkdir()
        (invalid_partition / "part").write_text("made up for the test")
    listed_dirs = []
    original_children = folders.children
    monkeypatch.setattr(
        folders,
        "children",
        lambda *args: listed_dirs.append(args[1]) or original_children(*args),
    )

    harness.land(add(10, 20, day=3), add(100, 101, day=10))
    assert rows(harness.run()) == [(20, march_date(9), 10, 2)]
    assert not [folder for folder in listed_dirs if "/pending/" in folder]
    assert rows(harness.table("late").select("src", "dst", "day")) == [
        (10, 20, march_date(9))
    ]


@pytest.mark.parametrize(
    "job_class",
    [
        DistinctEdges,
        LiveLinks,
        MinNeighbors,
        LiveComponents,
        DailyComponents,
        ComponentMerges,
    ],
)
def test_job_without_input_returns_empty_result(spark, tmp_path, job_class):
    job = job_class(spark, str(tmp_path))
    job.finish()
    assert rows(job.result()) == []
