"""Tests for the batch jobs, run through the CLI where a command exists."""

import random

import pytest

from skerry import NotConverged
from skerry.cli import main
from skerry.jobs import resumable
from skerry.jobs.loading import validate_lines
from skerry.jobs.maintenance import LabelTable, StoredGraph
from skerry.jobs.resumable import (
    MANIFEST,
    CheckpointMismatchError,
    label_with_checkpoints,
)
from skerry.operators.propagation import RunState
from skerry.sources.feed import FEED_SCHEMA
from skerry.sources.tables import literal_table
from tests import brute_force
from tests.helpers import as_dict, edge_table, path, rows
from tests.odd_crawl import at

EDGES = path(range(1, 6)) + path(range(6, 9))
LABELS = brute_force.labels(EDGES)


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def files(tmp_path):
    """``EDGES`` as two text files, with a header and one bad line that is made up for the test."""
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    lines = [f"{src}\t{dst}\n" for src, dst in EDGES]
    (input_dir / "a.txt").write_text("".join(["# header\n", *lines[:3]]))
    (input_dir / "b.txt").write_text("".join([*lines[3:], "8 9\n"]))
    return input_dir


@pytest.fixture
def table(spark, tmp_path):
    """Write ``EDGES`` to a Parquet table with columns ``a`` and ``b``."""
    edge_table(spark, EDGES).toDF("a", "b").write.parquet(str(tmp_path / "table"))
    return tmp_path / "table"


@pytest.fixture
def iterations_run(monkeypatch) -> list[int]:
    """Record the iteration numbers executed during a test."""
    iterations = []
    original_advance = RunState.advance

    def recording_advance(state, *args):
        iterations.append(len(state.trace) + 1)
        return original_advance(state, *args)

    monkeypatch.setattr(RunState, "advance", recording_advance)
    return iterations


def test_label_files_quarantines_invalid_lines_and_overwrites_on_rerun(
    spark, files, tmp_path
):
    labels_dir = tmp_path / "labels"
    quarantine_dir = tmp_path / "bad"
    assert run("label-files", files, labels_dir, "--quarantine", quarantine_dir) == 0
    assert as_dict(spark.read.parquet(str(labels_dir))) == LABELS
    assert (
        run(
            "label-files",
            files,
            labels_dir,
            "--quarantine",
            quarantine_dir,
            "--without-roots",
        )
        == 0
    )
    assert rows(spark.read.parquet(str(labels_dir))) == sorted(
        brute_force.proper(LABELS.items())
    )
    assert rows(spark.read.parquet(str(quarantine_dir))) == [
        ("b.txt", "8 9", "fewer than two fields")
    ]


@pytest.mark.parametrize("command", ["label-files", "load"])
def test_strict_mode_fails_without_writing_output(
    spark, files, tmp_path, command, capsys
):
    assert run(command, files, tmp_path / "result", "--strict") == 1
    assert "'8 9' in b.txt" in capsys.readouterr().err
    assert not (tmp_path / "result").exists()


def test_rejects_output_path_inside_input(spark, files):
    assert run("label-files", files, files / "labels") == 1


def test_missing_input_prints_one_line_error(spark, tmp_path, capsys):
    assert run("label-files", tmp_path / "missing", tmp_path / "labels") == 1
    assert "skerry: [PATH_NOT_FOUND]" in capsys.readouterr().err


def test_export_rejects_string_ids(spark, odd_crawl, tmp_path):
    assert run("export", f"{odd_crawl}/alias_pairs.parquet", tmp_path / "text") == 1


def test_reports_are_printed(spark, files, capsys):
    assert run("report", files, "--mode", "sorted", "--format", "headerless") == 0
    assert (
        "iterations: 4\ncomponents: 2\nlargest:    5 nodes" in capsys.readouterr().out
    )
    assert run("compare-modes", files) == 0
    assert "sorted|         4|           2|      5|" in capsys.readouterr().out
    assert run("report", files, "--max-iterations", 1) == 1
    assert run("report", files, "--mode", "contraction") == 0
    assert "components: 2\nlargest:    5 nodes\nelapsed:" in capsys.readouterr().out


def test_label_table_uses_specified_edge_columns(spark, table, tmp_path, capsys):
    assert run("label-table", table, tmp_path / "labels") == 1
    assert "no column 'src'" in capsys.readouterr().err
    assert (
        run("label-table", table, tmp_path / "labels", "--src", "a", "--dst", "b") == 0
    )
    assert as_dict(spark.read.parquet(str(tmp_path / "labels"))) == LABELS


def test_export_and_load_round_trip(spark, table, tmp_path):
    assert run("export", table, tmp_path / "text", "--src", "a", "--dst", "b") == 0
    assert (
        run("load", tmp_path / "text", tmp_path / "back", "--format", "headerless") == 0
    )
    loaded_df = spark.read.parquet(str(tmp_path / "back"))
    assert loaded_df.dtypes == [("src", "int"), ("dst", "int")]
    assert rows(loaded_df) == EDGES


def test_maintenance_commands(spark, table, tmp_path):
    column_args = ("--src", "a", "--dst", "b")
    assert run("merge-edges", table, tmp_path / "labels", *column_args) == 0
    assert as_dict(LabelTable(spark, str(tmp_path / "labels")).read()) == LABELS

    feed_df = literal_table(spark, [(1, 7, 8, "remove", at(1), at(1))], FEED_SCHEMA)
    feed_df.write.parquet(str(tmp_path / "feed"))
    assert run("apply-changes", tmp_path / "feed", tmp_path / "graph", "monday") == 1
    assert run("create-graph", table, tmp_path / "graph", *column_args) == 0
    assert run("apply-changes", tmp_path / "feed", tmp_path / "graph", "monday") == 0
    labels_df = StoredGraph(spark, str(tmp_path / "graph")).labels.read()
    assert as_dict(labels_df) == brute_force.labels(EDGES[:-1])


def test_query_command(spark, odd_crawl, tmp_path):
    assert (
        run("query", "component_count", odd_crawl, "--output", tmp_path / "count") == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "count"))) == [(4,)]
    with pytest.raises(SystemExit):
        run("query", "horoscope", odd_crawl)


def test_validation_reports_each_invalid_line(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [("a", 1, "#"), ("b", 1, "1\t2"), ("b", 2, ""), ("b", 3, "x\t1")]
    lines_df = literal_table(
        spark, lines, "file_name string, line_no bigint, line string"
    )
    summary_df = validate_lines(lines_df, str(tmp_path / "bad"))
    assert rows(summary_df) == [
        ("a", 1, 1, 0, 0, None, True),
        ("b", 3, 0, 2, 1, 2, False),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "bad"))) == [
        ("b", 2, "", "blank line"),
        ("b", 3, "x\t1", "id is not an integer"),
    ]


def test_resume_skips_completed_iterations(spark, table, tmp_path, iterations_run):
    labels_dir = tmp_path / "labels"
    command = (
        "resume",
        table,
        labels_dir,
        tmp_path / "progress",
        "--src",
        "a",
        "--dst",
        "b",
    )
    assert run(*command, "--max-iterations", 2) == 1
    assert not labels_dir.exists()
    assert run(*command) == run(*command) == 0
    assert iterations_run == [1, 2, 3, 4]
    assert as_dict(spark.read.parquet(str(labels_dir))) == LABELS


@pytest.mark.parametrize("damage", ["no manifest", "cut-off manifest", "missing data"])
def test_resume_ignores_incomplete_checkpoint(spark, tmp_path, iterations_run, damage):
    args = (
        edge_table(spark, EDGES),
        str(tmp_path / "progress"),
        str(tmp_path / "labels"),
    )
    for limit in (1, 2):
        with pytest.raises(NotConverged):
            label_with_checkpoints(*args, max_iterations=limit)
    (checkpoint_dir,) = tmp_path.glob("progress/iteration-000002-*")
    for checksum_file in checkpoint_dir.glob(".*.crc"):
        checksum_file.unlink()
    if damage == "cut-off manifest":
        (checkpoint_dir / MANIFEST).write_text(
            (checkpoint_dir / MANIFEST).read_text()[:20]
        )
    else:
        next(
            checkpoint_dir.glob(MANIFEST if damage == "no manifest" else "part-*")
        ).unlink()

    assert as_dict(label_with_checkpoints(*args)) == LABELS
    assert iterations_run == [1, 2, 2, 3, 4]


def test_resumed_contraction_skips_completed_levels(
    spark, as_if_large, tmp_path, monkeypatch
):
    edges = path(range(400))
    attempted_levels = []
    original_next_level = resumable.next_level
    random.Random(0).shuffle(edges)

    def fail_once_at_third_level(edges, levels, folder):
        attempted_levels.append(len(levels) + 1)
        if attempted_levels == [1, 2, 3]:
            raise InterruptedError
        return original_next_level(edges, levels, folder=folder)

    monkeypatch.setattr(resumable, "next_level", fail_once_at_third_level)
    args = (
        edge_table(spark, edges),
        str(tmp_path / "progress"),
        str(tmp_path / "labels"),
    )
    with pytest.raises(InterruptedError):
        label_with_checkpoints(*args, "contraction")
    assert not (tmp_path / "labels").exists()
    assert as_dict(label_with_checkpoints(*args, "contraction")) == dict.fromkeys(
        range(400), 0
    )
    assert attempted_levels[:5] == [1, 2, 3, 3, 4]


def test_rejects_checkpoint_from_different_input(spark, tmp_path):
    paths = str(tmp_path / "progress"), str(tmp_path / "labels")
    label_with_checkpoints(edge_table(spark, [(1, 2), (3, 4)]), *paths)
    label_with_checkpoints(edge_table(spark, [(4, 3), (1, 2)]), *paths)
    with pytest.raises(CheckpointMismatchError):
        label_with_checkpoints(edge_table(spark, [(1, 3), (2, 4)]), *paths)
