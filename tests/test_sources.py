"""Tests for edge sources (tables, pairs and text files) and output sinks."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from skerry import (
    HEADERLESS,
    EdgeFormat,
    edges_from_pairs,
    edges_from_table,
    read_edge_list,
)
from skerry.plans.scratch import store
from skerry.sources import folders, keyed_table
from skerry.sources.edge_files import parse_lines, read_lines, write_edge_list
from skerry.sources.keyed_table import KeyedTable
from skerry.sources.sinks import (
    validate_disjoint_paths,
    publish_once,
    read_published,
    replace_table,
)
from skerry.sources.tables import literal_table
from tests.helpers import as_dict, edge_table, final_plan, rows
from tests.odd_crawl import HIGHEST, LOWEST

NOT_INTEGER = "id is not an integer"
TOO_WIDE = "id is out of range"

# Synthetic lines, many deliberately malformed, mapped to their expected parse results in the
# default format (with headers) and the headerless format.
EXPECTED_PARSE_RESULTS = {
    "1\t2": ((1, 2), (1, 2)),
    "+7\t-007\textra": ((7, -7), (7, -7)),
    " 7 \t 8": ((7, 8), NOT_INTEGER),
    "# from\tto": ("comment", NOT_INTEGER),
    "3\t4\t# note": ("comment", (3, 4)),
    "3000000000\t-5": ((3_000_000_000, -5), TOO_WIDE),
    f"{HIGHEST + 1}\t1": (TOO_WIDE, TOO_WIDE),
    "": ("blank line", "blank line"),
    "7 8": ("fewer than two fields", "fewer than two fields"),
    "1.0\t2": (NOT_INTEGER, NOT_INTEGER),
    "١\t2": (NOT_INTEGER, NOT_INTEGER),
    "1\t2\u0085": (NOT_INTEGER, NOT_INTEGER),
}


def make_failing_df(spark):
    return spark.range(5).select(
        when(col("id") == 3, raise_error("stop")).otherwise("id")
    )


@pytest.mark.parametrize("column, edge_format", [(0, EdgeFormat()), (1, HEADERLESS)])
def test_parses_edges_comments_and_invalid_lines(spark, column, edge_format):
    lines_df = literal_table(
        spark, [(line,) for line in EXPECTED_PARSE_RESULTS], "line string"
    )
    actual = {
        row.line: "comment" if row.is_comment else row.reason or (row.src, row.dst)
        for row in parse_lines(lines_df, edge_format).collect()
    }
    assert actual == {
        line: expected[column] for line, expected in EXPECTED_PARSE_RESULTS.items()
    }


def test_strict_read_fails_on_invalid_line_despite_column_pruning(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("# header\n1\t2\noops\n")
    assert rows(read_edge_list(spark, str(tmp_path), strict=False)) == [(1, 2)]
    with pytest.raises(
        SparkRuntimeException, match="edges.txt, fewer than two fields: oops"
    ):
        read_edge_list(spark, str(tmp_path)).count()


def test_reads_nested_gzip_and_crlf_files_with_custom_separator(spark, tmp_path):
    (tmp_path / "more").mkdir()
    (tmp_path / "a b+c%20.txt").write_bytes(b"1|2\r\n2|3")
    (tmp_path / "more" / "d.gz").write_bytes(gzip.compress(b"% header\n4|5\n"))
    edges_df = read_edge_list(
        spark, str(tmp_path), EdgeFormat(comment="%", separator="|")
    )
    assert rows(edges_df) == [(1, 2), (2, 3), (4, 5)]
    file_names = {row.file_name for row in read_lines(spark, str(tmp_path)).collect()}
    assert file_names == {"a b+c%20.txt", "d.gz"}


def test_export_round_trips_and_overwrites_on_rerun(spark, tmp_path):
    output_dir = str(tmp_path / "export")
    write_edge_list(edge_table(spark, [(8, 9)]), output_dir)
    edges = [(LOWEST, HIGHEST), (1, 1), (2, 1), (2, 1)]
    assert (
        write_edge_list(edge_table(spark, [*edges, (3, None)]), output_dir).count() == 4
    )
    assert rows(read_edge_list(spark, output_dir)) == edges


def test_widens_integer_ids_and_allows_special_characters_in_column_names(spark):
    df = literal_table(spark, [(1, 2**40)], "`from.id` smallint, `to id` bigint")
    edges_df = edges_from_table(df, "from.id", "to id")
    assert edges_df.dtypes == [("src", "bigint"), ("dst", "bigint")]
    assert rows(edges_df) == [(1, 2**40)]


def test_collation_does_not_merge_ids(spark):
    df = spark.sql(
        "SELECT 'a' COLLATE UTF8_LCASE AS src, 'A' COLLATE UTF8_LCASE AS dst"
    )
    assert edges_from_table(df).filter("src <> dst").count() == 1


@pytest.mark.parametrize(
    "schema, error",
    [
        ("src bigint, other bigint", ValueError),
        ("src bigint, dst string", TypeError),
        ("src bigint, dst double", TypeError),
        ("src array<int>, dst array<int>", TypeError),
    ],
)
def test_rejects_invalid_edge_schema(spark, schema, error):
    with pytest.raises(error):
        edges_from_table(literal_table(spark, [], schema))


def test_edges_from_table_prunes_unused_columns(spark, small_crawl, capsys):
    pairs_df = spark.read.parquet(f"{small_crawl}/scored_pairs.parquet")
    plan = final_plan(edges_from_table(pairs_df), capsys)
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_edges_from_pairs_requires_all_integer_or_all_string_ids(spark):
    assert edges_from_pairs(spark, [("a", None)]).dtypes[0] == ("src", "string")
    assert edges_from_pairs(spark, iter([(1, 2)])).dtypes[0] == ("src", "bigint")
    with pytest.raises(TypeError):
        edges_from_pairs(spark, [(1, "2")])
    with pytest.raises(ValueError):
        edges_from_pairs(spark, [(1, 2, 3)])


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    with pytest.raises(Exception, match="stop"):
        replace_table(make_failing_df(spark), path)
    assert rows(spark.read.parquet(path)) == [(0,), (1,)]


def test_replace_table_backs_up_previous_table(spark, tmp_path):
    replace_table(spark.range(2), str(tmp_path / "table"))
    assert rows(replace_table(spark.range(1), str(tmp_path / "table"))) == [(0,)]
    assert list(tmp_path.glob("_replaced-table-*/part-*"))


def test_next_run_rolls_back_interrupted_table_swap(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    original_rename = folders.rename
    replace_table(spark.range(2), path)

    def fail_on_staging_rename(spark, source, target):
        if "_staging" in source:
            raise InterruptedError
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "rename", fail_on_staging_rename)
        replace_table(spark.range(1), path)
    with pytest.raises(Exception, match="stop"):
        replace_table(make_failing_df(spark), path)
    assert rows(spark.read.parquet(path)) == [(0,), (1,)]


def test_replace_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_table(spark.range(1), str(tmp_path))


def test_rejects_overlapping_paths(spark, tmp_path):
    validate_disjoint_paths(spark, f"{tmp_path}/in", f"{tmp_path}/input", None)
    with pytest.raises(ValueError):
        validate_disjoint_paths(spark, f"file:{tmp_path}/in/", f"{tmp_path}/in/labels")


def test_publish_once_is_atomic_and_idempotent(spark, tmp_path):
    output_dir = str(tmp_path / "log")
    assert rows(read_published(spark, output_dir, "id bigint")) == []
    with pytest.raises(Exception, match="stop"):
        publish_once(make_failing_df(spark), f"{output_dir}/batch=0")
    assert publish_once(spark.range(1), f"{output_dir}/batch=0")
    assert not publish_once(spark.range(9), f"{output_dir}/batch=0")
    assert rows(read_published(spark, output_dir, "id bigint")) == [(0,)]


def test_keyed_table_upserts_deletes_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 3)
    table, expected, history = KeyedTable(spark, str(tmp_path), ["k"]), {}, []
    assert table.version is None
    changes = [
        ({1: 1, 2: 2}, []),
        ({2: None}, [1]),
        ({1: 5}, [9]),
        ({}, []),
        ({3: 3}, [2]),
    ]
    for upserts, deletes in changes:
        table.commit(
            literal_table(spark, upserts.items(), "k int, v int"),
            literal_table(spark, [(key,) for key in deletes], "k int"),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        history.append((KeyedTable(spark, str(tmp_path), ["k"]).read(), expected))

    assert all(
        as_dict(version_df) == expected_state for version_df, expected_state in history
    )
    assert len(list(tmp_path.glob("merged-*"))) == 1
    assert as_dict(table.upserts_after(1)) == {1: 5, 3: 3}
    for column, expected in [("k", {1: 5, 3: 3}), ("v", {3: 3})]:
        lookup_values = store(literal_table(spark, [(1,), (2,), (3,)], f"{column} int"))
        assert as_dict(table.matching(lookup_values)) == expected


def test_empty_and_small_commits_do_not_trigger_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.commit(spark.range(100))
    assert table.commit(spark.range(0)) == 0
    assert [folder.name for folder in tmp_path.iterdir()] == ["snapshot-00000000"]
    for key in range(100, 107):
        table.commit(
            spark.range(key, key + 1), deletes=spark.range(key - 100, key - 99)
        )
    assert len(list(tmp_path.glob("snapshot-*"))) == 1
    assert (
        len({file_path.rsplit("/", 1)[0] for file_path in table.read().inputFiles()})
        <= 3
    )
    assert rows(table.read()) == [(key,) for key in range(7, 107)]


def test_large_change_set_triggers_immediate_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MIN_SNAPSHOT_BYTES", 0)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for n_rows in (10_000, 10, 9000):
        table.commit(spark.range(n_rows, numPartitions=1))
    snapshots = sorted(folder.name for folder in tmp_path.glob("snapshot-*"))
    assert snapshots == ["snapshot-00000000", "snapshot-00000002"]
    assert table.read().count() == 10_000


def test_keyed_table_rejects_stale_version_and_schema_mismatch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(1), version=4)
    with pytest.raises(ValueError):
        table.commit(spark.range(1), version=4)
    with pytest.raises(TypeError):
        table.commit(spark.range(1).select(col("id").cast("string")))
