"""Helpers for generating small test graphs and comparing results."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skerry.sources.tables import edges_from_pairs


def random_edges(n_nodes: int, n_edges: int, seed: int = 0) -> list[tuple[int, int]]:
    """Generate random edges over sparse ids, some negative; duplicates and self-loops may occur."""
    rng = random.Random(seed)
    ids = rng.sample(range(-10 * n_nodes, 100 * n_nodes), n_nodes)
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]


def messy_edges(seed: int = 0) -> list[tuple]:
    """Generate a graph with many components, a non-root hub, duplicates, self-loops and nulls."""
    edges = random_edges(120, 80, seed)
    hub = sorted(src for src, _ in edges)[40]
    spokes = [(src, hub) for src, _ in edges[:15]] + [
        (hub, 20_000 + leaf) for leaf in range(25)
    ]
    noise = [edges[1][::-1], (hub, hub), (-9999, -9999), (hub, None), (None, None)]
    return edges + spokes + [edges[0]] * 20 + noise


def path(nodes) -> list[tuple]:
    """Return the edges of the path graph through ``nodes``."""
    nodes = list(nodes)
    return list(zip(nodes, nodes[1:]))


def edge_table(spark: SparkSession, edges) -> DataFrame:
    """Create a two-partition edge table from pairs."""
    return edges_from_pairs(spark, edges).coalesce(2)


def table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(tuple(row) for row in df.collect())


def as_dict(df: DataFrame) -> dict:
    """Map the first column, which must be unique, to the remaining values of each row."""
    collected = df.collect()
    values_by_key = {
        row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in collected
    }
    assert len(values_by_key) == len(collected), "a key occurs twice"
    return values_by_key


def final_plan(df: DataFrame, capsys) -> str:
    """Execute ``df`` and return its final physical plan as text."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names and rows match the DuckDB result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert _row_multiset(df.toArrow()) == _row_multiset(expected)


def _row_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float):
        return f"{value:.12g}"
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value
