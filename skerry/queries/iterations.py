"""Minimum label propagation on the crawl data: single iterations, full runs and run reports."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs import run_reports
from skerry.jobs.history import label_graphs
from skerry.jobs.resumable import label_with_checkpoints
from skerry.operators import iteration
from skerry.operators.iteration import Mode
from skerry.operators.propagation import NotConverged, propagate
from skerry.plans.scratch import output_folder
from skerry.queries import sql
from skerry.sources.tables import read_table


def _active_entries_sql(edges: str) -> str:
    return f"""(
    SELECT src, dst, min(dst) OVER (PARTITION BY src) AS smallest
    FROM {sql.symmetric_edges(edges)} QUALIFY smallest < src
)"""


def _emitted_pairs_sql(edges: str) -> str:
    return f"""
WITH active AS {_active_entries_sql(edges)}
SELECT DISTINCT src, smallest AS dst FROM active
UNION ALL
SELECT dst, smallest FROM active WHERE dst <> smallest
"""


def parent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each name with its minimum alias, if that alias sorts before the name."""
    return iteration.parent_pairs(read_table(spark, data_dir, "alias_pairs"))


PARENT_PAIRS_SQL = (
    f"SELECT DISTINCT src, smallest AS dst FROM {_active_entries_sql('alias_pairs')}"
)


def neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs that propagate each active page's minimum neighbor to its other neighbors."""
    return iteration.neighbor_pairs(read_table(spark, data_dir, "web_links"))


NEIGHBOR_PAIRS_SQL = f"""
SELECT active.dst AS src, smallest AS dst
FROM {_active_entries_sql('web_links')} active WHERE active.dst <> smallest
"""


def new_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both variants of the first iteration's convergence counter on the raw links."""
    return iteration.count_new_pairs(read_table(spark, data_dir, "web_links"))


NEW_PAIR_COUNT_SQL = f"""
SELECT count(*) FILTER (dst <> smallest) AS new_pairs,
       count(*) - count(DISTINCT src) AS new_pairs_by_degree
FROM {_active_entries_sql('web_links')}
"""


def emitted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs from one plain-mode iteration on the links, before deduplication."""
    return iteration.emit_pairs(read_table(spark, data_dir, "web_links"))


EMITTED_PAIRS_SQL = _emitted_pairs_sql("web_links")


def emitted_pairs_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs from one sorted-mode iteration on the aliases, before deduplication."""
    return iteration.emit_pairs(read_table(spark, data_dir, "alias_pairs"), Mode.SORTED)


EMITTED_PAIRS_SORTED_SQL = _emitted_pairs_sql("alias_pairs")


def one_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one plain-mode iteration on the links and return the resulting edges."""
    return iteration.step(read_table(spark, data_dir, "web_links"))


ONE_ITERATION_SQL = (
    f"SELECT DISTINCT * FROM ({_emitted_pairs_sql(sql.simple_edges('web_links'))})"
)


def one_iteration_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one sorted-mode iteration on the aliases and return the resulting edges."""
    return iteration.step(read_table(spark, data_dir, "alias_pairs"), Mode.SORTED)


ONE_ITERATION_SORTED_SQL = (
    f"SELECT DISTINCT * FROM ({_emitted_pairs_sql(sql.simple_edges('alias_pairs'))})"
)


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the convergence counter and pair count for each iteration of a run on the links."""
    return propagate(read_table(spark, data_dir, "web_links")).trace_table()


CONVERGENCE_TRACE_SQL = f"SELECT * FROM {sql.trace('web_links')}"


def compare_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare plain and sorted modes on the links by iteration count, results and run time."""
    return run_reports.compare_modes(read_table(spark, data_dir, "web_links"))


def iteration_limit_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a run on the links converges with iteration limits of 3 and 100."""
    return run_reports.sweep_iteration_limits(
        read_table(spark, data_dir, "web_links"), (3, 100)
    )


ITERATION_LIMIT_GUARD_SQL = f"""
SELECT *, last_new_pairs = 0 AS converged,
       if(converged, (SELECT n_components FROM {sql.component_summary('web_links')}), NULL) AS n_components
FROM (
    SELECT max_iterations, max(iteration) AS iterations,
           max_by(new_pairs, iteration) AS last_new_pairs
    FROM (VALUES (3::BIGINT), (100)) limits(max_iterations)
    JOIN {sql.trace('web_links')} ON iteration <= max_iterations
    GROUP BY ALL
)
"""


def resume_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the links, stopping after two iterations and resuming from checkpoint files alone."""
    folder = output_folder(spark, "resumable-labels")
    paths = f"{folder}/progress", f"{folder}/labels"
    with suppress(NotConverged):
        label_with_checkpoints(
            read_table(spark, data_dir, "web_links"), *paths, max_iterations=2
        )
    return label_with_checkpoints(read_table(spark, data_dir, "web_links"), *paths)


RESUME_COMPONENTS_SQL = f"SELECT * FROM {sql.labels('web_links')}"


def logged_component_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label three graphs in one run, interrupting and resuming the last, and report on each."""
    folder = output_folder(spark, "runs")
    table_names = ("web_links", "alias_pairs", "chain_links")
    graphs = {name: read_table(spark, data_dir, name) for name in table_names}

    def interrupt_last_graph(graph_name: str, level: int) -> None:
        if graph_name == table_names[-1]:
            raise InterruptedError(f"paused after level {level} of {graph_name}")

    with suppress(InterruptedError):
        label_graphs(spark, graphs, folder, "crawl", interrupt_last_graph)
    return label_graphs(spark, graphs, folder, "crawl")
