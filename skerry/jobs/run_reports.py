"""Report iteration counts, component statistics and elapsed time for labelling runs."""

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.loading import read_edges
from skerry.operators.components import CONTRACTION
from skerry.operators.contraction import contract
from skerry.operators.iteration import Mode
from skerry.operators.propagation import (
    MAX_ITERATIONS,
    NotConverged,
    RunState,
    run_to_convergence,
    propagate,
)
from skerry.operators.reports import summarize
from skerry.plans.scratch import scratch_scope
from skerry.sources.edge_files import WITH_HEADERS, EdgeFormat
from skerry.sources.tables import literal_table

_REPORT_SCHEMA = (
    "iterations bigint, n_components bigint, largest bigint, seconds double"
)


class RunReport(NamedTuple):
    """Metrics for one run. ``seconds`` is the elapsed time from raw edges to final counts."""

    iterations: int
    n_components: int
    largest: int
    seconds: float

    def __str__(self) -> str:
        return (
            f"iterations: {self.iterations}\n"
            f"components: {self.n_components}\n"
            f"largest:    {self.largest} nodes\n"
            f"elapsed:    {self.seconds:.2f} s"
        )


def run_timed_labelling(
    edges: DataFrame, mode: Mode | str, max_iterations: int = MAX_ITERATIONS
) -> RunReport:
    """Label a graph and return run metrics. For ``"contraction"``, levels count as iterations."""
    start_time = time.perf_counter()
    with scratch_scope(edges.sparkSession):
        if mode == CONTRACTION:
            label_table = contract(edges)
            labels, iterations = label_table.frame, label_table.metrics["levels"]
        else:
            run = propagate(edges, mode, max_iterations)
            labels, iterations = run.labels, run.iterations
        n_components, largest = summarize(labels).first()
    return RunReport(
        iterations, n_components, largest, time.perf_counter() - start_time
    )


def report_edge_files(
    spark: SparkSession,
    input_path: str,
    mode: Mode | str = Mode.PLAIN,
    edge_format: EdgeFormat = WITH_HEADERS,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Print the :class:`RunReport` for the graph in text files, and return it as one row."""
    with scratch_scope(spark):
        edges = read_edges(
            spark, input_path, edge_format, quarantine_path, strict=strict
        )
        report = run_timed_labelling(edges, mode, max_iterations)
    print(report)
    return literal_table(spark, [report], _REPORT_SCHEMA)


def compare_modes(edges: DataFrame) -> DataFrame:
    """Return one :class:`RunReport` row per ``variant``. Runs share no cached or stored results."""
    rows = [(mode.value, *run_timed_labelling(edges, mode)) for mode in Mode]
    return literal_table(edges.sparkSession, rows, f"variant string, {_REPORT_SCHEMA}")


def sweep_iteration_limits(
    edges: DataFrame, limits: Sequence[int], mode: Mode | str = Mode.PLAIN
) -> DataFrame:
    """Report convergence at each iteration limit. ``n_components`` is null if not converged.

    Iterations do not depend on the limit, so each run resumes from the next lower limit's state.
    """
    results_by_limit = {}
    with scratch_scope(edges.sparkSession):
        latest_state = RunState.initial(edges)

        def advance(state: RunState) -> RunState:
            nonlocal latest_state
            latest_state = state.advance(Mode(mode))
            return latest_state

        for limit in sorted(set(limits)):
            try:
                run = run_to_convergence(latest_state, advance, limit)
            except NotConverged as error:
                last_stats, n_components = error.trace[-1], None
            else:
                last_stats, n_components = (
                    run.trace[-1],
                    summarize(run.stars).first().n_components,
                )
            results_by_limit[limit] = (
                last_stats.number,
                last_stats.new_pairs,
                last_stats.new_pairs == 0,
                n_components,
            )
    rows = [(limit, *results_by_limit[limit]) for limit in limits]
    schema = (
        "max_iterations bigint, iterations bigint, last_new_pairs bigint, "
        "converged boolean, n_components bigint"
    )
    return literal_table(edges.sparkSession, rows, schema)
