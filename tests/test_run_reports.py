"""Tests for sweeping over multiple iteration limits."""

from skerry.jobs.run_reports import sweep_iteration_limits
from tests import brute_force
from tests.helpers import edge_table, path


def test_sweep_reuses_iterations_from_lower_limits(spark, caplog):
    edges = path(range(9))
    trace = brute_force.trace(edges)
    with caplog.at_level("INFO", "skerry"):
        actual = sweep_iteration_limits(
            edge_table(spark, edges), (100, 2, 50)
        ).collect()
    converged = (len(trace), 0, True, 1)
    not_converged = (2, trace[1][1], False, None)
    assert list(map(tuple, actual)) == [
        (100, *converged),
        (2, *not_converged),
        (50, *converged),
    ]
    assert len(caplog.records) == len(trace)
