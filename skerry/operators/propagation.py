"""Connected components by minimum label propagation, with per-iteration statistics.

A run converges when an iteration emits no neighbour pairs. The pairs then form star graphs centred
on the roots. On long paths with increasing ids, the pair table grows quadratically with path length
before it shrinks; :mod:`skerry.operators.contraction` avoids this worst case.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from skerry.operators.edges import simple_edges
from skerry.operators.iteration import Mode, step_with_counts
from skerry.plans.scratch import StoredTable, store
from skerry.sources.folders import ManagedFolder
from skerry.sources.tables import literal_table

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 100


class IterationStats(NamedTuple):
    """Counts of emitted neighbour pairs and distinct output pairs for one iteration."""

    number: int
    new_pairs: int
    n_pairs: int


class NotConverged(RuntimeError):
    """Raised when the iteration limit is reached. Includes the trace but no labels."""

    def __init__(self, trace: Sequence[IterationStats]):
        self.trace = tuple(trace)
        last = self.trace[-1]
        super().__init__(
            f"iteration {last.number} still emitted {last.new_pairs} new pairs"
        )


@dataclass(frozen=True)
class PropagationResult:
    """Result of a converged run. ``labels`` has one row per non-root node."""

    labels: DataFrame
    trace: tuple[IterationStats, ...]

    @property
    def iterations(self) -> int:
        """The number of iterations, including the last, which only confirms convergence."""
        return len(self.trace)

    def trace_table(self) -> DataFrame:
        """Return ``(iteration, new_pairs, n_pairs)`` for every iteration."""
        schema = "iteration bigint, new_pairs bigint, n_pairs bigint"
        return literal_table(self.labels.sparkSession, self.trace, schema)


@dataclass(frozen=True)
class RunState:
    """The materialized pair table after the iterations recorded in ``trace``."""

    pairs: StoredTable
    trace: tuple[IterationStats, ...] = ()

    @classmethod
    def initial(cls, edges: DataFrame) -> "RunState":
        """Create the initial state from the simple graph of ``edges``."""
        return cls(store(_sort_for_compression(simple_edges(edges))))

    @property
    def converged(self) -> bool:
        """Whether the last iteration emitted no neighbour pairs."""
        return bool(self.trace) and self.trace[-1].new_pairs == 0

    @property
    def stars(self) -> DataFrame:
        """The pairs as ``(node, component)``. These are valid labels only after convergence."""
        return self.pairs.frame.select("src", "dst").toDF("node", "component")

    def advance(self, mode: Mode, folder: ManagedFolder | None = None) -> "RunState":
        """Run one iteration, writing its pairs to ``folder`` or to scratch space."""
        start_time = time.perf_counter()
        n_new_pairs = zeroifnull(F.sum("new_pairs"))
        pairs = store(
            _sort_for_compression(step_with_counts(self.pairs, mode)),
            folder,
            new_pairs=n_new_pairs,
        )
        stats = IterationStats(
            len(self.trace) + 1, pairs.metrics["new_pairs"], pairs.rows
        )
        elapsed = time.perf_counter() - start_time
        logger.info(
            "%s iteration %d: %d new pairs, %d rows, %.1f s",
            mode.value,
            *stats,
            elapsed,
        )
        return RunState(pairs, (*self.trace, stats))


StepFunction = Callable[[RunState], RunState]


def propagate(
    edges: DataFrame,
    mode: Mode | str = Mode.PLAIN,
    max_iterations: int = MAX_ITERATIONS,
) -> PropagationResult:
    """Propagate labels over an edge table until convergence, or raise :class:`NotConverged`."""
    step_fn = partial(RunState.advance, mode=Mode(mode))
    final_state = run_to_convergence(RunState.initial(edges), step_fn, max_iterations)
    return PropagationResult(final_state.stars, final_state.trace)


def run_to_convergence(
    state: RunState, step_fn: StepFunction, max_iterations: int
) -> RunState:
    """Iterate from ``state`` until convergence, discarding each state once the next is stored."""
    if max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    while not state.converged:
        if len(state.trace) >= max_iterations:
            raise NotConverged(state.trace)
        previous, state = state, step_fn(state)
        previous.pairs.discard()
    return state


def _sort_for_compression(pairs: DataFrame) -> DataFrame:
    """Sort each partition by ``dst`` for better compression on disk and in the next shuffle."""
    return pairs.sortWithinPartitions("dst", "src")
