"""Checkpointed labelling that can be interrupted at any point and resumed by a new application."""

import json
import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, xxhash64

from skerry.functions.ends import is_non_loop_edge
from skerry.operators.components import CONTRACTION
from skerry.operators.contraction import is_top_level, resolve_labels, next_level
from skerry.operators.iteration import Mode
from skerry.operators.labels import with_root_labels
from skerry.operators.propagation import (
    MAX_ITERATIONS,
    IterationStats,
    RunState,
    run_to_convergence,
)
from skerry.plans.scratch import StoredTable
from skerry.sources import folders
from skerry.sources.sinks import validate_disjoint_paths, replace_table

logger = logging.getLogger(__name__)

MANIFEST = "_manifest.json"


class CheckpointMismatchError(ValueError):
    """Raised when a checkpoint was written for a different input."""


def label_with_checkpoints(
    edges: DataFrame,
    checkpoint_path: str,
    output_path: str,
    mode: Mode | str = Mode.PLAIN,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Label a graph, checkpointing each step to ``checkpoint_path`` and resuming from the latest.

    ``mode`` is a propagation mode, whose steps are iterations, or ``"contraction"``, whose steps
    are levels. The labels, including roots, appear at ``output_path`` only once they are complete.
    Propagation raises ``NotConverged`` on reaching ``max_iterations``, counted across all
    attempts, and can be resumed with a higher limit.
    """
    validate_disjoint_paths(edges.sparkSession, checkpoint_path, output_path)
    if mode == CONTRACTION:
        return replace_table(
            contract_with_checkpoints(edges, checkpoint_path), output_path
        )
    mode, checkpoints = Mode(mode), CheckpointStore(edges, checkpoint_path, "iteration")

    def advance(state: RunState) -> RunState:
        state = state.advance(mode, checkpoints.new_folder(len(state.trace) + 1))
        checkpoints.seal(state.pairs, trace=state.trace)
        return state

    if restored := checkpoints.latest():
        (pairs,) = restored.values()
        start_state = RunState(
            pairs, tuple(IterationStats(*entry) for entry in pairs.metrics["trace"])
        )
    else:
        start_state = RunState.initial(edges)
    logger.info("starting after iteration %d", len(start_state.trace))
    return replace_table(
        with_root_labels(
            run_to_convergence(start_state, advance, max_iterations).stars
        ),
        output_path,
    )


def contract_with_checkpoints(
    edges: DataFrame,
    checkpoint_path: str,
    on_checkpoint: Callable[[int], None] = lambda level: None,
) -> DataFrame:
    """Compute ``(node, component)`` by contraction, checkpointing levels to ``checkpoint_path``."""
    checkpoints = CheckpointStore(edges, checkpoint_path, "level")
    restored = checkpoints.latest()
    checkpoint_names = list(restored)
    levels = list(restored.values())
    logger.info("starting after level %d", len(levels))
    while not (levels and is_top_level(levels[-1])):
        level = next_level(
            edges, levels, folder=checkpoints.new_folder(len(levels) + 1)
        )
        checkpoint_names.append(
            checkpoints.seal(level, builds_on=tuple(checkpoint_names))
        )
        # Unset the folder to skip cleanup, so the checkpoint survives interrupted label resolution.
        levels.append(replace(level, folder=None))
        on_checkpoint(len(levels))
    return resolve_labels(levels).frame


class CheckpointStore:
    """Checkpoints for a run on one input: a directory per step, with its table and a manifest.

    The manifest is written last and lists the data files, so incomplete checkpoints are detected
    and skipped. Every attempt writes under a new name.
    """

    def __init__(self, edges: DataFrame, path: str, step: str):
        self.spark = edges.sparkSession
        self.path = path.rstrip("/")
        self.step = step
        self.fingerprint = _fingerprint(edges)

    def new_folder(self, step_number: int) -> folders.ManagedFolder:
        """Return a new checkpoint directory for a step's table."""
        return folders.ManagedFolder(
            self.spark, self.path, f"{self.step}-{step_number:06d}"
        )

    def seal(
        self, table: StoredTable, builds_on: tuple[str, ...] = (), **metrics
    ) -> str:
        """Commit a checkpoint by writing its manifest, and return the checkpoint name.

        ``builds_on`` lists the earlier checkpoints required to restore this one.
        """
        manifest = {
            "input": self.fingerprint,
            "builds_on": builds_on,
            "rows": table.rows,
            "size": table.size,
            "metrics": table.metrics | metrics,
            "files": folders.children(self.spark, table.folder.path),
        }
        folders.write_text(
            self.spark, f"{table.folder.path}/{MANIFEST}", json.dumps(manifest)
        )
        return table.folder.path.rpartition("/")[2]

    def latest(self) -> dict[str, StoredTable]:
        """Load the latest valid checkpoint and its dependencies, keyed by name.

        Dependencies come first. The result is empty if there is no valid checkpoint.
        """
        for name in reversed(folders.children(self.spark, self.path)):
            if not name.startswith(f"{self.step}-") or not (
                latest_manifest := self._manifest(name)
            ):
                continue
            chain = {
                dependency: self._manifest(dependency)
                for dependency in latest_manifest["builds_on"]
            }
            if all(chain.values()):
                chain[name] = latest_manifest
                return {
                    checkpoint: self._table(checkpoint, manifest)
                    for checkpoint, manifest in chain.items()
                }
        return {}

    def _table(self, name: str, manifest: dict) -> StoredTable:
        df = self.spark.read.parquet(f"{self.path}/{name}")
        return StoredTable(df, manifest["rows"], manifest["size"], manifest["metrics"])

    def _manifest(self, name: str) -> dict | None:
        folder = f"{self.path}/{name}"
        manifest = self._complete_manifest(folder)
        if manifest is None:
            logger.warning("passing over the incomplete save %s", folder)
        elif manifest["input"] != self.fingerprint:
            raise CheckpointMismatchError(f"{folder} was saved for another input")
        return manifest

    def _complete_manifest(self, folder: str) -> dict | None:
        existing_files = set(folders.children(self.spark, folder))
        if MANIFEST not in existing_files:
            return None
        try:
            manifest = json.loads(folders.read_text(self.spark, f"{folder}/{MANIFEST}"))
        except ValueError:
            return None
        return manifest if existing_files.issuperset(manifest["files"]) else None


def _fingerprint(edges: DataFrame) -> str:
    """Fingerprint the edges in a single scan, independent of row order and edge direction."""
    edge_hash = xxhash64(greatest("src", "dst"), least("src", "dst")).cast(
        "decimal(28, 0)"
    )
    n_rows, checksum = (
        edges.filter(is_non_loop_edge()).agg(count("*"), F.sum(edge_hash)).first()
    )
    return f"{edges.schema['src'].dataType.simpleString()}/{n_rows}/{checksum}"
