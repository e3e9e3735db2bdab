"""Label multiple graphs in one unattended run and record the run history."""

import re
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skerry.jobs.resumable import contract_with_checkpoints
from skerry.operators.reports import summarize
from skerry.plans.scratch import scratch_scope
from skerry.sources import folders
from skerry.sources.sinks import publish_once, read_published, replace_table
from skerry.sources.tables import literal_table

_REPORT_SCHEMA = "n_nodes bigint, n_components bigint, largest bigint, seconds double"


def label_graphs(
    spark: SparkSession,
    graphs: Mapping[str, DataFrame],
    base_dir: str,
    run_name: str,
    on_checkpoint: Callable[[str, int], None] = lambda graph, level: None,
) -> DataFrame:
    """Write each graph's labels to ``labels/<graph>`` and return this run's history rows.

    Restarting with the same ``run_name`` skips graphs already in the history and resumes the next
    from its last checkpointed level. ``seconds`` covers only the attempt that completed a graph.
    ``on_checkpoint`` is called after each level is checkpointed and may raise to pause the run.
    """
    for name in (run_name, *graphs):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"{name!r} cannot name a folder")
    for graph, edges in graphs.items():
        partition_path = f"{base_dir}/history/run={run_name}/graph={graph}"
        if folders.exists(spark, partition_path):
            continue
        start_time = time.perf_counter()
        with scratch_scope(spark):
            checkpoint_path = f"{base_dir}/progress/{run_name}/{graph}"
            labels = contract_with_checkpoints(
                edges, checkpoint_path, partial(on_checkpoint, graph)
            )
            labels = replace_table(labels, f"{base_dir}/labels/{graph}")
        report = (
            labels.count(),
            *summarize(labels).first(),
            time.perf_counter() - start_time,
        )
        print(
            "{}: {} nodes, {} components, largest {} nodes, {:.2f} s".format(
                graph, *report
            )
        )
        publish_once(literal_table(spark, [report], _REPORT_SCHEMA), partition_path)
    return read_run_history(spark, base_dir).filter(col("run") == run_name).drop("run")


def read_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``(run, graph, n_nodes, n_components, largest, seconds)`` for runs in ``base_dir``."""
    return read_published(
        spark, f"{base_dir}/history", f"run string, graph string, {_REPORT_SCHEMA}"
    )
