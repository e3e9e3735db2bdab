"""Connected components of large graphs on Apache Spark."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import iter_modules

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skerry import queries
from skerry.jobs import history, labelling, loading, publishing, run_reports
from skerry.jobs.maintenance import LabelTable, StoredGraph
from skerry.jobs.resumable import label_with_checkpoints
from skerry.operators.components import CONTRACTION, METHODS
from skerry.operators.iteration import Mode
from skerry.operators.propagation import MAX_ITERATIONS, NotConverged
from skerry.operators.reports import summarize
from skerry.sources.edge_files import (
    HEADERLESS,
    WITH_HEADERS,
    watch_lines,
    write_edge_list,
)
from skerry.sources.feed import watch_feed
from skerry.sources.sinks import validate_disjoint_paths, replace_table
from skerry.sources.tables import edges_from_table, read_table
from skerry.streaming.daily import ComponentMerges, DailyComponents
from skerry.streaming.edges import DistinctEdges, EdgeFileLoader, LiveLinks
from skerry.streaming.nodes import LiveComponents, MinNeighbors

FORMATS = {"headers": WITH_HEADERS, "headerless": HEADERLESS}

STREAMS = {
    "edge-files": (EdgeFileLoader, watch_lines),
    "distinct-edges": (DistinctEdges, watch_feed),
    "live-links": (LiveLinks, watch_feed),
    "min-neighbors": (MinNeighbors, watch_feed),
    "components": (LiveComponents, watch_feed),
    "component-merges": (ComponentMerges, watch_feed),
    "daily-components": (DailyComponents, watch_feed),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if the input was refused or the run did not converge."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("skerry").setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.appName("skerry").getOrCreate(), args)
    except (ValueError, TypeError, OSError, AnalysisException, NotConverged) as error:
        print(f"skerry: {error}", file=sys.stderr)
        return 1
    return 0


def label_files(spark: SparkSession, args: Namespace) -> None:
    """Label the graph in edge-list text files."""
    labels = labelling.label_edge_files(
        spark,
        args.input,
        args.output,
        FORMATS[args.format],
        quarantine_path=args.quarantine,
        strict=args.strict,
        method=args.method,
        include_roots=not args.without_roots,
    )
    _print_component_summary(labels)


def label_table(spark: SparkSession, args: Namespace) -> None:
    """Label the graph in two columns of a table."""
    labels = labelling.label_table(
        spark,
        args.input,
        args.src,
        args.dst,
        args.output,
        method=args.method,
        include_roots=not args.without_roots,
    )
    _print_component_summary(labels)


def report(spark: SparkSession, args: Namespace) -> None:
    """Print iterations, components, the largest size and the run time for text files."""
    run_reports.report_edge_files(
        spark,
        args.input,
        args.mode,
        FORMATS[args.format],
        quarantine_path=args.quarantine,
        strict=args.strict,
        max_iterations=args.max_iterations,
    )


def compare_modes(spark: SparkSession, args: Namespace) -> None:
    """Print the reports of plain and sorted mode for text files side by side."""
    edge_format = FORMATS[args.format]
    edges = loading.read_edges(
        spark, args.input, edge_format, args.quarantine, strict=args.strict
    )
    run_reports.compare_modes(edges).show()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load edge-list text files into an edge table."""
    loading.load_edge_files(
        spark,
        args.input,
        args.output,
        FORMATS[args.format],
        quarantine_path=args.quarantine,
        strict=args.strict,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write two columns of a table as edge-list text files."""
    validate_disjoint_paths(spark, args.input, args.output)
    write_edge_list(_read_table_edges(spark, args), args.output)


def resume(spark: SparkSession, args: Namespace) -> None:
    """Label a table's graph, saving progress and going on from any earlier save."""
    validate_disjoint_paths(spark, args.input, args.progress, args.output)
    edges = _read_table_edges(spark, args)
    label_with_checkpoints(
        edges, args.progress, args.output, args.mode, args.max_iterations
    )


def label_graphs(spark: SparkSession, args: Namespace) -> None:
    """Label several tables' graphs in one resumable run, and add their reports to a history."""
    tables = (read_table(spark, args.data_dir, name) for name in args.tables)
    graphs = dict(zip(args.tables, map(edges_from_table, tables)))
    history.label_graphs(spark, graphs, args.folder, args.run_name)


def shard(spark: SparkSession, args: Namespace) -> None:
    """Store a table's graph in balanced shards that cut no component."""
    validate_disjoint_paths(spark, args.input, args.output)
    publishing.write_shards(_read_table_edges(spark, args), args.output, args.shards)


def merge_edges(spark: SparkSession, args: Namespace) -> None:
    """Merge a table's edges into a versioned label table, which is created if need be."""
    LabelTable(spark, args.labels).merge(_read_table_edges(spark, args))


def create_graph(spark: SparkSession, args: Namespace) -> None:
    """Store a table's links and their labels, ready for apply-changes."""
    StoredGraph(spark, args.graph).create(_read_table_edges(spark, args))


def apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of link additions and removals to a stored graph."""
    StoredGraph(spark, args.graph).apply(spark.read.parquet(args.feed), args.batch_name)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    job_class, watch = STREAMS[args.job]
    job = job_class(spark, args.folder)
    source = watch(spark, args.landing)
    if args.every:
        job.start(source, processingTime=args.every).awaitTermination()
        return
    job.catch_up(source)
    if args.finish:
        job.finish()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made analyses on a folder of crawl tables."""
    result = _discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        replace_table(result, args.output)
    else:
        result.show()


def _print_component_summary(labels: DataFrame) -> None:
    n_components, largest = summarize(labels).first()
    print(f"components: {n_components}\nlargest:    {largest} nodes")


def _read_table_edges(spark: SparkSession, args: Namespace) -> DataFrame:
    return edges_from_table(spark.read.parquet(args.input), args.src, args.dst)


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of ``(spark, data_dir)`` in ``skerry.queries``, by name."""
    found = {}
    for module in iter_modules(queries.__path__, prefix=f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_query = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if is_query and not name.startswith("_"):
                found[name] = function
    return found


def _build_parser() -> ArgumentParser:
    files, table, output, labels, modes = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    files.add_argument("input", help="a text file, a glob or a folder of text files")
    files.add_argument("--format", choices=FORMATS, default="headers")
    files.add_argument("--quarantine", help="the table for bad lines")
    files.add_argument(
        "--strict", action="store_true", help="fail if there is a bad line"
    )
    table.add_argument("input", help="a Parquet table")
    table.add_argument(
        "--src", default="src", help="the column with one end of each edge"
    )
    table.add_argument("--dst", default="dst", help="the column with the other end")
    output.add_argument("output", help="where the result goes; a rerun replaces it")
    labels.add_argument("--method", choices=METHODS, default=CONTRACTION)
    labels.add_argument(
        "--without-roots", action="store_true", help="give roots no row"
    )
    modes.add_argument("--mode", choices=METHODS, default=Mode.PLAIN.value)
    modes.add_argument("--max-iterations", type=int, default=MAX_ITERATIONS)

    parser = ArgumentParser(prog="skerry", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        about = run.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(label_files, files, output, labels)
    command(label_table, table, output, labels)
    command(report, files, modes)
    command(compare_modes, files)
    command(load, files, output)
    command(export, table, output)
    command(resume, table, output, modes).add_argument(
        "progress", help="the folder for the saves"
    )
    _add_history_arguments(command(label_graphs))
    command(shard, table, output).add_argument("--shards", type=int, default=16)
    command(merge_edges, table).add_argument("labels", help="the label table's folder")
    command(create_graph, table).add_argument("graph", help="the folder for the graph")
    _add_change_arguments(command(apply_changes))
    _add_stream_arguments(command(stream))
    _add_query_arguments(command(query))
    return parser


def _add_history_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("data_dir", help="the folder of <table>.parquet files")
    parser.add_argument("folder", help="the folder for labels, progress and history")
    parser.add_argument("run_name", help="give it again to go on with a stopped run")
    parser.add_argument("tables", nargs="+", help="the tables, each with src and dst")


def _add_change_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("feed", help="a Parquet table of link changes")
    parser.add_argument("graph", help="the folder that create-graph filled")
    parser.add_argument("batch_name", help="names this batch's part of the quarantine")


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAMS)
    parser.add_argument("landing", help="the folder in which files arrive")
    parser.add_argument("folder", help="the folder for the job's tables and progress")
    ending = parser.add_mutually_exclusive_group()
    ending.add_argument(
        "--every", help="keep running, with a batch per interval like '1 minute'"
    )
    ending.add_argument(
        "--finish", action="store_true", help="the feed is over: close open days"
    )


def _add_query_arguments(parser: ArgumentParser) -> None:
    names = sorted(_discover_queries())
    parser.add_argument(
        "name", choices=names, metavar="name", help="one of %(choices)s"
    )
    parser.add_argument("data_dir", help="the folder of <table>.parquet files")
    parser.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
