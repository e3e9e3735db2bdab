"""Queries that cluster mirror pages using candidate pairs scored by a matcher."""

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.publishing import merge_nodes
from skerry.operators import forests, thresholds
from skerry.operators.constraints import separate_conflicts
from skerry.operators.link_model import learned_components
from skerry.plans.scratch import output_folder
from skerry.queries import sql
from skerry.sources.tables import read_table

THRESHOLD = 70
THRESHOLDS = (50, 60, 70, 80, 90)
MAX_CLUSTER_NODES = 20
FEATURES = ("score", "url_sim", "title_sim", "link_overlap", "size_ratio")

_PASSING_PAIRS = f"(SELECT * FROM scored_pairs WHERE score >= {THRESHOLD})"
_NODES = "(SELECT DISTINCT unnest([src, dst]) AS node FROM scored_pairs)"
_THRESHOLD_TABLE = f"(SELECT unnest({list(THRESHOLDS)}) AS threshold)"
_THRESHOLD_EDGES = f"(SELECT * FROM scored_pairs JOIN {_THRESHOLD_TABLE} ON score >= threshold WHERE src <> dst)"
_THRESHOLD_LABELS = f"""(
    SELECT grp AS threshold, node, component, count(*) OVER (PARTITION BY grp, component) AS size
    FROM {sql.grouped_labels(_THRESHOLD_EDGES, 'threshold')}
)"""


def threshold_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page to a cluster using the pairs that score at least 70."""
    return thresholds.threshold_components(
        _read_scored_pairs(spark, data_dir), THRESHOLD
    )


THRESHOLD_COMPONENTS_SQL = f"""
SELECT node, coalesce(component, node) AS component,
       count(*) OVER (PARTITION BY coalesce(component, node)) AS n_nodes
FROM {_NODES} LEFT JOIN {sql.labels(_PASSING_PAIRS)} USING (node)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the clusters merge as the threshold is lowered from 90 to 50."""
    return thresholds.threshold_sweep(_read_scored_pairs(spark, data_dir), THRESHOLDS)


THRESHOLD_SWEEP_SQL = f"""
SELECT threshold,
       (SELECT count(DISTINCT (least(src, dst), greatest(src, dst))) FROM scored_pairs
        WHERE score >= threshold AND src <> dst) AS n_edges,
       count(node) AS n_nodes, count(DISTINCT component) AS n_components,
       coalesce(max(size), 0) AS largest
FROM {_THRESHOLD_TABLE} LEFT JOIN {_THRESHOLD_LABELS} USING (threshold)
GROUP BY threshold
"""


def size_capped_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster at the lowest threshold, then split clusters over 20 pages at higher thresholds."""
    return thresholds.size_capped_components(
        _read_scored_pairs(spark, data_dir), THRESHOLDS, MAX_CLUSTER_NODES
    )


SIZE_CAPPED_COMPONENTS_SQL = f"""
SELECT node, threshold, coalesce(component, node) AS component, coalesce(size, 1) AS n_nodes
FROM (SELECT node, unnest({list(THRESHOLDS)}) AS threshold FROM {_NODES})
LEFT JOIN {_THRESHOLD_LABELS} USING (node, threshold)
WHERE n_nodes <= {MAX_CLUSTER_NODES} OR threshold = {max(THRESHOLDS)}
QUALIFY row_number() OVER (PARTITION BY node ORDER BY threshold) = 1
"""


def conflicting_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters that transitively connect pages with a non-match verdict."""
    return thresholds.conflicting_components(
        _read_scored_pairs(spark, data_dir), THRESHOLD
    )


CONFLICTING_COMPONENTS_SQL = f"""
WITH clusters AS ({THRESHOLD_COMPONENTS_SQL})
SELECT a.component, a.n_nodes, count(*) AS n_conflicts, min(pair_id) AS first_pair
FROM scored_pairs JOIN clusters a ON a.node = src JOIN clusters b ON b.node = dst
WHERE verdict = 0 AND src <> dst AND a.component = b.component
GROUP BY ALL
"""


def tune_link_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each threshold's clusters against the verdicts and flag the best by F1 score."""
    return thresholds.tune_threshold(_read_scored_pairs(spark, data_dir), THRESHOLDS)


TUNE_LINK_THRESHOLD_SQL = f"""
WITH labels AS {_THRESHOLD_LABELS}, outcomes AS (
    SELECT levels.threshold, verdict,
           coalesce(src = dst OR a.component = b.component, false) AS joined
    FROM {_THRESHOLD_TABLE} levels
    LEFT JOIN scored_pairs ON true
    LEFT JOIN labels a ON a.threshold = levels.threshold AND a.node = src
    LEFT JOIN labels b ON b.threshold = levels.threshold AND b.node = dst
), scores AS (
    SELECT threshold, count(*) FILTER (verdict = 1 AND joined) AS true_joins,
           count(*) FILTER (verdict = 0 AND joined) AS false_joins,
           count(*) FILTER (verdict = 1 AND NOT joined) AS missed,
           if(true_joins = 0, 0, 2 * true_joins / (2 * true_joins + false_joins + missed)) AS f1
    FROM outcomes GROUP BY threshold
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS chosen FROM scores
"""


def strongest_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum spanning forest, which preserves the clusters at every score threshold."""
    return forests.maximum_spanning_forest(_read_scored_pairs(spark, data_dir))


def bridge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cluster's bridge edges, the first pairs to review after an incorrect merge."""
    return forests.find_bridges(
        thresholds.edges_at_threshold(_read_scored_pairs(spark, data_dir), THRESHOLD)
    )


def learned_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the verdicts, cluster by its predicted matches and print its test error."""
    result = learned_components(_read_scored_pairs(spark, data_dir), FEATURES)
    print(
        f"the link model contradicts {result.n_wrong} of {result.n_held_out} held-out verdicts"
    )
    return result.pairs


def separate_conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair clusters using the verdicts so that none contains a known non-matching pair."""
    return separate_conflicts(_read_scored_pairs(spark, data_dir), THRESHOLD)


def merge_mirror_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each mirror cluster into a canonical page and write the remapped links."""
    folder = output_folder(spark, "merged")
    scored_pairs = _read_scored_pairs(spark, data_dir)
    matched_pairs = scored_pairs.filter(scored_pairs.score >= THRESHOLD)
    links = read_table(spark, data_dir, "web_links")
    return merge_nodes(links, matched_pairs, f"{folder}/survivors", f"{folder}/links")


MERGE_MIRROR_PAGES_SQL = f"""
WITH survivors AS {sql.labels(_PASSING_PAIRS)}, moved AS (
    SELECT src, dst, coalesce(a.component, src) AS new_src, coalesce(b.component, dst) AS new_dst
    FROM web_links LEFT JOIN survivors a ON a.node = src LEFT JOIN survivors b ON b.node = dst
)
SELECT new_src AS src, new_dst AS dst, count(*) AS n_rows,
       count(*) FILTER (moved.src <> new_src OR moved.dst <> new_dst) AS n_repointed
FROM moved WHERE new_src <> new_dst GROUP BY new_src, new_dst
"""


def _read_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_pairs")
