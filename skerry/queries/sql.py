"""Shared subqueries for the SQL definitions. Each helper takes and returns a table expression."""


def simple_edges(edges: str) -> str:
    """Select the distinct undirected edges, normalized so that ``src > dst``."""
    return f"""(
    SELECT DISTINCT greatest(src, dst) AS src, least(src, dst) AS dst FROM {edges} WHERE src <> dst
)"""


def symmetric_edges(edges: str) -> str:
    """Select both directions of every edge with non-null endpoints."""
    return f"""(
    SELECT unnest([src, dst]) AS src, unnest([dst, src]) AS dst
    FROM {edges} WHERE src IS NOT NULL AND dst IS NOT NULL
)"""


def grouped_labels(edges: str, group_expr: str) -> str:
    """Select ``(grp, node, component)`` by propagating minimum labels until convergence."""
    return f"""(
    WITH RECURSIVE arcs AS MATERIALIZED (
        SELECT DISTINCT {group_expr} AS grp, unnest([src, dst]) AS src, unnest([dst, src]) AS dst
        FROM {edges} WHERE src <> dst
    ), spread(grp, node, component) USING KEY (grp, node) AS (
        SELECT DISTINCT grp, src, src FROM arcs
        UNION ALL
        SELECT grp, node, offer
        FROM (
            SELECT arcs.grp, dst AS node, min(component) AS offer
            FROM spread JOIN arcs ON arcs.grp = spread.grp AND src = spread.node
            GROUP BY arcs.grp, dst
        )
        JOIN recurring.spread held USING (grp, node)
        WHERE offer < held.component
    )
    SELECT * FROM spread
)"""


def labels(edges: str) -> str:
    """Select ``(node, component)`` labels, including rows for root nodes."""
    return f"(SELECT node, component FROM {grouped_labels(edges, '0')})"


def sizes(edges: str) -> str:
    """Select component sizes as ``(component, n_nodes)``."""
    return f"(SELECT component, count(*) AS n_nodes FROM {labels(edges)} GROUP BY ALL)"


def component_summary(edges: str) -> str:
    """Select the component count and maximum size as one ``(n_components, largest)`` row."""
    return f"""(
    SELECT count(*) AS n_components, coalesce(max(n_nodes), 0) AS largest FROM {sizes(edges)}
)"""


def trace(edges: str) -> str:
    """Trace minimum label propagation on full adjacency lists as ``(iteration, new_pairs, n_pairs)``."""
    return f"""(
    WITH RECURSIVE pairs(iteration, src, dst, times_new) AS (
        SELECT 0::BIGINT, src, dst, 1::BIGINT FROM {simple_edges(edges)}
        UNION ALL
        SELECT iteration + 1, if(neighbor = smallest, node, neighbor), smallest,
               count(*) FILTER (neighbor <> smallest)
        FROM (
            SELECT iteration, node, min(other) AS smallest, unnest(list(other)) AS neighbor
            FROM (
                SELECT iteration, unnest([src, dst]) AS node, unnest([dst, src]) AS other
                FROM pairs WHERE (SELECT sum(times_new) FROM pairs) > 0
            )
            GROUP BY iteration, node
        )
        WHERE smallest < node
        GROUP BY ALL
    )
    SELECT iteration, sum(times_new)::BIGINT AS new_pairs, count(*) AS n_pairs
    FROM pairs WHERE iteration > 0 GROUP BY ALL
    UNION ALL
    SELECT 1, 0, 0 WHERE NOT EXISTS (FROM pairs)
)"""


def parsed_lines(
    table: str, comment_predicate: str, id_pattern: str, id_type: str
) -> str:
    """Select lines with ``is_comment``, ``is_edge`` and endpoints extracted by ``id_pattern``."""
    return f"""(
    SELECT *, NOT is_comment AND src IS NOT NULL AND dst IS NOT NULL AS is_edge
    FROM (
        SELECT *, {comment_predicate} AS is_comment, string_split(line, chr(9)) AS fields,
               try_cast(regexp_extract(fields[1], '{id_pattern}', 1) AS {id_type}) AS src,
               try_cast(regexp_extract(fields[2], '{id_pattern}', 1) AS {id_type}) AS dst
        FROM {table}
    )
)"""


PARSED_LINES = parsed_lines(
    "edge_lines", "contains(line, '#')", "^ *([+-]?[0-9]+) *$", "BIGINT"
)
FILE_EDGES = f"(SELECT file_name, src, dst FROM {PARSED_LINES} WHERE is_edge)"

ADDED_EDGES = """(
    SELECT *, make_timestamp(epoch_us(event_time))::DATE AS event_day,
           make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day
    FROM link_feed WHERE op = 'add' AND src <> dst
)"""

LATEST_LINK_CHANGES = """(
    SELECT * FROM link_feed
    WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL AND op IN ('add', 'remove')
    QUALIFY row_number() OVER (
        PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC, op = 'remove' DESC
    ) = 1
)"""


def edges_up_to(day_col: str) -> str:
    """Select ``(day, src, dst)`` for all edges added on or before each date in ``day_col``."""
    return f"""(
    SELECT days.day, src, dst
    FROM (SELECT DISTINCT {day_col} AS day FROM {ADDED_EDGES}) days
    JOIN {ADDED_EDGES} added ON added.{day_col} <= days.day
)"""
