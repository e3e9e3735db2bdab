"""Connected components of large graphs on Apache Spark."""

from skerry.operators.components import connected_components
from skerry.operators.iteration import Mode
from skerry.operators.labels import are_connected, component_sizes, label_vertices
from skerry.operators.propagation import NotConverged, propagate
from skerry.sources.edge_files import (
    HEADERLESS,
    WITH_HEADERS,
    EdgeFormat,
    read_edge_list,
)
from skerry.sources.tables import edges_from_pairs, edges_from_table

__all__ = [
    "HEADERLESS",
    "WITH_HEADERS",
    "EdgeFormat",
    "Mode",
    "NotConverged",
    "are_connected",
    "component_sizes",
    "connected_components",
    "edges_from_pairs",
    "edges_from_table",
    "label_vertices",
    "propagate",
    "read_edge_list",
]
