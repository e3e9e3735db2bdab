"""Brute-force reference implementations of graph algorithms, used to verify the Spark jobs."""

from collections import Counter, defaultdict


def proper(edges) -> list[tuple]:
    return [(a, b) for a, b in edges if a is not None and b is not None and a != b]


def simple_edges(edges) -> set[tuple]:
    return {(max(edge), min(edge)) for edge in proper(edges)}


def successors(edges, directed: bool = False) -> dict:
    adjacency = {node: set() for edge in proper(edges) for node in edge}
    for a, b in proper(edges):
        adjacency[a].add(b)
        if not directed:
            adjacency[b].add(a)
    return adjacency


def distances(graph: dict, start, limit: float = float("inf")) -> dict:
    distance, queue = {start: 0}, [start]
    for node in queue:
        if distance[node] < limit:
            for neighbor in graph.get(node, ()):
                if neighbor not in distance:
                    distance[neighbor] = distance[node] + 1
                    queue.append(neighbor)
    return distance


def labels(edges) -> dict:
    graph, components = successors(edges), {}
    for node in sorted(graph):
        if node not in components:
            components.update(dict.fromkeys(distances(graph, node), node))
    return components


def scc_labels(edges) -> dict:
    graph = successors(edges, directed=True)
    reachable = {node: distances(graph, node) for node in graph}
    return {
        node: min(other for other in reachable[node] if node in reachable[other])
        for node in graph
    }


def neighbor_lists(edges) -> dict:
    adjacency = defaultdict(list)
    for a, b in edges:
        if a is not None and b is not None:
            adjacency[a].append(b)
            adjacency[b].append(a)
    return {node: sorted(neighbors) for node, neighbors in adjacency.items()}


def emitted_pairs(edges) -> tuple[Counter, Counter]:
    """Count the parent pairs and neighbour pairs emitted by one iteration."""
    active = {
        node: neighbors
        for node, neighbors in neighbor_lists(edges).items()
        if neighbors[0] < node
    }
    parent_pairs = Counter((node, neighbors[0]) for node, neighbors in active.items())
    neighbor_pairs = (
        (other, neighbors[0]) for neighbors in active.values() for other in neighbors
    )
    return parent_pairs, Counter(proper(neighbor_pairs))


def trace(edges) -> list[tuple]:
    iteration_stats = []
    while not iteration_stats or iteration_stats[-1][1]:
        parent_pairs, neighbor_pairs = emitted_pairs(simple_edges(edges))
        edges = parent_pairs + neighbor_pairs
        iteration_stats.append(
            (len(iteration_stats) + 1, neighbor_pairs.total(), len(edges))
        )
    return iteration_stats


def run_report(edges) -> tuple[int, int, int]:
    """Return the iteration count, component count and largest component size."""
    sizes = Counter(labels(edges).values())
    return len(trace(edges)), len(sizes), max(sizes.values(), default=0)


def bridges(edges) -> set[tuple]:
    edges = simple_edges(edges)
    return {
        (a, b) for a, b in edges if b not in distances(successors(edges - {(a, b)}), a)
    }


def spanning_forest(pairs) -> list[tuple]:
    """Return the maximum spanning forest of ``(pair_id, src, dst, score)`` rows (Kruskal)."""
    scored_pairs = [pair for pair in pairs if pair[3] is not None]
    forest, graph = [], defaultdict(set)
    for pair in sorted(scored_pairs, key=lambda pair: (-pair[3], pair[0])):
        _, a, b, _ = pair
        if b not in distances(graph, a):
            forest.append(pair)
            graph[a].add(b)
            graph[b].add(a)
    return sorted(forest)


def modularity(edges, community: dict) -> float:
    edges = [edge for edge in simple_edges(edges) if edge[0] in community]
    internal_fraction = sum(community[a] == community[b] for a, b in edges) / len(edges)
    volumes = Counter(community[node] for edge in edges for node in edge)
    return internal_fraction - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def labels_with_sizes(nodes, edges) -> dict:
    """Map each node to its component label and size; isolated nodes are singleton components."""
    components = {node: node for node in nodes} | labels(edges)
    sizes = Counter(components.values())
    return {node: (components[node], sizes[components[node]]) for node in nodes}


def cut_nodes(edges) -> dict:
    components = labels(edges)
    articulation_points = {}
    for removed, label in components.items():
        remaining = [
            node for node in components if components[node] == label and node != removed
        ]
        subcomponents = labels_with_sizes(
            remaining, [edge for edge in edges if removed not in edge]
        )
        sizes = [size for _, size in set(subcomponents.values())]
        if len(sizes) > 1:
            articulation_points[removed] = (label, len(sizes), sum(sizes) - max(sizes))
    return articulation_points


def bow_tie(edges) -> dict:
    graph = successors(edges, directed=True)
    scc = scc_labels(edges)
    wcc = labels(edges)
    reachable = {node: set(distances(graph, node)) for node in graph}
    sizes = Counter(scc.values())
    core = min(sizes, key=lambda label: (-sizes[label], label))
    in_set = {node for node in graph if core in reachable[node]}
    out_set = reachable[core]

    def classify_region(node) -> str:
        n_sides = any(node in reachable[other] for other in in_set) + bool(
            reachable[node] & out_set
        )
        conditions = [
            scc[node] == core,
            node in in_set,
            node in out_set,
            n_sides == 2,
            n_sides == 1,
        ]
        conditions += [wcc[node] == wcc[core], True]
        return "core in out tube tendril attached apart".split()[conditions.index(True)]

    return {node: classify_region(node) for node in graph}


def chain_ends(links) -> dict:
    next_node = {a: b for a, b in sorted(proper(links), reverse=True)}
    resolved = {}
    for node in {node for link in links for node in link} - {None}:
        path = [node]
        while path[-1] in next_node and next_node[path[-1]] not in path:
            path.append(next_node[path[-1]])
        has_cycle = path[-1] in next_node
        target = min(path[path.index(next_node[path[-1]]) :]) if has_cycle else path[-1]
        resolved[node] = (target, path.index(target), has_cycle)
    return resolved


def conflict_free_clusters(pairs, threshold: int) -> dict:
    """Greedily cluster ``(pair_id, src, dst, score, verdict)`` rows, best match first."""
    cannot_link = proper((a, b) for _, a, b, _, verdict in pairs if verdict == 0)
    links = [pair for pair in pairs if pair[4] == 1 or (pair[3] or 0) >= threshold]
    links.sort(
        key=lambda pair: (pair[4] != 1, pair[3] is None, -(pair[3] or 0), pair[0])
    )
    accepted = []
    for _, *link, _, _ in links:
        components = labels([*accepted, link])
        if all(components.get(a, a) != components.get(b, b) for a, b in cannot_link):
            accepted.append(link)
    return labels_with_sizes({node for pair in pairs for node in pair[1:3]}, accepted)
