"""Pure-Python reference implementations of the graph algorithms."""

from collections import Counter, defaultdict


def find_components(edges):
    """Map each node in `edges` to the set of nodes in its connected component."""
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    return components


def page_rank(nodes, weights, iterations):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = defaultdict(float)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes)
            + 0.85 * contributions[node]
            for node in nodes
        }
    return scores
