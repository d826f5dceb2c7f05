"""The auction algorithm for shortest paths (Bertsekas, 1991) on a lattice with integer costs.

A lattice is a list of layers. A layer lists each state's outgoing arcs into the next layer, most preferred
first. A node's price never exceeds the cost of any outgoing arc plus the price of that arc's target. An arc where
the two are equal is *tight*, and a path of tight arcs is a shortest path.
"""

import math
from collections.abc import Sequence

# The first two elements of an arc are its target state and its cost.
Layer = Sequence[Sequence[Sequence]]
Prices = list[list[float]]


def _initial_prices(layers: Sequence[Layer], destination: int) -> Prices:
    """Compute lower bounds from each layer's cheapest arc. Nodes that cannot reach the destination get infinity."""
    states = range(len(layers[0]))
    prices = [[0 if state == destination else math.inf for state in states]]
    for layer in reversed(layers):
        costs = [
            min((arc[1] + prices[-1][arc[0]] for arc in arcs), default=math.inf)
            for arcs in layer
        ]
        prices.append([min(costs) if cost < math.inf else cost for cost in costs])
    return prices[::-1]


def converged_prices(layers: Sequence[Layer], origin: int, destination: int) -> Prices:
    """Raise prices until a path of tight arcs connects the origin to the destination, if it is reachable.

    The path is extended along the first tight arc of its last node. If there is none, that node's price is raised
    to the minimum of arc cost plus target price, and the path is contracted.
    """
    prices = _initial_prices(layers, destination)
    path = [origin]
    while len(path) <= len(layers) and prices[0][origin] < math.inf:
        depth, state = len(path) - 1, path[-1]
        arcs, next_prices = layers[depth][state], prices[depth + 1]
        costs = [arc[1] + next_prices[arc[0]] for arc in arcs]
        min_cost = min(costs)
        if min_cost == prices[depth][state]:
            path.append(arcs[costs.index(min_cost)][0])
        else:
            prices[depth][state] = min_cost
            del path[max(depth, 1) :]
    return prices


def shortest_path(
    layers: Sequence[Layer], origin: int, destination: int
) -> list[tuple[int, Sequence]]:
    """Return the most preferred shortest path as one ``(rank, arc)`` per layer, or an empty list if none exists.

    Prices are lower bounds that are exact along the final path, so a non-tight arc there cannot be on a shortest
    path. Following the first tight arc at every node therefore gives the lexicographically smallest one.
    """
    prices, state, path = converged_prices(layers, origin, destination), origin, []
    if prices[0][origin] < math.inf:
        for layer, layer_prices, next_prices in zip(layers, prices, prices[1:]):
            tight_arcs = (
                (rank, arc)
                for rank, arc in enumerate(layer[state])
                if arc[1] + next_prices[arc[0]] == layer_prices[state]
            )
            path.append(next(tight_arcs))
            state = path[-1][1][0]
    return path


def merged(layers: Sequence[Layer]) -> Layer:
    """Merge layers into one, with an arc for the shortest path between each pair of states, in preference order."""
    states = range(len(layers[0]))
    paths_by_origin = (
        sorted(filter(None, (shortest_path(layers, origin, end) for end in states)))
        for origin in states
    )
    return [
        [[path[-1][1][0], sum(arc[1] for _, arc in path)] for path in paths]
        for paths in paths_by_origin
    ]
