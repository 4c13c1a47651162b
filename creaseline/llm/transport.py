"""Minimum-cost flow from sources to sinks, for uniform and arbitrary edge costs."""

from collections.abc import Sequence
from itertools import zip_longest

import numpy as np


def uniform_cost_flow(
    supply: Sequence[int], capacity: Sequence[int]
) -> list[dict[int, int]]:
    """Return `{sink: amount}` per source, where edge i -> i is free and all others cost the same.

    With uniform costs, all paid edges can be modelled as one hub. The shortest paths are then the
    free edges, followed by any path from a surplus through the hub to spare capacity. Runs in
    linear time.
    """
    _validate_capacity(supply, capacity)
    retained = [min(pair) for pair in zip_longest(supply, capacity, fillvalue=0)]
    residual = [limit - local_flow for limit, local_flow in zip(capacity, retained)]
    sink = 0
    flows = []
    for source, (amount, local_flow) in enumerate(zip(supply, retained)):
        flows.append({source: local_flow} if local_flow else {})
        surplus = amount - local_flow
        while surplus:
            if edge_flow := min(surplus, residual[sink]):
                flows[source][sink] = edge_flow
                surplus, residual[sink] = (
                    surplus - edge_flow,
                    residual[sink] - edge_flow,
                )
            else:
                sink += 1
    return flows


def min_cost_flow(
    supply: Sequence[int], capacity: Sequence[int], cost: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow of all supply from sources (rows) to sinks (columns).

    `cost` holds the integer unit cost of each edge. Uses successive shortest paths, whose running
    time grows with the cube of the number of sources and sinks, and not with the amounts.
    """
    _validate_capacity(supply, capacity)
    excess = np.array(supply, np.int64)
    residual = np.array(capacity, np.int64)
    flow = np.zeros((len(excess), len(residual)), np.int64)
    while excess.any():
        sources, sinks = _find_augmenting_path(flow, cost, excess > 0, residual > 0)
        # Every source but the last reroutes flow it had sent to the next sink on the path.
        reverse_edges = sources[:-1], sinks[1:]
        bottleneck = min(excess[sources[-1]], residual[sinks[0]], *flow[reverse_edges])
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        excess[sources[-1]] -= bottleneck
        residual[sinks[0]] -= bottleneck
    return flow


def _validate_capacity(supply: Sequence[int], capacity: Sequence[int]) -> None:
    if min(capacity, default=0) < 0 or sum(supply) > sum(capacity):
        raise ValueError(f"The {len(capacity)} capacities cannot hold {sum(supply)}.")


def _find_augmenting_path(
    flow: np.ndarray, cost: np.ndarray, has_supply: np.ndarray, has_capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Bellman-Ford on the residual graph and return the path backwards from its final sink."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    source_pred = np.full(len(has_supply), -1)
    sink_pred = np.full(len(has_capacity), -1)
    while _relax(sink_dist, sink_pred, (source_dist[:, None] + cost).T):
        _relax(source_dist, source_pred, np.where(flow > 0, sink_dist - cost, np.inf))

    sources, sinks = [], []
    sink = np.where(has_capacity, sink_dist, np.inf).argmin()
    while sink >= 0:
        sinks.append(sink)
        sources.append(sink_pred[sink])
        sink = source_pred[sources[-1]]
    return np.array(sources), np.array(sinks)


def _relax(
    distances: np.ndarray, predecessors: np.ndarray, candidates: np.ndarray
) -> bool:
    """Relax each node in place from its row of candidate distances. Return True if any improved."""
    best = candidates.min(axis=1)
    is_shorter = best < distances
    distances[is_shorter], predecessors[is_shorter] = best[is_shorter], candidates[
        is_shorter
    ].argmin(axis=1)
    return bool(is_shorter.any())
