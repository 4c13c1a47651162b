"""Minimum-cost path through a sequence of steps, in space linear in the number of steps.

Each step lists its allowed state transitions. Forward and backward costs are combined to choose
the best state at the midpoint, then both halves are solved recursively (Hirschberg, "A Linear Space
Algorithm for Computing Maximal Common Subsequences", 1975). Ties go to the path with the
lexicographically smallest labels.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition within a step. Transitions from the same state have distinct labels."""

    source: int
    target: int
    cost: int
    label: str | int


Step = Sequence[Transition]


def forward(steps: Sequence[Step], start: int) -> list[Transition]:
    """Return the best path to each reachable state, collapsed into a single transition.

    Each label is the lexicographic rank of that path's labels among the returned paths, so the
    result can replace `steps` as a single step.
    """
    frontier = {start: (0, 0)}
    for transitions in steps:
        best = {}
        for source, target, cost, label in transitions:
            if source in frontier:
                path_cost, rank = frontier[source]
                candidate = path_cost + cost, rank, label
                best[target] = min(candidate, best.get(target, candidate))
        sorted_states = sorted(best, key=lambda state: best[state][1:])
        frontier = {
            state: (best[state][0], rank) for rank, state in enumerate(sorted_states)
        }
    return [Transition(start, state, *path) for state, path in frontier.items()]


def compute_backward_costs(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Return the minimum cost to `end` from each state that can reach it through `steps`."""
    costs = {end: 0}
    for transitions in reversed(steps):
        source_costs = {}
        for source, target, cost, _ in transitions:
            if target in costs:
                candidate = cost + costs[target]
                source_costs[source] = min(
                    candidate, source_costs.get(source, candidate)
                )
        costs = source_costs
    return costs


def find_min_cost_path(
    steps: Sequence[Step], start: int, end: int
) -> Iterator[Transition]:
    """Yield one transition per step. `steps` must be non-empty and connect `start` to `end`."""
    if len(steps) == 1:
        yield min(
            edge for edge in steps[0] if (edge.source, edge.target) == (start, end)
        )
        return
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    backward_costs = compute_backward_costs(right, end)
    _, _, mid_state = min(
        (edge.cost + backward_costs[edge.target], edge.label, edge.target)
        for edge in forward(left, start)
        if edge.target in backward_costs
    )
    yield from find_min_cost_path(left, start, mid_state)
    yield from find_min_cost_path(right, mid_state, end)
