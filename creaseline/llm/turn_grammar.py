"""The grammar of valid role sequences in a conversation, and the edit costs of repairing one.

Role initials must match `(s?(ua)+)?`: either an empty conversation, or an optional system turn
followed by user/assistant pairs. A four-state automaton recognises this language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

from creaseline.llm.hirschberg import Transition, Step

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
VALID_ROLE_PAIRS = ("su", "ua", "au")

EMPTY, BRIEFED, ASKED, ANSWERED = STATES = range(4)
_NEXT_STATE = {
    (EMPTY, "s"): BRIEFED,
    (EMPTY, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit (keeping is free), and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def of(self, edit: str, fault: str | None = None) -> int:
        """Return the cost of applying `edit` to a turn with the given fault."""
        base_cost = {
            KEEP: 0,
            REROLE: self.rerole,
            DELETE: self.delete,
            INSERT: self.insert,
        }[edit]
        return base_cost + self.truncated * (fault == TRUNCATED and edit != DELETE)


def due_role(state: int) -> str:
    """Return the role expected of an inserted or relabelled turn in this state."""
    return "assistant" if state == ASKED else "user"


def state_after_expected_role(state: int) -> int:
    """Return the next state after an inserted or relabelled turn."""
    return _NEXT_STATE[state, due_role(state)[0]]


@cache
def turn_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Return the transitions for one turn, each labelled with its insertions and then its edit."""
    transitions = []
    for source, state, cost, insertions in _insertions(costs):
        targets = {DELETE: state}
        if fault not in (BLANK, DUPLICATE):
            targets |= {
                KEEP: _NEXT_STATE.get((state, initial)),
                REROLE: state_after_expected_role(state),
            }
        for edit, target in targets.items():
            if target is not None:
                transitions.append(
                    Transition(
                        source, target, cost + costs.of(edit, fault), insertions + edit
                    )
                )
    return _best_moves_per_state_pair(transitions)


@cache
def closing_step(costs: EditCosts) -> Step:
    """Return the insertion transitions that complete a conversation. All target `EMPTY`."""
    accepting = (
        transition
        for transition in _insertions(costs)
        if transition.target in (EMPTY, ANSWERED)
    )
    return _best_moves_per_state_pair(
        [transition._replace(target=EMPTY) for transition in accepting]
    )


def _insertions(costs: EditCosts) -> Iterator[Transition]:
    """Yield transitions inserting 0, 1 or 2 turns from each state. A third would form a cycle."""
    for source in STATES:
        state = source
        for count in range(3):
            yield Transition(source, state, count * costs.insert, count * INSERT)
            state = state_after_expected_role(state)


def _best_moves_per_state_pair(transitions: list[Transition]) -> Step:
    return tuple(
        {
            transition[:2]: transition
            for transition in sorted(transitions, reverse=True)
        }.values()
    )
