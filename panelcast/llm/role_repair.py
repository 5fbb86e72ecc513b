"""Find the minimum-cost edits that make a sequence of chat roles valid.

Valid sequences are defined by a state machine whose state is the role of the last message. Each
turn either starts a new message, possibly relabelled or preceded by empty filler messages, or is
merged into the previous message. The Viterbi algorithm finds the minimum-cost path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

START = "start"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TOOL = "tool"

# The roles that may follow each state. A conversation must end with the assistant.
ALLOWED_NEXT_ROLES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
ROLES = (USER, ASSISTANT, SYSTEM, TOOL)


class EditCosts(NamedTuple):
    """Cost of each edit type. Merging into a message of another role also incurs ``relabel``."""

    merge: int = 1
    insert: int = 2
    relabel: int = 3


class Edit(NamedTuple):
    """The edit for one turn: filler messages inserted before it, its role, and whether to merge it."""

    inserted: tuple[str, ...]
    role: str
    merged: bool
    cost: int


class Transition(NamedTuple):
    """The minimum cost of repairing a segment of turns from state ``entry`` to state ``final``."""

    entry: str
    final: str
    cost: int


def repair_roles(
    roles: Sequence[str | None],
    costs: EditCosts,
    entry: str = START,
    final: str | None = None,
) -> list[Edit]:
    """Return the minimum-cost edits, one per turn, from state ``entry`` to state ``final``.

    If ``final`` is omitted, the conversation ends here and the cost includes the messages from
    ``get_closing_roles``. Unknown or null roles are always relabelled. Ties are broken at the first
    differing turn, in favour of the role listed earlier in ``ROLES``.
    """
    path_costs, backpointers = _run_viterbi(roles, costs, entry)
    state = final or _best_final_state(path_costs, costs)
    edits = []
    for turn_pointers in reversed(backpointers):
        state, edit = turn_pointers[state]
        edits.append(edit)
    return edits[::-1]


def compute_transitions(
    roles: Sequence[str | None], costs: EditCosts
) -> list[Transition]:
    """Return a segment's minimum repair cost for every reachable (entry, final) state pair."""
    return [
        Transition(entry, final, cost)
        for entry in ALLOWED_NEXT_ROLES
        for final, cost in _run_viterbi(roles, costs, entry)[0].items()
    ]


def find_boundary_states(
    segments: Iterable[Sequence[Transition]], costs: EditCosts
) -> list[str]:
    """Return the states before, between and after consecutive segments on a minimum-cost path.

    ``compute_transitions`` lists transitions in tie-break order, so ties resolve as they do in
    ``repair_roles``.
    """
    path_costs, backpointers = {START: 0}, []
    for segment in segments:
        next_costs, entry_states = {}, {}
        for entry, final, cost in (
            t for state in path_costs for t in segment if t.entry == state
        ):
            if final not in next_costs or path_costs[entry] + cost < next_costs[final]:
                next_costs.pop(final, None)
                next_costs[final], entry_states[final] = path_costs[entry] + cost, entry
        path_costs = next_costs
        backpointers.append(entry_states)
    states = [_best_final_state(path_costs, costs)]
    for entry_states in reversed(backpointers):
        states.append(entry_states[states[-1]])
    return states[::-1]


def get_closing_roles(state: str) -> tuple[str, ...]:
    """Return the roles of the empty messages needed to end a conversation from ``state``."""
    return (
        () if state == ASSISTANT else (*_find_filler_roles(state, ASSISTANT), ASSISTANT)
    )


def _best_final_state(path_costs: dict[str, int], costs: EditCosts) -> str:
    return min(
        path_costs,
        key=lambda state: path_costs[state]
        + costs.insert * len(get_closing_roles(state)),
    )


def _run_viterbi(
    roles: Sequence[str | None], costs: EditCosts, entry: str
) -> tuple[dict[str, int], list[dict[str, tuple[str, Edit]]]]:
    """Return the minimum cost of ending in each state, and the backpointers for each turn.

    A state is reinserted when a cheaper path is found, which keeps the dict in tie-break order.
    """
    path_costs, backpointers = {entry: 0}, []
    for role in roles:
        next_costs, turn_pointers = {}, {}
        for state, path_cost in path_costs.items():
            for edit in _candidate_edits(state, role if role in ROLES else None, costs):
                if (
                    edit.role not in next_costs
                    or path_cost + edit.cost < next_costs[edit.role]
                ):
                    next_costs.pop(edit.role, None)
                    next_costs[edit.role], turn_pointers[edit.role] = (
                        path_cost + edit.cost,
                        (state, edit),
                    )
        path_costs = next_costs
        backpointers.append(turn_pointers)
    return path_costs, backpointers


@cache
def _candidate_edits(
    state: str, role: str | None, costs: EditCosts
) -> tuple[Edit, ...]:
    """Return the candidate edits for a turn with ``role`` in ``state``."""
    edits = []
    for target_role in ROLES:
        relabel_cost = costs.relabel * (target_role != role)
        if target_role == state:
            edits.append(Edit((), target_role, True, relabel_cost + costs.merge))
        if (inserted := _find_filler_roles(state, target_role)) is not None:
            edits.append(
                Edit(
                    inserted,
                    target_role,
                    False,
                    relabel_cost + costs.insert * len(inserted),
                )
            )
    return tuple(edits)


@cache
def _find_filler_roles(state: str, role: str) -> tuple[str, ...] | None:
    """Return the fewest roles to insert between ``state`` and ``role``, or None if unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_NEXT_ROLES[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_role)
            for next_role in ALLOWED_NEXT_ROLES[path[-1]]
            if next_role not in path
        ]
    return None
