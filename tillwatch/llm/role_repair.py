"""Find the minimum-cost edits that make a chat role sequence valid, using dynamic programming over a state machine."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

# The state is the role of the previous message, or START before the first message. UNKNOWN
# represents an input turn whose role is missing or unrecognized.
START, SYSTEM, USER, ASSISTANT, UNKNOWN = range(5)
STATES = (START, SYSTEM, USER, ASSISTANT)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

# An optional system message, then alternating user and assistant messages, ending with the assistant.
_ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
_FINAL_STATE = ASSISTANT


@cache
def fillers(state: int, role: int) -> tuple[int, ...] | None:
    """Return the shortest sequence of roles to insert between `state` and `role`, or None if `role` is unreachable."""
    paths = [(state,)]
    for path in paths:
        if role in _ALLOWED_TRANSITIONS[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_state)
            for next_state in _ALLOWED_TRANSITIONS[path[-1]]
            if next_state not in path
        ]
    return None


def get_closing_roles(state: int) -> tuple[int, ...]:
    """Return the roles that must be appended to complete a conversation ending in `state`."""
    return (
        () if state == _FINAL_STATE else (*fillers(state, _FINAL_STATE), _FINAL_STATE)
    )


@dataclass(frozen=True)
class RepairCosts:
    """Edit costs for merging a turn into the previous message, inserting an empty message, changing a valid
    role (`relabel`), and replacing an unknown role (`label`). A turn may be both relabelled and merged.
    """

    merge: float = 2
    insert: float = 3
    relabel: float = 4
    label: float = 1

    def merges(self, state: int, role: int) -> bool:
        """Return whether to merge a `role` turn into the previous message instead of appending it after any fillers."""
        return state == role != START and self.merge <= self._following(state, role)

    @cached_property
    def steps(self) -> np.ndarray:
        """Transition costs, indexed by input role, previous state and assigned role."""
        costs = np.empty((UNKNOWN + 1, len(STATES), len(STATES)))
        for input_role, state, role in np.ndindex(costs.shape):
            label_cost = (
                0
                if input_role == role
                else self.label if input_role == UNKNOWN else self.relabel
            )
            transition_cost = (
                self.merge if self.merges(state, role) else self._following(state, role)
            )
            costs[input_role, state, role] = label_cost + transition_cost
        return costs

    @cached_property
    def endings(self) -> np.ndarray:
        """Cost of completing the conversation from each state."""
        return np.array(
            [self.insert * len(get_closing_roles(state)) for state in STATES]
        )

    def crossing(self, input_roles: Iterable[int]) -> np.ndarray:
        """Return the minimum state-to-state costs for a sequence of turns: the min-plus product of their `steps`."""
        total = np.where(np.eye(len(STATES)), 0, np.inf)
        for role in input_roles:
            total = (total[:, :, None] + self.steps[role]).min(axis=1)
        return total

    def _following(self, state: int, role: int) -> float:
        filler_roles = fillers(state, role)
        return np.inf if filler_roles is None else self.insert * len(filler_roles)


def viterbi_decode(
    step_costs: Sequence[np.ndarray], initial_state: int, terminal_costs: np.ndarray
) -> list[int]:
    """Return the state after each step on the minimum-cost path from `initial_state`. Ties go to the lower state."""
    min_costs = np.where(np.arange(len(STATES)) == initial_state, 0, np.inf)
    backpointers = np.empty((len(step_costs), len(STATES)), np.uint8)
    for i, cost_matrix in enumerate(step_costs):
        path_costs = min_costs[:, None] + cost_matrix
        backpointers[i], min_costs = path_costs.argmin(axis=0), path_costs.min(axis=0)
    states = [int((min_costs + terminal_costs).argmin())]
    for predecessors in backpointers[:0:-1]:
        states.append(int(predecessors[states[-1]]))
    return states[::-1]
