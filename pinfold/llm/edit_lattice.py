"""Model the edits that can repair a conversation as a lattice for :mod:`pinfold.llm.auction`.

A valid conversation is either empty, or an optional system turn followed by pairs of user and assistant turns. The
lattice has one layer per row plus a final layer, and its states track the turns emitted so far.

It is built from a *shape* string with one code per row: the role's initial, or ``OTHER``, in upper case if the
row is truncated; or ``WORTHLESS`` if the row must be deleted. ``END`` follows the last row.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pinfold.llm.auction import Layer, shortest_path

EMPTY, BRIEFED, ASKED, ANSWERED = STATES = range(4)
# Maps each state to the next expected role and the state after that role's turn.
TRANSITIONS = {
    EMPTY: ("user", ASKED),
    BRIEFED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}
INITIALS = "sua"
OTHER = "x"
WORTHLESS = "-"
END = "$"


class Edit(NamedTuple):
    """An edit operation (D: delete, I: insert, K: keep, R: reassign role), with the new role for I and R."""

    letter: str
    role: str | None = None


class Arc(NamedTuple):
    """A lattice transition: any insertions before a row, followed by the edit applied to that row."""

    target: int
    cost: int
    edits: tuple[Edit, ...]

    def then(self, target: int, cost: int, edit: Edit) -> "Arc":
        return Arc(target, self.cost + cost, (*self.edits, edit))


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; ``truncated`` penalizes truncated rows not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost at least 1, and truncation at least 0")

    def _arcs(self, state: int, code: str) -> list[Arc]:
        prefixes = [Arc(state, 0, ())]
        for _ in range(2):
            role, target = TRANSITIONS[prefixes[-1].target]
            prefixes.append(prefixes[-1].then(target, self.insert, Edit("I", role)))
        if code == END:
            return [
                next(
                    arc for arc in prefixes if arc.target in (EMPTY, ANSWERED)
                )._replace(target=ANSWERED)
            ]
        arcs = [
            prefix.then(prefix.target, self.delete, Edit("D")) for prefix in prefixes
        ]
        truncation_penalty = self.truncated * code.isupper()
        role_initial = code.lower()
        for prefix in prefixes if code != WORTHLESS else []:
            role, target = TRANSITIONS[prefix.target]
            cost, edit = (
                (0, Edit("K"))
                if role_initial == role[0]
                else (self.rerole, Edit("R", role))
            )
            arcs.append(prefix.then(target, truncation_penalty + cost, edit))
        if (state, role_initial) == (EMPTY, "s"):
            arcs.append(Arc(BRIEFED, truncation_penalty, (Edit("K"),)))
        best_by_target = {arc.target: arc for arc in sorted(arcs, reverse=True)}
        return sorted(best_by_target.values(), key=lambda arc: arc.edits)

    @cached_property
    def _layers(self) -> dict[str, Layer]:
        codes = INITIALS + OTHER + (INITIALS + OTHER).upper() + WORTHLESS + END
        return {code: [self._arcs(state, code) for state in STATES] for code in codes}

    def lattice(self, shape: str) -> list[Layer]:
        """Return the lattice layers for a shape. Each state's arcs are sorted lexicographically by their edits."""
        return [self._layers[code] for code in shape]

    def script(
        self, shape: str, start_state: int, end_state: int
    ) -> list[tuple[str, str | None, int | None]]:
        """Return the minimum-cost edits between two states, each with its row index (None for insertions)."""
        path = enumerate(shortest_path(self.lattice(shape), start_state, end_state))
        return [
            (*edit, None if edit.letter == "I" else row)
            for row, (_, arc) in path
            for edit in arc.edits
        ]
