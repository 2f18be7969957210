"""Minimum-cost edits that make conversation roles alternate, found by weighted CYK parsing.

A nonterminal, or *phrase*, is a valid sequence of turns named by the initials of its first and
last role, or ``EMPTY_PHRASE`` for a span whose turns are all deleted. In Chomsky normal form, a
phrase is either one edited turn or two phrases joined by a valid transition. The chart *cell* of a
span maps each phrase to its minimum ``(cost, audit, roles)``, where ``audit`` is the string of edit
operations. An inserted turn is a phrase of the empty span and is attached to the following turn.
The audits of a span are therefore prefix-free, so the lexicographically smallest audit of two
adjacent spans is the concatenation of the smallest audits of each.

Splitting a phrase between any two turns yields two phrases. A long conversation can therefore be
parsed in chunks, whose cells become the terminals of a higher-level chart, without losing any repair.
"""

from __future__ import annotations

import json
from collections.abc import Callable

Cell = dict[str, tuple[int, str, str]]

# Costs of keeping, relabelling, deleting or inserting a turn, and of retaining a truncated one.
EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATION_COST = 3

# Roles keyed by initial, and the pairs of initials allowed on consecutive turns.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
VALID_TRANSITIONS = ("su", "ua", "au")

EMPTY_PHRASE = "--"
_PHRASES = ("ss", "su", "sa", "uu", "ua", "au", "aa")
_RULES = [
    *(
        (x[0] + y[1], x, y)
        for x in _PHRASES
        for y in _PHRASES
        if x[1] + y[0] in VALID_TRANSITIONS
    ),
    *((phrase, EMPTY_PHRASE, phrase) for phrase in _PHRASES),
    *((phrase, phrase, EMPTY_PHRASE) for phrase in (*_PHRASES, EMPTY_PHRASE)),
]
_INSERTION_ENTRIES = {2 * role: (EDIT_COSTS["I"], "I", role) for role in "ua"}

# Phrases that can span a whole conversation, mapped to the roles to append to complete it.
_ENDINGS = {EMPTY_PHRASE: "", "ua": "", "sa": "", "uu": "a", "su": "a", "ss": "ua"}


def parse(
    symbols: tuple[str, ...], terminal_cell: Callable[[str], Cell], chart: dict
) -> Cell:
    """Return the cell spanning all ``symbols``. ``chart`` memoizes identical spans across calls."""
    if symbols in chart:
        return chart[symbols]
    for length in range(1, len(symbols) + 1):
        for start in range(len(symbols) - length + 1):
            span = symbols[start : start + length]
            if span not in chart:
                chart[span] = cell = terminal_cell(*span) if length == 1 else {}
                for split in range(1, length):
                    _apply_rules(cell, chart[span[:split]], chart[span[split:]])
    return chart[symbols]


def turn_cell(symbol: str) -> Cell:
    """Build the cell for a turn encoded as ``<fault>:<role initial>``, closed under insertion."""
    fault, _, initial = symbol.partition(":")
    cell = {EMPTY_PHRASE: (EDIT_COSTS["D"], "D", "")}
    if fault not in ("blank", "duplicate"):
        edits = {"u": "R", "a": "R"} | ({initial: "K"} if initial in ROLES else {})
        penalty = TRUNCATION_COST * (fault == "truncated")
        cell |= {
            2 * role: (EDIT_COSTS[edit] + penalty, edit, role)
            for role, edit in edits.items()
        }
    while _apply_rules(cell, _INSERTION_ENTRIES, cell):
        pass
    return cell


def encode_chunk_symbol(cell: Cell) -> str:
    """Encode a parsed chunk as one terminal whose size does not grow with the chunk length.

    Each audit is replaced by its rank, which preserves the ordering of repairs, and each role
    sequence by the phrase name.
    """
    audits = sorted({audit for _, audit, _ in cell.values()})
    ranked = {
        p: (cost, str(audits.index(audit)), f" {p}")
        for p, (cost, audit, _) in cell.items()
    }
    return json.dumps(ranked)


def part_cell(symbol: str) -> Cell:
    """Decode a terminal produced by ``encode_chunk_symbol`` into a cell."""
    return {phrase: tuple(entry) for phrase, entry in json.loads(symbol).items()}


def best_ending(cell: Cell) -> str:
    """Return the minimum-cost phrase for a whole conversation, followed by the roles to append."""

    def completion_key(phrase: str) -> tuple[int, str]:
        (cost, audit, _), n_missing = cell[phrase], len(_ENDINGS[phrase])
        return cost + EDIT_COSTS["I"] * n_missing, audit + "I" * n_missing

    phrase = min(cell.keys() & _ENDINGS, key=completion_key)
    return phrase + _ENDINGS[phrase]


def _apply_rules(cell: Cell, left: Cell, right: Cell) -> bool:
    """Update ``cell`` with phrases derived from two adjacent cells; return whether it improved."""
    improved = False
    for phrase, left_phrase, right_phrase in _RULES:
        if (left_entry := left.get(left_phrase)) and (
            right_entry := right.get(right_phrase)
        ):
            candidate = (
                left_entry[0] + right_entry[0],
                left_entry[1] + right_entry[1],
                left_entry[2] + right_entry[2],
            )
            if phrase not in cell or candidate < cell[phrase]:
                cell[phrase], improved = candidate, True
    return improved
