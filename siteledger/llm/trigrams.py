"""Boolean trigram queries for regular expressions."""

from __future__ import annotations

import re

#: Stands for text that the expression leaves open, possibly none.
GAP = "\0"
#: Alternatives beyond this number are not told apart.
MOST = 32

_ATOM = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?[a-z]+\)|\((?:\?:)?|.", re.S)
_REPEAT = re.compile(r"([?*+]|\{\d+(?:,\d*)?\})\+?")


def _join(left: list[str], right: list[str]) -> list[str]:
    return [a + b for a in left for b in right] if len(left) * len(right) <= MOST else [a + GAP for a in left]


def _alternatives(pattern: str, at: int) -> tuple[list[str], int]:
    """The strings, with gaps, one of which each match of a group contains, and the group's end."""
    done, now = [], [""]
    while at < len(pattern) and pattern[at] != ")":
        atom = _ATOM.match(pattern, at)[0]
        at += len(atom)
        if atom == "|":
            done, now = done + now, [""]
            continue
        if re.fullmatch(r"\(\?[a-z]+\)", atom):
            continue
        if atom[0] == "(":
            found, at = _alternatives(pattern, at)
            at += 1
        elif atom[:2] == "\\x":
            found = [chr(int(atom[2:], 16))]
        elif atom[0] == "[" or atom in ".^$" or re.fullmatch(r"\\\w", atom):
            found = [GAP]
        else:
            found = [atom[-1]]
        if repeat := _REPEAT.match(pattern, at):
            at = repeat.end()
            if repeat[1] == "?":
                found = ["", *found] if found != [GAP] else found
            elif repeat[1] == "*" or repeat[1].startswith("{0"):
                found = [GAP]
            else:
                found = [x + GAP for x in found]
        now = _join(now, found)
    return done + now, at


def trigram_query(pattern: str) -> list[list[str]] | None:
    """What a lower-cased text must hold for ``pattern`` to match it in any case: all trigrams of one
    of the lists.  None when some match needs no trigram, so that every text has to be scanned.

    Reads literals, classes, groups, alternation and the greedy and possessive quantifiers.
    """
    query = []
    for text in _alternatives(pattern, 0)[0]:
        runs = text.lower().split(GAP)
        query.append(sorted({run[i : i + 3] for run in runs for i in range(len(run) - 2)}))
    return query if all(query) else None
