"""Small byte automata: regular expressions to minimal deterministic transition arrays.

Supported syntax: ASCII literals, ``\\`` escapes, classes such as ``[A-Za-z0-9_-]``,
groups, ``|``, ``?``, ``*``, ``+`` and ``{n,}``. Expressions are joined by subset
construction into one automaton that tells which of them match at each state, and
then minimised.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: A node of a parsed expression: ("set", bytes), ("seq", nodes), ("any", nodes) or ("repeat", node, least, endless).
Node = tuple

_TOKENS = re.compile(r"\\(.)|\[((?:\\.|[^\]])+)\]|\{(\d+),\}|([()|?*+])|(.)", re.S)


def _members(inside: str) -> frozenset[int]:
    found, chars = set(), re.findall(r"\\?(.)(?:(-)\\?(.))?", inside, re.S)
    for first, dash, last in chars:
        found.update(range(ord(first), ord(last if dash else first) + 1))
    return frozenset(found)


def parse(pattern: str) -> Node:
    """The expression as nested nodes."""
    stack: list[list[list[Node]]] = [[[]]]
    for escaped, inside, least, operator, literal in _TOKENS.findall(pattern):
        branch = stack[-1][-1]
        if operator == "(":
            stack.append([[]])
        elif operator == ")":
            group = stack.pop()
            stack[-1][-1].append(("any", [("seq", b) for b in group]))
        elif operator == "|":
            stack[-1].append([])
        elif operator or least:
            low, endless = (int(least), True) if least else {"?": (0, False), "*": (0, True), "+": (1, True)}[operator]
            branch.append(("repeat", branch.pop(), low, endless))
        else:
            branch.append(("set", _members(inside) if inside else frozenset([ord(escaped or literal)])))
    return ("any", [("seq", b) for b in stack[0]])


def backwards(node: Node) -> Node:
    """An expression for the same texts read from their end."""
    kind = node[0]
    if kind == "seq":
        return ("seq", [backwards(x) for x in reversed(node[1])])
    if kind == "any":
        return ("any", [backwards(x) for x in node[1]])
    return ("repeat", backwards(node[1]), *node[2:]) if kind == "repeat" else node


class _Steps:
    """A nondeterministic automaton: moves on bytes, and free moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.free) - 1

    def add(self, node: Node, start: int) -> int:
        """Adds the expression after ``start``; returns its end."""
        kind = node[0]
        if kind == "set":
            end = self.state()
            self.moves[start].append((node[1], end))
        elif kind == "seq":
            end = start
            for x in node[1]:
                end = self.add(x, end)
        elif kind == "any":
            end = self.state()
            for x in node[1]:
                begin = self.state()
                self.free[start].append(begin)
                self.free[self.add(x, begin)].append(end)
        else:
            _, inner, least, endless = node
            end = start
            for _ in range(least):
                end = self.add(inner, end)
            if endless:
                hub = self.state()
                self.free[end].append(hub)
                self.free[self.add(inner, hub)].append(hub)
                end = hub
            else:
                begin, after = self.state(), self.state()
                self.free[end] += [begin, after]
                self.free[self.add(inner, begin)].append(after)
                end = after
        return end

    def closed(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``table[state + classes[byte]]`` is the next state, a multiple of the number of classes."""

    classes: bytes
    table: list[int]
    start: int
    #: For each state that ends a match: the numbers of the matching expressions.
    accepts: dict[int, tuple[int, ...]]
    #: States from this one on end a match.
    first_accepting: int
    #: The state that nothing leaves, or -1.
    dead: int


def compile_automaton(nodes: list[Node], anywhere: bool) -> Automaton:
    """One automaton for all expressions; ``anywhere``: matches may start at any byte, else only at the first."""
    steps = _Steps()
    root = steps.state()
    ends = {steps.add(node, root): k for k, node in enumerate(nodes)}

    signatures: dict[tuple[bool, ...], int] = {}
    sets = list({members for moves in steps.moves for members, _ in moves})
    classes = bytes(signatures.setdefault(tuple(b in s for s in sets), len(signatures)) for b in range(256))
    example = {c: b for b, c in enumerate(classes)}
    n = len(signatures)

    first = steps.closed({root})
    number, rows, todo = {first: 0}, [], [first]
    while todo:
        rows.append([])
        current = todo.pop(0)
        for c in range(n):
            target = {t for s in current for members, t in steps.moves[s] if example[c] in members}
            reached = steps.closed(target | ({root} if anywhere else set()))
            if reached not in number:
                number[reached] = len(number)
                todo.append(reached)
            rows[-1].append(number[reached])
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in number]

    # States stay together as long as they accept the same and lead to the same groups.
    group = _numbered(accepts)
    while True:
        finer = _numbered([(group[s], *(group[t] for t in row)) for s, row in enumerate(rows)])
        if max(finer) == max(group):
            break
        group = finer
    count = max(group) + 1
    ends_match = dict(zip(group, map(bool, accepts), strict=True))
    place = {g: k for k, g in enumerate(sorted(ends_match, key=ends_match.get))}
    group = [place[g] for g in group]
    table, found = [0] * (count * n), {}
    for s, row in enumerate(rows):
        table[group[s] * n : group[s] * n + n] = [group[t] * n for t in row]
        if accepts[s]:
            found[group[s] * n] = accepts[s]
    dead = next((g * n for g in range(count) if g * n not in found and set(table[g * n : g * n + n]) == {g * n}), -1)
    return Automaton(classes, table, group[0] * n, found, min(found), dead)


def _numbered(keys: list) -> list[int]:
    numbers: dict = {}
    return [numbers.setdefault(k, len(numbers)) for k in keys]


def longest_match(automaton: Automaton, data: bytes) -> int:
    """The length of the longest match from the first byte on, or -1."""
    state, best = automaton.start, 0 if automaton.start in automaton.accepts else -1
    for i, c in enumerate(data.translate(automaton.classes), 1):
        state = automaton.table[state + c]
        if state == automaton.dead:
            break
        if state >= automaton.first_accepting:
            best = i
    return best
