"""Many regular expressions as one minimal byte automaton, run over a buffer in a single pass.

The expressions are read backwards: the automaton runs from the end of a text to its start, and a state
that accepts rule ``r`` after the byte at ``i`` says that a match of ``r`` starts at ``i``.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np

#: A byte that no UTF-8 text holds; it ends every text, and no rule can match across it.
END = 0xFF
LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """``step[state + byte_class[byte]]`` is the next state; a state is the offset of its row.

    States from ``accepting`` on accept; ``rules[state // width]`` is their set of rules as bits.
    """

    step: np.ndarray
    byte_class: np.ndarray
    width: int
    accepting: int
    rules: np.ndarray


class _Graph:
    """Nodes with unlabelled edges and edges labelled with sets of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.on: list[tuple[frozenset, int] | None] = []

    def node(self, free=(), on=None) -> int:
        self.free.append(list(free))
        self.on.append(on)
        return len(self.free) - 1

    def add(self, items, then: int) -> int:
        """The node from which ``items``, read backwards, lead to ``then``."""
        for kind, value in items:
            if kind is op.LITERAL:
                then = self.node(on=(frozenset([value]), then))
            elif kind is op.IN:
                then = self.node(on=(frozenset(_members(value)), then))
            elif kind is op.SUBPATTERN:
                then = self.add(value[3], then)
            elif kind is op.BRANCH:
                then = self.node(free=[self.add(x, then) for x in value[1]])
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                if most is op.MAXREPEAT:
                    loop = self.node(free=[then])
                    self.free[loop].append(self.add(body, loop))
                    then = loop
                else:
                    end = then
                    for _ in range(most - least):
                        then = self.node(free=[self.add(body, then), end])
                for _ in range(least):
                    then = self.add(body, then)
            else:
                raise ValueError(f"the automaton has no {kind} in regular expressions")
        return then

    def closure(self, nodes) -> frozenset:
        seen, todo = set(), list(nodes)
        while todo:
            if (n := todo.pop()) not in seen:
                seen.add(n)
                todo += self.free[n]
        return frozenset(seen)


def _members(items):
    for kind, value in items:
        if kind is op.LITERAL:
            yield value
        elif kind is op.RANGE:
            yield from range(value[0], value[1] + 1)
        else:
            raise ValueError(f"the automaton has no {kind} in sets of characters")


def compile_rules(patterns: list[str]) -> Automaton:
    """Subset construction over all patterns together, then merging of states that behave alike.

    Patterns may use literals, sets, groups, alternatives and greedy repeats of ASCII characters.
    """
    graph = _Graph()
    ends = {graph.node(): i for i in range(len(patterns))}
    starts = [graph.add(parser.parse(p), end) for p, end in zip(patterns, ends, strict=True)]
    sets = {x[0] for x in graph.on if x}
    alike: dict[tuple, int] = {}
    byte_class = np.array([alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256)])
    sample = {int(c): b for b, c in reversed(list(enumerate(byte_class)))}
    width = len(sample)

    first = graph.closure(starts)
    number, todo, steps, rules = {first: 0}, [first], [], []
    while todo:
        state = todo.pop(0)
        rules.append(sum(1 << ends[n] for n in state if n in ends))
        row = []
        for c in range(width):
            moved = graph.closure([*starts, *(graph.on[n][1] for n in state if graph.on[n] and sample[c] in graph.on[n][0])])
            if moved not in number:
                number[moved] = len(number)
                todo.append(moved)
            row.append(number[moved])
        steps.append(row)
    return _minimal(np.array(steps), np.array(rules), byte_class, width)


def _minimal(steps, rules, byte_class, width) -> Automaton:
    block = np.unique(rules, return_inverse=True)[1]
    while True:
        _, refined = np.unique(np.column_stack([block, block[steps]]), axis=0, return_inverse=True)
        refined = refined.ravel()
        if refined.max() == block.max():
            break
        block = refined
    _, member = np.unique(block, return_index=True)
    # the first state comes first, accepting states last
    order = sorted(range(len(member)), key=lambda b: (rules[member[b]] != 0, b != block[0]))
    place = np.argsort(order)
    member = member[order]
    step = place[block[steps[member]]] * width
    accepting = int((rules[member] == 0).sum()) * width
    return Automaton(step.ravel().astype(np.intp), byte_class.astype(np.uint8), width, accepting, rules[member])


def match_starts(automaton: Automaton, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``data`` at which some rule matches, ascending, with their rules as bits.

    The buffer is cut into lanes that advance together, one byte a step. A lane begins as if a text ended
    at its right edge; where the lane to its right says otherwise, it runs again until the states agree.
    """
    lanes = max(1, -(-len(data) // LANE_BYTES))
    padded = np.full(lanes * LANE_BYTES, END, np.uint8)
    padded[: len(data)] = data
    classes = np.ascontiguousarray(automaton.byte_class[padded].reshape(lanes, LANE_BYTES).T)
    step, seen = automaton.step, np.empty((LANE_BYTES, lanes), np.int32)
    state = np.zeros(lanes, np.intp)
    for t in range(LANE_BYTES - 1, -1, -1):
        state = step.take(state + classes[t])
        seen[t] = state
    entered = np.zeros(lanes, np.intp)
    while True:
        actual = np.append(seen[0, 1:], 0)
        again = np.flatnonzero(actual != entered)
        if not len(again):
            break
        entered = actual.astype(np.intp)
        state = entered[again]
        for t in range(LANE_BYTES - 1, -1, -1):
            state = step.take(state + classes[t, again])
            changed = state != seen[t, again]
            if not changed.any():
                break
            again, state = again[changed], state[changed]
            seen[t, again] = state
    t, lane = np.nonzero(seen >= automaton.accepting)
    at = lane * LANE_BYTES + t
    order = np.argsort(at)
    return at[order], automaton.rules[seen[t, lane][order] // automaton.width]
