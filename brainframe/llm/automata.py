"""Probabilistic automata inferred from sample strings by merging prefix-tree states.

The samples make a prefix tree with visit counts. States are then visited from the root:
a state whose frequencies of ending and of each next symbol agree with those of a known
state, down the tree, within Hoeffding's bound is merged into it; a state that agrees
with none becomes known itself. What is left is a small automaton that generalises the
samples and gives every string a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

END = ""  # the symbol for the end of a string
FLOOR = 1e-4  # probability of a symbol that a state has never seen


@dataclass
class Automaton:
    """``moves[state][symbol]`` is the next state and the log probability of the symbol."""

    moves: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, symbols: str) -> float:
        """Log probability of a whole string; after an unseen symbol the start state goes on."""
        state, total = 0, 0.0
        for symbol in [*symbols, END]:
            state, value = self.moves[state].get(symbol, (0, math.log(FLOOR)))
            total += value
        return total


def infer(samples: Iterable[str], alpha: float = 0.05) -> Automaton:
    """Infer an automaton; a smaller ``alpha`` merges more states."""
    next_state: list[dict[str, int]] = [{}]
    visits: list[dict[str, int]] = [{}]
    for sample in samples:
        state = 0
        for symbol in sample:
            visits[state][symbol] = visits[state].get(symbol, 0) + 1
            if symbol not in next_state[state]:
                next_state[state][symbol] = len(next_state)
                next_state.append({})
                visits.append({})
            state = next_state[state][symbol]
        visits[state][END] = visits[state].get(END, 0) + 1
    factor = math.sqrt(0.5 * math.log(2 / alpha))

    def agree(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(visits[a].values()), sum(visits[b].values())
            if not n or not m:
                continue
            bound = factor * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in visits[a].keys() | visits[b].keys():
                if abs(visits[a].get(symbol, 0) / n - visits[b].get(symbol, 0) / m) > bound:
                    return False
            pairs += [(next_state[a][s], next_state[b][s]) for s in next_state[a].keys() & next_state[b].keys()]
        return True

    def fold(into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for symbol, count in visits[state].items():
                visits[into][symbol] = visits[into].get(symbol, 0) + count
            for symbol, child in next_state[state].items():
                if symbol in next_state[into]:
                    pairs.append((next_state[into][symbol], child))
                else:
                    next_state[into][symbol] = child

    known = [0]
    while True:
        fringe = [(sum(visits[child].values()), -child, parent, symbol) for parent in known
                  for symbol, child in next_state[parent].items() if child not in known]
        if not fringe:
            break
        _, child, parent, symbol = max(fringe)
        match = next((k for k in known if agree(k, -child)), None)
        if match is None:
            known.append(-child)
        else:
            next_state[parent][symbol] = match
            fold(match, -child)
    place = {state: i for i, state in enumerate(known)}
    return Automaton([{s: (place.get(next_state[k].get(s), 0), math.log(n / sum(visits[k].values())))
                       for s, n in visits[k].items()} for k in known])
