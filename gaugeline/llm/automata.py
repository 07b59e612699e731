"""Learn a string format as a probabilistic automaton (Carrasco and Oncina, 1994).

Builds a prefix tree from the examples, then merges states whose suffix distributions are
indistinguishable under a Hoeffding test. Characters are generalized to their character class,
except within a prefix shared by many examples.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

_CHARACTER_CLASSES = [
    "0123456789",
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
]
# Each symbol is represented as a string of the characters it matches.
_CHARACTER_TO_SYMBOL = {
    character: members for members in _CHARACTER_CLASSES for character in members
}
_END_SYMBOL = ""
_PREFIX_LENGTHS = range(12, 2, -1)
# Up to this many strings, a scalar loop is faster than vectorized scoring.
_SMALL_SAMPLE_SIZE = 16


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    successors: dict[str, "_State"] = field(default_factory=dict)
    in_prefix: bool = False


@dataclass(frozen=True)
class Automaton:
    """Transition tables of next states and log-probabilities, indexed by state and ASCII code."""

    successors: np.ndarray
    log_step: np.ndarray
    log_end: np.ndarray
    shortest: int

    def log_likelihood(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood of each ASCII string ``data[start:end]``, or -inf if rejected."""
        result = np.full(len(starts), -np.inf)
        active = np.flatnonzero(ends - starts >= self.shortest)
        offsets = starts[active]
        states = np.zeros(len(active), np.int64)
        scores = np.zeros(len(active))
        while len(active) > _SMALL_SAMPLE_SIZE:
            transitions = states * 128 + data[offsets]
            offsets = offsets + 1
            states = self.successors.take(transitions)
            scores = scores + self.log_step.take(transitions)
            done = offsets == ends[active]
            is_active = ~done & (scores > -np.inf)
            if not is_active.all():
                result[active[done]] = scores[done] + self.log_end[states[done]]
                active = active[is_active]
                offsets = offsets[is_active]
                states = states[is_active]
                scores = scores[is_active]
        for index, start, state, score in zip(
            active, offsets, states.tolist(), scores.tolist()
        ):
            result[index] = self._read_on(data[start : ends[index]], state, score)
        return result

    def _read_on(self, suffix: np.ndarray, state: int, score: float) -> float:
        for code in suffix.data:
            score += self.log_step.item(state, code)
            if score == -math.inf:
                break
            state = self.successors.item(state, code)
        return score + self.log_end[state]


def learn_automaton(examples: Sequence[str], significance: float = 0.01) -> Automaton:
    """Learn an automaton from non-empty ASCII strings. A lower significance merges more states.

    The shortest example sets the minimum accepted length. No maximum length is enforced.
    """
    states = {_build_prefix_tree(examples): 0}
    margin = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (parent, symbol)
        for parent in states
        for symbol, child in parent.successors.items()
        if child not in states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        child = parent.successors[symbol]
        candidates = sorted(
            states, key=lambda state: _max_probability_gap(state, child)
        )
        if match := next(
            (x for x in candidates if _are_compatible(x, child, margin)), None
        ):
            parent.successors[symbol] = match
            _merge_states(match, child)
        else:
            states[child] = len(states)
    return Automaton(*_build_transition_tables(states), min(map(len, examples)))


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    prefix_counts = Counter(
        x[:n] for x in examples for n in _PREFIX_LENGTHS if n < len(x)
    )
    min_support = max(3, len(examples) / 10)
    root = _State()
    for example in sorted(examples):
        prefix_length = next(
            (n for n in _PREFIX_LENGTHS if prefix_counts[example[:n]] >= min_support), 0
        )
        state = root
        for position, character in enumerate(example):
            symbol = (
                character
                if position < prefix_length
                else _CHARACTER_TO_SYMBOL.get(character, character)
            )
            state.in_prefix |= position < prefix_length
            state.counts[symbol] += 1
            if symbol not in state.successors:
                state.successors[symbol] = _State()
            state = state.successors[symbol]
        state.counts[_END_SYMBOL] += 1
    return root


def _max_probability_gap(a: _State, b: _State) -> float:
    """Return the states' largest probability difference over all symbols, including the end symbol."""
    m, n = a.counts.total(), b.counts.total()
    return max(
        abs(a.counts[x] / m - b.counts[x] / n)
        for x in a.counts.keys() | b.counts.keys()
    )


def _are_compatible(target: _State, subtree: _State, margin: float) -> bool:
    pairs = [(target, subtree)]
    while pairs:
        a, b = pairs.pop()
        hoeffding_bound = margin * (a.counts.total() ** -0.5 + b.counts.total() ** -0.5)
        if a.in_prefix or b.in_prefix or _max_probability_gap(a, b) > hoeffding_bound:
            return False
        pairs += [
            (a.successors[x], b.successors[x])
            for x in b.successors
            if x in a.successors
        ]
    return True


def _merge_states(target: _State, subtree: _State) -> None:
    pairs = [(target, subtree)]
    while pairs:
        a, b = pairs.pop()
        a.counts.update(b.counts)
        for symbol, child in b.successors.items():
            if a.successors.setdefault(symbol, child) is not child:
                pairs.append((a.successors[symbol], child))


def _build_transition_tables(
    states: dict[_State, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    successors = np.zeros((len(states), 128), np.int64)
    log_step = np.full((len(states), 128), -np.inf)
    log_end = np.full(len(states), -np.inf)
    for state, state_id in states.items():
        # Process single characters after character classes so that they take precedence.
        for symbol in sorted(state.counts, key=len, reverse=True):
            log_prob = math.log(state.counts[symbol] / state.counts.total())
            if symbol == _END_SYMBOL:
                log_end[state_id] = log_prob
            else:
                codes = list(symbol.encode())
                successors[state_id, codes] = states[state.successors[symbol]]
                log_step[state_id, codes] = log_prob - math.log(len(codes))
    return successors, log_step, log_end
