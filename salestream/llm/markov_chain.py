"""Scaled forward and backward recursions of a hidden Markov model over many sequences at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CELLS = 1 << 18


@dataclass
class Chain:
    start: np.ndarray  # [state]
    moves: np.ndarray  # [state, next state]
    shows: np.ndarray  # [symbol, state]: probability of the symbol in the state


def random_chain(symbols: np.ndarray, states: int, seed: int = 3) -> Chain:
    """Symbols at their share of all, disturbed for each state."""
    rng = np.random.default_rng(seed)
    shows = (symbols + 0.1)[:, None] * rng.uniform(0.5, 1.5, (len(symbols), states))
    moves = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
    return Chain(np.full(states, 1 / states), moves, shows / shows.sum(0))


def aligned(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of sequences of like length: (indices, symbols [time, sequence], how many last to each time)."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    order = np.argsort(-lengths, kind="stable")
    low = 0
    while low < len(order):
        longest = int(lengths[order[low]])
        own = order[low:low + max(1, CELLS // longest)]
        grid = np.zeros((len(own), longest), np.int32)
        for row, i in enumerate(own.tolist()):
            grid[row, :lengths[i]] = sequences[i]
        yield own, np.ascontiguousarray(grid.T), np.searchsorted(-lengths[own], -np.arange(longest), "left")
        low += len(own)


def log_likelihoods(chain: Chain, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural logarithm of each whole sequence's probability; every sequence has a symbol at least."""
    out = np.zeros(len(sequences))
    for own, symbols, active in aligned(sequences):
        total = np.zeros(len(own))
        ahead = np.broadcast_to(chain.start, (len(own), len(chain.start)))
        for time, n in enumerate(active.tolist()):
            ahead = (ahead[:n] @ chain.moves if time else ahead) * chain.shows.take(symbols[time, :n], axis=0)
            scale = ahead.sum(axis=1)
            ahead /= scale[:, None]
            total[:n] += np.log(scale)
        out[own] = total
    return out


def expected_counts(chain: Chain, sequences: list[np.ndarray]) -> np.ndarray:
    """Expected starts, moves and shown symbols, one row after the other: [1 + states + symbols, state]."""
    states = len(chain.start)
    counts = np.zeros((1 + states + len(chain.shows), states))
    starts, moves, shows = counts[0], counts[1:1 + states], counts[1 + states:]
    for own, symbols, active in aligned(sequences):
        chance, scales = np.empty((active.sum(), states)), []
        steps = np.split(chance, np.cumsum(active)[:-1])  # views of one array
        ahead = np.broadcast_to(chain.start, (len(own), states))
        for time, n in enumerate(active.tolist()):
            ahead = (ahead[:n] @ chain.moves if time else ahead) * chain.shows.take(symbols[time, :n], axis=0)
            scales.append(ahead.sum(axis=1, keepdims=True))
            ahead = np.divide(ahead, scales[-1], out=steps[time])
        back = np.ones((len(own), states))
        for time in range(len(active) - 1, -1, -1):
            n = active[time]
            if time + 1 < len(active):
                m = active[time + 1]
                shown = chain.shows.take(symbols[time + 1, :m], axis=0) * back[:m] / scales[time + 1]
                moves += chain.moves * (steps[time][:m].T @ shown)
                back[:m] = shown @ chain.moves.T
            steps[time] *= back[:n]
        starts += steps[0].sum(axis=0)
        seen = np.concatenate([symbols[time, :n] for time, n in enumerate(active.tolist())])
        for state in range(states):
            shows[:, state] += np.bincount(seen, chance[:, state], len(shows))
    return counts


def improved(counts: np.ndarray, states: int) -> Chain:
    """The most likely chain for the expected counts, with a little weight on what was never seen."""
    starts, moves, shows = counts[0] + 0.1, counts[1:1 + states] + 0.1, counts[1 + states:] + 0.01
    return Chain(starts / starts.sum(), moves / moves.sum(1, keepdims=True), shows / shows.sum(0))
