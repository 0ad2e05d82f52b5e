"""A byte-level convolutional network that tells clean text from junk.

Every position of a text is looked at through a window of WIDTH bytes by a few learned
filters; the largest answer of each filter over the whole text is kept, and a logistic
layer turns these maxima into one probability. A byte inside a run that repeats what
stood a few bytes earlier (the same word over and over) is a symbol of its own, since no
linear filter can compare bytes with each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from salestream.llm.flat_text import joined, text_groups

WIDTH, FILTERS, SYMBOLS = 5, 8, 512
CHUNK = 1 << 16
MAX_LAG, RUN = 24, 24


@dataclass
class ByteConvNet:
    """filters[k, symbol, f]: what a symbol at window offset k adds to filter f."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """Bytes as 0-255, or 256-511 where the last RUN bytes repeat those up to MAX_LAG earlier."""
    repeats = np.zeros(len(data), bool)
    for lag in range(2, MAX_LAG + 1):
        run = data[lag:] == data[:-lag]
        for step in (1, 2, 4, 8, 8):  # 1 + 1 + 2 + 4 + 8 + 8 = RUN equal bytes in a row
            run = run[step:] & run[:-step]
        repeats[lag + RUN - 1:] |= run
    repeats &= data != 0
    return data.astype(np.int16) + np.int16(256) * repeats


def strongest(net: ByteConvNet, texts: list[bytes], places: bool = False):
    """Each filter's largest answer over each whole text; with ``places``, also where it stood.

    The chunks overlap by WIDTH - 1 bytes, so that no window is lost between them.
    """
    data, starts, lengths = joined(texts, WIDTH)
    ends = starts + np.maximum(lengths, 1)
    symbols = byte_symbols(data)
    best = np.full((len(texts), FILTERS), -np.inf, np.float32)
    where = np.zeros((len(texts), FILTERS), np.int64)
    for low in range(0, len(symbols) - WIDTH + 1, CHUNK):
        part = symbols[low:low + CHUNK + WIDTH - 1]
        n = len(part) - WIDTH + 1
        answers = net.filters[0].take(part[:n], axis=0)
        for k in range(1, WIDTH):
            answers += net.filters[k].take(part[k:k + n], axis=0)
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + n, "left")
        for i in range(first, last):
            a, b = max(starts[i] - low, 0), min(ends[i] - low, n)
            if places:
                at = answers[a:b].argmax(axis=0)
                top = answers[a + at, np.arange(FILTERS)]
                where[i] = np.where(top > best[i], low + a + at, where[i])
            else:
                top = answers[a:b].max(axis=0)
            np.maximum(best[i], top, out=best[i])
    return (best, where, symbols) if places else best


def probability(net: ByteConvNet, best: np.ndarray) -> np.ndarray:
    total = np.tanh(best + net.bias).astype(np.float64) @ net.weights + net.offset
    return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def score(net: ByteConvNet, texts: list[bytes]) -> np.ndarray:
    """Probability of the label 1 for each text."""
    parts = [probability(net, strongest(net, texts[a:b])) for a, b in text_groups(texts)]
    return np.concatenate(parts) if parts else np.zeros(0)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.02,
          seed: int = 7) -> ByteConvNet:
    """Adam on the logistic loss; a filter learns from the window that gave its maximum."""
    rng = np.random.default_rng(seed)
    net = ByteConvNet(rng.normal(0, 0.05, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32),
                      np.zeros(FILTERS, np.float32), np.where(np.arange(FILTERS) % 4, -1.0, 1.0), np.full(1, 1.0))
    values = [net.filters, net.bias, net.weights, net.offset]
    moments = [(np.zeros(v.shape), np.zeros(v.shape)) for v in values]
    labels = np.asarray(labels, np.float64)
    step = 0
    for _ in range(epochs if len(texts) else 0):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            own = order[low:low + batch]
            best, where, symbols = strongest(net, [texts[i] for i in own], places=True)
            hidden = np.tanh(best + net.bias).astype(np.float64)
            error = (probability(net, best) - labels[own]) / len(own)
            inner = error[:, None] * net.weights * (1 - hidden ** 2)
            slopes = [np.zeros(v.shape) for v in values]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (symbols[where + k], np.arange(FILTERS)), inner)
            slopes[1:] = inner.sum(0), error @ hidden, error.sum(keepdims=True)
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return net
