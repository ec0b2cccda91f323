"""A gated recurrent language model in numpy.

The output is factored: first a class of symbols, then the symbol in its class.
Before any training the model gives each symbol its share of the training
tokens, so training can only improve on plain frequencies.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 24
CLASSES = 96
WINDOW = 16
# Rows of text that are learned side by side, at most, and steps a stream is to give at least.
ROWS = 128
STEPS = 100


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def classes_of(counts: np.ndarray) -> np.ndarray:
    """A class for each symbol: neighbours in frequency, with equal sums of square roots."""
    order = np.argsort(-counts, kind="stable")
    mass = np.sqrt(counts[order]).cumsum()
    out = np.empty(len(counts), np.int64)
    out[order] = np.minimum(mass / mass[-1] * CLASSES, CLASSES - 1).astype(np.int64)
    return np.unique(out, return_inverse=True)[1]


class RecurrentModel:
    """Weights by name, and what runs on them. Symbols are numbers from 0.

    The output weights of a class lie side by side, so a class is a slice of them.
    """

    def __init__(self, counts: np.ndarray, weights: dict[str, np.ndarray] | None = None):
        classes = classes_of(counts)
        order = np.argsort(classes, kind="stable")
        self.place = np.empty(len(counts), np.int64)
        self.place[order] = np.arange(len(counts))
        self.edges = np.searchsorted(classes[order], np.arange(classes.max() + 2))
        self.weights = weights or self._start(np.maximum(counts[order], 0.5))

    def _start(self, counts: np.ndarray) -> dict[str, np.ndarray]:
        rng = np.random.default_rng(7)
        mass = np.add.reduceat(counts, self.edges[:-1])
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        return {
            "input": draw(len(counts), 3 * HIDDEN),
            "state": draw(HIDDEN, 3 * HIDDEN),
            "class": np.zeros((len(mass), HIDDEN), np.float32),
            "class_bias": np.log(mass / mass.sum()).astype(np.float32),
            "symbol": np.zeros((len(counts), HIDDEN), np.float32),
            "symbol_bias": np.log(counts / np.repeat(mass, np.diff(self.edges))).astype(np.float32),
        }

    def step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state after reading one symbol per row, and what the way back needs."""
        given, carried = self.weights["input"][symbols], state @ self.weights["state"]
        gates = _sigmoid(given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
        keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
        past = carried[:, 2 * HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + use * past)
        return new + keep * (state - new), (state, keep, use, past, new)

    def _by_class(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
        """Rows in the order of their classes, their places and classes, and the slices of rows and weights."""
        places = self.place[symbols]
        order = np.argsort(places, kind="stable")
        places = places[order]
        cuts = np.searchsorted(places, self.edges)
        parts = [(slice(a, b), slice(c, d)) for a, b, c, d in zip(cuts, cuts[1:], self.edges, self.edges[1:]) if b > a]
        return order, places, np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)), parts

    def log_probabilities(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural log-probability of each symbol after its state."""
        w = self.weights
        order, places, classes, parts = self._by_class(symbols)
        states = states[order]
        found = _log_softmax(states @ w["class"].T + w["class_bias"])[np.arange(len(symbols)), classes].astype(np.float64)
        for rows, members in parts:
            if members.stop - members.start > 1:
                own = _log_softmax(states[rows] @ w["symbol"][members].T + w["symbol_bias"][members])
                found[rows] += own[np.arange(len(own)), places[rows] - members.start]
        out = np.empty(len(symbols))
        out[order] = found
        return out

    def train(self, stream: np.ndarray, rate: float = 0.05) -> None:
        """One pass over a stream of symbols, cut into parallel rows.

        Gradients go back through ``WINDOW`` symbols; the state is carried on.
        Every weight's steps shrink with the gradients it has had, so rare
        symbols, whose weights are seldom touched, still learn.
        """
        rows = max(1, min(ROWS, len(stream) // (WINDOW * STEPS)))
        text = stream[: len(stream) // rows * rows].reshape(rows, -1)
        state = np.zeros((rows, HIDDEN), np.float32)
        past_squares = {k: np.full_like(v, 1e-8) for k, v in self.weights.items()}

        def adjust(name: str, at: slice | np.ndarray, gradient: np.ndarray) -> None:
            squares = past_squares[name][at] + gradient * gradient
            past_squares[name][at] = squares
            self.weights[name][at] -= rate * gradient / np.sqrt(squares)

        def learn_output(states: np.ndarray, right: np.ndarray, layer: str, members: slice) -> np.ndarray:
            weights = self.weights[layer][members]
            error = np.exp(_log_softmax(states @ weights.T + self.weights[layer + "_bias"][members]))
            error[np.arange(len(right)), right] -= 1
            back = error @ weights
            error /= window[:, 1:].size
            adjust(layer, members, error.T @ states)
            adjust(layer + "_bias", members, error.sum(axis=0))
            return back

        for start in range(0, text.shape[1] - 1, WINDOW):
            window = text[:, start: start + WINDOW + 1]
            trail, states = [], []
            for t in range(window.shape[1] - 1):
                state, seen = self.step(window[:, t], state)
                trail.append(seen)
                states.append(state)
            order, places, classes, parts = self._by_class(window[:, 1:].T.ravel())
            ordered = np.concatenate(states)[order]
            errors = learn_output(ordered, classes, "class", slice(None))
            for some, members in parts:
                if members.stop - members.start > 1:
                    errors[some] += learn_output(ordered[some], places[some] - members.start, "symbol", members)
            back = np.empty_like(errors)
            back[order] = errors
            back = back.reshape(len(states), rows, HIDDEN) / window[:, 1:].size
            later = np.zeros_like(state)
            given, carried = [], []
            for t in range(len(states) - 1, -1, -1):
                before, keep, use, past, new = trail[t]
                d = back[t] + later
                d_new = d * (1 - keep) * (1 - new * new)
                d_keep = d * (before - new) * keep * (1 - keep)
                d_use = d_new * past * use * (1 - use)
                given.append(np.concatenate([d_keep, d_use, d_new], axis=1))
                carried.append(np.concatenate([d_keep, d_use, d_new * use], axis=1))
                later = d * keep + carried[-1] @ self.weights["state"].T
            befores = np.concatenate([seen[0] for seen in reversed(trail)])
            adjust("state", slice(None), befores.T @ np.concatenate(carried))
            read = window[:, :-1].T[::-1].ravel()
            order = np.argsort(read, kind="stable")
            symbols, firsts = np.unique(read[order], return_index=True)
            adjust("input", symbols, np.add.reduceat(np.concatenate(given)[order], firsts, axis=0))

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """Natural log-probability of each whole text, which starts after an ``end`` symbol.

        Texts run side by side, longest first; each keeps its state from window
        to window until it ends.
        """
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        flat = np.concatenate([np.concatenate(([end], texts[i])) for i in order])
        lengths = lengths[order]
        starts = np.concatenate(([0], (lengths + 1).cumsum()[:-1]))
        total, state = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
        span = 4 * WINDOW
        for begin in range(0, lengths[0], span):
            states, wanted, owners = [], [], []
            for t in range(begin, min(begin + span, lengths[0])):
                active = int(np.searchsorted(-lengths, -t, side="left"))
                state, _ = self.step(flat[starts[:active] + t], state[:active])
                states.append(state)
                wanted.append(flat[starts[:active] + t + 1])
                owners.append(np.arange(active))
            found = self.log_probabilities(np.concatenate(states), np.concatenate(wanted))
            total += np.bincount(np.concatenate(owners), found, minlength=len(texts))
        out = np.empty(len(texts))
        out[order] = total
        return out
