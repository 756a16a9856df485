"""A gated recurrent network over token rows with a class-factored output, in numpy.

Every token is a row, and every row belongs to a class; rows of a class lie next to each other. The chance of the
next row is that of its class times its chance within the class, so each token needs two short softmaxes instead of
one over all rows. Training goes back through a bounded window of steps; the state is carried from one window to the
next, in training and in scoring, so a text is read whole however long it is.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

_SLOTS, _CHUNK, _BLOCK = 256, 1 << 17, 1 << 11


@dataclass
class GatedModel:
    """Weights, and where each class's rows begin (one more entry than classes). Row 0 ends and starts a text."""

    first_row: np.ndarray
    weights: dict[str, np.ndarray]

    @property
    def class_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first_row) - 1), np.diff(self.first_row))


def untrained(first_row: np.ndarray, counts: np.ndarray, units: int = 16, seed: int = 1) -> GatedModel:
    """A model that gives every row its share of ``counts``, whatever came before."""
    rng = np.random.default_rng(seed)
    rows, classes = len(counts), len(first_row) - 1
    shares = counts + 0.5
    return GatedModel(first_row, {k: v.astype(np.float32) for k, v in {
        "input": rng.normal(0, 0.3, (rows, 3 * units)), "state": rng.normal(0, units ** -0.5, (units, 3 * units)),
        "class": np.zeros((classes, units)), "class_bias": np.log(np.add.reduceat(shares, first_row[:-1]) / shares.sum()),
        "row": np.zeros((rows, units)), "row_bias": np.log(shares / shares.sum())}.items()})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(given: np.ndarray, state: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state; and update gate, reset gate, candidate and the candidate's share of the old state."""
    units = state.shape[1]
    recalled = state @ weights
    gates = _sigmoid(given[:, :2 * units] + recalled[:, :2 * units])
    update, reset, old = gates[:, :units], gates[:, units:], recalled[:, 2 * units:]
    candidate = np.tanh(given[:, 2 * units:] + reset * old)
    return candidate + update * (state - candidate), update, reset, candidate, old


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _by_class(model: GatedModel, rows: np.ndarray):
    """For each class with several rows that occurs in ``rows``: its slice of rows, and where it occurs."""
    classes = model.class_of[rows]
    order = np.argsort(classes, kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(len(model.first_row)))
    for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(model.first_row) > 1)):
        yield slice(model.first_row[k], model.first_row[k + 1]), order[cuts[k]:cuts[k + 1]]


def _log_chance_of(chosen: np.ndarray, weights: np.ndarray, bias: np.ndarray, states: np.ndarray) -> np.ndarray:
    """The log softmax of one chosen outcome per state, in blocks that stay in the processor's cache."""
    out = np.empty(len(states), np.float32)
    for begin in range(0, len(states), _BLOCK):
        part = slice(begin, begin + _BLOCK)
        scores = weights @ states[part].T
        scores += bias[:, None]
        scores -= scores.max(0)
        found = scores[chosen[part], np.arange(scores.shape[1])]
        out[part] = found - np.log(np.exp(scores, out=scores).sum(0))
    return out


def _log_chances(model: GatedModel, states: np.ndarray, rows: np.ndarray) -> np.ndarray:
    w = model.weights
    out = _log_chance_of(model.class_of[rows], w["class"], w["class_bias"], states)
    for members, at in _by_class(model, rows):
        out[at] += _log_chance_of(rows[at] - members.start, w["row"][members], w["row_bias"][members], states[at])
    return out


def log_likelihoods(model: GatedModel, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The natural log of each token's chance after all tokens before it in the same text.

    ``starts`` says where each text begins (one more entry than texts). Texts are dealt to slots of nearly equal
    length that are read side by side; the state is cleared where a text begins.
    """
    lengths = np.diff(starts)
    slots = [(0, k) for k in range(min(_SLOTS, len(lengths)))]
    slot = np.zeros(len(lengths), np.int64)
    for text in np.argsort(-lengths, kind="stable"):
        filled, k = slots[0]
        slot[text] = k
        heapq.heapreplace(slots, (filled + int(lengths[text]), k))
    texts = np.argsort(slot, kind="stable")
    begin = np.concatenate([[0], np.cumsum(lengths[texts])])
    place = np.arange(begin[-1]) + np.repeat(starts[:-1][texts] - begin[:-1], lengths[texts])
    targets = rows[place]
    sizes = np.array([filled for filled, _ in sorted(slots, key=lambda s: s[1])])
    heads = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    by_size = np.argsort(-sizes, kind="stable")
    heads, sizes = heads[by_size], sizes[by_size]
    inputs = np.concatenate([[0], targets[:-1]])
    carried = np.ones(len(targets), np.float32)
    fresh = begin[:-1][lengths[texts] > 0]
    inputs[fresh], carried[fresh] = 0, 0
    out, w = np.empty(len(targets), np.float32), model.weights
    state = np.zeros((len(sizes), w["state"].shape[0]), np.float32)
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    states, places, held = [], [], 0
    for t, n in enumerate(active):
        at = heads[:n] + t
        state = _step(w["input"][inputs[at]], state[:n] * carried[at, None], w["state"])[0]
        states.append(state)
        places.append(at)
        held += n
        if held >= _CHUNK or t + 1 == len(active):
            seen = np.concatenate(places)
            out[seen] = _log_chances(model, np.concatenate(states), targets[seen])
            states, places, held = [], [], 0
    chances = np.empty(len(rows), np.float32)
    chances[place] = out
    return chances


def _gradients(model: GatedModel, inputs: np.ndarray, targets: np.ndarray, carried: np.ndarray,
               state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean loss over a window (steps by slots), and the state after it."""
    w, steps = model.weights, []
    units, n = state.shape[1], targets.size
    for t in range(len(inputs)):
        before = state * carried[t, :, None]
        state, *parts = _step(w["input"][inputs[t]], before, w["state"])
        steps.append((before, state, *parts))
    states, rows = np.concatenate([s[1] for s in steps]), targets.ravel()
    error = np.exp(_log_softmax(states @ w["class"].T + w["class_bias"]))
    error[np.arange(n), model.class_of[rows]] -= 1
    error /= n
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    grads["class"], grads["class_bias"] = error.T @ states, error.sum(0)
    back = error @ w["class"]
    for members, at in _by_class(model, rows):
        error = np.exp(_log_softmax(states[at] @ w["row"][members].T + w["row_bias"][members]))
        error[np.arange(len(at)), rows[at] - members.start] -= 1
        error /= n
        grads["row"][members], grads["row_bias"][members] = error.T @ states[at], error.sum(0)
        back[at] += error @ w["row"][members]
    back = back.reshape(*inputs.shape, units)
    later, given = np.zeros_like(state), np.empty((*inputs.shape, 3 * units), np.float32)
    for t in range(len(inputs) - 1, -1, -1):
        before, _, update, reset, candidate, old = steps[t]
        flow = back[t] + later
        d_candidate = flow * (1 - update) * (1 - candidate ** 2)
        d_update = flow * (before - candidate) * update * (1 - update)
        d_reset = d_candidate * old * reset * (1 - reset)
        given[t] = np.concatenate([d_update, d_reset, d_candidate], 1)
        recalled = np.concatenate([d_update, d_reset, d_candidate * reset], 1)
        grads["state"] += before.T @ recalled
        later = (flow * update + recalled @ w["state"].T) * carried[t, :, None]
    order = np.argsort(inputs.ravel(), kind="stable")
    used, first = np.unique(inputs.ravel()[order], return_index=True)
    grads["input"][used] = np.add.reduceat(given.reshape(-1, 3 * units)[order], first)
    return grads, state


def train(model: GatedModel, rows: np.ndarray, starts: np.ndarray, slots: int = 64, window: int = 32,
          rate: float = 0.05) -> GatedModel:
    """One pass of truncated backpropagation over texts laid end to end; the given model stays as it is."""
    model = GatedModel(model.first_row, {k: v.copy() for k, v in model.weights.items()})
    slots = max(1, min(slots, len(rows) // window))
    length = len(rows) // slots
    carried = np.ones(len(rows), np.float32)
    carried[starts[:-1][np.diff(starts) > 0]] = 0
    inputs = np.where(carried > 0, np.concatenate([[0], rows[:-1]]), 0)
    inputs, targets, carried = (x[:slots * length].reshape(slots, length).T for x in (inputs, rows, carried))
    state = np.zeros((slots, model.weights["state"].shape[0]), np.float32)
    squares = {k: np.full_like(v, 1e-6) for k, v in model.weights.items()}
    for t in range(0, length, window):
        part = slice(t, t + window)
        grads, state = _gradients(model, inputs[part], targets[part], carried[part], state)
        for k, g in grads.items():
            squares[k] += g * g
            model.weights[k] -= rate * g / np.sqrt(squares[k])
    return model
