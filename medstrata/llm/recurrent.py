"""A gated recurrent network over word symbols with a class-factored softmax, in numpy.

Symbols below ``HEAD`` are frequent words, in classes of ``CLASS_WORDS`` by
frequency; each further symbol is a class of its own, standing for rare words alike in
spelling. The probability of a symbol is that of its class times that within it.
Sequences run side by side in lanes, and their state carries over from window to window.
"""

from __future__ import annotations

import numpy as np

HEAD, CLASS_WORDS, TAILS = 1024, 32, 96
HEAD_CLASSES = HEAD // CLASS_WORDS
CLASSES = HEAD_CLASSES + TAILS
HIDDEN = 32
WINDOW = 24
#: Sequences scored side by side, and rows that then go through the softmax at once; as many as fit the processor's cache.
SCORED_LANES, SCORED_ROWS = 512, 8192
#: Rows of these whose classes are weighed at once.
SOFTMAX_ROWS = 1024

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 11) -> Weights:
    """``x``: input of each symbol to the gates; ``u``: state to gates; ``c``, ``w``: softmax layers."""
    rng = np.random.default_rng(seed)
    shapes = {"x": (HEAD + TAILS, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "c": (HIDDEN + 1, CLASSES), "w": (HEAD, HIDDEN + 1)}
    return {name: (rng.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in shapes.items()}


class Cell:
    """The gates of the network: with weights laid out gate by gate, a step needs few passes over memory."""

    def __init__(self, weights: Weights):
        x, u = (np.stack(np.split(weights[name], 3, axis=1)) for name in ("x", "u"))
        # 1 / (1 + exp(-v)) opens a gate, and tanh(v) = 2 / (1 + exp(-2 v)) - 1
        self.x_gates, self.u_gates, self.x_fresh, self.u_fresh = -x[:2], -u[:2], -2 * x[2], -2 * u[2]

    def advance(self, state: np.ndarray, symbols: np.ndarray, gates=None, held=None, fresh=None, after=None) -> np.ndarray:
        """One step of all lanes: the new state. What the way back needs is left in the arrays given."""
        gates = np.matmul(state, self.u_gates, out=gates)
        gates += self.x_gates.take(symbols, axis=1)
        update, reset = part_open(gates)
        held = np.multiply(reset, state, out=held)
        fresh = np.matmul(held, self.u_fresh, out=fresh)
        fresh += self.x_fresh.take(symbols, axis=0)
        part_open(fresh)
        fresh *= 2
        fresh -= 1
        after = np.subtract(fresh, state, out=after)
        after *= update
        after += state
        return after


def part_open(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(x)), written over ``x``; the reciprocal of infinity is 0, as it should be."""
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def class_of(symbols: np.ndarray) -> np.ndarray:
    return np.where(symbols < HEAD, symbols // CLASS_WORDS, symbols - HEAD + HEAD_CLASSES)


def log_softmax(scores: np.ndarray, own: np.ndarray, learning: bool) -> np.ndarray:
    """Log share of each row's ``own`` column. Overwrites ``scores``; when learning, by the loss's gradient."""
    rows = np.arange(len(own))
    if scores.max(initial=0) > 60:
        scores -= scores.max(axis=1, keepdims=True)
    logs = scores[rows, own]
    np.exp(scores, out=scores)
    sums = scores @ np.ones(scores.shape[1], scores.dtype)
    logs -= np.log(sums)
    if learning:
        scores *= np.reciprocal(sums)[:, None]
        scores[rows, own] -= 1
    return logs


def outputs(weights: Weights, states: np.ndarray, targets: np.ndarray, slopes: Weights | None = None):
    """Natural log probability of each target; with ``slopes``, gradients are added and that of the states returned."""
    learning, n = slopes is not None, len(targets)
    classes = class_of(targets).astype(np.uint8)
    logs, back = np.empty(n, np.float32), np.empty_like(states) if learning else None
    layer, bias = weights["c"][:HIDDEN], weights["c"][HIDDEN]
    room = np.empty((SOFTMAX_ROWS, CLASSES), np.float32)
    for at in range(0, n, SOFTMAX_ROWS):
        rows = slice(at, at + SOFTMAX_ROWS)
        scores = np.matmul(states[rows], layer, out=room[: n - at])
        scores += bias
        logs[rows] = log_softmax(scores, classes[rows], learning)
        if learning:
            slopes["c"][:HIDDEN] += (scores.T @ states[rows]).T
            slopes["c"][HIDDEN] += np.ones(len(scores), np.float32) @ scores
            np.matmul(scores, layer.T, out=back[rows])
    order = np.argsort(classes, kind="stable")  # rows of one class lie side by side
    ends = np.searchsorted(classes[order], np.arange(HEAD_CLASSES + 1))
    order = order[: ends[-1]]
    given = np.ones((len(order), HIDDEN + 1), np.float32)
    given[:, :HIDDEN] = states.take(order, axis=0)
    words = weights["w"].reshape(HEAD_CLASSES, CLASS_WORDS, HIDDEN + 1)
    groups = [(k, slice(ends[k], ends[k + 1])) for k in np.flatnonzero(np.diff(ends))]
    scores = np.empty((len(order), CLASS_WORDS), np.float32)
    for k, rows in groups:
        np.matmul(given[rows], words[k].T, out=scores[rows])
    logs[order] += log_softmax(scores, targets[order] % CLASS_WORDS, learning)
    if not learning:
        return logs
    for k, rows in groups:
        slopes["w"][k * CLASS_WORDS : (k + 1) * CLASS_WORDS] += scores[rows].T @ given[rows]
        given[rows] = scores[rows] @ words[k]
    back[order] += given[:, :HIDDEN]
    return logs, back


def train(weights: Weights, stream: np.ndarray, lanes: int = 48, rate: float = 0.004) -> Weights:
    """One pass over a stream of symbols by backpropagation truncated to windows (Adam steps)."""
    weights = {k: v.copy() for k, v in weights.items()}
    steps = len(stream) // lanes
    if steps < 2:
        return weights
    grid = np.ascontiguousarray(stream[: steps * lanes].reshape(lanes, steps).T)
    mean, square, slopes = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(3))
    states = np.zeros((WINDOW + 1, lanes, HIDDEN), np.float32)
    gates = np.empty((WINDOW, 2, lanes, HIDDEN), np.float32)
    all_held, all_fresh = np.empty((2, WINDOW, lanes, HIDDEN), np.float32)
    all_into, by_symbol = np.empty((WINDOW, lanes, 3 * HIDDEN), np.float32), np.empty((WINDOW * lanes, 3 * HIDDEN), np.float32)
    for turn, at in enumerate(range(0, steps - 1, WINDOW), 1):
        wanted = grid[at + 1 : at + WINDOW + 1]
        size = len(wanted)
        given, cell = grid[at : at + size], Cell(weights)
        with np.errstate(over="ignore"):
            for k in range(size):
                cell.advance(states[k], given[k], gates[k], all_held[k], all_fresh[k], states[k + 1])
        for slope in slopes.values():
            slope.fill(0)
        _, back = outputs(weights, states[1 : size + 1].reshape(-1, HIDDEN), wanted.ravel(), slopes)
        into = all_into[:size]
        way_back(weights["u"], states, gates, all_held, all_fresh, back.reshape(size, lanes, HIDDEN), into, slopes["u"])
        order = np.argsort(given.ravel().astype(np.int16), kind="stable")  # short integers sort fastest
        symbols = given.ravel()[order]
        firsts = np.flatnonzero(np.diff(symbols, prepend=-1))
        rows = into.reshape(-1, 3 * HIDDEN).take(order, axis=0, out=by_symbol[: len(order)], mode="clip")
        # as complex numbers, two are added in one step
        slopes["x"][symbols[firsts]] = np.add.reduceat(rows.view(np.complex64), firsts).view(np.float32)
        states[0] = states[size]
        young = (1 - 0.99**turn) ** 0.5
        for name, slope in slopes.items():
            slope *= 0.1 / (size * lanes)
            mean[name] *= 0.9
            mean[name] += slope
            slope *= slope
            square[name] *= 0.99
            square[name] += slope  # a tenth squared is the hundredth that is due
            scale = np.sqrt(square[name], out=slope)
            scale += 1e-6 * young
            change = np.divide(mean[name], scale, out=scale)
            change *= rate * young / (1 - 0.9**turn)
            weights[name] -= change
    return weights


def way_back(u: np.ndarray, states, gates, held, fresh, back: np.ndarray, into: np.ndarray, slope: np.ndarray) -> None:
    """Writes the gradients of the gates' and the fresh state's inputs to ``into``, and adds that of ``u`` to ``slope``.

    ``back`` has those of the states as the softmax sees them, and is overwritten.
    """
    from_gates, from_fresh = (np.ascontiguousarray(part.T) for part in np.split(u, [2 * HIDDEN], axis=1))
    carried, d_held, d_fresh, some = np.zeros((4, *back.shape[1:]), np.float32)
    d_gates = np.empty((len(carried), 2 * HIDDEN), np.float32)
    total = np.zeros((3 * HIDDEN, HIDDEN), np.float32)
    for k in reversed(range(len(back))):
        due, (update, reset) = back[k], gates[k]
        due += carried
        np.multiply(fresh[k], fresh[k], out=d_fresh)
        np.subtract(1, d_fresh, out=d_fresh)
        d_fresh *= update
        d_fresh *= due
        np.matmul(d_fresh, from_fresh, out=d_held)
        due *= np.subtract(1, update, out=some)
        np.subtract(states[k + 1], states[k], out=some)
        np.multiply(some, due, out=d_gates[:, :HIDDEN])
        np.subtract(1, reset, out=some)
        some *= held[k]
        np.multiply(some, d_held, out=d_gates[:, HIDDEN:])
        np.matmul(d_gates, from_gates, out=carried)
        carried += due
        d_held *= reset
        carried += d_held
        total[: 2 * HIDDEN] += d_gates.T @ states[k]
        total[2 * HIDDEN :] += d_fresh.T @ held[k]
        into[k, :, : 2 * HIDDEN] = d_gates
        into[k, :, 2 * HIDDEN :] = d_fresh
    slope += total.T


def log_likelihoods(weights: Weights, symbols: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """Natural log probability of each whole sequence, following the symbol ``start``.

    ``symbols`` holds the sequences one after the other.
    """
    order = np.argsort(-sizes, kind="stable")  # sequences side by side are about as long
    begins, total, cell = np.cumsum(sizes) - sizes, np.zeros(len(sizes)), Cell(weights)
    for first in range(0, len(order), SCORED_LANES):
        lanes = order[first : first + SCORED_LANES]
        total[lanes] = side_by_side(weights, cell, symbols, begins[lanes], sizes[lanes], start)
    return total


def side_by_side(weights: Weights, cell: Cell, symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """``log_likelihoods`` of sequences that come longest first."""
    total, longest = np.zeros(len(sizes)), int(sizes[0])
    live = len(sizes) - np.searchsorted(sizes[::-1], np.arange(longest), side="right")
    state, last = np.zeros((len(sizes), HIDDEN), np.float32), np.full(len(sizes), start)
    at = 0
    while at < longest:
        now = live[at : at + max(1, SCORED_ROWS // int(live[at]))]
        ends = np.cumsum(now)
        lane = np.arange(ends[-1]) - np.repeat(ends - now, now)
        targets = symbols[begins[lane] + np.repeat(np.arange(at, at + len(now)), now)]
        states = np.empty((len(targets), HIDDEN), np.float32)
        with np.errstate(over="ignore"):
            for n, end in zip(now.tolist(), ends.tolist()):
                state = cell.advance(state[:n], last[:n], after=states[end - n : end])
                last = targets[end - n : end]
        total += np.bincount(lane, outputs(weights, states, targets), len(total))
        at += len(now)
    return total
