"""The recurrent network's scores equal a plain step-by-step computation, and long words stay whole."""

import math

import numpy as np

from medstrata.llm import recurrent
from medstrata.llm.likelihood import END, MOST_LANES, distinct, tokens, training_stream
from medstrata.llm.recurrent import CLASS_WORDS, HEAD, HEAD_CLASSES, HIDDEN, TAILS


def plain_score(w, sequence, start):
    """Log probability of one sequence, one number after the other."""
    sigmoid = lambda v: 1 / (1 + math.exp(-v))
    log_share = lambda scores, at: scores[at] - math.log(sum(math.exp(s) for s in scores))
    state, last, total = [0.0] * HIDDEN, start, 0.0
    for symbol in sequence:
        x = w["x"][last].tolist()
        u = w["u"].tolist()
        gate = [sigmoid(x[k] + sum(state[i] * u[i][k] for i in range(HIDDEN))) for k in range(2 * HIDDEN)]
        held = [gate[HIDDEN + i] * state[i] for i in range(HIDDEN)]
        fresh = [math.tanh(x[2 * HIDDEN + k] + sum(held[i] * u[i][2 * HIDDEN + k] for i in range(HIDDEN))) for k in range(HIDDEN)]
        state = [(1 - gate[k]) * state[k] + gate[k] * fresh[k] for k in range(HIDDEN)]
        full = [*state, 1.0]
        own = symbol // CLASS_WORDS if symbol < HEAD else symbol - HEAD + HEAD_CLASSES
        total += log_share([sum(f * c for f, c in zip(full, column)) for column in w["c"].T.tolist()], own)
        if symbol < HEAD:
            words = w["w"][own * CLASS_WORDS : (own + 1) * CLASS_WORDS].tolist()
            total += log_share([sum(f * c for f, c in zip(full, row)) for row in words], symbol % CLASS_WORDS)
        last = symbol
    return total


def test_scores_equal_a_plain_loop():
    rng = np.random.default_rng(2)
    weights = recurrent.train(recurrent.new_weights(), rng.integers(0, 60, 4000), lanes=8)
    sizes = np.array([3, 1, 40, 25])
    symbols = rng.choice(np.r_[np.arange(60), HEAD + np.arange(TAILS)], sizes.sum())
    found = recurrent.log_likelihoods(weights, symbols, sizes, 5)
    parts = np.split(symbols, np.cumsum(sizes)[:-1])
    assert np.allclose(found, [plain_score(weights, part.tolist(), 5) for part in parts], rtol=1e-4)


def test_training_learns_an_order():
    stream = np.tile([1, 2, 3, 40], 6000)
    weights = recurrent.new_weights()
    for _ in range(4):
        weights = recurrent.train(weights, stream, lanes=16)
    ordered, mixed = np.tile([1, 2, 3, 40], 20), np.tile([3, 1, 40, 2], 20)
    scores = recurrent.log_likelihoods(weights, np.r_[ordered, mixed], np.array([80, 80]), 40)
    assert scores[0] > -20 and scores[1] < -150


def test_a_first_step_follows_the_slope():
    rng = np.random.default_rng(4)
    stream = rng.choice(np.r_[np.arange(40), HEAD + np.arange(5)], recurrent.WINDOW + 1)
    before = recurrent.new_weights()
    after = recurrent.train(before, stream, lanes=1)
    score = lambda: recurrent.log_likelihoods(before, stream[1:], np.array([recurrent.WINDOW]), stream[0])[0]
    checked = 0
    for name in before:
        for at in zip(*(axis[:: len(axis) // 250 + 1] for axis in np.nonzero(abs(after[name] - before[name]) > 1e-3))):
            old, ends = before[name][at], []
            for step in (0.02, -0.02):
                before[name][at] = old + step
                ends.append(score())
            before[name][at] = old
            slope = (ends[0] - ends[1]) / 0.04
            if abs(slope) > 0.01:
                assert np.sign(after[name][at] - old) == np.sign(slope), (name, at)
                checked += 1
    assert checked > 100


def test_a_step_writes_to_the_arrays_given():
    weights, rng = recurrent.new_weights(), np.random.default_rng(5)
    cell, state = recurrent.Cell(weights), rng.random((6, HIDDEN), np.float32)
    symbols, after = rng.integers(0, HEAD, 6), np.empty((6, HIDDEN), np.float32)
    gates, held, fresh = np.empty((2, 6, HIDDEN), np.float32), np.empty_like(after), np.empty_like(after)
    assert cell.advance(state, symbols, gates, held, fresh, after) is after
    assert np.allclose(after, state + gates[0] * (fresh - state)) and np.allclose(held, gates[1] * state)
    assert np.allclose(after, cell.advance(state, symbols))


def test_different_ids_are_numbered_in_order():
    ids = np.array([9, 2**63 + 5, 9, 0, 2**63 + 5, 7], np.uint64)
    own, place = distinct(ids)
    assert own.tolist() == [0, 7, 9, 2**63 + 5] and own[place].tolist() == ids.tolist()
    assert [len(found) for found in distinct(ids[:0])] == [0, 0]


def test_a_word_of_megabytes_is_one_token():
    long = b"x" * 2_600_000
    ids, sizes = tokens([b"a " + long + b" b", None, long, b"", b"xx " * 700_000])
    assert sizes.tolist() == [4, 1, 2, 1, 700_001]
    assert ids[1] == ids[5] and ids[3] == ids[4] == END


def test_every_text_gives_a_stretch():
    sizes = np.array([1, 9, 10, 205])
    ids = np.arange(sizes.sum(), dtype=np.uint64)
    stream, lanes = training_stream(ids, MOST_LANES)
    assert len(stream) % lanes == 0 and len(stream) - len(ids) < lanes
    found = stream[: len(ids)]
    owners = np.repeat(np.arange(4), sizes)[found.astype(int)]
    assert np.bincount(owners).tolist() == [1, 9, 10, 205]
    assert np.all(np.diff(found[owners == 3].astype(int)) == 1)
