"""Language-model scores against a plain decision-by-decision version, on made-up texts."""

import math
from collections import Counter

import numpy as np
import pytest

from tripyard.llm import context_mixing as model

TRAINING = [b"the cat sat on the mat.", b"the dog sat on the log.", b"", "où est le chat? été".encode(), b"a cat and a dog"]
TEXTS = [b"the cat and the dog sat on the log.", b"", b"qqq zzz 123", "le chat été".encode(), b"x" * 60 + b" the end"]


def _tables(texts):
    counts = np.zeros((model.PREDICTORS, model.CONTEXTS * model.SYMBOLS), np.int64)
    model.count_symbols(texts, counts)
    return model.predictions(counts)


def _steps(text):
    """Every symbol of a text with its four contexts."""
    for at, symbol in enumerate([*text, model.END]):
        before = b"\0" * 3 + text[:at]
        word = b""
        while len(word) < min(at, 24) and (chr(text[at - 1 - len(word)]) in "abcdefghijklmnopqrstuvwxyz" or text[at - 1 - len(word)] >= 128):
            word = text[at - 1 - len(word) : at]
        yield symbol, [before[-1:], before[-2:], before[-3:], word]


def _path(symbol):
    start, size = model._START[symbol], model._LENGTH[symbol]
    return list(zip(model._NODE[start : start + size].tolist(), model._YES[start : start + size].tolist()))


def _plain_bits(text, seen):
    weights, errors = [[1.4 / 4] * 4, [0.0] * 4], [[0.0] * 4, [0.0] * 4]
    bits, block, n = 0.0, 0, 0
    for symbol, found in _steps(text):
        for node, yes in _path(symbol):
            x = []
            for k, context in enumerate(found):
                odds = math.log((seen[k, context, node, 1] + 0.4) / (seen[k, context, node, 0] + 0.4))
                x.append(max(-127, min(127, round(odds * 12))) / 12)
            gates = [1, int(x[3] != 0)]
            mixed = sum(gate * w * v for gate, ws in zip(gates, weights) for w, v in zip(ws, x))
            chance = 1 / (1 + math.exp(-mixed))
            bits -= math.log2(chance if yes else 1 - chance)
            for gate, sums in zip(gates, errors):
                for k in range(4):
                    sums[k] += gate * (chance - yes) * x[k]
            n += 1
            if n == model.BLOCKS[min(block, len(model.BLOCKS) - 1)]:
                weights = [[w - float(model.RATE) * e / n for w, e in zip(ws, es)] for ws, es in zip(weights, errors)]
                errors, block, n = [[0.0] * 4, [0.0] * 4], block + 1, 0
    return bits


def test_costs_equal_those_of_a_plain_version(monkeypatch):
    monkeypatch.setattr(model, "CONTEXT_BITS", 16)
    monkeypatch.setattr(model, "CONTEXTS", 1 << 16)
    monkeypatch.setattr(model, "BLOCKS", (16, 40, 64))
    seen = Counter()
    for text in TRAINING:
        for symbol, found in _steps(text):
            for k, context in enumerate(found):
                for node, yes in _path(symbol):
                    seen[k, context, node, yes] += 1
    want = [_plain_bits(text, seen) for text in TEXTS]
    assert model.text_costs(TEXTS, _tables(TRAINING)) == pytest.approx(want, rel=1e-4)


def test_costs_do_not_depend_on_where_texts_are_cut(monkeypatch):
    long = b" ".join(TRAINING * 30)
    texts = [*TEXTS, long, b"y" * 3000]
    whole = model.text_costs(texts, tables := _tables([long]))
    monkeypatch.setattr(model, "CHUNK", 100)
    assert (_tables([long]) == tables).all()
    assert model.text_costs(texts, tables) == pytest.approx(whole, rel=1e-5)
