"""The batched scores of the attention model against one token at a time."""

import math

import numpy as np
import pytest

from layerkit.llm.attention import CLASSES, STRIDE, WINDOW, Attention


def softmax(z):
    e = np.exp(z - z.max())
    return e / e.sum()


def test_scores_equal_those_of_single_tokens():
    draw = np.random.default_rng(4)
    counts, own = draw.integers(0, 50, 300), draw.integers(0, CLASSES, 300)
    model = Attention(counts, own, (draw.integers(0, 300, (8, WINDOW + 1)) for _ in range(20)), 20)
    w = {k: v.astype(float) for k, v in model.weights.items()}
    texts = [draw.integers(0, 300, n) for n in (1, 0, 5, WINDOW, WINDOW + 1, 100, 3)]
    mass = counts + 0.5

    def log_probability(text, i):
        window = max(0, math.ceil((i + 1 - WINDOW) / STRIDE)) * STRIDE
        seen = [text[j - 1] if j else model.start for j in range(window, i + 1)]
        x = w["token"][seen] + w["place"][: len(seen)]
        share = softmax(x @ w["key"] @ (x[-1] @ w["query"]) / math.sqrt(x.shape[1]))
        h = x[-1] + share @ (x @ w["value"])
        own_class = softmax(h @ w["out"] + w["bias"])[own[text[i]]]
        return math.log10(own_class * mass[text[i]] / mass[own == own[text[i]]].sum())

    got = model.score(np.concatenate(texts).astype("<u4"), np.r_[0, np.cumsum([len(t) for t in texts])])
    assert got == pytest.approx([sum(log_probability(t, i) for i in range(len(t))) for t in texts], rel=1e-4)
