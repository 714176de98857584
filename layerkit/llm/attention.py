"""A small causal self-attention model in numpy.

One attention layer over embedded token ids predicts the class of the next token.
A class is a set of tokens that occur among the same neighbours, and a token's share
of its class comes from counts over the whole corpus, so the output layer stays
small whatever the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np

WIDTH = 16
WINDOW = 32
STRIDE = 24
CLASSES = 128
COMMON = 150
STEPS = 1500
BATCH = 48
RATE = 0.01
WINDOWS_AT_ONCE = 256
#: Exponents of single precision stay finite up to here.
MOST = np.float32(80)


def centroids(sample: np.ndarray, k: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means over a sample."""
    centres = sample[np.linspace(0, len(sample) - 1, k).astype(int)]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        held = np.sqrt((sums * sums).sum(1)) > 0
        centres = np.where(held[:, None], sums / np.maximum(np.sqrt((sums * sums).sum(1, keepdims=True)), 1e-12), centres)
    return centres


def contexts(token: np.ndarray, slot: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A row of unit length for each of the tokens 0, 1, ... from how often it has each neighbour."""
    near = np.zeros((token.max(initial=-1) + 1, 2 * (COMMON + 1)), np.float32)
    near[token, slot] = np.sqrt(n)
    return near / np.sqrt((near * near).sum(1, keepdims=True))


def windows(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window over ``n`` tokens starts, and the first place in it that is scored.

    Windows overlap, so tokens after the first window see at least ``WINDOW - STRIDE``
    others; every token is scored in just one window.
    """
    starts = np.arange(0, max(n - WINDOW, 0) + STRIDE, STRIDE)
    return starts, np.where(starts > 0, WINDOW - STRIDE, 0)


class Attention:
    def __init__(self, counts: np.ndarray, own: np.ndarray, batches: Iterable[np.ndarray], steps: int, seed: int = 0) -> None:
        """``counts`` and ``own``: how often each token id occurs in the corpus, and its class.

        ``batches``: ``steps`` arrays to fit on, with rows of ``WINDOW`` + 1 ids in
        succession; ``len(counts)`` stands before a text's start and after its end.
        """
        draw = np.random.default_rng(seed)
        self.start = len(counts)  # one more id, for the start of a text
        self.own = own
        mass = counts + 0.5  # a token that the corpus lacks counts half
        self.share = np.log(mass / np.bincount(self.own, mass, CLASSES)[self.own])
        first = lambda *size: draw.normal(0, 0.1, size).astype(np.float32)
        self.weights = {
            "token": first(len(counts) + 1, WIDTH),
            "place": first(WINDOW, WIDTH),
            "query": first(WIDTH, WIDTH),
            "key": first(WIDTH, WIDTH),
            "value": first(WIDTH, WIDTH),
            "out": first(WIDTH, CLASSES),
            "bias": np.log(np.bincount(self.own, counts + 0.5, CLASSES) + 1e-9).astype(np.float32),
        }
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
        self._fit(batches, steps)

    def _forward(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["token"][ids] + w["place"]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        a = q @ k.transpose(0, 2, 1)
        a *= 1 / math.sqrt(WIDTH)
        a += self.mask
        a -= a.max(2, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(2, keepdims=True)
        return x, q, k, v, a, x + a @ v

    def _hidden(self, ids: np.ndarray, projection: np.ndarray, room: np.ndarray) -> np.ndarray:
        """The last of ``_forward``'s results, without what only fitting needs.

        ``projection``: weights of queries (scaled), keys and values side by side. ``room``: memory for the attention.
        """
        n, t = ids.shape
        x = self.weights["token"][ids]
        x += self.weights["place"]
        q, k, v = np.split((x.reshape(-1, WIDTH) @ projection).reshape(n, t, 3 * WIDTH), 3, axis=2)
        a = np.matmul(q, k.transpose(0, 2, 1), out=room[:n])
        a += self.mask
        np.minimum(a, MOST, out=a)
        np.exp(a, out=a)
        mixed = a @ v
        mixed /= a.sum(2, keepdims=True)
        x += mixed
        return x

    def _logits(self, h: np.ndarray) -> np.ndarray:
        z = h @ self.weights["out"] + self.weights["bias"]
        return z - z.max(-1, keepdims=True)

    def _fit(self, batches: Iterable[np.ndarray], steps: int) -> None:
        """Adam, one step for each batch."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step, ids in enumerate(batches, 1):
            for name, g in self._gradients(ids[:, :-1], ids[:, 1:]).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                rate = RATE * min(1, 2 - 2 * step / (steps + 1)) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                self.weights[name] -= rate * mean[name] / (np.sqrt(square[name]) + 1e-8)

    def _gradients(self, ids: np.ndarray, following: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x, q, k, v, a, h = self._forward(ids)
        p = np.exp(self._logits(h))
        p /= p.sum(2, keepdims=True)
        told = following < self.start
        b, t = np.nonzero(told)
        p[b, t, self.own[following[b, t]]] -= 1
        p *= told[..., None] / max(len(b), 1)
        flat = lambda z: z.reshape(-1, z.shape[-1])
        dh = p @ w["out"].T
        da = dh @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(2, keepdims=True)) / math.sqrt(WIDTH)
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
        dx = dh + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
        token = np.zeros_like(w["token"])
        np.add.at(token, ids, dx)
        return {
            "token": token,
            "place": dx.sum(0),
            "query": flat(x).T @ flat(dq),
            "key": flat(x).T @ flat(dk),
            "value": flat(x).T @ flat(dv),
            "out": flat(h).T @ flat(p),
            "bias": p.sum((0, 1)),
        }

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log10 probability of each text; text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""
        size = np.diff(bounds)
        per = [windows(n) for n in size.tolist()]
        text = np.repeat(np.arange(len(size)), [len(s) for s, _ in per])
        starts = np.concatenate([s for s, _ in per]) if per else np.zeros(0, np.int64)
        first = np.concatenate([f for _, f in per]) if per else starts
        total = np.zeros(len(size))
        # The large arrays are reused: fresh memory for each step would take longer than the sums.
        w = self.weights
        projection = np.concatenate([w["query"] / np.float32(math.sqrt(WIDTH)), w["key"], w["value"]], 1)
        room = np.empty((WINDOWS_AT_ONCE, WINDOW, WINDOW), np.float32)
        logits = np.empty((WINDOWS_AT_ONCE * WINDOW, CLASSES), np.float32)
        ones = np.ones(CLASSES, np.float32)
        for a in range(0, len(starts), WINDOWS_AT_ONCE):
            own, begin = text[a : a + WINDOWS_AT_ONCE], starts[a : a + WINDOWS_AT_ONCE]
            place = begin[:, None] + np.arange(WINDOW)
            there = place < size[own][:, None]
            to = ids[np.minimum(bounds[own][:, None] + place, len(ids) - 1)].astype(np.int64)
            seen = np.empty_like(to)
            seen[:, 1:] = to[:, :-1]
            seen[:, 0] = np.where(begin > 0, ids[np.maximum(bounds[own] + begin - 1, 0)], self.start)
            scored = there & (np.arange(WINDOW) >= first[a : a + WINDOWS_AT_ONCE][:, None])
            b, told = np.nonzero(scored)[0], to[scored]
            z = np.matmul(self._hidden(seen, projection, room)[scored], w["out"], out=logits[: len(b)])
            z += w["bias"]
            np.clip(z, -MOST, MOST, out=z)
            p = z[np.arange(len(b)), self.own[told]].astype(float) + self.share[told]
            p -= np.log(np.exp(z, out=z) @ ones)
            total += np.bincount(own[b], p, len(size))
        return total / math.log(10)
