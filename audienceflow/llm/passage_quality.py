"""Document quality by attention over passages (multiple-instance learning).

A document is a bag of passages. Every passage is encoded from its bytes: how
often each byte value occurs, and how strongly the passage repeats itself at
short distances. Gated attention, learned from document labels alone, weighs
the passages, and the weighted sum of their codes gives the document's score.
So one bad passage can sink a long document, and the label need not say which.

Defined results: null and empty texts form one empty passage and get its
score; without labels of both kinds every score is the share of label 1
(0.5 with no label at all).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from audienceflow.llm.texts import slices, utf8

LAGS = range(2, 20)
PASSAGE_BYTES = 600


def passages(texts: pa.Array, size: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the first passage of each text.

    A text is cut into equal passages of about ``size`` bytes, at least one.
    """
    data, bounds = utf8(texts)
    lengths = np.diff(bounds)
    counts = np.maximum(1, np.round(lengths / size).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(lengths)), counts)
    step = np.arange(first[-1]) - first[owner]
    starts = bounds[owner] + step * lengths[owner] // counts[owner]
    ends = bounds[owner] + (step + 1) * lengths[owner] // counts[owner]
    sizes = np.maximum(ends - starts, 1)
    of_byte = np.repeat(np.arange(len(starts)), ends - starts)
    histogram = np.bincount(of_byte * 256 + data, minlength=256 * len(starts)).reshape(-1, 256)
    repeats = np.zeros((len(starts), len(LAGS)), np.float32)
    running = np.zeros(len(data) + 1, np.int32)
    for column, lag in enumerate(LAGS):
        np.cumsum(data[lag:] == data[:-lag], out=running[1 : max(1, len(data) - lag + 1)])
        running[max(1, len(data) - lag + 1) :] = running[max(0, len(data) - lag)]
        repeats[:, column] = (running[ends] - running[starts]) / sizes
    peak = repeats.max(1, keepdims=True)
    scale = np.log1p(sizes)[:, None] / 8
    return np.hstack([np.sqrt(histogram / sizes[:, None]), repeats, peak, scale]).astype(np.float32), first[:-1]


class PassageModel:
    """Gated attention over passage codes: p = sigmoid(c . sum(a_i h_i) + b)."""

    def __init__(self, weights: dict[str, np.ndarray], prior: float | None = None):
        self.weights, self.prior = weights, prior

    @classmethod
    def fit(
        cls, texts: Iterable[str], labels: Iterable[int],
        width: int = 24, rounds: int = 40, batch: int = 64, rate: float = 0.01, seed: int = 7,
    ) -> PassageModel:
        """Train on the driver by Adam; callers bound the sample they pass."""
        texts, y = pa.array(list(texts), pa.string()), np.array(list(labels), float)
        if len(set(y)) < 2:
            return cls({}, float(y.mean()) if len(y) else 0.5)
        x, first = passages(texts)
        ends = np.append(first[1:], len(x))
        draw = np.random.default_rng(seed)
        near = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape)
        w = {
            "mean": x.mean(0), "spread": x.std(0) + 0.02,
            "code": near(x.shape[1], width), "code0": np.zeros(width),
            "v": near(width, width), "u": near(width, width), "a": near(width),
            "c": near(width), "b": np.zeros(1),
        }
        x = (x - w["mean"]) / w["spread"]
        learned = [k for k in w if k not in ("mean", "spread")]
        m, s, t = {k: 0.0 for k in learned}, {k: 0.0 for k in learned}, 0
        for _ in range(rounds):
            order = draw.permutation(len(y))
            for chosen in np.split(order, range(batch, len(y), batch)):
                rows = np.concatenate([np.arange(first[i], ends[i]) for i in chosen])
                starts = np.concatenate([[0], np.cumsum(ends[chosen] - first[chosen])[:-1]])
                for k, g in _gradients(w, x[rows], starts, y[chosen]).items():
                    t += k == "b"
                    g = g + 1e-4 * w[k]
                    m[k] = 0.9 * m[k] + 0.1 * g
                    s[k] = 0.999 * s[k] + 0.001 * g * g
                    w[k] = w[k] - rate * (m[k] / (1 - 0.9 ** (t + 1))) / (np.sqrt(s[k] / (1 - 0.999 ** (t + 1))) + 1e-8)
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def scores(self, texts: pa.Array) -> np.ndarray:
        if self.prior is not None:
            return np.full(len(texts), self.prior)
        x, first = passages(texts)
        w = self.weights
        return _forward(w, (x - w["mean"]) / w["spread"], first)["p"].astype(float)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict, x: np.ndarray, first: np.ndarray) -> dict:
    """first: the first passage of each document; passages of a document are adjacent."""
    bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    h = np.tanh(x @ w["code"] + w["code0"])
    tanh, gate = np.tanh(h @ w["v"]), _sigmoid(h @ w["u"])
    logit = (tanh * gate) @ w["a"]
    e = np.exp(logit - np.maximum.reduceat(logit, first)[bag])
    attention = e / np.add.reduceat(e, first)[bag]
    z = np.add.reduceat(attention[:, None] * h, first)
    return {"bag": bag, "h": h, "tanh": tanh, "gate": gate, "attention": attention, "z": z, "p": _sigmoid(z @ w["c"] + w["b"])}


def _gradients(w: dict, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict:
    """Of the mean log loss."""
    f = _forward(w, x, first)
    bag, h, tanh, gate, attention = (f[k] for k in ("bag", "h", "tanh", "gate", "attention"))
    d = (f["p"] - y) / len(y)
    dz = d[:, None] * w["c"]
    pull = (dz[bag] * h).sum(1)
    dlogit = attention * (pull - np.add.reduceat(attention * pull, first)[bag])
    dtanh = dlogit[:, None] * w["a"] * gate * (1 - tanh**2)
    dgate = dlogit[:, None] * w["a"] * tanh * gate * (1 - gate)
    dh = (attention[:, None] * dz[bag] + dtanh @ w["v"].T + dgate @ w["u"].T) * (1 - h**2)
    return {
        "code": x.T @ dh, "code0": dh.sum(0), "v": h.T @ dtanh, "u": h.T @ dgate,
        "a": dlogit @ (tanh * gate), "c": d @ f["z"], "b": np.array([d.sum()]),
    }


def quality_of(text: Column | str, model: PassageModel) -> Column:
    """The probability of label 1 for each whole text."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.scores(part) for part in slices(texts, 1 << 20)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(text)
