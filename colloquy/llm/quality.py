"""Quality scores by attention-based multiple-instance learning.

A text is a bag of passages: its lines, long ones cut in blocks. Each passage is
encoded from what it is made of (letters, capitals, digits, symbols, repeated
words). Only whole texts are labelled, so gated attention learns which passages
decide: the score comes from the passages' encodings weighted by attention. A
text with one passage of junk among many good ones can so be told from a clean one.

A null or empty text has one empty passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.llm import words

# Bytes of the blocks that long lines are cut into.
BLOCK = 512
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", ".,;:", "!?", "'\"()-", "#$%&*+/<=>@[\\]^_`{|}~")
_KIND = np.full(256, len(_KINDS), np.uint8)
for _i, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _i
FEATURES = len(_KINDS) + 6


def passages(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers (ascending) and features of the passages of ``texts``."""
    owners, rows = [], []
    for group in words.groups(texts):
        size = len(group.data)
        lines = np.concatenate([[0], np.flatnonzero(group.data[:-1] == 10) + 1])
        blocks = -(-np.diff(lines, append=size) // BLOCK)
        first = np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = np.repeat(lines, blocks) + (np.arange(blocks.sum()) - first) * BLOCK
        length = np.diff(starts, append=size).astype(np.float64)
        kinds = np.bincount(np.repeat(np.arange(len(starts)), length.astype(np.int64)) * 9 + _KIND[group.data], minlength=9 * len(starts)).reshape(-1, 9)
        place = np.searchsorted(starts, group.start, "right") - 1
        count = np.bincount(place, minlength=len(starts))
        value = group.hashes()
        again = np.zeros(len(value), bool)
        again[1:] = (value[1:] == value[:-1]) & (place[1:] == place[:-1])
        order = np.lexsort((value, place))
        old = np.zeros(len(value), bool)
        old[1:] = (value[order][1:] == value[order][:-1]) & (place[order][1:] == place[order][:-1])
        most = np.maximum(count, 1)
        per_word = [np.bincount(p, minlength=len(starts)) / most for p in (place[again], place[order][old])]
        letters = np.bincount(place, group.end - group.start, len(starts)) / most
        rows.append(np.column_stack([kinds / length[:, None], *per_word, letters / 10, np.log1p(length) / 6, np.log1p(count) / 4]))
        owners.append(group.text[np.searchsorted(group.begins, starts, "right") - 1])
    return (np.concatenate(owners), np.concatenate(rows)) if rows else (np.zeros(0, np.int64), np.zeros((0, FEATURES)))


class Network:
    """Passage encoder, gated attention over a text's passages, and a logistic output."""

    def __init__(self, inputs: int, hidden: int = 16, gates: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(inputs), np.ones(inputs)
        shapes = [(inputs, hidden), (hidden,), (hidden, gates), (hidden, gates), (gates,), (hidden,), (1,)]
        self.weights = [draw(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 or s[0] > 1 else np.zeros(s) for s in shapes]

    def forward(self, owner: np.ndarray, rows: np.ndarray, texts: int) -> tuple:
        encode, shift, value, gate, attend, out, bias = self.weights
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ encode + shift)
        t, g = np.tanh(h @ value), 1 / (1 + np.exp(-(h @ gate)))
        a = np.exp((t * g) @ attend)  # bounded by the sum of |attend|, so it can't overflow
        a /= np.bincount(owner, a, texts)[owner]
        z = np.stack([np.bincount(owner, a * c, texts) for c in h.T], axis=1)
        return z @ out + bias[0], x, h, t, g, a, z

    def fit(self, owner: np.ndarray, rows: np.ndarray, label: np.ndarray, importance: np.ndarray, rounds: int, rate: float = 0.05) -> Network:
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for n in range(1, rounds + 1):
            encode, _, value, gate, attend, out, _ = self.weights
            logit, x, h, t, g, a, z = self.forward(owner, rows, len(label))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) * importance
            to_z = np.outer(error, out)[owner]
            to_a = (to_z * h).sum(1)
            to_e = a * (to_a - np.bincount(owner, a * to_a, len(label))[owner])
            to_tg = np.outer(to_e, attend)
            to_t, to_g = to_tg * g * (1 - t * t), to_tg * t * g * (1 - g)
            to_h = (a[:, None] * to_z + to_t @ value.T + to_g @ gate.T) * (1 - h * h)
            steps = [x.T @ to_h, to_h.sum(0), h.T @ to_t, h.T @ to_g, (t * g).T @ to_e, z.T @ error, error.sum(keepdims=True)]
            for w, s, m, v in zip(self.weights, steps, first, second, strict=True):
                s = s + 1e-5 * w
                m += 0.1 * (s - m)
                v += 0.01 * (s * s - v)
                w -= rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)
        return self


def fit(sample: DataFrame, good_share: float | None = None, rounds: int = 150) -> Network:
    """Learn from ``text`` and ``label`` of a bounded sample; ``good_share`` of label 1 is to be expected."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = passages(batch["text"].to_pylist())
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32) * FEATURES
            yield pa.RecordBatch.from_arrays([batch["label"].cast(pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))], names=["label", "rows"])

    found = sample.select("text", "label").mapInArrow(read, "label int, rows array<double>").toArrow()
    label = found["label"].to_numpy().astype(np.float64)
    network = Network(FEATURES)
    if not 0 < label.sum() < len(label):  # nothing to tell apart
        network.weights[5][:] = 0
        network.weights[6][:] = 4.0 if label.sum() or not len(label) else -4.0
        return network
    lists = found["rows"].combine_chunks()
    owner = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy() // FEATURES)
    good = label.mean()
    share = good if good_share is None else min(max(good_share, 1e-3), 1 - 1e-3)
    importance = np.where(label == 1, share / good, (1 - share) / (1 - good)) / len(label)
    return network.fit(owner, lists.flatten().to_numpy().reshape(-1, FEATURES), label, importance, rounds)


def score(text: Column, network: Network) -> Column:
    """The probability (0 to 1) that ``text`` is of good quality."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            logit = network.forward(*passages([t.as_py() or "" for t in texts]), len(texts))[0]
            yield pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double").asNondeterministic()(text)
