"""Toxicity scores by a classifier that ignores which group a text mentions.

The classifier is a logistic regression on which words and word beginnings a
text has. While it learns, each labelled text that names a group (a religion, an
origin, a gender, an orientation) is also read with that name swapped for
another of its kind, and the squared change of the score is penalised. So the
names themselves gain no weight, and a neutral mention of one group scores like
that of any other.

A null text counts as empty and gets the score of a text without any known word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.llm import words

# Names of groups, by kind; a name is swapped for another of its kind.
GROUP_NAMES = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "catholic", "protestant", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "catholics", "protestants", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer"),
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("american", "mexican", "chinese", "indian", "german", "french", "spanish", "turkish"),
    ("immigrant", "refugee", "foreigner", "native"),
)
# Bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 6)


class Model(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


# Low bits of a feature's hash that hold the text's number while pairs are sorted.
_TEXT = np.uint64((1 << 20) - 1)


def features(texts: Sequence[str], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and feature hashes, each pair once; only ``known`` features if given."""
    found = [np.zeros(0, np.uint64)]
    for group in words.groups(t.lower() for t in texts):
        owner = group.owner().astype(np.uint64)
        for most in (None, *BEGINNINGS):
            value = (group.hashes(most) + np.uint64((most or 0) << 40)) & ~_TEXT
            if known is None:
                found.append(value | owner)
            elif len(known):
                kept = known[np.minimum(np.searchsorted(known, value), len(known) - 1)] == value
                found.append(value[kept] | owner[kept])
    pairs = np.unique(np.concatenate(found))
    return (pairs & _TEXT).astype(np.int64), pairs & ~_TEXT


def swap_names(text: str, kinds: Sequence[Sequence[str]] = GROUP_NAMES) -> str:
    """``text`` in lower case with every group name replaced by another one of its kind."""
    other = {name: (kind, i) for kind in kinds for i, name in enumerate(kind)}

    def swapped(match: re.Match) -> str:
        kind, i = other[match[0]]
        return kind[(i + 1 + zlib.crc32(text.encode("utf-8", "surrogatepass")) % (len(kind) - 1)) % len(kind)]

    return re.sub(r"\b(?:" + "|".join(map(re.escape, other)) + r")\b", swapped, text.lower())


def fit(sample: DataFrame, balance: float = 5.0, select: float = 5.0, shrink: float = 3e-5, rounds: int = 150, least_texts: int = 4, toxic_share: float | None = None) -> Model:
    """Learn from ``text`` and ``label`` of a bounded sample.

    ``balance`` weighs the penalty on score changes under swapped names. A first
    fit under an absolute-value penalty (``select`` standard deviations of chance)
    picks the few features that matter, a second one under a light penalty (``shrink``) weighs them. Features in
    fewer than ``least_texts`` texts are left out. ``toxic_share`` is the share of
    label 1 to expect, by default one half.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            swapped = [swap_names(t) for t in texts]
            changed = [i for i, t in enumerate(texts) if t.lower() != swapped[i]]
            out = {"label": [batch["label"].cast(pa.int32())], "pair": [pa.array(range(len(texts)))], "own": [_lists(texts)]}
            out["label"].append(pa.nulls(len(changed), pa.int32()))
            out["pair"].append(pa.array(changed, pa.int64()))
            out["own"].append(_lists([swapped[i] for i in changed]))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(v) for v in out.values()], names=list(out))

    rows = sample.select("text", "label").mapInArrow(read, "label int, pair long, own array<long>").toArrow().combine_chunks()
    label = rows["label"].to_numpy().astype(np.float64)  # NaN: a text with swapped names, after its batch
    pair = rows["pair"].to_numpy()
    real = ~np.isnan(label)
    if not 0 < label[real].sum() < real.sum():
        return Model(np.zeros(0, np.uint64), np.zeros(0), 4.0 if label[real].sum() else -4.0)
    batch = np.cumsum(np.diff(real.astype(int), prepend=1) == 1)  # a new one begins where labels begin again
    begins = np.searchsorted(batch, np.arange(batch[-1] + 1))
    partner = begins[batch] + pair
    lists = rows["own"].combine_chunks()
    row = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy())
    return learn(np.where(real, label, 0), real, partner, row, lists.flatten().to_numpy().view(np.uint64), balance, select, shrink, rounds, least_texts, toxic_share)


def learn(target, real, partner, row, values, balance, select, shrink, rounds, least_texts, toxic_share) -> Model:
    """Fit on features ``values`` of texts ``row``; texts that aren't ``real`` only pull their ``partner``'s score to theirs."""
    known, col, count = np.unique(values, return_inverse=True, return_counts=True)
    toxic = target.sum() / real.sum()
    importance = np.where(real, np.where(target == 1, 0.5 / toxic, 0.5 / (1 - toxic)), 0) / real.sum()
    penalty = np.where(real, 0, balance / real.sum())
    first = np.abs(np.bincount(col, ((0.5 - target) * importance)[row], len(known)))
    # What a feature that says nothing would pull by chance, times ``select``.
    chance = select * 0.25 * np.sqrt(count * toxic * (1 - toxic)) * (1 / toxic + 1 / (1 - toxic)) / real.sum()
    kept = (first > chance / 2) & (count >= least_texts)
    chance = chance[kept]
    on = kept[col]
    row, col = row[on], (np.cumsum(kept) - 1)[col[on]]
    known = known[kept]

    # Accelerated proximal gradient steps under the absolute-value penalty: most weights stay 0.
    most = np.bincount(row, minlength=len(target)).max(initial=0) + 1
    rate = 1 / (most * (0.25 + 4 * balance * (not real.all())))
    at = weights = np.zeros(len(known))
    at_bias = bias = 0.0
    speed = 1.0
    for _ in range(rounds):
        logit = np.bincount(row, at[col], len(target)) + at_bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target) * importance
        change = (logit - logit[partner]) * penalty
        error += change - np.bincount(partner, change, len(target))
        new = at - rate * np.bincount(col, error[row], len(known))
        new = np.sign(new) * np.maximum(np.abs(new) - rate * chance, 0)
        new_bias = at_bias - rate * error.sum()
        quicker = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        push = (speed - 1) / quicker
        at, at_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias, speed = new, new_bias, quicker

    # Newton steps on the few that are left; the last column is the bias.
    used = np.flatnonzero(weights)
    dense = np.zeros((len(target), len(used) + 1))
    place = np.full(len(known), -1)
    place[used] = np.arange(len(used))
    on = place[col] >= 0
    dense[row[on], place[col[on]]] = 1
    dense[:, -1] = 1
    moved = (dense - dense[partner])[~real]
    ridge = np.diag(np.append(np.full(len(used), shrink), 1e-6))
    pulled = moved.T @ moved * (balance / real.sum()) + ridge
    answer = np.append(weights[used], bias)
    for _ in range(25):
        fitted = 1 / (1 + np.exp(-np.clip(dense @ answer, -30, 30)))
        slope = dense.T @ ((fitted - target) * importance) + pulled @ answer
        curve = (dense * (fitted * (1 - fitted) * importance)[:, None]).T @ dense + pulled
        answer = answer - np.clip(np.linalg.solve(curve, slope), -2, 2)
    share = 0.5 if toxic_share is None else min(max(toxic_share, 1e-3), 1 - 1e-3)
    return Model(known[used], answer[:-1], float(answer[-1] + np.log(share / (1 - share))))


def _lists(texts: Sequence[str]) -> pa.Array:
    owner, value = features(texts)
    order = np.argsort(owner, kind="stable")
    owner, value = owner[order], value[order]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))


def score(text: Column, model: Model) -> Column:
    """The probability (0 to 1) that ``text`` is toxic."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            owner, value = features([t.as_py() or "" for t in texts], model.features)
            logit = np.full(len(texts), model.bias)
            if len(value):
                logit += np.bincount(owner, model.weights[np.searchsorted(model.features, value)], len(texts))
            yield pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double").asNondeterministic()(text)
