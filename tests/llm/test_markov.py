"""The hidden Markov model against sums over all paths of states, and on held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from colloquy.llm import jobs, markov
from tests.conftest import data_dir


def drawn_model(states: int, words: int) -> markov.Model:
    draw = np.random.default_rng(3)
    start, follows, gives = draw.random(states), draw.random((states, states)), draw.random((words, states))
    return markov.Model(start / start.sum(), follows / follows.sum(1, keepdims=True), np.vstack([gives / gives.sum(0), np.ones(states)]))


def paths(model: markov.Model, words: list[int]):
    """Every path of states through ``words`` with its probability."""
    for path in product(range(len(model.start)), repeat=len(words)):
        p = model.start[path[0]] * model.gives[words[0], path[0]]
        for i in range(1, len(words)):
            p *= model.follows[path[i - 1], path[i]] * model.gives[words[i], path[i]]
        yield path, p


@pytest.fixture
def texts():
    draw = np.random.default_rng(5)
    texts = [draw.integers(0, 5, n).tolist() for n in (1, 2, 7, 3, 6, 1)]
    return texts, np.concatenate(texts), np.cumsum([0, *map(len, texts)])


def test_likelihood_sums_all_paths(texts, monkeypatch):
    monkeypatch.setattr(markov, "SEGMENT", 3)
    monkeypatch.setattr(markov, "TOGETHER", 2)
    model = drawn_model(3, 5)
    expected = [math.log(sum(p for _, p in paths(model, t))) for t in texts[0]]
    assert np.allclose(markov.log_likelihood(model, texts[1], texts[2]), expected, rtol=1e-12)


def test_long_texts_keep_their_likelihood(monkeypatch):
    words = np.random.default_rng(6).integers(0, 5, 70_000)
    model, edges = drawn_model(3, 5), np.array([0, 69_000, 69_001, 70_000])
    cut = markov.log_likelihood(model, words, edges)
    monkeypatch.setattr(markov, "SEGMENT", 1 << 20)
    assert np.allclose(cut, markov.log_likelihood(model, words, edges), rtol=1e-12)


def test_expected_counts_weigh_all_paths(texts, monkeypatch):
    monkeypatch.setattr(markov, "TOGETHER", 4)
    model = drawn_model(3, 5)
    starts, moves, given = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for words in texts[0]:
        whole = sum(p for _, p in paths(model, words))
        for path, p in paths(model, words):
            starts[path[0]] += p / whole
            for i, state in enumerate(path):
                given[words[i], state] += p / whole
                if i:
                    moves[path[i - 1], state] += p / whole
    found = markov.expected_counts(model, texts[1], texts[2])
    assert np.allclose(found[0], starts) and np.allclose(found[1], moves) and np.allclose(found[2][:-1], given)


def plain(rows: list[tuple]) -> dict:
    """Counts and base scores of rows with distinct ids."""
    words = {i: [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] for i, t in rows}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i, ws in words.items() if not held[i] for w in [*ws, None])
    total, kinds = sum(counts.values()), len(counts)
    return {
        i: (held[i], len(ws) + 1, sum(counts[w] > 0 for w in [*ws, None]), total, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in [*ws, None]))
        for i, ws in words.items()
    }


def test_tables(spark, monkeypatch):
    monkeypatch.setattr(markov, "_SLICE", 1000)
    for folder in ("sf0.001", "sf0.01"):
        rows = [tuple(r) for r in jobs.table(spark, data_dir(folder), "documents").select("doc_id", "text").collect()]
        found = {r[0]: r[1:] for r in jobs.text_likelihoods(spark, data_dir(folder)).collect()}
        expected = plain(rows)
        assert found.keys() == expected.keys()
        assert all(found[i][:4] == e[:4] and math.isclose(found[i][4], e[4], rel_tol=1e-9) for i, e in expected.items())
        held = [r for r in found.values() if r[0]]
        assert sum(r[5] for r in held) > (0.99 if folder == "sf0.001" else 0.95) * sum(r[4] for r in held)  # clearly likelier than by counts alone


def test_odd_rows(spark):
    # Made-up texts: none, empty, white space, one very long, repeated ids, a name used inside.
    rows = [(1, None, "x"), (1, "", "x"), (None, " \n", "x"), (2, "a B a " * 50_000, "x"), (3, "new words", None), (3, "new words", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = markov.score(docs, docs["text"] != "new words").collect()
    assert len(found) == len(rows) and all(math.isfinite(r["score"]) and r["train_tokens"] == 150_003 for r in found)
    assert sorted(r["n_known"] for r in found) == [1, 1, 1, 1, 1, 150_001]
    # Few words of their own: the others' counts still give the same base scores.
    few = markov.score(docs, docs["text"] != "new words", vocabulary=1).collect()
    assert np.allclose(sorted(r["base_score"] for r in few), sorted(r["base_score"] for r in found))
    assert sorted(r["n_known"] for r in few) == sorted(r["n_known"] for r in found)
    untaught = markov.score(docs, docs["text"] == "nowhere").collect()
    assert {(r["score"], r["base_score"], r["n_known"]) for r in untaught} == {(0.0, 0.0, 0)}
    assert markov.score(docs.limit(0), docs["text"] != "").isEmpty()
