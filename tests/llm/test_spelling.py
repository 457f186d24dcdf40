"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from colloquy.llm import jobs, spelling
from tests.conftest import data_dir


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :] and len(b) - len(a) <= 1


def by_brute_force(rows: list[tuple[int | None, str | None]], least_count: int = 3) -> set[tuple]:
    counts: Counter = Counter()
    for number, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if number is None else number}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= least_count}
    near: dict[str, list[str]] = {w: [] for w in words}
    gaps: dict[str, list[str]] = {}
    for w in words:  # near words agree once a character is left out of one or both
        for gap in {w, *(w[:i] + w[i + 1 :] for i in range(len(w)))}:
            gaps.setdefault(gap, []).append(w)
    for met in gaps.values():
        for a in met:
            near[a] += [b for b in met if one_edit(a, b)]
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(set(near[w])), words[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_all_near_words_meet(spark, common):
    draw = random.Random(common)
    # Made-up words of few letters, so that grams repeat within and between words.
    words = {"".join(draw.choices("abé", k=draw.randint(5, 12))) for _ in range(700)} | {"aaaaa", "aaaaaa", "aaaaaaa", "ÀÀÀÀÀ", "baaaa"}
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n long").repartition(3)
    found = {(r["a"], r["b"]) for r in spelling.near_words(frame, common=common).collect()}
    assert {frozenset(p) for p in found} == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len({frozenset(p) for p in found})


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_SLICE", 50)
    # Made-up texts: missing ones, a missing id, accents, digits inside words, repeats over slice edges.
    texts = ["Colour COLOUR colour color color " * 4, None, "", "12 !", "Äpfel äpfel xäpfel ÀÉÎõü " * 5, "colouur " * 3 + "x" * 200 + " lettersaa" * 9, "a1colour" * 7]
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "w", 1) for r in rows], "doc_id long, text string, word string, n int")
    assert set(map(tuple, spelling.variants(docs).collect())) == by_brute_force(rows)
    assert spelling.variants(docs.limit(0)).isEmpty()


def test_tables(spark):
    for folder in ("odd", "sf0.01"):
        rows = [tuple(r) for r in jobs.table(spark, data_dir(folder), "documents").select("doc_id", "text").collect()]
        found = jobs.spelling_variants(spark, data_dir(folder)).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == by_brute_force(rows)
