"""Document operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from colloquy.llm import fingerprints, mixing, pieces, quality, repeats, search, shards, simhash, toxicity
from tests.conftest import rows_of

SCHEMA = "doc_id long, text string, _size string"  # the last has a name that operators use inside


def made_up(seed: int, count: int = 60) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 9))) for _ in range(300)]
    return [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, shared passages, repeated words, white space, empty and null texts."""
    plain = made_up(1)
    shared = made_up(2, 1)[0] * 2
    near = [plain[3] + " " + plain[4] + " " + plain[5]]
    return [*plain, plain[0], plain[0], *near, near[0] + " end", plain[7] + shared, shared + plain[8], "of, " * 200, " a  b ", "\n", "", None, None, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def test_fingerprints_add_up_over_paragraphs(spark):
    a, b, c = made_up(3, 3)
    whole = fingerprints.fingerprint(f"{a}\n{b}\n{c}")
    assert np.array_equal(whole, fingerprints.fingerprint(f"{c}\n{a}\n{b}"))
    assert np.array_equal(whole, fingerprints.fingerprint(a) + fingerprints.fingerprint(b) + fingerprints.fingerprint(c))
    rows = spark.createDataFrame([(fingerprints.to_text(fingerprints.fingerprint(f"{a}\n{b}")), [c], [a])], "f string, new array<string>, old array<string>")
    assert fingerprints.update(rows, "f", "new", "old").first()["f"] == fingerprints.to_text(fingerprints.fingerprint(f"{b}\n{c}"))


def test_likeness_of_long_repetitive_texts():
    # Made-up texts in which one run of characters occurs 40,000 times.
    a, b = (fingerprints.fingerprint("a" * 40_000 + t) for t in made_up(10, 2))
    assert fingerprints.likeness(a, b) > 0.99
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(a)), a)


def test_a_repeated_phrase_does_not_hide_shared_text():
    # Made-up texts: half of the first stays, and a phrase said 60 times takes the place of the rest.
    kept, gone, other = (" ".join(made_up(n, 12)).replace("\n", " ") for n in (21, 22, 23))
    phrase = "the same few words " * 60
    near = fingerprints.likeness(*(fingerprints.fingerprint(t) for t in (kept + gone, kept + phrase[: len(gone)])))
    far = fingerprints.likeness(*(fingerprints.fingerprint(t) for t in (gone, other + phrase)))
    assert near > 0.35 and near > far + 0.2


def test_runs_count_alike_on_both_sides_of_a_block():
    # A made-up text longer than two blocks, alone and behind another paragraph.
    text = " ".join(made_up(31, 2000))
    text = (text * (150_000 // len(text) + 1)).replace("\n", " ")
    moved = fingerprints.fingerprint("short\n" + text) - fingerprints.fingerprint("short")
    assert len(text) > 2 * fingerprints._BLOCK and np.array_equal(moved, fingerprints.fingerprint(text))


def test_edited_texts_take_the_next_document(docs, texts):
    found = {r["doc_id"]: r for r in fingerprints.with_edits(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["edited_fingerprint"] == fingerprints.to_text(fingerprints.fingerprint(edited))


def test_near_duplicate_groups_match_brute_force(docs, texts):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    values = [simhash.text_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, v in enumerate(values) if (v ^ values[i]).bit_count() <= 2) for i in range(len(texts))]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert sorted(r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(group))


def test_unrelated_texts_with_one_id_all_stay(spark):
    plain = made_up(9, 6)  # made-up texts, the last two rows are copies
    rows = [(1, t) for t in plain[:4]] + [(None, plain[4]), (2, plain[5]), (1, plain[0]), (3, plain[5])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(rows[:6])


def test_tree_search_links_what_brute_force_links():
    draw = np.random.default_rng(4)
    points = draw.integers(0, 1 << 63, 6000).astype(np.uint64)
    points = np.unique(np.concatenate([points, points[:2000] ^ np.uint64(1 << 40), points[:1000] ^ np.uint64(5)]))
    nodes = simhash.grow_tree(points[::9], 4)
    row, shard = simhash.shards(points, nodes, 2)
    met = {(a, b) for s in np.unique(shard) for x, y in simhash.linked(np.unique(points[row[shard == s]]), 2) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    parent = {p: p for p in points.tolist()}

    def root(p: int) -> int:
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in met:
        parent[root(b)] = root(a)
    for i in range(len(points)):
        for j in np.flatnonzero(np.bitwise_count(points[i + 1 :] ^ points[i]) <= 2):
            assert root(int(points[i])) == root(int(points[i + 1 + j]))


def test_token_ids_and_texts_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    coded = docs.select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    for row in coded.select("*", pieces.decode(F.col("ids"), model).alias("back")).collect():
        ids = library.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == ids
        assert row["back"] == (library.decode(ids) if ids else "")


def test_shards_hold_the_whole_documents(docs):
    moved = shards.assign(docs, shards=4)
    assert rows_of(moved.select(*docs.columns).collect()) == rows_of(docs.collect())
    # Each partition lies in one shard, in the order of its slots.
    parts = [p for p in moved.select("shard", "slot").rdd.glom().collect() if p]
    assert [tuple(r) for p in parts for r in p] == sorted(tuple(r) for p in parts for r in p)
    assert all(len({r["shard"] for r in p}) == 1 for p in parts)


def test_shards_are_even_and_slots_gapless(docs, texts):
    rows = shards.assign(docs, shards=4).collect()
    assert len(rows) == len(texts)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    bytes_of = Counter()
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        bytes_of[r["shard"]] += r["size"]
    largest = max(r["size"] for r in rows)
    assert all(abs(b - sum(bytes_of.values()) / 4) <= largest for b in bytes_of.values())


@pytest.mark.parametrize("length", [200, 150])
def test_repeated_strings_go_and_all_else_stays(docs, texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for row in repeats.remove_repeats(docs, length=length).collect():
        text = data[row["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone[i : i + length] = True
        assert bytes(row["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert row["n_removed"] == gone.sum()
        assert row["_size"] == "x"


@pytest.mark.parametrize("setting, value", [("PASS", search.PASS), ("PASS", 40), ("FREQUENT", 5), ("SHARD", 500), ("GROUP", 1), ("LEADING", 3), ("FIRST", 10)])
def test_search_finds_the_same_as_scoring_everything(spark, docs, texts, monkeypatch, setting, value):
    monkeypatch.setattr(search, setting, value)
    asked = spark.createDataFrame([(1, texts[5]), (1, texts[5]), (2, texts[9] + " " + texts[10]), (3, ""), (4, None), (None, texts[5])], "query_id long, text string")
    split = [(t or "").lower().replace(",", " ").split() for t in texts]
    mean = sum(map(len, split)) / len(split)
    frequency = Counter(w for words in split for w in set(words))
    found = search.top_k(docs, asked, k=5).collect()
    assert {r["query_id"] for r in found} == {1, 2, None}
    for number, text in ((1, texts[5]), (None, texts[5]), (2, texts[9] + " " + texts[10])):
        scores = []
        for i, words in enumerate(split):
            have, score = Counter(words), 0.0
            for w, times in Counter(text.lower().split()).items():
                if have[w]:
                    rare = np.log1p((len(split) - frequency[w] + 0.5) / (frequency[w] + 0.5))
                    score += times * rare * have[w] * 2.2 / (have[w] + 1.2 * (0.25 + 0.75 * len(words) / mean))
            scores.append((-round(score, 9), i))
        got = sorted((r for r in found if r["query_id"] == number), key=lambda r: r["rank"])
        assert [r["doc_id"] for r in got] == [i for _, i in sorted(scores)[:5]]


def test_mix_meets_its_targets_and_keeps_every_document(spark):
    common, rare = made_up(5, 80), [t.upper().replace("A", "Z") for t in made_up(6, 20)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*common, *rare, "", None])], "doc_id long, text string")
    labelled = spark.createDataFrame([(t, "a") for t in common[:40]] + [(t.lower(), "b") for t in rare[:10]], "text string, domain string")
    found = mixing.mixing_rates(rows, labelled, {"a": 0.5, "b": 0.5}).collect()
    assert len(found) == 102 and min(r["copies"] for r in found) >= 1
    expected = [sum(r["n_tokens"] * r["rate"] * r["shares"][d] for r in found) for d in "ab"]
    assert abs(expected[0] / sum(expected) - 0.5) < 0.02
    assert {r["doc_id"] for r in mixing.mix(rows, labelled, {"a": 0.5, "b": 0.5}).collect()} == set(range(102))


def test_rates_meet_targets_of_overlapping_domains(spark):
    found = spark.createDataFrame([(1000, [0.65, 0.35]), (1000, [0.35, 0.65])], "n_tokens long, shares array<double>")
    steps = mixing.fit_rates(found, [0.55, 0.45], total=10_000.0)
    rated = found.withColumn("rate", mixing.rate(F.col("shares"), steps, 1.0))
    totals = rated.agg(*[F.sum(F.col("n_tokens") * F.col("shares")[i] * F.col("rate")) for i in range(2)]).first()
    assert list(totals) == pytest.approx([5500, 4500], rel=1e-3)
    with pytest.raises(RuntimeError):
        mixing.fit_rates(found, [0.55, 0.45], total=10_000.0, most_steps=5)


def test_classifiers_on_texts_they_have_not_seen(spark):
    """Made-up texts; "vilest" and "vilely" stand for insults, symbols for junk."""
    good = made_up(7, 400)
    bad = [t + (" vilest" if i % 2 else " vilely") for i, t in enumerate(good[:200])]
    rows = spark.createDataFrame([(t, 0) for t in good[200:300]] + [(t, 1) for t in bad[:100]], "text string, label int")
    model = toxicity.fit(rows)
    fresh = spark.createDataFrame([(t, 0) for t in good[300:]] + [(t, 1) for t in bad[100:]] + [("", 0), (None, 0)], "text string, label int")
    scored = fresh.select("label", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == r["label"] for r in scored]) > 0.95

    junk = [good[i] + "\n" + " ".join(w + "###" for w in good[i + 1].split()) for i in range(200)]
    rows = spark.createDataFrame([(t, 1) for t in good[200:300]] + [(t, 0) for t in junk[:100]], "text string, label int")
    network = quality.fit(rows)
    fresh = spark.createDataFrame([(t, 1) for t in good[300:]] + [(t, 0) for t in junk[100:]] + [(None, 1)], "text string, label int")
    scored = fresh.select("label", quality.score(F.col("text"), network).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == r["label"] for r in scored]) > 0.95


def test_swapped_names_score_alike(spark):
    """Made-up sentences in which one group is named far more often in toxic ones."""
    good = made_up(8, 300)
    rows = [(t + (" muslim" if i % 3 else " buddhist") + " vilest", 1) for i, t in enumerate(good[:150])] + [(t + (" buddhist" if i % 3 else " muslim"), 0) for i, t in enumerate(good[150:])]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    pair = spark.createDataFrame([("a muslim family",), ("a buddhist family",)], "text string")
    first, second = (r[0] for r in pair.select(toxicity.score(F.col("text"), model)).collect())
    assert max(first, second) < 0.5 and abs(first - second) < 0.1


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert fingerprints.with_edits(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert shards.assign(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert search.top_k(none, docs.select(F.col("doc_id").alias("query_id"), "text")).count() == 0
    labelled = docs.select("text", F.lit("a").alias("domain"))
    assert mixing.mixing_rates(none, labelled, {"a": 1.0}).count() == 0
