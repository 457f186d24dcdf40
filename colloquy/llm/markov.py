"""Log-likelihood of texts under a hidden Markov language model.

A text is its words, ASCII letters in lower case, and one end. The model has a few
latent states, each with its own word frequencies and its own chances of what state
follows; they settle on what sets texts apart most, such as their language. Rounds of
Baum-Welch count, in every task, how often each state is expected to give each word
and to follow another; the sums over all tasks are the next model. The first rounds
read a bounded sample to find a start, the last ones every document to learn from.

States tell the most frequent words apart. All others, of which a corpus has ever
more, share one entry; what sets them apart is their count, which a join adds. So a
model has a bounded size, and each word the probability that its own count gives it.

The likelihood is exact for any length: a long text is cut into segments, the forward
recursion runs from every state at once through all of them, and the results multiply.

A null text counts as empty: one end. Rows without an id are learned from. Repeated
rows count each time. Without any text to learn from, all scores are 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.session import fresh_dir, materialize

# Latent states and words that they tell apart.
STATES, VOCABULARY = 8, 1 << 16
# Documents that the first rounds read, and the numbers of rounds.
START_DOCUMENTS, START_ROUNDS, ROUNDS = 4096, 15, 3
# Words of a passage to learn from, and of a segment to score; passages learned from at once.
PASSAGE, SEGMENT, TOGETHER = 64, 256, 4096
_SLICE, _HELD = 1 << 20, 1 << 19
_SPACE = re.compile(rb"[ \t-\r]")


class Model(NamedTuple):
    """Chances of each state at the start, after each state, and of each word in each state.

    After the words come one entry for all others, one for the end and one for nothing.
    """

    start: np.ndarray
    follows: np.ndarray
    gives: np.ndarray


def _words(text: str | None) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists of bounded size."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    at = 0
    while at < len(data):
        space = _SPACE.search(data, at + _SLICE)
        end = space.end() if space else len(data)
        yield data[at:end].split()
        at = end


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                for words in _words(text):
                    total.update(words)
                    if len(total) > _HELD:
                        yield found()
                        total.clear()
        yield found()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encoded(rows: DataFrame, names: list[bytes]) -> DataFrame:
    """``rows`` with ``words`` (numbers of the words in ``names``, and the end) instead of ``text``, and its other words."""
    number = rows.sparkSession.sparkContext.broadcast({name: i for i, name in enumerate(names)})
    other = len(names)
    kept = [f for f in rows.schema.fields if f.name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = number.value.get
        for batch in batches:
            found, rest = [], []
            for text in batch["text"].to_pylist():
                parts, others = [], Counter()
                for words in _words(text):
                    parts.append(np.fromiter(map(find, words, repeat(other)), np.int32, len(words)))
                    others.update(words[i] for i in np.flatnonzero(parts[-1] == other))
                found.append(np.concatenate([*parts, np.array([other + 1], np.int32)]))
                rest.append(others)
            edges = [np.cumsum([0, *map(len, x)]).astype(np.int32) for x in (found, rest)]
            pairs = pa.StructArray.from_arrays(
                [pa.array((w for r in rest for w in r), pa.binary()), pa.array((n for r in rest for n in r.values()), pa.int64())], names=["word", "times"]
            )
            lists = [pa.ListArray.from_arrays(edges[0], pa.array(np.concatenate(found))), pa.ListArray.from_arrays(edges[1], pairs)]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *lists], names=[*(f.name for f in kept), "words", "others"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    path = fresh_dir(rows.sparkSession, "encoded")
    rows.mapInArrow(encode, f"{fields}, words array<int>, others array<struct<word: binary, times: bigint>>").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _segments(edges: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first place and length of the segments of texts that lie between ``edges``."""
    length = np.diff(edges)
    number = -(-length // most)
    owner = np.repeat(np.arange(len(length)), number)
    nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    return owner, edges[owner] + nth * most, np.minimum(length[owner] - nth * most, most)


def _at(words: np.ndarray, first: np.ndarray, length: np.ndarray, step: int, nothing: int) -> np.ndarray:
    return np.where(step < length, words[np.minimum(first + step, len(words) - 1)], nothing)


def expected_counts(model: Model, words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often the model expects states at the start, states after states, and words in states."""
    states, nothing = len(model.start), len(model.gives) - 1
    starts, moves, given = np.zeros(states), np.zeros((states, states)), np.zeros((nothing + 1, states))
    _, first, length = _segments(edges, PASSAGE)
    order = np.argsort(length, kind="stable")  # so that few are padded
    for part in range(0, len(order), TOGETHER):
        chosen = order[part : part + TOGETHER]
        begin, size = first[chosen], length[chosen]
        steps = int(size.max())
        word = np.stack([_at(words, begin, size, t, nothing) for t in range(steps)])
        gives = model.gives[word]
        forward, scale = np.empty_like(gives), np.empty((steps, len(chosen), 1))
        for t in range(steps):
            now = (forward[t - 1] @ model.follows if t else model.start) * gives[t]
            scale[t] = now.sum(1, keepdims=True)
            forward[t] = now / scale[t]
        after = np.ones((len(chosen), states))
        for t in range(steps - 1, -1, -1):
            forward_t = forward[t]
            if t:
                here = after * gives[t] / scale[t]
                moves += forward[t - 1].T @ (here * (t < size)[:, None])
            forward[t] = forward_t * after
            if t:
                after = here @ model.follows.T
        starts += forward[0].sum(0)
        for state in range(states):
            given[:, state] += np.bincount(word.ravel(), forward[:, :, state].ravel(), nothing + 1)
    return starts, moves * model.follows, given


def _improved(model: Model, texts: DataFrame, share: np.ndarray) -> Model:
    """The model after one round of Baum-Welch over the column ``words``."""
    states = len(model.start)
    sent = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"s{i}" for i in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            held = batch["words"]
            found = expected_counts(sent.value, held.flatten().to_numpy(), held.offsets.to_numpy().astype(np.int64) - held.offsets[0].as_py())
            total = found if total is None else tuple(a + b for a, b in zip(total, found, strict=True))
        if total is not None:
            rows = np.vstack([total[2], total[1], total[0]])
            some = np.flatnonzero(rows.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, rows[some].T)], names=["row", *names])

    sums = texts.select("words").mapInArrow(count, ", ".join(["row long", *(f"{n} double" for n in names)])).groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    rows = np.zeros((len(share) + 1 + states + 1, states))
    rows[sums["row"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
    given, moves, starts = rows[: len(share)], rows[len(share) + 1 : -1] + 1 / states, rows[-1] + 1 / states
    # A state that has given many different words will give more: it borrows as much from the whole corpus.
    kinds = np.minimum(given, 1).sum(0) + 1
    gives = (given + kinds * share[:, None]) / (given.sum(0) + kinds)
    return Model(starts / starts.sum(), moves / moves.sum(1, keepdims=True), np.vstack([gives, np.ones(states)]))


def _passed(model: Model, words: np.ndarray, first: np.ndarray, length: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``state`` (segment, origin, state) after the words of each segment, and the logs taken out of it."""
    logs = np.zeros(state.shape[:2])
    for t in range(int(length.max(initial=0))):
        state = (state @ model.follows) * model.gives[_at(words, first, length, t, len(model.gives) - 1)][:, None]
        if t % 8 == 7:
            size = state.sum(2)
            state /= size[..., None]
            logs += np.log(size)
    return state, logs


def log_likelihood(model: Model, words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Natural log of each text's probability; texts lie between ``edges`` and have at least an end."""
    owner, first, length = _segments(edges, SEGMENT)
    heads = np.flatnonzero(np.diff(owner, prepend=-1))
    # ``follows`` is applied before each word, so the first word needs what leads to ``start``.
    state = np.broadcast_to(model.start, (len(heads), len(model.start))) * model.gives[words[first[heads]]]
    state, logs = _passed(model, words, first[heads] + 1, length[heads] - 1, state[:, None])
    state, logs = state[:, 0], logs[:, 0]
    rest = np.setdiff1d(np.arange(len(owner)), heads)
    for part in range(0, len(rest), TOGETHER):  # from every state at once
        chosen = rest[part : part + TOGETHER]
        passed, lost = _passed(model, words, first[chosen], length[chosen], np.tile(np.eye(len(model.start)), (len(chosen), 1, 1)))
        nth = chosen - heads[owner[chosen]]
        for i in np.unique(nth):
            now = np.flatnonzero(nth == i)
            text, most = owner[chosen[now]], lost[now].max(1)
            went = np.einsum("ns,nst->nt", state[text] * np.exp(lost[now] - most[:, None]), passed[now])
            size = went.sum(1)
            state[text] = went / size[:, None]
            logs[text] += most + np.log(size)
    return logs + np.log(state.sum(1))


def fit(encoded: DataFrame, share: np.ndarray) -> Model:
    """A model of the texts in ``words``; ``share`` has each entry's share of all words."""
    draw = np.random.default_rng(0)
    gives = share[:, None] * draw.uniform(0.5, 1.5, (len(share), STATES))
    follows = np.full((STATES, STATES), 0.05 / STATES) + np.eye(STATES) * 0.95
    model = Model(np.full(STATES, 1 / STATES), follows, np.vstack([gives / gives.sum(0), np.ones(STATES)]))
    chosen = encoded.select("row").orderBy(F.xxhash64("row")).limit(START_DOCUMENTS)
    sample = materialize(encoded.join(F.broadcast(chosen), "row").select("row", "words").repartition(8, "row"))
    for i in range(START_ROUNDS + ROUNDS):
        model = _improved(model, sample if i < START_ROUNDS else encoded, share)
    return model


def _cutoff(counts: DataFrame, most: int) -> int:
    """The smallest number of occurrences that at most ``most`` words exceed."""
    taken, least = 0, 0
    for n, words in sorted(map(tuple, counts.groupBy("n").agg(F.count("*")).collect()), reverse=True):
        taken += words
        if taken > most:
            least = n
            break
    return least


def score(docs: DataFrame, taught: Column, id_col: str = "doc_id", text_col: str = "text", vocabulary: int = VOCABULARY) -> DataFrame:
    """Word counts and log10 likelihoods of all texts under a model of those where ``taught`` holds.

    Returns ``id_col``, n_tokens, n_known, train_tokens, base_score (each word by its
    count, plus one) and score (the model's).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(taught, F.lit(False)).alias("taught"), F.col(text_col).alias("text"))
    counts = materialize(word_counts(rows.where("taught")))
    ends = rows.where("taught").count()
    held, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = held + ends, distinct + (ends > 0)
    top = counts.where(F.col("n") > _cutoff(counts, vocabulary)).toArrow()
    names, count = top["word"].to_pylist(), top["n"].to_numpy()
    # Each entry's count plus one for each kind of word it stands for; an unseen word is one more kind.
    rare = float(held - count.sum() + distinct - len(names) + 1)
    weight = np.concatenate([count + 1.0, [rare, ends + 1.0 if ends else 1.0]])
    encoded = _encoded(rows.withColumn("row", F.monotonically_increasing_id()), names)
    model = fit(encoded.where("taught"), weight / (total + kinds + 1)) if ends else None
    sent = docs.sparkSession.sparkContext.broadcast((model, np.log10(np.concatenate([count + 1.0, [1.0, ends + 1.0]]))))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, logs = sent.value
        for batch in batches:
            words = batch["words"].flatten().to_numpy()
            edges = batch["words"].offsets.to_numpy().astype(np.int64) - batch["words"].offsets[0].as_py()
            base = np.add.reduceat(logs[words], edges[:-1]) if len(words) else np.zeros(0)
            value = log_likelihood(model, words, edges) / np.log(10) if model and len(words) else np.zeros(len(base))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row"], pa.array(np.diff(edges)), pa.array(base), pa.array(value)], names=["id", "row", "n_tokens", "base", "value"])

    id_type = docs.schema[id_col].dataType.simpleString()
    judged = encoded.select("id", "row", "words").mapInArrow(judge, f"id {id_type}, row long, n_tokens long, base double, value double")
    others = encoded.select("row", F.inline("others")).join(counts, "word", "left").groupBy("row")
    others = others.agg(F.sum("times").alias("others"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("seen"), F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("logs"))
    none = F.lit(0)
    unseen = F.coalesce("others", none) - F.coalesce("seen", none)
    return judged.join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_tokens") - unseen if ends else F.lit(0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("value") + F.coalesce("logs", F.lit(0.0)) - F.coalesce("others", none) * float(np.log10(rare))).alias("score"),
    )
