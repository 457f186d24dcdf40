"""Spelling variants: words one character apart, grouped under their most frequent form.

Words that differ by one inserted, deleted or replaced character share grams. Grams
have variable lengths: from each place in a word, a gram grows until few words hold
it, so a dictionary of the frequent grams is all that is needed to cut any word.

An edit changes only the grams that read the edited place. For every word the most
grams that one edit can affect is counted; any word near it keeps all others. So two
near words have one of their rarest grams in common, among one more than that number,
and at the same distance from the start or from the end. Only those grams are
indexed, and words that meet are compared. A gram of words with at least n characters
never has more than n - 2, which leaves each word a gram that no edit reaches.

Words come from runs of letters. A null text has none, a null id counts as ''.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.session import materialize

# Shortest words, most characters of a gram, words that hold a gram before it grows.
LEAST, LONGEST, COMMON = 5, 6, 32
# Most frequent grams of one length that are kept; beyond that, grams grow later.
DICTIONARY = 1 << 20
_RUN = re.compile("[a-zÀ-ÿ]+")
_SLICE, _HELD = 1 << 20, 1 << 19
# Words cut into grams at once.
_BATCH = 1 << 15
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ENTRY = "key long, side int, word string, n long"


def _runs(text: str) -> Counter:
    """How often each run of letters occurs; ASCII letters in lower case."""
    text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    counts: Counter = Counter()
    at = 0
    while at < len(text):
        end = min(at + _SLICE, len(text))
        if inside := _RUN.match(text, end):
            end = inside.end()
        counts.update(_RUN.findall(text, at, end))
        at = end
    return counts


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST, slips: int = 97) -> DataFrame:
    """``word`` and ``n`` of all words with at least ``least`` characters.

    Of every ``slips``-th run of a document, by a hash of its id and the run, one character is left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for number, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                start = f"{number}:".encode()
                for run, times in _runs(text or "").items():
                    drawn = zlib.crc32(start + run.encode())
                    if drawn % slips == 0:
                        gap = drawn % len(run)
                        run = run[:gap] + run[gap + 1 :]
                    if len(run) >= least:
                        total[run] += times
            if len(total) > _HELD:
                yield found()
                total.clear()
        yield found()

    named = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return named.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the places of its words, and their characters as a matrix."""
    joined = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.fromiter(map(len, words.to_pylist()), np.int64, len(words))
    start = np.cumsum(length) - length
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        yield rows, joined[start[rows, None] + np.arange(size)].astype(np.uint64)


def _look_up(grams: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many words hold each gram; 0 for those that aren't frequent."""
    names, counts = known
    if not len(names):
        return np.zeros(grams.shape, np.int64)
    at = np.minimum(np.searchsorted(names, grams), len(names) - 1)
    return np.where(names[at] == grams, counts[at], 0)


def _cut(codes: np.ndarray, known: tuple[np.ndarray, np.ndarray], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram from each place but the last: its hash, how many words hold it, how many places it read."""
    size = codes.shape[1]
    places = np.arange(size - 1)
    gram = codes[:, :-1] * _BASE + codes[:, 1:]
    held = _look_up(gram, known)
    read = np.full(gram.shape, 2)
    growing = held > 0
    for length in range(2, longest):
        read[growing] = length + 1  # past the end, too: there the gram depends on where the word ends
        growing &= places + length < size
        row, at = np.nonzero(growing)
        gram[row, at] = gram[row, at] * _BASE + codes[row, at + length]
        held[row, at] = _look_up(gram[row, at], known)
        growing[row, at] = held[row, at] > 0
    return gram, held, read


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _BATCH:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def frequent_grams(words: DataFrame, longest: int = LONGEST, common: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the grams that more than ``common`` words hold, and their counts.

    Longer grams are only counted where the shorter ones they extend are frequent.
    """
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    common = max(common, places // DICTIONARY)
    known = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for length in range(2, longest + 1):

        def count(batches: Iterator[pa.RecordBatch], length=length, known=known) -> Iterator[pa.RecordBatch]:
            for batch in _together(batches):
                found = [np.zeros(0, np.uint64)]
                for _, codes in _by_length(batch["word"]):
                    gram, alive = codes[:, : max(0, codes.shape[1] - length + 1)], True
                    for i in range(1, length):
                        gram = gram * _BASE + codes[:, i : i + gram.shape[1]]
                        if i == length - 2:
                            alive = _look_up(gram, known) > 0
                    found.append(gram[alive] if length > 2 else gram.ravel())
                names, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], names=["gram", "n"])

        rows = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > common).toArrow()
        names = np.concatenate([known[0], rows["gram"].to_numpy().view(np.uint64)])
        order = np.argsort(names)
        known = names[order], np.concatenate([known[1], rows["n"].to_numpy()])[order]
        if not len(rows):
            break
    return known


def _entries(codes: np.ndarray, known: tuple[np.ndarray, np.ndarray], least: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Rows of ``codes``, keys under which they meet near words, and their side there.

    Side 0 meets words of equal length, side 1 longer and side 2 shorter ones.
    """
    size = codes.shape[1]
    for shorter in (size, size - 1):
        if shorter < least:
            continue
        gram, held, read = _cut(codes, known, min(longest, shorter - 2))
        affected = np.zeros((len(codes), size + longest), np.int64)
        for place in range(size - 1):
            for i in range(longest):
                affected[:, place + i] += i < read[:, place]
        rank = np.argsort(held.astype(np.uint64) << np.uint64(40) | gram >> np.uint64(24), axis=1, kind="stable")
        row, nth = np.nonzero(np.arange(size - 1) <= affected.max(1)[:, None])
        place = rank[row, nth]
        name = gram[row, place]
        sides = [(0, 0, place), (1, 1, place), (2, 1, size - place)] if shorter == size else [(1, 2, place), (2, 2, size - place)]
        for kind, side, distance in sides:
            mark = (np.uint64(shorter * 4 + kind) << np.uint64(32)) + distance.astype(np.uint64)
            key = (name ^ name >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + mark * _BASE
            yield row, key.view(np.int64), side


def near_words(words: DataFrame, least: int = LEAST, longest: int = LONGEST, common: int = COMMON) -> DataFrame:
    """Pairs of ``words`` (distinct, with counts ``n``) that one edit turns into each other: a, a_n, b, b_n."""
    known = frequent_grams(words, longest, common)
    sent = words.sparkSession.sparkContext.broadcast(known)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches):
            for rows, codes in _by_length(batch["word"]):
                found = [(rows[row], key, np.full(len(key), side, np.int32)) for row, key, side in _entries(codes, sent.value, least, longest)]
                row, key, side = (np.concatenate(x) for x in zip(*found, strict=True))
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(side), batch["word"].take(at), batch["n"].take(at)], names=["key", "side", "word", "n"])

    entries = words.select("word", "n").mapInArrow(index, _ENTRY)
    a, b = entries.alias("a"), entries.alias("b")
    sides = ((F.col("a.side") == 0) & (F.col("b.side") == 0) & (F.col("a.word") < F.col("b.word"))) | ((F.col("a.side") == 1) & (F.col("b.side") == 2))
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & sides & (F.levenshtein("a.word", "b.word", 1) == 1))
    return met.select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain of ``form`` that starts at each word. Chains must end."""
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        following = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = materialize(steps.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = jumped.select("word", "root")
        if jumped.where("moved").isEmpty():
            return steps


def variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of the words that occur ``least_count`` times.

    ``form`` is the most frequent near word (of equals the first in code-point order)
    if it occurs at least ``ratio`` times as often, ``root`` where following forms ends.
    """
    words = materialize(word_counts(docs, id_col, text_col).where(F.col("n") >= least_count))
    pairs = near_words(words)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = pairs.select(F.inline(both)).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = -F.col("best.less") >= F.col("n") * ratio
    found = materialize(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.near")).alias("form"), F.when(follows, -F.col("best.less")).alias("form_n")))
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
