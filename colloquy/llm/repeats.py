"""Removal of long passages that occur more than once in a corpus.

A byte goes when a string of ``length`` bytes that covers it also starts at any
other place: in another text, or elsewhere in the same one. All strings are judged
on the input. The method is prefix-free parsing, with two changes for a cluster:

* A rolling hash picks triggers that cut the corpus into phrases, so equal
  passages are cut alike wherever they stand. Each string belongs to the trigger
  with the least hash in its first part; the strings of one trigger are a phrase.
* Only neighbours in corpus order matter, and only whether they agree for
  ``length`` bytes. So the order is not built by sorting: phrases that follow
  alike from their trigger fall into one class of the dictionary by hash, and
  classes with a single phrase, nearly all of the corpus, end there. A class whose
  phrases are all the same is repeated as a whole. The rest, the edges of repeated
  passages, is cut again into shorter phrases, and only where these still share a
  class are single strings compared.

Texts are known by their hash and size, so copies are handled once and ids may be
null or repeated. A null text counts as empty; texts shorter than ``length`` stay.
Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.session import fresh_dir

# Bytes of a trigger, and how many trigger places a string can have: in the corpus, and
# in the edges of repeated passages. With one place every string is a phrase.
_GRAM, _PLACES, _EDGE_PLACES = 16, 128, 12
# Strings looked at together.
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_CODE = np.random.default_rng(5).integers(1, 1 << 63, 256).astype(np.uint64)
_LOW = np.uint64((1 << 20) - 1)


class _Hashes:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.multiply.accumulate(np.full(len(data), _BASE, np.uint64))
        self.inverse = np.multiply.accumulate(np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODE[data] * powers, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _groups(texts: Sequence[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of texts joined in blocks; text number, place in the text and place in the block of every string's start."""
    held, number, first, size = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, _BLOCK):
            part = text[at : at + _BLOCK + length - 1]
            held.append(part)
            number.append(i)
            first.append(at)
            size += len(part)
            if size >= _BLOCK:
                yield _join(held, number, first, length)
                held, number, first, size = [], [], [], 0
    if held:
        yield _join(held, number, first, length)


def _join(held: list[bytes], number: list[int], first: list[int], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in held])
    strings = sizes - length + 1
    inner = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    return np.frombuffer(b"".join(held), np.uint8), np.repeat(number, strings), np.repeat(first, strings) + inner, np.repeat(np.cumsum(sizes) - sizes, strings) + inner


def phrases(texts: Sequence[bytes], length: int, places: int = _PLACES) -> tuple[np.ndarray, ...]:
    """Of each phrase: text number, first and last string, hash of what follows its trigger, hash of all its bytes."""
    found = [[np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    for data, number, place, at in _groups(texts, length):
        hashes = _Hashes(data)
        grams = np.arange(len(data) - _GRAM + 1)
        least = (hashes.of(grams, grams + _GRAM) & ~_LOW) | grams.astype(np.uint64)
        width = 1
        while width < places:  # the least of ever wider stretches, up to places
            step = min(width, places - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        trigger = (least[at] & _LOW).astype(np.int64)
        new = np.ones(len(at), bool)
        new[1:] = (trigger[1:] != trigger[:-1]) | (np.diff(at) != 1)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(at)) - 1
        core = hashes.of(trigger[begin], trigger[begin] + length - places + 1)
        whole = hashes.of(at[begin], at[end] + length) ^ ((trigger[begin] - at[begin]).astype(np.uint64) << np.uint64(32))
        for column, value in zip(found, (number[begin], place[begin], place[end], core, whole), strict=True):
            column.append(value)
    return tuple(np.concatenate(c) for c in found)


def cut(text: bytes, spans: Sequence[tuple[int, int]], length: int) -> tuple[bytes, int, int]:
    """What stays of ``text`` without the strings that start within ``spans``; bytes and runs removed."""
    change = np.zeros(len(text) + 1, np.int32)
    for a, b in spans:
        change[a] += 1
        change[b + length] -= 1
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return kept, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())


_KEY = ["_text_hash", "_text_size"]


def _text_size() -> Column:
    return F.col("where").bitwiseAND(2**31 - 1).cast("int").alias("_text_size")


def _place() -> Column:
    return F.shiftright("where", 32).cast("int")


def _shared_parts(texts: DataFrame, edges: DataFrame, text_col: str, length: int, places: int) -> DataFrame:
    """The parts of ``edges`` (text, first and last string, ``alone``) that share a class of shorter phrases."""
    spans = edges.groupBy(*_KEY).agg(F.collect_list(F.struct("first", "last", "alone")).alias("_edges"))  # bounded by the text's size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            parts, known = [], []
            for i, key in enumerate(zip(*(batch[k].to_pylist() for k in _KEY), strict=True)):
                if key != last:  # copies mostly follow each other; one speaks for all
                    text = batch[text_col][i].as_py().encode("utf-8", "surrogatepass")
                    for span in batch["_edges"][i].as_py():
                        parts.append(text[span["first"] : span["last"] + length])
                        known.append((key[0], span["first"] << 32 | key[1], span["alone"]))
                last = key
            number, first, end, core, _ = phrases(parts, length, places)
            text_hash, where, alone = (np.array([k[j] for k in known], np.int64)[number] for j in range(3))
            columns = core.view(np.int64), text_hash, where + (first << 32), (end - first) << 1 | alone
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["core", "_text_hash", "where", "rest"])

    # The low bit of ``rest`` says whether the phrase is alone, the others how many more strings it has.
    parts = texts.join(spans, _KEY).mapInArrow(run, "core long, _text_hash long, where long, rest long")
    twice = parts.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    last = _place() + F.shiftright("rest", 1).cast("int")
    return parts.join(twice, "core", "left_semi").select("_text_hash", _text_size(), _place().alias("first"), last.alias("last"), (F.col("rest").bitwiseAND(1) == 1).alias("alone"))


def remove_repeats(df: DataFrame, text_col: str = "text", length: int = 200) -> DataFrame:
    """``df`` with kept (the bytes that stay), n_bytes, n_removed and n_spans (runs removed) of every text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = df.withColumns({text_col: text, "_text_hash": F.xxhash64(text), "_text_size": F.coalesce(F.octet_length(text), F.lit(0))})

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, first, last, core, whole = phrases([b.as_py() for b in batch["_bytes"]], length)
            where = first << 32 | batch["_text_size"].to_numpy()[number]
            whole = whole & ~np.uint64(127) | (last - first).astype(np.uint64)
            columns = [pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), batch["_text_hash"].take(pa.array(number)), pa.array(where)]
            yield pa.RecordBatch.from_arrays(columns, names=["core", "whole", "_text_hash", "where"])

    # Parsed twice, which costs less than to keep a row for every phrase of the corpus.
    long = texts.where(F.col("_text_size") >= length).select(*_KEY, F.col(text_col).cast("binary").alias("_bytes"))
    # Packed for the exchange: ``where`` is the first string's place and the text's size,
    # the low bits of ``whole`` say how many more strings the phrase has.
    parsed = long.mapInArrow(parse, "core long, whole long, _text_hash long, where long")
    classes = parsed.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    # Copies of a text have the same phrases: one row each, with how many there were.
    shared = parsed.join(classes, "core").groupBy("core", "whole", "_text_hash", "where").agg(F.count("*").alias("n"))
    more = F.col("whole").bitwiseAND(127).cast("int")
    shared = shared.select("core", "whole", "_text_hash", _text_size(), _place().alias("first"), (_place() + more).alias("last"), "n")
    shared = _stored(shared, "phrases")
    dictionary = shared.groupBy("core", "whole").agg(F.sum("n").alias("n"), F.min(F.struct(*_KEY, "first", "last")).alias("one"))
    dictionary = _stored(dictionary, "dictionary")
    several = dictionary.groupBy("core").agg(F.count("*").alias("phrases")).where("phrases > 1").select("core")
    edges = dictionary.join(several, "core", "left_semi").select("one.*", (F.col("n") == 1).alias("alone"))
    edges = _shared_parts(texts, edges, text_col, length, _EDGE_PLACES)
    single = _shared_parts(texts, edges, text_col, length, 1).where("alone").drop("alone")
    phrase = F.xxhash64("core", "whole").alias("phrase")  # one column to exchange instead of two
    again = dictionary.where("n > 1").select(phrase)
    spans = shared.select(phrase, *_KEY, "first", "last").join(again, "phrase", "left_semi").select(*_KEY, "first", "last").unionByName(single)
    spans = spans.groupBy(*_KEY).agg(F.collect_list(F.struct("first", "last")).alias("_spans"))  # bounded by the text's size

    def keep(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for i in range(len(text)):
            kept, removed, runs = cut(text[i].as_py().encode("utf-8", "surrogatepass"), [(s["first"], s["last"]) for s in spans[i].as_py() or ()], length)
            rows.append({"kept": kept, "n_removed": removed, "n_spans": runs})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    keep.__annotations__ = dict.fromkeys(("text", "spans", "return"), pa.Array)
    result = F.arrow_udf(keep, "kept binary, n_removed long, n_spans long").asNondeterministic()
    found = texts.join(spans, _KEY, "left").withColumn("_cut", result(text_col, "_spans"))
    return found.select(*df.columns, F.col("_text_size").cast("long").alias("n_bytes"), "_cut.*")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to and read from the shared folder, compressed."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
