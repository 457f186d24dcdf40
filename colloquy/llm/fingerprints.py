"""Homomorphic document fingerprints.

A paragraph (the text between line breaks) hashes to a wide vector of 32-bit
lanes; a document's fingerprint is the sum of its paragraphs' vectors modulo
2**32. So the order of paragraphs does not matter, and adding or removing one
only adds or subtracts its vector. The first lanes are a cryptographic hash of
the whole paragraph and decide equality. The others add up the paragraph's short
character runs with random signs, so that the cosine of two fingerprints
estimates how much text two documents share. A run counts with the square root of
its occurrences in the paragraph: its share of a vector's squared length is then
its share of the text, and a phrase repeated many times does not hide the rest.

A null text counts as empty; an empty text is one empty paragraph.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT, LIKE = 16, 256
# Characters of a run. Shorter ones are frequent words, which unrelated texts share.
RUN = 12
# What a run that occurs once adds to its lane.
_ONCE = 16
_LANE = np.uint64(55)  # the bits above it choose a run's lane and sign
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(_BLOCK + RUN, _BASE, np.uint64))
_INVERSE = np.multiply.accumulate(np.full(_BLOCK + RUN, pow(_BASE, -1, 1 << 64), np.uint64))


def _run_weights(text: str) -> np.ndarray:
    """Signed weights of the runs ending at each character; none crosses a line break."""
    found = [np.zeros(0, np.uint64)]
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    paragraph = np.cumsum(codes == 10).astype(np.uint64) * np.uint64(_BASE) >> np.uint64(9)
    for start in range(0, len(codes), _BLOCK):
        low = max(0, start - RUN + 1)
        part = codes[low : start + _BLOCK].astype(np.uint64)
        n = len(part)
        at = np.arange(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(part * _POWERS[:n], out=sums[1:])
        first = np.maximum.accumulate(np.where(part == 10, at + 1, 0))
        runs = (sums[1:] - sums[np.minimum(np.maximum(first, at - RUN + 1), at + 1)]) * _INVERSE[:n]
        runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        # The bits below the lane tell equal runs of different paragraphs apart.
        found.append((runs ^ paragraph[low : start + _BLOCK])[start - low :][part[start - low :] != 10])
    runs, times = np.unique(np.concatenate(found), return_counts=True)
    lanes = np.bincount((runs >> _LANE).astype(np.intp), np.rint(_ONCE * np.sqrt(times)), 2 * LIKE)
    return lanes[:LIKE] - lanes[LIKE:]


def fingerprint(text: str | None) -> np.ndarray:
    """The sum of the vectors of the paragraphs of ``text``."""
    text = text or ""
    whole = b"".join(hashlib.blake2b(p.encode("utf-8", "surrogatepass"), digest_size=4 * EXACT).digest() for p in text.split("\n"))
    exact = np.frombuffer(whole, "<u4").reshape(-1, EXACT).sum(0, dtype=np.uint32)
    return np.concatenate([exact, _run_weights(text).astype(np.int64).astype(np.uint32)])


def to_text(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u4").tobytes()).decode()


def from_text(value: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(value), "<u4").astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints, else the cosine of the run weights, cut to 0..1."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[EXACT:].view(np.int32).astype(np.float64) for v in (a, b))
    size = np.sqrt((x @ x) * (y @ y))
    return float(min(max(x @ y / size, 0.0), 1.0)) if size else 0.0


def update(df: DataFrame, fingerprint_col: str, added: str | None = None, removed: str | None = None) -> DataFrame:
    """Fingerprints after paragraphs came or went, without their documents' texts.

    ``added`` and ``removed`` name array<string> columns of paragraphs. A null
    array changes nothing, a null paragraph counts as an empty one.
    """
    names = [c for c in (added, removed) if c]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [from_text(v) if v else np.zeros(EXACT + LIKE, np.uint32) for v in batch[fingerprint_col].to_pylist()]
            for name in names:
                for vector, paragraphs in zip(vectors, batch[name].to_pylist(), strict=True):
                    for p in paragraphs or []:
                        change = fingerprint(p)
                        vector += change if name == added else -change
            at = batch.schema.get_field_index(fingerprint_col)
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(to_text, vectors), pa.string()))

    return df.mapInArrow(run, df.schema)


def _order_splits(keys: DataFrame, ranges: int) -> list[tuple[int, int]]:
    """Bounds that cut the rows into about equal ranges, from at most 16 sampled keys a range."""
    sample = keys.orderBy(F.xxhash64("_key", "_tie")).limit(16 * ranges).collect()
    order = sorted({(r["_key"], r["_tie"]) for r in sample})
    return order[len(order) // ranges :: max(1, len(order) // ranges)]


def with_edits(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, its edited text and compare both with the next document's.

    Next is the row with the next smaller id (after the last: the first; null ids
    come last; equal ids are ordered by a hash of the text). The edited text has
    its last half replaced by as much of the next text. One exchange deals the
    rows out in ranges of the order; each range also gets the row that follows it.

    Returns ``id_col``, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(
        F.col(id_col).cast("long").alias("_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
        (-F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63) + 1))).alias("_key"),
        F.xxhash64(text_col).alias("_tie"),
    )
    keys = rows.select("_key", "_tie")
    splits = _order_splits(keys, 4 * parts)
    key = F.struct("_key", "_tie")
    if splits:
        bounds = F.array(*[F.struct(F.lit(k).cast("long").alias("_key"), F.lit(t).cast("long").alias("_tie")) for k, t in splits])
        place = F.size(F.filter(bounds, lambda b: b <= key))
    else:
        place = F.lit(0)
    # One row for each range: its first row is what follows the range before it.
    heads = sorted((r["_range"], r["first"]["_key"], r["first"]["_tie"]) for r in keys.groupBy(place.alias("_range")).agg(F.min(key).alias("first")).collect())
    follows = {(k, t): heads[i - 1][0] for i, (_, k, t) in enumerate(heads)}
    also = F.lit(None).cast("int")
    if follows:
        found = F.create_map(*[x for (k, t), r in follows.items() for x in (F.concat_ws(",", F.lit(k), F.lit(t)), F.lit(r))])
        also = F.try_element_at(found, F.concat_ws(",", "_key", "_tie"))
    sent = F.array(F.struct(place.alias("_range"), F.lit(False).alias("_after")), F.struct(also.alias("_range"), F.lit(True).alias("_after")))
    dealt = (
        rows.select("*", F.inline(F.filter(sent, lambda s: s["_range"].isNotNull())))
        .repartition(parts, "_range")
        .sortWithinPartitions("_range", "_after", "_key", "_tie")
        .select("_id", "_text", "_after")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                doc, text, after = (batch[c][i].as_py() for c in range(3))
                now = fingerprint(text)
                if last is not None:
                    doc_before, before, was = last
                    half = len(before) // 2
                    edited = before[: len(before) - half] + text[:half]
                    changed = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((doc_before, len(before), digest, to_text(was), to_text(changed), likeness(was, changed), likeness(was, now)))
                last = None if after else (doc, text, now)
            columns = list(zip(*out, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], names=_NAMES)

    return dealt.mapInArrow(run, "_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("_id", id_col)


_NAMES = ["_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
