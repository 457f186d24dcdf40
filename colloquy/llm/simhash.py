"""Near-duplicate documents by SimHash and vantage-point trees.

A fingerprint has 64 bits; a bit is set when more than half of the hashed word
shingles have it set. Documents link when their fingerprints differ in at most
``distance`` bits, and linked documents form groups.

Links are searched among distinct fingerprints. The upper part of a
vantage-point tree deals them out into shards: a node halves its fingerprints by
their Hamming distance to a vantage point. By the triangle inequality, two
linked fingerprints lie on different sides only if both are near the boundary,
so the near ones inside also go outside and every linked pair meets in a shard.
Inside a shard the same splitting goes on until the parts are small enough to
compare. The tree is drawn from a bounded sample, which decides how even the
shards are, never which links are found.

A null or empty text has fingerprint 0 and links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.llm.components import connected_components
from colloquy.session import materialize

# Distinct fingerprints aimed at in a shard, most shards, sampled fingerprints for each.
SHARD_ROWS = 2048
MOST_SHARDS = 1 << 16
SAMPLED = 8
# Fingerprints compared directly, and how many at once.
_DIRECT = 2048
_ROWS = 256


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles; ASCII letters in lower case, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 8192):
        counts += np.unpackbits(hashes[part : part + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of ``text`` as a signed long with the same bits."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.fromiter((text_fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.array(found.view(np.int64))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "long").asNondeterministic()(text)


def _split(points: np.ndarray, distance: int, vantage: np.uint64) -> tuple[int, np.ndarray, np.ndarray]:
    """The boundary and who goes inside and outside; those near it inside go to both."""
    far = np.bitwise_count(points ^ vantage)
    boundary = int(np.median(far))
    return boundary, far <= boundary, far > boundary - distance


def grow_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage points and boundaries of a full tree of ``depth`` levels, node i above 2i+1 and 2i+2."""
    parts, nodes = [sample], []
    for i in range((1 << depth) - 1):
        part = parts[i]
        vantage = part[0] if len(part) else np.uint64(0)
        boundary = int(np.median(np.bitwise_count(part ^ vantage))) if len(part) else 32
        inside = np.bitwise_count(part ^ vantage) <= boundary
        nodes.append((int(vantage), boundary))
        parts += [part[inside][1:], part[~inside]]
    return nodes


def shards(points: np.ndarray, nodes: list[tuple[int, int]], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``points`` and the shards they go to, once for each shard."""
    row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
    if not nodes:
        return row, node
    vantage, boundary = (np.array(x) for x in zip(*nodes, strict=True))
    vantage = vantage.astype(np.uint64)
    for _ in range(len(nodes).bit_length()):
        far = np.bitwise_count(points[row] ^ vantage[node]).astype(np.int64)
        inside, outside = far <= boundary[node], far > boundary[node] - distance
        row, node = np.concatenate([row[inside], row[outside]]), np.concatenate([2 * node[inside] + 1, 2 * node[outside] + 2])
    return row, node - len(nodes)


def linked(points: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``points`` (distinct) within ``distance``, at most one for each point and part."""
    if len(points) > _DIRECT:
        _, inside, outside = _split(points, distance, points[len(points) // 2])
        if max(inside.sum(), outside.sum()) < 0.9 * len(points):
            yield from linked(points[inside], distance)
            yield from linked(points[outside], distance)
            return
    near = [(np.bitwise_count(points[i : i + _ROWS, None] ^ points) <= distance).sum(1) > 1 for i in range(0, len(points), _ROWS)]
    left = points[np.concatenate(near)] if near else points
    while len(left):
        root, edge, left = left[0], left[:1], left[1:]
        while len(edge) and len(left):  # what the newest members reach, a block of them at a time
            part, edge = edge[:_ROWS], edge[_ROWS:]
            reached = (np.bitwise_count(part[:, None] ^ left) <= distance).any(0) if len(left) <= 1 << 18 else _reached(part, left, distance)
            new, left = left[reached], left[~reached]
            edge = np.concatenate([edge, new])
            if len(new):
                yield np.full(len(new), root), new


def _reached(part: np.ndarray, left: np.ndarray, distance: int) -> np.ndarray:
    out = np.zeros(len(left), bool)
    for p in part:
        out |= np.bitwise_count(left ^ p) <= distance
    return out


def links(fingerprints: DataFrame, col: str = "fingerprint", distance: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect every group of linked ones."""
    distinct = materialize(fingerprints.select(F.col(col).alias("p")).where("p is not null").distinct())
    count = distinct.count()
    depth = max(0, min(MOST_SHARDS, count // SHARD_ROWS).bit_length())
    sample = distinct.orderBy(F.xxhash64("p")).limit(SAMPLED << depth).toPandas()["p"].to_numpy(np.int64).view(np.uint64)
    nodes = grow_tree(sample, depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["p"].to_numpy().view(np.uint64)
            row, shard = shards(points, nodes, distance)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(points[row].view(np.int64))], names=["shard", "p"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["p"].to_numpy(np.int64).view(np.uint64))
        found = [np.zeros((2, 0), np.uint64), *(np.stack(pair) for pair in linked(points, distance))]
        a, b = np.concatenate(found, axis=1).view(np.int64)
        return pd.DataFrame({"a": a, "b": b})

    return distinct.mapInArrow(deal, "shard long, p long").groupBy("shard").applyInPandas(search, "a long, b long")


def _grouped(df: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> DataFrame:
    """``near_duplicates`` with ``component``, the smallest fingerprint of the group, which no other group has."""
    marked = materialize(df.select(F.col(id_col), F.xxhash64(text_col).alias("content"), fingerprint(F.col(text_col), shingle).alias("fingerprint")))
    groups = connected_components(links(marked, distance=distance))
    least = marked.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    least = least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    roots = least.groupBy("component").agg(F.min("least").alias("component_id"))
    found = least.join(roots, "component").select("fingerprint", "component", "component_id")
    return marked.join(found, "fingerprint").select(id_col, "content", "fingerprint", "component", "component_id")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``id_col``, ``content`` (a hash of the text), ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id among all documents reachable over links,
    null only if none of them has an id. Rows with equal ids stay separate rows.
    """
    return _grouped(df, id_col, text_col, shingle, distance).select(id_col, "content", "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id. Ids may repeat across groups."""
    found = _grouped(df, id_col, text_col, shingle, distance)
    first = F.min(F.struct(F.col(id_col).isNull(), id_col, "content"))
    kept = found.groupBy("component").agg(first.alias("first"))
    kept = kept.select(F.col(f"first.{id_col}").alias("_kept_id"), F.col("first.content").alias("_kept_content"))
    rows = df.withColumn("_content", F.xxhash64(text_col))
    same = rows[id_col].eqNullSafe(kept["_kept_id"]) & (rows["_content"] == kept["_kept_content"])
    return rows.join(kept, same).dropDuplicates(["_kept_id", "_kept_content"]).select(*df.columns)
