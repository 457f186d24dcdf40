"""Exact BM25 top-k search by an inverted index with block-max pruning.

The words of every document are counted once and written to the shared folder.
From there each task indexes its documents in shards. Within a shard, documents
that share frequent words are neighbours, and blocks of neighbours keep the
highest score that each frequent word can give in them.

Queries are answered in groups that share frequent words too. The postings of
their rare words, which decide most ranks, are read in full. Added to the blocks'
maxima of the frequent words they bound what any document of a block can reach.
Where no query of the group can still find one of its best k, the documents are
skipped; elsewhere the frequent words are looked up, with 32 bits. Only documents
that may be among the best are scored exactly. What those have to reach is known
from the start: each query's k-th best score among a few documents of the table.

Document frequencies, the number of documents and their mean length are counted
over the whole table first, so scores don't depend on the shards, and the best of
all shards are the best of all documents. Scores have nine decimals; ties go to
the smaller id.

Queries may be as many as the documents are: they are answered in passes of a
bounded number of words, each of which reads the counted words once and writes
what it found.

A query without known words finds nothing, nor is a null or empty text ever found.
Of several queries with one id, only the one with the greatest text is answered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colloquy.llm import words
from colloquy.session import fresh_dir

# Documents bounded together, postings indexed together and queries answered together.
BLOCK, SHARD, GROUP = 8, 1 << 19, 64
# Words with a column of their own: the most frequent ones of the queries of a pass.
FREQUENT = 1024
# The most frequent of these, looked up in every document; the others' maxima decide where they are.
LEADING = 256
# Documents searched first, about, for scores that all others have to reach.
FIRST = 4096
# Distinct words of the queries answered in one pass, each query's counted.
PASS = 1 << 20
# Frequent words by which texts are put next to similar ones.
_ALIKE = 24
_DECIMALS = 9
_NO_ID = np.iinfo(np.int64).max


class Terms(NamedTuple):
    """The words of all queries of a pass."""

    hashes: np.ndarray  # sorted
    column: np.ndarray  # place among the most frequent ones; ``frequent`` for all others
    frequent: int


class Queries(NamedTuple):
    """Words of some queries: the number of the query, the word's place in the terms, frequency times rarity."""

    number: int
    owner: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def _kinds(owner: np.ndarray, column: np.ndarray, number: int) -> np.ndarray:
    """Which of the most frequent words each text has, as a number that is close for similar texts."""
    top = column < _ALIKE
    return np.bincount(owner[top], 2.0 ** -column[top], number)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start`` and have ``size`` numbers."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def word_counts(rows: DataFrame) -> DataFrame:
    """``id``, hashes of the distinct words of ``text``, how often each occurs, and the number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, term = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for group in words.groups(t.lower() for t in batch["text"].to_pylist()):
                owner.append(group.owner())
                term.append(group.hashes())
            text, word = np.concatenate(owner), np.concatenate(term).view(np.int64)
            length = np.bincount(text, minlength=batch.num_rows)
            order = np.lexsort((word, text))
            text, word = text[order], word[order]
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | np.append(True, word[1:] != word[:-1])[: len(word)])
            edges = pa.array(np.searchsorted(text[new], np.arange(batch.num_rows + 1)).astype(np.int32))
            times = np.diff(np.append(new, len(word))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(edges, pa.array(x)) for x in (word[new], times)]
            yield pa.RecordBatch.from_arrays([batch["id"], *lists, pa.array(length)], names=["id", "terms", "times", "length"])

    return rows.mapInArrow(count, "id long, terms array<long>, times array<int>, length long")


class Shard:
    """Index of some documents: postings of rare words, columns of frequent ones and their maxima by block."""

    def __init__(self, batches: list[pa.RecordBatch], terms: Terms, mean: float, k1: float, b: float):
        table = pa.Table.from_batches(batches).combine_chunks()
        number = table.num_rows
        owner = np.repeat(np.arange(number), table["terms"].combine_chunks().value_lengths().to_numpy())
        word = table["terms"].combine_chunks().flatten().to_numpy()
        term = np.minimum(np.searchsorted(terms.hashes, word), len(terms.hashes) - 1)
        kept = np.flatnonzero(terms.hashes[term] == word)
        term, owner = term[kept], owner[kept]
        times = table["times"].combine_chunks().flatten().to_numpy()[kept]
        score = times * (k1 + 1) / (times + k1 * (1 - b + b * table["length"].to_numpy()[owner] / mean))
        column = terms.column[term]

        order = np.argsort(_kinds(owner, column, number), kind="stable")
        self.size = -(-number // BLOCK) * BLOCK  # the last block is filled up with documents without words
        self.ids = np.full(self.size, _NO_ID)
        self.ids[:number] = table["id"].fill_null(_NO_ID).to_numpy()[order]
        doc = np.argsort(order)[owner]

        often = column < terms.frequent
        self.frequent = np.zeros((self.size, terms.frequent))
        self.frequent[doc[often], column[often]] = score[often]
        self.rough = self.frequent.astype(np.float32)
        self.highest = self.rough.reshape(-1, BLOCK, terms.frequent)[:, :, LEADING:].max(1)
        rare = np.flatnonzero(~often)
        rare = rare[np.argsort(term[rare])]
        self.doc, self.score = doc[rare], score[rare]
        self.start = np.append(0, np.cumsum(np.bincount(term[rare], minlength=len(terms.hashes))))

    def _rare(self, asked: Queries, rare: np.ndarray) -> np.ndarray:
        """What the rare words among those asked for add to the score of every document."""
        start = self.start[asked.term[rare]]
        size = self.start[asked.term[rare] + 1] - start
        held = np.flatnonzero(size)
        rare, start, size = rare[held], start[held], size[held]
        row = _ranges(start, size)
        place = np.repeat(asked.owner[rare] * self.size, size)
        place += self.doc.take(row)
        score = np.repeat(asked.weight[rare], size)
        score *= self.score.take(row)
        return np.bincount(place, score, asked.number * self.size).astype(float, copy=False).reshape(asked.number, self.size)

    def search(self, asked: Queries, terms: Terms, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of queries, ids of documents that may be among their best ``k`` and reach ``least``, and scores."""
        column = terms.column[asked.term]
        often = column < terms.frequent
        weights = np.zeros((asked.number, terms.frequent))
        weights[asked.owner[often], column[often]] = asked.weight[often]
        total = self._rare(asked, np.flatnonzero(~often))

        # Sums of 32-bit products, none of them negative, are off by less than this share.
        error = np.float32((terms.frequent + 8) * 2.0**-23)
        least = (least - 10.0**-_DECIMALS)[:, None]
        rough = weights.astype(np.float32)
        leading = rough[:, :LEADING] @ self.rough[:, :LEADING].T
        others = rough[:, LEADING:] @ self.highest.T
        bound = leading.reshape(asked.number, -1, BLOCK) + others[:, :, None]
        bound *= 1 + error
        open_docs = np.flatnonzero((total + bound.reshape(asked.number, -1) >= least).any(0))
        often_score = leading[:, open_docs] + rough[:, LEADING:] @ self.rough[open_docs, LEADING:].T
        score = total[:, open_docs] + often_score
        reached = (score > 0) & (score * (1 + error) >= least)
        many = np.flatnonzero(reached.sum(1) > k)
        if len(many):
            reached[many] &= score[many] * (1 + error) >= np.partition(score[many], -k, 1)[:, -k, None] * (1 - error) - 10.0**-_DECIMALS
        query, place = np.nonzero(reached)
        place = open_docs[place]
        # Only these documents are scored exactly.
        exact = total[query, place]
        edges = np.searchsorted(query, np.arange(asked.number + 1))
        for i in np.flatnonzero(np.diff(edges)):
            part = slice(edges[i], edges[i + 1])
            exact[part] += np.einsum("ij,j->i", self.frequent[place[part]], weights[i])
        return query, self.ids[place], np.round(exact, _DECIMALS)


class Best:
    """The best ``k`` documents found so far for some queries."""

    def __init__(self, k: int, least: np.ndarray):
        self.k = k
        self.query, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = least.copy()  # scores that a further document has to reach

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = np.append(self.query, query), np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.least[query[rank == self.k - 1]] = scores[order[rank == self.k - 1]]
        self.query, self.ids, self.scores = query[rank < self.k], ids[kept], scores[kept]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_col: str = "query_id", query_text: str = "text", k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``query_col``, rank (from 1), ``id_col`` and score of the ``k`` best documents of every query."""
    spark = docs.sparkSession
    index = _written(word_counts(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))), "words")
    number, mean = index.agg(F.count(F.lit(1)), F.avg("length")).first()

    one = queries.groupBy(F.col(query_col).cast("long").alias("id")).agg(F.coalesce(F.max(query_text), F.lit("")).alias("text"))
    word = word_counts(one).select("id", F.explode(F.arrays_zip("terms", "times")).alias("w")).select("id", F.col("w.terms").alias("term"), F.col("w.times").alias("times"))
    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    weight = F.col("times") * F.log1p((F.lit(number) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = _written(word.join(frequency, "term").select("id", "term", "n", weight.alias("weight")), "queries")
    passes = max(1, -(-asked.count() // PASS))

    first = None
    if number > FIRST:
        first = _written(index.where(F.pmod(F.xxhash64("id"), F.lit(-(-number // FIRST))) == 0), "first")

    path = fresh_dir(spark, "found")
    for i in range(passes):
        stated = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow()
        _answer(index, first, stated, k, mean or 1.0, k1, b).write.mode("append").parquet(path)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last())
    best = spark.read.schema("query long, doc long, score double").parquet(path).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(F.col("query").cast(queries.schema[query_col].dataType).alias(query_col), "rank", F.col("doc").alias(id_col), "score")


def _answer(index: DataFrame, first: DataFrame | None, stated: pa.Table, k: int, mean: float, k1: float, b: float) -> DataFrame:
    """The best ``k`` documents of each task for the queries of one pass, if they can be among those of all tasks.

    ``first`` has some rows of the index, which are searched before all.
    """
    ids, owner = np.unique(stated["id"].fill_null(_NO_ID).to_numpy(), return_inverse=True)
    hashes, place, term = np.unique(stated["term"].to_numpy(), return_index=True, return_inverse=True)
    column = np.full(len(hashes), FREQUENT)
    often = np.argsort(-stated["n"].to_numpy()[place], kind="stable")[:FREQUENT]
    column[often] = np.arange(len(often))
    terms = Terms(hashes, column, FREQUENT)
    # Similar queries are answered together.
    alike = np.argsort(_kinds(owner, column[term], len(ids)), kind="stable")
    ids, owner = ids[alike], np.argsort(alike)[owner]
    order = np.lexsort((term, owner))
    owner, term, weight = owner[order], term[order], stated["weight"].to_numpy()[order]
    starts = range(0, len(ids), GROUP)
    edges = np.searchsorted(owner, [*starts, len(ids)])

    least = np.zeros(len(ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [Queries(min(GROUP, len(ids) - s), owner[low:high] - s, term[low:high], weight[low:high]) for s, low, high in zip(starts, edges, edges[1:])]
        best = [Best(k, least[s : s + GROUP]) for s in starts]

        def scan(held: list[pa.RecordBatch]) -> None:
            shard = Shard(held, terms, mean, k1, b)
            for asked, found in zip(groups, best, strict=True):
                found.add(*shard.search(asked, terms, k, found.least))

        held, size = [], 0
        for batch in batches if groups else ():
            held.append(batch)
            size += len(batch["terms"].flatten())
            if size >= SHARD:
                scan(held)
                held, size = [], 0
        if held:
            scan(held)
        for start, found in zip(starts, best):
            query = ids[start + found.query]
            yield pa.RecordBatch.from_arrays([pa.array(query, mask=query == _NO_ID), pa.array(found.ids, mask=found.ids == _NO_ID), pa.array(found.scores)], names=["query", "doc", "score"])

    schema = "query long, doc long, score double"
    if first is not None:
        scores = F.sort_array(F.collect_list("score"), asc=False)
        reached = first.mapInArrow(search, schema).groupBy("query").agg(F.get(scores, F.lit(k - 1)).alias("least")).where("least is not null").toArrow()
        order = np.argsort(ids)
        least[order[np.searchsorted(ids[order], reached["query"].fill_null(_NO_ID).to_numpy())]] = reached["least"].to_numpy()
    return index.mapInArrow(search, schema)
