"""How quality filters interact: what each removes, alone, after others and in every order.

Four filters look at a text by itself; the fifth fails a text that a document with
a smaller id also has. A counting Bloom sketch finds nearly all unique texts without
moving them: every text adds one to two cells, partial sums merge over the cluster,
and a text with a cell of its own can't be repeated. Only the others' texts meet for
their smallest id. Each document then is a set of failed filters, and the counts of
those sets add up to every figure for every order of the filters.

The sketch has a size bound. Beyond about 2**27 documents it fills up and clears fewer
texts, so more of them are compared; results stay the same.

A null text counts as empty, a null part as ''. A document without an id never fails
the fifth filter, and of rows with equal ids and texts none fails because of another.
Rows of labels for one id count together. An empty table has no parts.
"""

from __future__ import annotations

import json
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.session import materialize

FILTERS = "ABCDE"
_REPEATED = 1 << FILTERS.index("E")
# Sketch cells for each document, and the most bits of a cell number.
CELLS, MOST_BITS = 16, 30
_SPACES = " \t\n\x0b\x0c\r"
# Cells whose bits bitmap_construct_agg packs into one row.
_PACKED = 15


def failed_by_text(text: Column) -> Column:
    """Bits of the filters A to D that ``text`` fails: short, repetitive, upper case, symbols."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))
    number, distinct = F.size(words), F.size(F.array_distinct(words))
    fails = [
        number < 200,
        distinct * 100 < number * 50,
        F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 2,
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _cells(hashed: Column, bits: int) -> list[Column]:
    return [F.shiftrightunsigned(hashed, 32 * i).bitwiseAND((1 << bits) - 1) for i in (0, 1)]


def maybe_repeated(hashes: DataFrame, col: str = "hash"):
    """A function of a hash column: false only where the hash occurs once in ``hashes``."""
    bits = min(MOST_BITS, max(16, (CELLS * hashes.count()).bit_length()))
    counts = hashes.select(F.explode(F.array(*_cells(F.col(col), bits))).alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
    packed = F.bitmap_construct_agg(F.col("cell").bitwiseAND((1 << _PACKED) - 1))
    shared = np.zeros((1 << bits - _PACKED, 1 << _PACKED - 3), np.uint8)
    for row in counts.where("n > 1").groupBy(F.shiftright("cell", _PACKED).alias("at")).agg(packed.alias("bits")).toLocalIterator():
        shared[row["at"]] = np.frombuffer(row["bits"], np.uint8)
    sent = hashes.sparkSession.sparkContext.broadcast(shared.reshape(-1))

    def test(found: pa.Array) -> pa.Array:
        held, value = sent.value, found.to_numpy(zero_copy_only=False).view(np.uint64)
        out = np.ones(len(value), bool)
        for shift in (0, 32):
            cell = (value >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64)
            out &= (held[cell >> 3] >> (cell & 7) & 1).astype(bool)
        return pa.array(out)

    test.__annotations__ = {"found": pa.Array, "return": pa.Array}
    return F.arrow_udf(test, "boolean")


def _steps() -> Column:
    """All steps of all orders: ``filter_order``, ``step``, the filter's bit and those of the filters before."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows.append({"filter_order": "".join(order), "step": step, "bit": bit, "before": before})
            before |= bit
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id``, ``part``, ``failed`` (a bit for each failed filter) and ``n``, how many rows are alike in these."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    keys = {"hash": F.xxhash64("text"), "other": F.xxhash64(F.lit(1), "text")}
    rows = materialize(named.select("id", "part", failed_by_text(F.col("text")).alias("failed"), *[c.alias(k) for k, c in keys.items()]))
    maybe = maybe_repeated(rows)
    texts = named.select("id", "text").where(maybe(keys["hash"]))
    first = texts.groupBy("text").agg(F.min("id").alias("id")).select("id", *[c.alias(k) for k, c in keys.items()], F.lit(True).alias("first"))
    alike = rows.groupBy("id", "part", "failed", "hash", "other").agg(F.count("*").alias("n"))
    found = alike.withColumn("maybe", maybe("hash")).join(first, ["id", "hash", "other"], "left")
    repeated = F.col("maybe") & F.col("id").isNotNull() & F.col("first").isNull()
    return found.select("id", "part", F.when(repeated, F.col("failed").bitwiseOR(_REPEATED)).otherwise(F.col("failed")).alias("failed"), "n")


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """For each part, order of the filters and step: documents kept, removed and already removed.

    ``labels`` has ``id_col``, ``quality`` and ``toxic``. ``unique_fails`` counts
    documents that fail the step's filter only, ``good_lost`` and ``toxic_lost`` the
    labelled ones removed here, ``shapley`` what the filter removes over all orders.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("long").alias(c) for c in ("quality", "toxic")])
    rows = failed_filters(docs, id_col, text_col, part_col).join(known.where("quality + toxic > 0"), "id", "left")
    sums = [F.coalesce(F.sum(F.col("n") * F.col(c)), F.lit(0)).alias(c) for c in ("quality", "toxic")]
    sets = rows.groupBy("part", "failed").agg(F.sum("n").alias("n"), *sums)
    failed, bit, before = (F.col(c) for c in ("failed", "bit", "before"))
    fails, gone = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(before) != 0

    def total(where: Column, value: Column | str = "n") -> Column:
        return F.sum(F.when(where, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    every = len(list(permutations(FILTERS)))
    share = F.expr(f"n * {every} div greatest(bit_count(failed), 1)")
    return (
        sets.select("*", F.inline(_steps()))
        .groupBy("part", "filter_order", "step")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(fails & ~gone).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(failed == bit).alias("unique_fails"),
            total(fails & ~gone, "quality").alias("good_lost"),
            total(fails & ~gone, "toxic").alias("toxic_lost"),
            total(fails, share).alias("shapley"),
        )
    )


# The same counts in plain SQL over ``documents`` and ``labels``.
FILTER_INTERACTIONS_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS w
    FROM documents
), flags AS (
    SELECT doc_id, part,
           [len(w) < 200,
            100 * len(list_distinct(w)) < 50 * len(w),
            100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t),
            regexp_matches(t, '[#$%&*|]'),
            coalesce(doc_id > min(doc_id) OVER (PARTITION BY t), false)] AS f
    FROM words
), known AS (
    SELECT doc_id, coalesce(bool_or(quality = 1), false) AS good, coalesce(bool_or(toxic = 1), false) AS toxic
    FROM labels GROUP BY doc_id
), docs AS (
    SELECT part, f, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic, list_count(list_filter(f, lambda x: x)) AS fails
    FROM flags LEFT JOIN known USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
    SELECT filter_order, step, instr('ABCDE', filter_order[step]) AS place,
           list_filter([1, 2, 3, 4, 5], lambda i: instr(filter_order, 'ABCDE'[i]) < step) AS before
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), judged AS (
    SELECT part, filter_order, step, f[place] AS fails, len(list_filter(before, lambda i: f[i])) > 0 AS gone, docs.fails AS number, good, toxic
    FROM docs, steps
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step,
       count(*) FILTER (WHERE NOT fails AND NOT gone) AS kept,
       count(*) FILTER (WHERE fails AND NOT gone) AS removed,
       count(*) FILTER (WHERE fails AND gone) AS redundant,
       count(*) FILTER (WHERE fails AND number = 1) AS unique_fails,
       count(*) FILTER (WHERE fails AND NOT gone AND good) AS good_lost,
       count(*) FILTER (WHERE fails AND NOT gone AND toxic) AS toxic_lost,
       CAST(coalesce(sum(120 // greatest(number, 1)) FILTER (WHERE fails), 0) AS BIGINT) AS shapley
FROM judged GROUP BY part, filter_order, step
"""
