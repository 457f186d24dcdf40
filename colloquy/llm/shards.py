"""Shards of near equal size by histogram sort.

Rows are ordered by a key made of a hash of the text and of the id, so copies of
a text lie next to each other and even a text that fills a third of the table
can be cut. The boundaries between shards come from exact counts: each round
sums the bytes below evenly spaced probes within the ranges that still hold a
boundary, and narrows them until a boundary meets the tolerance or holds a
single key. Only then are the whole rows exchanged, once, by these boundaries.

A null text has no bytes; every row counts one more, for its separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.session import materialize

# Bits of the order key, and those that a round of probes settles.
_BITS, _ID_BITS, _ROUND = 63, 24, 9


def order_key(id_col: Column, text: Column) -> Column:
    """A 63-bit key: 39 bits from the text, then 24 from the id."""
    text_part = F.shiftrightunsigned(F.xxhash64(text), 64 - _BITS + _ID_BITS)
    id_part = F.xxhash64(id_col, F.lit("id")).bitwiseAND((1 << _ID_BITS) - 1)
    return F.shiftleft(text_part, _ID_BITS).bitwiseOR(id_part)


def splitters(rows: DataFrame, shards: int, tolerance: float, key: str = "key", size: str = "size") -> list[int]:
    """Keys at which the 2nd, 3rd... shard begins, each within ``tolerance`` shares of its exact place."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    slack = tolerance * total / shards
    # For each goal: lower end and width in bits of its range, bytes below the range.
    ranges = [(0, _BITS, 0)] * len(goals)
    done: dict[int, int] = {}
    while len(done) < len(goals):
        width = next(w for i, (_, w, _) in enumerate(ranges) if i not in done)
        step = max(0, width - _ROUND)
        lows = sorted({low for i, (low, _, _) in enumerate(ranges) if i not in done})
        if width == _BITS:
            inside = rows
        else:
            inside = rows.where(F.shiftright(key, width).isin([low >> width for low in lows]))
        counted = {r["probe"]: r["bytes"] for r in inside.groupBy(F.shiftright(key, step).alias("probe")).agg(F.sum(size).alias("bytes")).collect()}
        for i, goal in enumerate(goals):
            if i in done:
                continue
            low, _, below = ranges[i]
            first = low >> step
            for probe in range(first, first + (1 << (width - step))):
                held = counted.get(probe, 0)
                if below + held >= goal:
                    break
                below += held
            nearest = min((goal - below, probe), (below + held - goal, probe + 1))
            if nearest[0] <= slack or step == 0:
                done[i] = nearest[1] << step
            else:
                ranges[i] = (probe << step, step, below)
    return [done[i] for i in range(len(goals))]


def _place(key: Column, bounds: list[int], first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, and ``first``."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(key < bounds[half], _place(key, bounds[:half], first)).otherwise(_place(key, bounds[half + 1 :], first + half + 1))


def assign(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """All rows of ``df`` moved to their shards, with size, text_crc32, shard and slot (place in the shard, from 0).

    Each shard is a run of neighbouring partitions, sorted by slot. Fewer rows
    than shards leave some shards empty; repeated rows stay next to each other and
    get slots of their own.
    """
    text = F.col(text_col)
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    key = order_key(F.col(id_col), text)
    sizes = materialize(df.select(size.alias("size"), key.alias("key")))
    # Every shard is cut into as many parts of near equal bytes, one for each task.
    cuts = -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    bounds = sorted(splitters(sizes, shards * cuts, tolerance * cuts))
    held = {r["part"]: r["count"] for r in sizes.groupBy(_place(F.col("key"), bounds).alias("part")).count().collect()}
    before = [sum(held.get(i, 0) for i in range(part - part % cuts, part)) for part in range(shards * cuts)]

    keyed = df.withColumns({"_key": key, "_part": _place(key, bounds)})
    moved = keyed.repartitionById(shards * cuts, F.col("_part")).sortWithinPartitions("_key", id_col)
    # The low 33 bits of the generated ids number the rows of a partition.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return moved.select(
        *[moved[c] for c in df.columns],
        size.alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.floor(F.col("_part") / cuts).cast("int").alias("shard"),
        (F.get(F.lit(before), F.col("_part")) + row).alias("slot"),
    )
