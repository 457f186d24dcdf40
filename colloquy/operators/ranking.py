"""Exact ranks without funnelling a whole group through one task.

A window partitioned only by community, or not partitioned at all, sorts every
row of the group in a single task; one hot community (or the whole table) would
then sit on one executor. Here rows are range-partitioned on the group and order
columns instead, so a large group is spread over many partitions in order. Each
row's rank is its rank inside its partition plus the number of rows of the same
group in earlier partitions, taken from a small per-partition count table.
Rows that tie on every order value land in the same partition (the range
partitioner maps equal keys to one partition), so ties keep sharing a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colloquy.session import materialize

_PID = "_colloquy_pid"
_LOCAL = "_colloquy_local_rank"
_COUNT = "_colloquy_count"
_BEFORE = "_colloquy_before"


def rank_within(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    rank_col: str = "rank",
    size_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows of the same group strictly earlier in ``order``.

    ``order`` holds sort expressions (``F.col(x).desc()``, ``.asc_nulls_last()``...).
    ``size_col``, when given, receives the number of rows of the group. The
    range-partitioned input is checkpointed once, so both uses read the same
    partitioning and the job survives lost executors.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    spread = df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id())
    spread = spread.transform(materialize)

    counts = spread.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias(_COUNT))
    by_pid = Window.partitionBy(*group).orderBy(_PID) if group else Window.orderBy(_PID)
    # At most (partitions + groups) rows: a small table, safe to window over.
    counts = counts.withColumn(
        _BEFORE, F.coalesce(F.sum(_COUNT).over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if size_col:
        total = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
        counts = counts.withColumn(size_col, F.sum(_COUNT).over(total))
    local = Window.partitionBy(_PID, *group).orderBy(*order)
    ranked = spread.withColumn(_LOCAL, F.rank().over(local))
    keys_in = [_PID] + group
    renamed = {k: f"_colloquy_key{i}" for i, k in enumerate(keys_in)}
    extra = [_BEFORE] + ([size_col] if size_col else [])
    small = counts.select(*[F.col(k).alias(renamed[k]) for k in keys_in], *extra)
    cond = None
    for k in keys_in:
        c = ranked[k].eqNullSafe(small[renamed[k]])
        cond = c if cond is None else cond & c
    out = ranked.join(small, cond, "inner").drop(*renamed.values())
    out = out.withColumn(rank_col, (F.col(_LOCAL) + F.col(_BEFORE)).cast("long"))
    return out.drop(_PID, _LOCAL, _BEFORE)
