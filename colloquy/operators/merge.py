"""Upserts into the cumulative tables and latest-version selection.

An upsert inserts source rows with new keys and overwrites every non-key
column of rows whose key is in the source, NULLs included; nothing is deleted.
Source keys must be unique: identical copies of a row (a run landed twice)
count once, while a NULL key or a key with two different rows fails the job.

Plan shape, per table:

1. one shuffle of the source on its key, where a per-key ``min``/``max`` of
   the whole row (partially aggregated on the map side) both removes copies and
   detects conflicts: the two differ only when the key holds different rows;
2. a conflict raises inside the same job (``raise_error``), so nothing is
   published and the target, which is never written in place, stays unchanged;
3. the checked source is materialised once (checkpoint), then the merge is
   ``target LEFT ANTI source-keys UNION source``. Adaptive execution broadcasts
   the source keys when the measured batch is small, so a daily batch does not
   shuffle the cumulative target; otherwise the target is shuffled once on its
   key against the source, which is already partitioned on the same key.

Folding many runs at once keeps, per key, the rows of its greatest ``run_id``
(run ids sort in time order; ``landed_at`` is ignored), which equals applying
the runs one by one in run order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colloquy import schemas
from colloquy.functions.time import epoch_to_whole_ts
from colloquy.session import materialize

_LO = "_colloquy_lo"
_HI = "_colloquy_hi"


def _any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def unique_by_key(df: DataFrame, keys: Sequence[str], what: str = "source") -> DataFrame:
    """One row per key; identical copies collapse, different rows under one key fail the job.

    A NULL key also fails the job. The check is a filter predicate that raises,
    so it runs inside the same job as the merge and cannot be pruned away.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    key_text = F.to_json(F.struct(*[F.col(k) for k in keys]))
    if rest:
        row = F.struct(*[F.col(c) for c in rest])
        agg = df.groupBy(*keys).agg(F.min(row).alias(_LO), F.max(row).alias(_HI))
        conflict = ~F.col(_LO).eqNullSafe(F.col(_HI))
    else:
        agg = df.select(*keys).distinct()
        conflict = F.lit(False)
    guard = (
        F.when(_any_null(keys), F.raise_error(F.concat(F.lit(f"{what}: NULL key "), key_text)))
        .when(conflict, F.raise_error(F.concat(F.lit(f"{what}: key with two different rows "), key_text)))
        .otherwise(F.lit(True))
    )
    checked = agg.where(guard)
    if not rest:
        return checked
    return checked.select(*keys, *[F.col(f"{_LO}.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_by_run(df: DataFrame, keys: Sequence[str], run_col: str = "run_id") -> DataFrame:
    """Rows of each key's greatest run; copies collapse and a conflict in that run fails the job."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(run_col).desc())
    newest = df.withColumn("_colloquy_rk", F.dense_rank().over(w)).where(F.col("_colloquy_rk") == 1).drop("_colloquy_rk")
    return unique_by_key(newest, keys, "latest run")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys, overwrite known keys with the source row; nothing is deleted.

    ``source`` must already hold one row per key (see :func:`unique_by_key`).
    """
    keys = list(keys)
    # The source is read twice (its keys, its rows): materialise it once. This
    # also runs the key checks before anything is published, and gives adaptive
    # execution the batch's real size, so small batches broadcast their keys
    # and the (much larger) target is not shuffled.
    source = source.select(*target.columns).transform(materialize)
    # Plain equality on the key names: a NULL target key never matches and stays.
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source)


def convert_posts(staged: DataFrame) -> DataFrame:
    """Staged posts (epoch seconds) to final posts (whole-second UTC timestamps)."""
    return staged.select(
        *[epoch_to_whole_ts(c).alias(c) if c in schemas.POST_EPOCH_COLUMNS else F.col(c) for c in schemas.names(schemas.POST_STAGED)]
    )


def convert_comments(staged: DataFrame) -> DataFrame:
    """Staged comments (epoch seconds) to final comments (whole-second UTC timestamps)."""
    return staged.select(
        *[epoch_to_whole_ts(c).alias(c) if c in schemas.COMMENT_EPOCH_COLUMNS else F.col(c) for c in schemas.names(schemas.COMMENT_STAGED)]
    )


def run_batch(landed: DataFrame, run_id: str, columns: Sequence[str]) -> DataFrame:
    """The landed records of one run, without the landing columns."""
    return landed.where(F.col("run_id") == F.lit(run_id)).select(*columns)


def upsert_communities(target: DataFrame, landed: DataFrame, run_id: str) -> DataFrame:
    src = unique_by_key(run_batch(landed, run_id, schemas.names(schemas.COMMUNITY)), schemas.COMMUNITY_KEY)
    return upsert(target, src, schemas.COMMUNITY_KEY)


def upsert_posts(target: DataFrame, landed: DataFrame, run_id: str) -> DataFrame:
    src = unique_by_key(run_batch(landed, run_id, schemas.names(schemas.POST_STAGED)), schemas.POST_KEY)
    return upsert(target, convert_posts(src), schemas.POST_KEY)


def upsert_comments(target: DataFrame, landed: DataFrame, run_id: str) -> DataFrame:
    src = unique_by_key(run_batch(landed, run_id, schemas.names(schemas.COMMENT_STAGED)), schemas.COMMENT_KEY)
    return upsert(target, convert_comments(src), schemas.COMMENT_KEY)


def catch_up(target: DataFrame, landed: DataFrame, keys: Sequence[str], convert=None) -> DataFrame:
    """Fold every landed run into ``target`` at once, equal to applying them in run order."""
    # The landing time is not part of the record: copies compare without it.
    latest = latest_by_run(landed.drop("landed_at"), keys).drop("run_id")
    if convert is not None:
        latest = convert(latest)
    return upsert(target, latest, keys)


def catch_up_communities(target: DataFrame, landed: DataFrame) -> DataFrame:
    return catch_up(target, landed, schemas.COMMUNITY_KEY)


def catch_up_posts(target: DataFrame, landed: DataFrame) -> DataFrame:
    return catch_up(target, landed, schemas.POST_KEY, convert_posts)


def catch_up_comments(target: DataFrame, landed: DataFrame) -> DataFrame:
    return catch_up(target, landed, schemas.COMMENT_KEY, convert_comments)


def current_dates(target: DataFrame, landed: DataFrame, keys: Sequence[str], columns: Sequence[str], cutoff: dt.time, epochs: Sequence[str] = ()) -> DataFrame:
    """Versions of every record with the dates ``since`` and ``until`` on which a daily merge leaves each current.

    On every date the merge takes what landed at or before ``cutoff`` and starts from
    ``target``; of a record's runs landed by then, the greatest wins. So a version
    holds from the first merge after its landing until a greater run has landed, and
    one exchange on the key serves all dates. ``columns`` are kept, ``epochs`` of them
    are staged as epoch seconds. Different rows of one key and run fail the job.
    """
    keys = list(keys)
    rest = [c for c in columns if c not in keys]
    late = dt.timedelta(hours=cutoff.hour, minutes=cutoff.minute, seconds=cutoff.second, microseconds=cutoff.microsecond + 1)
    staged = landed.select(*keys, "run_id", F.date_add(F.to_date(F.col("landed_at") - F.lit(late)), 1).alias("since"), F.struct(*[epoch_to_whole_ts(c).alias(c) if c in epochs else F.col(c) for c in rest]).alias("row"))
    runs = staged.where("since is not null").groupBy(*keys, "run_id").agg(F.min("since").alias("since"), F.min("row").alias("row"), F.max("row").alias("_other"))
    differs = F.raise_error(F.concat(F.lit("two different rows of one run for key "), F.concat_ws(", ", *keys)))
    runs = runs.where(F.when(~F.col("row").eqNullSafe(F.col("_other")), differs).otherwise(F.lit(True))).drop("_other")
    stored = target.select(*keys, F.lit(None).cast("string").alias("run_id"), F.lit("0001-01-01").cast("date").alias("since"), F.struct(*rest).alias("row"))
    greater = Window.partitionBy(*keys).orderBy(F.col("run_id").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    replaced = F.when(~_any_null(keys), F.min("since").over(greater))
    dated = runs.unionByName(stored).withColumn("until", F.coalesce(F.date_sub(replaced, 1), F.lit("9999-12-31").cast("date")))
    return dated.where(F.col("since") <= F.col("until")).select(*keys, "row.*", "since", "until")


def fold_newer(current: DataFrame, batch: DataFrame, keys: Sequence[str], convert=None, run_col: str = "run_id") -> DataFrame:
    """Merge a batch of landed runs into a table that remembers each row's run.

    ``current`` holds final rows plus ``run_col`` (NULL for rows that predate
    every landed run). Per key the row of the greatest run wins, so a late
    batch holding an older run never overwrites a newer row, whatever order
    the batches arrive in. A row that differs from the held one of the same run
    fails the job, as two different rows of one key in a batch do. The table is
    read for its keys, runs and a hash of each row, and then once more to keep
    the rows the batch does not replace.
    """
    keys = list(keys)
    newest = latest_by_run(batch.drop("landed_at"), keys, run_col)
    if convert is not None:
        run = newest.select(*keys, run_col)
        newest = convert(newest.drop(run_col)).join(run, keys)
    values = [F.col(c) for c in current.columns if c not in keys]
    row = F.xxhash64(*values, *[v.isNull() for v in values])  # nulls alone leave a hash as it is
    held = current.select(*keys, F.col(run_col).alias("_held_run"), row.alias("_held_row"))
    found = newest.select(*current.columns).withColumn("_row", row).join(held, keys, "left")
    differs = (F.col("_held_run") == F.col(run_col)) & (F.col("_held_row") != F.col("_row"))
    problem = F.concat(F.lit("two different rows of one run for key "), F.concat_ws(", ", *keys))
    wins = found.where(F.when(differs, F.raise_error(problem)).otherwise(F.col("_held_run").isNull() | (F.col("_held_run") <= F.col(run_col))))
    wins = wins.select(*current.columns).transform(materialize)
    kept = current.join(wins.select(*keys), keys, "left_anti")
    return kept.unionByName(wins)
