"""Streaming jobs over landed files: continuous ingest, hourly activity, post upserts and live scores.

Each job reads JSON-lines files as they land under a landing folder
(``<landing>/community=<id>/run=<run>/``, as the extraction lands them, or
``<landing>/run=<run>/`` for whole runs) with a
Structured Streaming file source and ``availableNow`` triggers: a scheduler
starts the job after every landing, and the checkpoint makes each start pick up
exactly the files that arrived since the previous one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from colloquy import schemas
from colloquy.functions.time import epoch_to_instant, to_date
from colloquy.operators import merge
from colloquy.operators import metrics as m
from colloquy.operators.activity import identified
from colloquy.session import prepare
from colloquy.sources import formats
from colloquy.streaming import ingest

def ingest_landed_comments(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append the comment files landed since the last start to an append-only table; return the table."""
    prepare(spark)
    ingest.ingest(spark, landing_dir, schemas.COMMENT_LANDED, table_dir, checkpoint_dir)
    return formats.read_files(spark, table_dir, "parquet", schemas.COMMENT_LANDED)


def hourly_comment_activity(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Hourly comment activity per community over every comment landed so far.

    The stream lets each comment id and each identified author of an hour through
    once (state in ``<root>/checkpoint``, no watermark, so nothing is dropped as late).
    What is new to a start only adds to the counts of the hours it touches, written as
    ``<root>/hours/v<cycle>``; older comments are never read again. A start that
    stopped before it wrote its counts is made up for by the next one.
    """
    prepare(spark)
    cycle = max(formats.versions(spark, f"{root}/hours"), default=-1) + 1
    window = F.window(epoch_to_instant("created"), "1 hour")
    author = F.when(identified(F.col("author_id")), F.struct(F.lit("authors").alias("kind"), F.col("author_id").alias("name")))
    counted = F.array_compact(F.array(F.struct(F.lit("comments").alias("kind"), F.col("id").alias("name")), author))
    landed = ingest.landed_stream(spark, landing_dir, schemas.COMMENT_LANDED)
    ingest.distinct_rows(landed.select("subreddit_id", window.alias("window"), F.inline(counted)), f"{root}/seen", f"{root}/checkpoint", F.lit(cycle))
    new = formats.read_files(spark, f"{root}/seen", "parquet").where(F.col("cycle") >= cycle)
    added = new.groupBy("subreddit_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"))
    counts = added.agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in ("comments", "authors")])
    formats.write_files(counts, f"{root}/hours/v{cycle}", "parquet")
    hours = spark.read.schema(counts.schema).parquet(*[f"{root}/hours/v{v}" for v in formats.versions(spark, f"{root}/hours")])
    return hours.groupBy("subreddit_id", "window_start", "window_end").agg(F.sum("comments").alias("comments"), F.sum("authors").alias("authors"))


def fold_landed(spark: SparkSession, root: str, entity: str, current: DataFrame, cycle: int) -> DataFrame:
    """Fold the ``entity`` files landed under ``<root>/<entity>/landing`` since the last published version into ``current``.

    Each start takes a greater ``cycle``, tags its rows with it in the staged
    table, and writes the folded table as version ``<root>/<entity>/v<cycle>``. It
    folds the rows of every cycle after the last published version, so a start that
    stopped after its ingest loses nothing. The copy from the newest run wins,
    whatever order the runs landed in, so ``current``, the last version, must keep
    its ``run_id`` column (see ``with_run``). Without new files the version equals it.
    """
    prepare(spark)
    home = f"{root}/{entity}"
    schema = schemas.POST_LANDED if entity == "posts" else schemas.COMMENT_LANDED
    published = max((v for v in formats.versions(spark, home) if v < cycle), default=None)
    if formats.table_exists(spark, f"{home}/landing"):
        ingest.ingest(spark, f"{home}/landing", schema, f"{home}/staged", f"{home}/checkpoint", F.lit(cycle))
    folded = current
    if formats.table_exists(spark, f"{home}/staged"):
        staged = StructType([*schema.fields, StructField("cycle", IntegerType())])
        batch = formats.read_files(spark, f"{home}/staged", "parquet", staged)
        if published is not None:
            batch = batch.where(F.col("cycle") > published)
        keys = schemas.POST_KEY if entity == "posts" else schemas.COMMENT_KEY
        convert = merge.convert_posts if entity == "posts" else merge.convert_comments
        folded = merge.fold_newer(current, batch.drop("cycle"), keys, convert)
    # Sorted by creation time within files, like the published tables.
    folded = folded.sortWithinPartitions("created_utc" if entity == "posts" else "created")
    return formats.load(folded, f"{home}/v{cycle}", "replace")


def with_run(table: DataFrame) -> DataFrame:
    """A cumulative table with the ``run_id`` column the folded versions carry."""
    return table.withColumn("run_id", F.lit(None).cast("string"))


def rescore_landed(
    spark: SparkSession, root: str, posts: DataFrame, comments: DataFrame, cycle: int, as_of: dt.date | str = dt.date(2024, 3, 31)
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold newly landed post and comment files, then replace the trailing-month score table.

    Returns the folded posts, the folded comments and the scores.
    """
    posts = fold_landed(spark, root, "posts", posts, cycle)
    comments = fold_landed(spark, root, "comments", comments, cycle)
    fresh = m.author_influence(posts.drop("run_id"), comments.drop("run_id"), to_date(as_of))
    scores = formats.load(fresh, f"{root}/scores", "replace").select(*m.SCORE_COLUMNS)
    return posts, comments, scores
