"""Loading jobs: staging landed runs, merging them into the cumulative tables,
and the daily refresh that ends with a new score table.

Every job reads its inputs from ``tables_dir`` and writes new tables under the
shared checkpoint folder, never over a location it reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloquy import schemas
from colloquy.functions import time as t
from colloquy.operators import merge
from colloquy.operators import metrics as m
from colloquy.session import fresh_dir, prepare
from colloquy.sources import formats, tables

DEFAULT_RUN = "20240301T06:00:00"

_STAGED = {
    "communities": (schemas.COMMUNITY, "community_pulls"),
    "posts": (schemas.POST_STAGED, "post_pulls"),
    "comments": (schemas.COMMENT_STAGED, "comment_pulls"),
}


# Creation-time column of each cumulative table: rows are written sorted by it
# within each file, so Parquet row-group statistics let trailing-window scans
# skip everything older than the window.
TIME_COLUMN = {"post_table": "created_utc", "comment_table": "created"}


def publish(df: DataFrame, path: str, schema=None, sort_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it as read back.

    ``sort_by`` sorts rows within each task (no shuffle) before writing.
    """
    if sort_by is not None:
        df = df.sortWithinPartitions(sort_by)
    out = formats.load(df, path, mode="replace", fmt="parquet")
    return out if schema is None else out.select(*schemas.names(schema))


def stage(spark: SparkSession, landed: DataFrame, entity: str, run_id: str, staging_root: str) -> DataFrame:
    """Replace the staging table of ``entity`` for one run with that run's landed records.

    Staging is scoped by run: ``<staging_root>/<entity>/run=<run folder>``, so
    overlapping runs never overwrite each other. Records keep their staged form
    and are not de-duplicated. An empty run leaves an empty table with the schema.
    """
    schema, _ = _STAGED[entity]
    batch = merge.run_batch(landed, run_id, schemas.names(schema))
    folder = t.parse_run_id(run_id).strftime("%Y%m%dT%H%M%S")
    path = f"{staging_root}/{entity}/run={folder}"
    formats.write_files(batch, path, "parquet", "overwrite")
    return formats.read_files(spark, path, "parquet", schema)


def stage_run(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, entity: str = "comments") -> DataFrame:
    """The staging table of one entity after loading one landed run."""
    prepare(spark)
    _, source = _STAGED[entity]
    landed = tables.read_table(spark, tables_dir, source)
    return stage(spark, landed, entity, run_id, fresh_dir(spark, "staging"))


def upsert_communities(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Merge one run's community records into the community table (new table written)."""
    prepare(spark)
    merged = merge.upsert_communities(tables.communities(spark, tables_dir), tables.community_pulls(spark, tables_dir), run_id)
    return publish(merged, fresh_dir(spark, "community_table"), schemas.COMMUNITY)


def upsert_posts(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Merge one run's staged posts into the post table (new table written)."""
    prepare(spark)
    merged = merge.upsert_posts(tables.posts(spark, tables_dir), tables.post_pulls(spark, tables_dir), run_id)
    return publish(merged, fresh_dir(spark, "post_table"), schemas.POST, TIME_COLUMN["post_table"])


def upsert_comments(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Merge one run's staged comments into the comment table (new table written)."""
    prepare(spark)
    merged = merge.upsert_comments(tables.comments(spark, tables_dir), tables.comment_pulls(spark, tables_dir), run_id)
    return publish(merged, fresh_dir(spark, "comment_table"), schemas.COMMENT, TIME_COLUMN["comment_table"])


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed version of every post across overlapping runs."""
    prepare(spark)
    return merge.latest_by_run(tables.post_pulls(spark, tables_dir), schemas.POST_KEY)


def catch_up_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post table after applying every landed run in run order (new table written)."""
    prepare(spark)
    merged = merge.catch_up_posts(tables.posts(spark, tables_dir), tables.post_pulls(spark, tables_dir))
    return publish(merged, fresh_dir(spark, "post_table"), schemas.POST, TIME_COLUMN["post_table"])


def catch_up_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment table after applying every landed run in run order (new table written)."""
    prepare(spark)
    merged = merge.catch_up_comments(tables.comments(spark, tables_dir), tables.comment_pulls(spark, tables_dir))
    return publish(merged, fresh_dir(spark, "comment_table"), schemas.COMMENT, TIME_COLUMN["comment_table"])


def _community_filter(df: DataFrame, community_ids: Sequence[str] | None) -> DataFrame:
    if community_ids is None:
        return df
    raw = [c[3:] if c.startswith("t5_") else c for c in community_ids]
    # Both id forms as one IN list, which the Parquet scan can push down.
    return df.where(F.col("subreddit_id").isin(raw + ["t5_" + r for r in raw]))


def refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of=dt.date(2024, 3, 31),
    community_ids: Sequence[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The daily job end to end.

    1. stage every landed run of the chosen communities, scoped by run id;
    2. fold the staged runs into the community, post and comment tables in run
       order and write the three new tables;
    3. rebuild the score table from the new post and comment tables.

    Returns the new score table as read back.
    """
    prepare(spark)
    root = out_dir or fresh_dir(spark, "refresh")
    staged = {}
    for entity, (schema, source) in _STAGED.items():
        landed = _community_filter(tables.read_table(spark, tables_dir, source), community_ids)
        cols = schemas.names(schema) + ["run_id"]
        path = f"{root}/staging/{entity}"
        formats.write_files(landed.select(*cols).withColumn("run", t.run_folder("run_id")), path, "parquet", "overwrite", ["run"])
        staged[entity] = formats.read_files(spark, path, "parquet").drop("run")

    new_communities = merge.catch_up(tables.communities(spark, tables_dir), staged["communities"], schemas.COMMUNITY_KEY)
    new_posts = merge.catch_up(tables.posts(spark, tables_dir), staged["posts"], schemas.POST_KEY, merge.convert_posts)
    new_comments = merge.catch_up(tables.comments(spark, tables_dir), staged["comments"], schemas.COMMENT_KEY, merge.convert_comments)
    publish(new_communities, f"{root}/community_table", schemas.COMMUNITY)
    posts = publish(new_posts, f"{root}/post_table", schemas.POST, TIME_COLUMN["post_table"])
    comments = publish(new_comments, f"{root}/comment_table", schemas.COMMENT, TIME_COLUMN["comment_table"])
    scores = m.author_influence(posts, comments, t.to_date(as_of))
    return formats.load(scores, f"{root}/scores", mode="replace", fmt="parquet").select(*m.SCORE_COLUMNS)


def published_scores(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date | str = dt.date(2024, 3, 1),
    last: dt.date | str = dt.date(2024, 3, 31),
    at: dt.time = dt.time(7),
) -> DataFrame:
    """The score table that each morning's job could publish, from only what had landed by its time ``at`` (UTC).

    A record that lands late changes the scores of the dates from its landing on.
    """
    prepare(spark)
    start = t.ts_literal(t.to_date(first) - dt.timedelta(days=m.DEFAULT_DAYS))
    # What was created before every window can't count; landed versions may still replace later ones.
    stored_posts = tables.posts(spark, tables_dir).where(F.col("created_utc") >= start)
    stored_comments = tables.comments(spark, tables_dir).where(F.col("created") >= start)
    measured = ["author_id", "ups", "downs"]
    posts = merge.current_dates(stored_posts, tables.post_pulls(spark, tables_dir), schemas.POST_KEY, [*measured, "num_comments", "created_utc"], at, schemas.POST_EPOCH_COLUMNS)
    comments = merge.current_dates(stored_comments, tables.comment_pulls(spark, tables_dir), schemas.COMMENT_KEY, [*measured, "total_awards_received", "created"], at, schemas.COMMENT_EPOCH_COLUMNS)
    return m.published_influence(posts, comments, first, last)


# ---------------------------------------------------------------------------
# The same results in plain SQL over tables named like the stored ones.
# ---------------------------------------------------------------------------

# Epoch seconds to a whole-second UTC timestamp, halves away from zero.
_WHOLE_TS_SQL = "timezone('UTC', make_timestamp(CAST(round({c}) AS BIGINT) * 1000000))"

STAGE_RUN_SQL = """
SELECT * EXCLUDE (run_id, landed_at) FROM comment_pulls WHERE run_id = '20240301T06:00:00'
"""

UPSERT_COMMUNITIES_SQL = """
WITH s AS (
    SELECT DISTINCT * EXCLUDE (run_id, landed_at) FROM community_pulls WHERE run_id = '20240301T06:00:00'
)
SELECT * FROM s
UNION ALL
SELECT t.* FROM community_table t WHERE t.subreddit_id NOT IN (SELECT subreddit_id FROM s)
"""


def converted_posts_sql(rows: str) -> str:
    """Staged posts in their final form."""
    times = ", ".join(f"{_WHOLE_TS_SQL.format(c=c)} AS {c}" for c in ("created_utc", "approved_at_utc"))
    return f"SELECT * REPLACE ({times}) FROM {rows}"


def converted_comments_sql(rows: str) -> str:
    """Staged comments in their final form."""
    return f"SELECT * REPLACE ({_WHOLE_TS_SQL.format(c='created')} AS created) FROM {rows}"


UPSERT_POSTS_SQL = f"""
WITH s AS (
    SELECT DISTINCT * EXCLUDE (run_id, landed_at) FROM post_pulls WHERE run_id = '20240301T06:00:00'
), c AS ({converted_posts_sql("s")})
SELECT * FROM c
UNION ALL
SELECT t.* FROM post_table t
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = t.id AND c.subreddit_id = t.subreddit_id)
"""

UPSERT_COMMENTS_SQL = f"""
WITH s AS (
    SELECT DISTINCT * EXCLUDE (run_id, landed_at) FROM comment_pulls WHERE run_id = '20240301T06:00:00'
), c AS ({converted_comments_sql("s")})
SELECT * FROM c
UNION ALL
SELECT t.* FROM comment_table t
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = t.id AND c.subreddit_id = t.subreddit_id)
"""

LATEST_SNAPSHOT_SQL = """
SELECT DISTINCT p.* FROM post_pulls p
WHERE p.run_id = (SELECT max(q.run_id) FROM post_pulls q WHERE q.id = p.id AND q.subreddit_id = p.subreddit_id)
"""

_LATEST_SQL = """
SELECT DISTINCT p.* EXCLUDE (run_id, landed_at) FROM {pulls} p
WHERE p.run_id = (SELECT max(q.run_id) FROM {pulls} q WHERE q.id = p.id AND q.subreddit_id = p.subreddit_id)
"""

CATCH_UP_POSTS_SQL = f"""
WITH s AS ({_LATEST_SQL.format(pulls="post_pulls")}),
c AS ({converted_posts_sql("s")})
SELECT * FROM c
UNION ALL
SELECT t.* FROM post_table t
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = t.id AND c.subreddit_id = t.subreddit_id)
"""

CATCH_UP_COMMENTS_SQL = f"""
WITH s AS ({_LATEST_SQL.format(pulls="comment_pulls")}),
c AS ({converted_comments_sql("s")})
SELECT * FROM c
UNION ALL
SELECT t.* FROM comment_table t
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = t.id AND c.subreddit_id = t.subreddit_id)
"""


def _refresh_sql() -> str:
    from colloquy.plans.scoring import score_sql

    score = score_sql(start="2024-03-01", end="2024-03-31", weeks=4)
    return f"""
WITH post_table AS ({CATCH_UP_POSTS_SQL}),
comment_table AS ({CATCH_UP_COMMENTS_SQL})
SELECT * FROM ({score})
"""


# Scores for as_of 2024-03-31 after folding every landed run.
REFRESH_SQL = _refresh_sql()


def _published_sql(first: dt.date, days: int) -> str:
    from colloquy.plans.scoring import score_sql

    def morning(day: dt.date) -> str:
        landed = f"WHERE landed_at <= TIMESTAMPTZ '{day} 07:00:00+00'"
        posts, comments = (sql.replace(pulls, f"(SELECT * FROM {pulls} {landed})") for sql, pulls in ((CATCH_UP_POSTS_SQL, "post_pulls"), (CATCH_UP_COMMENTS_SQL, "comment_pulls")))
        score = score_sql(start=str(day - dt.timedelta(days=30)), end=str(day), weeks=4)
        return f"SELECT * FROM (WITH post_table AS ({posts}), comment_table AS ({comments}) SELECT * FROM ({score}))"

    return "\nUNION ALL\n".join(morning(first + dt.timedelta(days=i)) for i in range(days))


# Scores of the mornings of March, each folding what had landed by 07:00.
PUBLISHED_SCORES_SQL = _published_sql(dt.date(2024, 3, 1), 31)
