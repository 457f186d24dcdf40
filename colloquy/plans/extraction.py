"""Extraction jobs over the raw export lines (``api_exports``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The snapshot
jobs land community, post and comment records per community and run as JSON
lines, quarantine post lines that cannot be landed and record per-run counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from colloquy import schemas
from colloquy.functions import time as t
from colloquy.operators import extract as x
from colloquy.operators import merge
from colloquy.operators import metrics as m
from colloquy.plans import loading
from colloquy.plans.scoring import score_sql
from colloquy.session import fresh_dir, materialize, prepare
from colloquy.sources import formats, landing, tables

DEFAULT_RUN = "20240402T06:00:00"

# Export lines handed to Python at once: each holds a whole thread, and workers share an executor's memory.
BATCH_LINES = 200


def _exports(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    prepare(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_LINES)
    ex = tables.api_exports(spark, tables_dir)
    return ex if run_id is None else ex.where(F.col("run_id") == F.lit(run_id))


def _unique_lines(parsed: DataFrame) -> DataFrame:
    """Valid post lines, a line repeated with identical text in one run counted once."""
    return parsed.where(F.col("parse_ok")).dropDuplicates(["run_id", "line"])


def parse_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw post line: parse flag, sorted keys, key values, nested comment count and raw text."""
    parsed = x.parse_post_lines(_exports(spark, tables_dir))
    counts = x.flatten_comments(parsed).groupBy("line_no").agg(F.count(F.lit(1)).alias("n_comments"))
    out = parsed.join(counts, "line_no", "left")
    return out.select(
        "line_no",
        "run_id",
        "parse_ok",
        "keys",
        F.col("p.id").alias("id"),
        F.col("p.subreddit_id").alias("subreddit_id"),
        F.col("p.author_fullname").alias("author_fullname"),
        F.col("p.created_utc").alias("created_utc"),
        F.coalesce(F.col("n_comments"), F.lit(0)).cast("long").alias("n_comments"),
        "line",
    )


def accepted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed raw post line as a staged post record."""
    return x.accepted_posts(x.parse_post_lines(_exports(spark, tables_dir)))


def rejected_posts(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Post lines that cannot be landed, written to a quarantine location and read back."""
    bad = x.rejected_posts(x.parse_post_lines(_exports(spark, tables_dir)))
    path = quarantine or fresh_dir(spark, "quarantine")
    formats.write_files(bad, path, "json", "overwrite")
    return formats.read_files(spark, path, "json", bad.schema)


def project_communities(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Community records of the requested communities, per run."""
    return x.project_communities(_exports(spark, tables_dir), names)


def flatten_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment object at any depth of every valid post line, per run."""
    flat = x.flatten_comments(_unique_lines(x.parse_post_lines(_exports(spark, tables_dir))))
    return flat.select(
        "run_id",
        "post_id",
        F.col("cm.id").alias("id"),
        F.col("cm.parent_id").alias("parent_id"),
        F.col("cm.depth").alias("depth"),
        "level",
        x.comment_author(F.col("keys"), F.col("cm")).alias("author_id"),
        F.col("cm.created").alias("created"),
    )


def project_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged comment records of all valid post lines; runs of communities with a bad comment yield nothing."""
    flat = x.flatten_comments(_unique_lines(x.parse_post_lines(_exports(spark, tables_dir))))
    return x.project_comments(flat)


def strict_comment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and community: comments, comments lacking a required key, and whether to abort."""
    lines = _unique_lines(x.parse_post_lines(_exports(spark, tables_dir)))
    groups = lines.select("run_id", F.col("p.subreddit_id").alias("subreddit_id")).distinct()
    checks = x.comment_checks(x.flatten_comments(lines))
    out = groups.join(checks, ["run_id", "subreddit_id"], "left")
    return out.select(
        "run_id",
        "subreddit_id",
        F.coalesce(F.col("comments"), F.lit(0)).cast("long").alias("comments"),
        F.coalesce(F.col("bad_comments"), F.lit(0)).cast("long").alias("bad_comments"),
        F.coalesce(F.col("aborted"), F.lit(False)).alias("aborted"),
    )


def recent_posts(spark: SparkSession, tables_dir: str, lookback: dt.timedelta = x.DEFAULT_LOOKBACK, cap: int = x.DEFAULT_CAP) -> DataFrame:
    """Per run and community, the newest posts inside the lookback window, up to the cap."""
    return x.recent_posts(x.parse_post_lines(_exports(spark, tables_dir)), lookback, cap)


def _selection(spark: SparkSession, tables_dir: str, run_id: str | None, lookback, cap):
    parsed = x.parse_post_lines(_exports(spark, tables_dir, run_id))
    selection = x.recent_posts(parsed, lookback, cap)
    lines = x.selected_lines(parsed, selection)
    return parsed, selection, lines


def comments_of_recent_posts(spark: SparkSession, tables_dir: str, lookback: dt.timedelta = x.DEFAULT_LOOKBACK, cap: int = x.DEFAULT_CAP) -> DataFrame:
    """Every comment, at any depth, of the posts each run selected (rejected posts included)."""
    _, _, lines = _selection(spark, tables_dir, None, lookback, cap)
    flat = x.flatten_comments(lines)
    return flat.select("run_id", "post_id", F.col("cm.id").alias("id"), F.col("cm.parent_id").alias("parent_id"), F.col("cm.created").alias("created"))


def _run_counts(selection: DataFrame, lines: DataFrame, flat: DataFrame) -> DataFrame:
    missing = F.size(x.J.missing_keys(F.col("keys"), schemas.POST_REQUIRED_KEYS))
    valid = lines.where(missing == 0).select("run_id", F.col("p.subreddit_id").alias("subreddit_id"), F.col("p.id").alias("id")).distinct()
    posts = valid.groupBy("run_id", "subreddit_id").agg(F.count(F.lit(1)).alias("posts"))
    selected = selection.groupBy("run_id", "subreddit_id").agg(F.count(F.lit(1)).alias("selected"))
    checks = x.comment_checks(flat)
    out = selected.join(posts, ["run_id", "subreddit_id"], "left").join(checks, ["run_id", "subreddit_id"], "left")
    return out.select(
        "run_id",
        "subreddit_id",
        F.col("selected").cast("long").alias("selected"),
        F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts"),
        F.coalesce(F.col("comments"), F.lit(0)).cast("long").alias("comments"),
        F.coalesce(F.col("aborted"), F.lit(False)).alias("aborted"),
    )


def run_counts(spark: SparkSession, tables_dir: str, lookback: dt.timedelta = x.DEFAULT_LOOKBACK, cap: int = x.DEFAULT_CAP) -> DataFrame:
    """Audit per run and community: selected posts, accepted posts, comments and the abort flag."""
    _, selection, lines = _selection(spark, tables_dir, None, lookback, cap)
    return _run_counts(selection, lines, x.flatten_comments(lines))


def extract_snapshot(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = DEFAULT_RUN,
    names: Sequence[str] | None = None,
    lookback: dt.timedelta = x.DEFAULT_LOOKBACK,
    cap: int = x.DEFAULT_CAP,
    out_dir: str | None = None,
) -> DataFrame:
    """Turn one export run into landed records per community and return the landed posts.

    Writes under ``out_dir``: ``communities/``, ``posts/`` and ``comments/``
    (JSON lines per community and run), ``quarantine/`` (post lines that cannot
    be landed, with their raw text) and ``audit/`` (counts per community).
    A community whose selected posts hold a comment lacking a required key lands
    nothing for the run.
    """
    root = out_dir or fresh_dir(spark, "snapshot")
    exports = _exports(spark, tables_dir, run_id)
    parsed = x.parse_post_lines(exports)
    communities = x.project_communities(exports, names)
    # Lines that can't be parsed name no community, so the choice of names can't drop them.
    unparsed = parsed.where(~F.col("parse_ok"))
    if names is not None:
        chosen = communities.select(F.concat(F.lit("t5_"), F.col("subreddit_id")).alias("_sid"))
        parsed = parsed.join(chosen, F.col("p.subreddit_id") == F.col("_sid"), "left_semi")
    selection = x.recent_posts(parsed, lookback, cap).transform(materialize)
    lines = x.selected_lines(parsed, selection).transform(materialize)
    flat = x.flatten_comments(lines).transform(materialize)

    # One row per community of the run: read by the audit write and three filters.
    audit = _run_counts(selection, lines, flat).transform(materialize)
    formats.write_files(audit, f"{root}/audit", "json", "overwrite")
    rejected = x.rejected_posts(parsed.where("parse_ok")).unionByName(x.rejected_posts(unparsed))
    formats.write_files(rejected, f"{root}/quarantine", "json", "overwrite")

    aborted = audit.where(F.col("aborted")).select("run_id", F.col("subreddit_id").alias("_sid"))
    posts = x.accepted_posts(lines)
    posts = posts.join(aborted, (posts["run_id"] == aborted["run_id"]) & (posts["subreddit_id"] == aborted["_sid"]), "left_anti")
    # Comments are dropped by the community of their post line when it aborts.
    comments = x.project_comments(flat)
    communities = communities.where(F.col("run_id") == F.lit(run_id))
    communities = communities.join(
        aborted, (communities["run_id"] == aborted["run_id"]) & (F.concat(F.lit("t5_"), communities["subreddit_id"]) == aborted["_sid"]), "left_anti"
    )
    # All three entities of one community and run land under the same folder names.
    landing.land(posts.drop("line_no"), f"{root}/posts", landing.bare_community())
    landing.land(comments, f"{root}/comments", landing.bare_community())
    landing.land(communities, f"{root}/communities", landing.bare_community())
    landed = landing.read_landed(spark, f"{root}/posts", StructType(schemas.POST_STAGED.fields + [StructField("run_id", StringType())]))
    return landed.select(*schemas.names(schemas.POST_STAGED))


def extract_and_stage_posts(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN, staging_root: str | None = None) -> DataFrame:
    """The posts-only daily job: extract one run, then replace the run's posts staging table."""
    posts = extract_snapshot(spark, tables_dir, run_id)
    root = staging_root or fresh_dir(spark, "staging")
    path = f"{root}/posts/run={t.parse_run_id(run_id).strftime('%Y%m%dT%H%M%S')}"
    formats.write_files(posts, path, "parquet", "overwrite")
    return formats.read_files(spark, path, "parquet", schemas.POST_STAGED)


def merge_period(exports: DataFrame, posts: DataFrame, comments: DataFrame, start: dt.datetime, end: dt.datetime, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Extract the posts created from ``start`` to ``end``, with all comments, from every run and merge them.

    Later runs overwrite earlier ones. A community whose posts hold a bad comment adds
    nothing from that run. Post lines that can't be landed go to ``<out_dir>/quarantine``.
    Returns the merged post and comment tables as written.
    """
    parsed = x.parse_post_lines(exports)
    lines = x.lines_between(parsed, start, end).transform(materialize)
    formats.write_files(x.rejected_posts(parsed), f"{out_dir}/quarantine", "json", "errorifexists")
    flat = x.flatten_comments(lines).transform(materialize)
    aborted = x.comment_checks(flat).where("aborted").select("run_id", "subreddit_id")
    accepted = x.accepted_posts(lines).drop("line_no").join(aborted, ["run_id", "subreddit_id"], "left_anti")
    merged_posts = merge.catch_up(posts, accepted, schemas.POST_KEY, merge.convert_posts)
    merged_comments = merge.catch_up(comments, x.project_comments(flat), schemas.COMMENT_KEY, merge.convert_comments)
    return (
        loading.publish(merged_posts, f"{out_dir}/post_table", schemas.POST, loading.TIME_COLUMN["post_table"]),
        loading.publish(merged_comments, f"{out_dir}/comment_table", schemas.COMMENT, loading.TIME_COLUMN["comment_table"]),
    )


def backfill_period(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = dt.datetime(2024, 3, 30),
    end: dt.datetime = dt.datetime(2024, 4, 2, 6),
    out_dir: str | None = None,
) -> DataFrame:
    """Extract a chosen period again from all raw runs, merge it into the caught-up tables and rebuild the scores.

    ``start`` and ``end`` are UTC instants, both included; a start after the end fails
    the job before it reads anything. Writes ``post_table``, ``comment_table``,
    ``scores`` and ``quarantine`` under ``out_dir`` and returns the score table.
    """
    if start > end:
        raise ValueError("the period starts after it ends")
    exports = _exports(spark, tables_dir)
    root = out_dir or fresh_dir(spark, "backfill")
    posts, comments = merge_period(exports, loading.catch_up_posts(spark, tables_dir), loading.catch_up_comments(spark, tables_dir), start, end, root)
    scores = m.author_influence(posts, comments, end.date())
    return formats.load(scores, f"{root}/scores", mode="replace", fmt="parquet").select(*m.SCORE_COLUMNS)


# ---------------------------------------------------------------------------
# The same results in plain SQL over the export table.
# ---------------------------------------------------------------------------

_POST_KEYS_SQL = "[" + ", ".join(f"'{k}'" for k in schemas.POST_REQUIRED_KEYS) + "]"
_COMMENT_KEYS_SQL = "[" + ", ".join(f"'{k}'" for k in schemas.COMMENT_REQUIRED_KEYS) + "]"

# Post lines with their validity, sorted keys and the values selection needs.
_LINES_SQL = """
lines AS (
    SELECT line_no, run_id, line, ok, j,
           list_sort(list_distinct(json_keys(j))) AS keys,
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.subreddit_id') AS subreddit_id,
           json_extract_string(j, '$.author_fullname') AS author_fullname,
           TRY_CAST(json_extract(j, '$.created_utc') AS DOUBLE) AS created_utc
    FROM (SELECT *, CASE WHEN ok THEN line END AS j
          FROM (SELECT *, coalesce(json_valid(line) AND starts_with(ltrim(line), '{'), false) AS ok
                FROM api_exports WHERE kind = 'post'))
)"""

# Every comment object under a set of post lines ``roots``, with its nesting level.
_TREE_SQL = """
tree AS (
    SELECT r.line_no, r.run_id, r.id AS post_id, r.subreddit_id AS post_subreddit_id, 0 AS level, u.c
    FROM roots r, unnest(CAST(json_extract(r.j, '$.comments') AS JSON[])) AS u(c)
    UNION ALL
    SELECT t.line_no, t.run_id, t.post_id, t.post_subreddit_id, t.level + 1, u.c
    FROM tree t, unnest(CAST(json_extract(t.c, '$.replies') AS JSON[])) AS u(c)
)"""

_SELECTION_SQL = """
cand AS (
    SELECT DISTINCT run_id, subreddit_id, id, created_utc FROM lines
    WHERE ok AND created_utc BETWEEN epoch(strptime(run_id, '%Y%m%dT%H:%M:%S')) - 172800
                                 AND epoch(strptime(run_id, '%Y%m%dT%H:%M:%S'))
), sel AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, subreddit_id ORDER BY created_utc DESC, id DESC) AS pos
        FROM cand) WHERE pos <= 1000
), roots AS (
    SELECT * FROM lines l
    WHERE ok AND line_no IN (
        SELECT min(l2.line_no) FROM lines l2 JOIN sel s
          ON l2.run_id = s.run_id AND l2.subreddit_id = s.subreddit_id AND l2.id = s.id AND l2.created_utc = s.created_utc
        WHERE l2.ok GROUP BY l2.run_id, l2.line)
)"""

_UNIQUE_ROOTS_SQL = """
roots AS (
    SELECT * FROM lines WHERE ok AND line_no IN (SELECT min(line_no) FROM lines WHERE ok GROUP BY run_id, line)
)"""

_COMMENT_COLUMNS_SQL = """
    json_extract_string(c, '$.id') AS id,
    json_extract_string(c, '$.subreddit_id') AS subreddit_id,
    CASE WHEN list_contains(json_keys(c), 'author_fullname') THEN json_extract_string(c, '$.author_fullname') ELSE '' END AS author_id,
    json_extract_string(c, '$.parent_id') AS parent_id,
    CAST(json_extract(c, '$.depth') AS BIGINT) AS depth,
    json_extract_string(c, '$.body') AS body,
    json_extract_string(c, '$.comment_type') AS comment_type,
    json_extract_string(c, '$.permalink') AS permalink,
    CAST(json_extract(c, '$.ups') AS BIGINT) AS ups,
    CAST(json_extract(c, '$.downs') AS BIGINT) AS downs,
    CAST(json_extract(c, '$.likes') AS BOOLEAN) AS likes,
    CAST(json_extract(c, '$.total_awards_received') AS BIGINT) AS total_awards_received,
    json_extract_string(c, '$.top_awarded_type') AS top_awarded_type,
    CAST(json_extract(c, '$.stickied') AS BOOLEAN) AS stickied,
    CAST(json_extract(c, '$.controversiality') AS BIGINT) AS controversiality,
    CAST(json_extract(c, '$.created') AS DOUBLE) AS created"""

_POST_COLUMNS_SQL = """
    json_extract_string(j, '$.id') AS id,
    json_extract_string(j, '$.subreddit_id') AS subreddit_id,
    json_extract_string(j, '$.author_fullname') AS author_id,
    json_extract_string(j, '$.title') AS title,
    json_extract_string(j, '$.selftext') AS selftext,
    json_extract_string(j, '$.permalink') AS permalink,
    CAST(json_extract(j, '$.num_comments') AS BIGINT) AS num_comments,
    CAST(json_extract(j, '$.ups') AS BIGINT) AS ups,
    CAST(json_extract(j, '$.downs') AS BIGINT) AS downs,
    CAST(json_extract(j, '$.total_awards_received') AS BIGINT) AS total_awards_received,
    CAST(json_extract(j, '$.num_crossposts') AS BIGINT) AS num_crossposts,
    json_extract_string(j, '$.link_flair_text') AS link_flair_text,
    json_extract_string(j, '$.link_flair_text_color') AS link_flair_text_color,
    json_extract_string(j, '$.link_flair_background_color') AS link_flair_background_color,
    CAST(json_extract(j, '$.stickied') AS BOOLEAN) AS stickied,
    CAST(json_extract(j, '$.over_18') AS BOOLEAN) AS over_18,
    CAST(json_extract(j, '$.spoiler') AS BOOLEAN) AS spoiler,
    CAST(json_extract(j, '$.locked') AS BOOLEAN) AS locked,
    CAST(json_extract(j, '$.quarantine') AS BOOLEAN) AS quarantine,
    CAST(json_extract(j, '$.created_utc') AS DOUBLE) AS created_utc,
    CAST(json_extract(j, '$.approved_at_utc') AS DOUBLE) AS approved_at_utc"""

_MISSING_POST_KEYS_SQL = f"list_sort(list_filter({_POST_KEYS_SQL}, lambda k: NOT list_contains(keys, k)))"
_BAD_COMMENT_SQL = f"len(list_filter({_COMMENT_KEYS_SQL}, lambda k: NOT list_contains(json_keys(c), k))) > 0"

PARSE_POST_LINES_SQL = f"""
WITH RECURSIVE {_LINES_SQL},
roots AS (SELECT * FROM lines WHERE ok),
{_TREE_SQL[1:]}
SELECT l.line_no, l.run_id, l.ok AS parse_ok, l.keys, l.id, l.subreddit_id, l.author_fullname, l.created_utc,
       coalesce((SELECT count(*) FROM tree t WHERE t.line_no = l.line_no), 0) AS n_comments, l.line
FROM lines l
"""

ACCEPTED_POSTS_SQL = f"""
WITH {_LINES_SQL}
SELECT line_no, run_id, {_POST_COLUMNS_SQL}
FROM lines WHERE ok AND len({_MISSING_POST_KEYS_SQL}) = 0
"""

REJECTED_POSTS_SQL = f"""
WITH {_LINES_SQL}
SELECT line_no, run_id,
       CASE WHEN ok THEN 'missing_keys' ELSE 'unparseable' END AS reason,
       CASE WHEN ok THEN {_MISSING_POST_KEYS_SQL} END AS missing,
       line
FROM lines WHERE NOT ok OR len({_MISSING_POST_KEYS_SQL}) > 0
"""

PROJECT_COMMUNITIES_SQL = """
WITH c AS (
    SELECT run_id, line FROM api_exports
    WHERE kind = 'subreddit' AND coalesce(json_valid(line) AND starts_with(ltrim(line), '{'), false)
)
SELECT DISTINCT c.run_id,
       json_extract_string(line, '$.id') AS subreddit_id,
       json_extract_string(line, '$.display_name') AS subreddit_name,
       CAST(json_extract(line, '$.subscribers') AS BIGINT) AS subreddit_subscribers,
       json_extract_string(line, '$.subreddit_type') AS subreddit_type
FROM c
WHERE lower(json_extract_string(line, '$.display_name')) IN
      (SELECT lower(requested_name) FROM api_exports e WHERE e.run_id = c.run_id)
"""

FLATTEN_COMMENTS_SQL = f"""
WITH RECURSIVE {_LINES_SQL},
{_UNIQUE_ROOTS_SQL[1:]},
{_TREE_SQL[1:]}
SELECT run_id, post_id,
       json_extract_string(c, '$.id') AS id,
       json_extract_string(c, '$.parent_id') AS parent_id,
       CAST(json_extract(c, '$.depth') AS BIGINT) AS depth,
       CAST(level AS BIGINT) AS level,
       CASE WHEN list_contains(json_keys(c), 'author_fullname') THEN json_extract_string(c, '$.author_fullname') ELSE '' END AS author_id,
       CAST(json_extract(c, '$.created') AS DOUBLE) AS created
FROM tree
"""

PROJECT_COMMENTS_SQL = f"""
WITH RECURSIVE {_LINES_SQL},
{_UNIQUE_ROOTS_SQL[1:]},
{_TREE_SQL[1:]},
bad AS (SELECT DISTINCT run_id, post_subreddit_id FROM tree WHERE {_BAD_COMMENT_SQL})
SELECT run_id, {_COMMENT_COLUMNS_SQL}
FROM tree t
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.run_id = t.run_id AND b.post_subreddit_id = t.post_subreddit_id)
"""

STRICT_COMMENT_CHECK_SQL = f"""
WITH RECURSIVE {_LINES_SQL},
{_UNIQUE_ROOTS_SQL[1:]},
{_TREE_SQL[1:]},
g AS (SELECT DISTINCT run_id, subreddit_id FROM roots),
k AS (SELECT run_id, post_subreddit_id AS subreddit_id, count(*) AS comments,
             count(*) FILTER (WHERE {_BAD_COMMENT_SQL}) AS bad_comments
      FROM tree GROUP BY ALL)
SELECT g.run_id, g.subreddit_id, coalesce(k.comments, 0) AS comments, coalesce(k.bad_comments, 0) AS bad_comments,
       coalesce(k.bad_comments, 0) > 0 AS aborted
FROM g LEFT JOIN k ON g.run_id = k.run_id AND g.subreddit_id = k.subreddit_id
"""

RECENT_POSTS_SQL = f"""
WITH {_LINES_SQL},
{_SELECTION_SQL[1:]}
SELECT run_id, subreddit_id, id, created_utc, CAST(pos AS INTEGER) AS pos FROM sel
"""

COMMENTS_OF_RECENT_POSTS_SQL = f"""
WITH RECURSIVE {_LINES_SQL},
{_SELECTION_SQL[1:]},
{_TREE_SQL[1:]}
SELECT run_id, post_id, json_extract_string(c, '$.id') AS id, json_extract_string(c, '$.parent_id') AS parent_id,
       CAST(json_extract(c, '$.created') AS DOUBLE) AS created
FROM tree
"""

_RUN_COUNTS_BODY_SQL = f"""
{_SELECTION_SQL[1:]},
{_TREE_SQL[1:]},
s AS (SELECT run_id, subreddit_id, count(*) AS selected FROM sel GROUP BY ALL),
p AS (SELECT run_id, subreddit_id, count(DISTINCT id) AS posts FROM roots
      WHERE len({_MISSING_POST_KEYS_SQL}) = 0 GROUP BY ALL),
k AS (SELECT run_id, post_subreddit_id AS subreddit_id, count(*) AS comments,
             bool_or({_BAD_COMMENT_SQL}) AS aborted FROM tree GROUP BY ALL),
counts AS (
    SELECT s.run_id, s.subreddit_id, s.selected, coalesce(p.posts, 0) AS posts,
           coalesce(k.comments, 0) AS comments, coalesce(k.aborted, false) AS aborted
    FROM s LEFT JOIN p ON s.run_id = p.run_id AND s.subreddit_id = p.subreddit_id
           LEFT JOIN k ON s.run_id = k.run_id AND s.subreddit_id = k.subreddit_id
)"""

RUN_COUNTS_SQL = f"""
WITH RECURSIVE {_LINES_SQL},
{_RUN_COUNTS_BODY_SQL[1:]}
SELECT * FROM counts
"""

# Accepted selected posts of run 2024-04-02 06:00 outside aborted communities.
EXTRACT_SNAPSHOT_SQL = f"""
WITH RECURSIVE {_LINES_SQL.replace("WHERE kind = 'post'", "WHERE kind = 'post' AND run_id = '20240402T06:00:00'")},
{_RUN_COUNTS_BODY_SQL[1:]}
SELECT {_POST_COLUMNS_SQL}
FROM roots r
WHERE len({_MISSING_POST_KEYS_SQL}) = 0
  AND NOT EXISTS (SELECT 1 FROM counts c WHERE c.aborted AND c.run_id = r.run_id AND c.subreddit_id = r.subreddit_id)
"""


def _newest_sql(rows: str, key: str = "id, subreddit_id") -> str:
    return f"SELECT DISTINCT * EXCLUDE (run_id) FROM {rows} QUALIFY rank() OVER (PARTITION BY {key} ORDER BY run_id DESC) = 1"


# Scores for as_of 2024-04-02 after extracting 2024-03-30 00:00 to 2024-04-02 06:00 again.
BACKFILL_PERIOD_SQL = f"""
WITH RECURSIVE {_LINES_SQL},
roots AS (
    SELECT * FROM lines WHERE created_utc BETWEEN epoch(TIMESTAMP '2024-03-30') AND epoch(TIMESTAMP '2024-04-02 06:00:00')
    AND line_no IN (SELECT min(line_no) FROM lines WHERE ok GROUP BY run_id, line)
),
{_TREE_SQL[1:]},
bad AS (SELECT DISTINCT run_id, post_subreddit_id FROM tree WHERE {_BAD_COMMENT_SQL}),
new_posts AS (
    SELECT run_id, {_POST_COLUMNS_SQL} FROM roots r
    WHERE len({_MISSING_POST_KEYS_SQL}) = 0
      AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.run_id = r.run_id AND b.post_subreddit_id = r.subreddit_id)
),
new_comments AS (
    SELECT run_id, {_COMMENT_COLUMNS_SQL} FROM tree t
    WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.run_id = t.run_id AND b.post_subreddit_id = t.post_subreddit_id)
),
p AS ({loading.converted_posts_sql(f"({_newest_sql('new_posts')})")}),
c AS ({loading.converted_comments_sql(f"({_newest_sql('new_comments')})")}),
all_posts AS (
    SELECT * FROM p UNION ALL
    SELECT o.* FROM ({loading.CATCH_UP_POSTS_SQL}) o WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.id = o.id AND p.subreddit_id = o.subreddit_id)
),
all_comments AS (
    SELECT * FROM c UNION ALL
    SELECT o.* FROM ({loading.CATCH_UP_COMMENTS_SQL}) o WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.id = o.id AND c.subreddit_id = o.subreddit_id)
)
{score_sql(start="2024-03-03", end="2024-04-02", weeks=4).replace("post_table", "all_posts").replace("comment_table", "all_comments")}
"""
