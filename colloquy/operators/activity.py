"""Activity reports over the cumulative tables and the landed runs.

All reports are grouped aggregations with map-side partial aggregation, so a
hot community or the pooled empty author costs one pre-aggregated row per task
in the shuffle. Distinct counts use Spark's expand-based plan, which first
deduplicates ``(group, value)`` pairs across tasks and never gathers a whole
group in one place. Run-to-run comparisons use windows partitioned by entity
(one post, one community), whose size is bounded by the number of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colloquy.functions.time import run_time
from colloquy.operators.sizing import bounded

GONE = ""  # author id of removed or unknown accounts


def identified(author: Column) -> Column:
    """True for a real author id (neither NULL nor the empty string)."""
    return author.isNotNull() & (author != F.lit(GONE))


def activity_union(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments as one activity stream: kind, subreddit_id, author_id, created."""
    p = posts.select(F.lit("post").alias("kind"), "subreddit_id", "author_id", F.col("created_utc").alias("created"), "ups", "downs")
    c = comments.select(F.lit("comment").alias("kind"), "subreddit_id", "author_id", "created", "ups", "downs")
    return p.unionByName(c)


def weekly_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community and Monday-starting UTC week: posts, comments, active authors and post karma."""
    a = activity_union(posts, comments).withColumn("week_start", F.to_date(F.date_trunc("week", "created")))
    is_post = F.col("kind") == "post"
    karma = F.when(is_post, F.col("ups") - F.col("downs"))
    out = a.groupBy("subreddit_id", "week_start").agg(
        F.count(F.when(is_post, 1)).alias("posts"),
        F.count(F.when(~is_post, 1)).alias("comments"),
        F.count_distinct(F.when(identified(F.col("author_id")), F.col("author_id"))).alias("active_authors"),
        F.coalesce(F.sum(karma), F.lit(0)).cast("long").alias("post_karma"),
    )
    return out.where(F.col("week_start").isNotNull())


def hourly_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments per community, UTC weekday (1 = Monday .. 7 = Sunday) and hour."""
    a = activity_union(posts, comments).where(F.col("created").isNotNull())
    weekday = ((F.dayofweek("created") + 5) % 7 + 1).cast("int")
    is_post = F.col("kind") == "post"
    return a.groupBy("subreddit_id", weekday.alias("weekday"), F.hour("created").cast("int").alias("hour")).agg(
        F.count(F.when(is_post, 1)).alias("posts"), F.count(F.when(~is_post, 1)).alias("comments")
    )


def author_activity_profile(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Lifetime profile per author ('' pooled as one author): volumes, reach, first and last activity."""
    a = activity_union(posts, comments).where(F.col("author_id").isNotNull())
    is_post = F.col("kind") == "post"
    return a.groupBy("author_id").agg(
        F.count(F.when(is_post, 1)).alias("posts"),
        F.count(F.when(~is_post, 1)).alias("comments"),
        F.count_distinct("subreddit_id").alias("communities"),
        F.min("created").alias("first_seen"),
        F.max("created").alias("last_seen"),
        F.count_distinct(F.to_date("created")).alias("active_days"),
    )


def new_vs_returning_authors(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community and UTC month: active authors, those new to the community, and returning ones.

    One shuffle on (community, author) gathers each author's months in that
    community (a set bounded by the calendar span), its first month is the
    minimum, and a second aggregation counts per (community, month).
    """
    a = activity_union(posts, comments).where(identified(F.col("author_id")) & F.col("created").isNotNull())
    a = a.select("subreddit_id", "author_id", F.trunc(F.to_date("created"), "month").alias("month"))
    per_author = a.groupBy("subreddit_id", "author_id").agg(F.collect_set("month").alias("months"), F.min("month").alias("first"))
    e = per_author.select("subreddit_id", "first", F.explode("months").alias("month"))
    out = e.groupBy("subreddit_id", "month").agg(
        F.count(F.lit(1)).alias("active"), F.count(F.when(F.col("month") == F.col("first"), 1)).alias("new_authors")
    )
    return out.withColumn("returning", F.col("active") - F.col("new_authors"))


def deleted_author_share(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community, the share of activity from removed (``''``) or unknown (NULL) accounts."""
    a = activity_union(posts, comments)
    is_post = F.col("kind") == "post"
    out = a.groupBy("subreddit_id").agg(
        F.count(F.when(is_post, 1)).alias("posts"),
        F.count(F.when(~is_post, 1)).alias("comments"),
        F.count(F.when(is_post & F.col("author_id").isNull(), 1)).alias("posts_null_author"),
        F.count(F.when(~is_post & (F.col("author_id") == F.lit(GONE)), 1)).alias("comments_empty_author"),
        F.count(F.when(~is_post & F.col("author_id").isNull(), 1)).alias("comments_null_author"),
    )
    gone = F.col("posts_null_author") + F.col("comments_empty_author") + F.col("comments_null_author")
    return out.withColumn("share", gone / (F.col("posts") + F.col("comments")))


MODERATION_FLAGS = ["stickied", "locked", "over_18", "spoiler", "quarantine"]


def moderation_summary(posts: DataFrame) -> DataFrame:
    """Per community: posts, posts carrying each moderation flag, and approved posts."""
    return posts.groupBy("subreddit_id").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count(F.when(F.col(f), 1)).alias(f) for f in MODERATION_FLAGS],
        F.count("approved_at_utc").alias("approved"),
    )


def flair_breakdown(posts: DataFrame) -> DataFrame:
    """Per community and exact flair text (NULL its own group): posts, mean karma, mean comment counter."""
    return posts.groupBy("subreddit_id", "link_flair_text").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(F.col("ups") - F.col("downs")).alias("avg_karma"),
        F.avg("num_comments").alias("avg_num_comments"),
    )


def controversial_authors(comments: DataFrame, min_comments: int = 5) -> DataFrame:
    """Identified authors with at least ``min_comments`` comments and their controversial share."""
    c = comments.where(identified(F.col("author_id")))
    out = c.groupBy("subreddit_id", "author_id").agg(
        F.count(F.lit(1)).alias("comments"), F.count(F.when(F.col("controversiality") == 1, 1)).alias("controversial")
    )
    out = out.where(F.col("comments") >= min_comments)
    return out.withColumn("share", F.col("controversial") / F.col("comments"))


def thread_depth_distribution(comments: DataFrame) -> DataFrame:
    """Comments per community and nesting depth, with each depth's share of the community."""
    per_depth = comments.groupBy("subreddit_id", "depth").agg(F.count(F.lit(1)).alias("comments"))
    # One row per (community, depth): a small table, so a per-community window is cheap.
    total = F.sum("comments").over(Window.partitionBy("subreddit_id"))
    return per_depth.withColumn("share", F.col("comments") / total)


def posts_with_community_names(posts: DataFrame, communities: DataFrame) -> DataFrame:
    """Posts with their community's name and subscribers; prefixed and raw community ids reconciled."""
    bare = F.regexp_replace(F.col("subreddit_id"), "^t5_", "")
    p = posts.select("id", "subreddit_id", bare.alias("_bare"))
    # One row per community: broadcast when its count is small, so the posts of
    # a hot community are not shuffled into one task.
    c, _ = bounded(communities.select(F.col("subreddit_id").alias("_cid"), "subreddit_name", "subreddit_subscribers"))
    j = p.join(c, p["_bare"] == c["_cid"], "left")
    return j.select("id", "subreddit_id", "subreddit_name", "subreddit_subscribers")


# ---------------------------------------------------------------------------
# Landed runs
# ---------------------------------------------------------------------------


def vote_trajectory(post_pulls: DataFrame) -> DataFrame:
    """Each post's votes and comment counter per landed run, with the gain since its previous run."""
    rows = post_pulls.select("id", "subreddit_id", "run_id", "ups", "num_comments").distinct()
    w = Window.partitionBy("id", "subreddit_id").orderBy("run_id")
    return rows.select(
        "id",
        "subreddit_id",
        "run_id",
        "ups",
        "num_comments",
        F.lag("run_id").over(w).alias("prev_run_id"),
        (F.col("ups") - F.lag("ups").over(w)).alias("ups_gain"),
        (F.col("num_comments") - F.lag("num_comments").over(w)).alias("comments_gain"),
    )


def community_growth(community_pulls: DataFrame) -> DataFrame:
    """Subscribers per community and run, the change since the previous run, and type changes."""
    rows = community_pulls.select("subreddit_id", "run_id", "subreddit_subscribers", "subreddit_type").distinct()
    # One row per community and run: windows are bounded by the number of runs.
    w = Window.partitionBy("subreddit_id").orderBy("run_id")
    prev = F.lag("subreddit_subscribers").over(w)
    prev_type = F.lag("subreddit_type").over(w)
    first = F.row_number().over(w) == 1
    return rows.select(
        "subreddit_id",
        "run_id",
        F.col("subreddit_subscribers").alias("subscribers"),
        prev.alias("prev_subscribers"),
        (F.col("subreddit_subscribers") - prev).alias("change"),
        F.when(first, F.lit(False)).otherwise(~F.col("subreddit_type").eqNullSafe(prev_type)).alias("type_changed"),
    )


def expected_runs(first: dt.date, last: dt.date, hour: int = 6) -> list[str]:
    days = (last - first).days
    return [(dt.datetime.combine(first, dt.time(hour)) + dt.timedelta(days=i)).strftime("%Y%m%dT%H:%M:%S") for i in range(days + 1)]


def landing_audit(
    community_pulls: DataFrame,
    post_pulls: DataFrame,
    comment_pulls: DataFrame,
    first: dt.date = dt.date(2024, 3, 1),
    last: dt.date = dt.date(2024, 3, 31),
) -> DataFrame:
    """Per community and expected daily run: landed rows, duplicate copies, missing and late runs.

    The grid of communities and expected runs is generated per community from
    a literal run list (no join). Landed rows equal in their key and run are
    copies, so duplicates are rows beyond the distinct keys.
    """
    runs = F.array(*[F.lit(r) for r in expected_runs(first, last)])
    grid = community_pulls.select("subreddit_id").distinct().select("subreddit_id", F.explode(runs).alias("run_id"))
    deadline = run_time(F.col("run_id")) + F.expr("INTERVAL 24 HOURS")

    def per_run(df: DataFrame, key: str, sid: Column, prefix: str) -> DataFrame:
        return df.groupBy(sid.alias("subreddit_id"), "run_id").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.count_distinct(key).alias(f"{prefix}_keys"),
            F.max(F.col("landed_at") > deadline).alias(f"{prefix}_late"),
        )

    c = per_run(community_pulls, "subreddit_id", F.col("subreddit_id"), "community")
    bare = F.regexp_replace(F.col("subreddit_id"), "^t5_", "")
    p = per_run(post_pulls, "id", bare, "post")
    m = per_run(comment_pulls, "id", bare, "comment")
    j = grid.join(c, ["subreddit_id", "run_id"], "left").join(p, ["subreddit_id", "run_id"], "left").join(m, ["subreddit_id", "run_id"], "left")

    def z(col: str) -> Column:
        return F.coalesce(F.col(col), F.lit(0))

    dup = (z("community_rows") - z("community_keys")) + (z("post_rows") - z("post_keys")) + (z("comment_rows") - z("comment_keys"))
    late = F.coalesce(F.col("community_late"), F.lit(False)) | F.coalesce(F.col("post_late"), F.lit(False)) | F.coalesce(F.col("comment_late"), F.lit(False))
    return j.select(
        "subreddit_id",
        "run_id",
        z("community_rows").cast("long").alias("community_rows"),
        z("post_rows").cast("long").alias("post_rows"),
        z("comment_rows").cast("long").alias("comment_rows"),
        dup.cast("long").alias("duplicate_rows"),
        (z("community_rows") == 0).alias("missing"),
        late.alias("late"),
    )


def orphan_comments(comment_pulls: DataFrame, post_pulls: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Landed comments whose parent is neither in the same run nor in the cumulative tables."""
    c = comment_pulls.select("run_id", "id", "subreddit_id", "parent_id").distinct()
    kind = F.substring("parent_id", 1, 3)
    target = F.substring("parent_id", 4, 1 << 30)
    c = c.withColumn("_kind", kind).withColumn("_target", target)

    def unresolved(rows: DataFrame, same_run: DataFrame, table: DataFrame) -> DataFrame:
        run_ids = same_run.select(F.col("run_id").alias("_r"), F.col("id").alias("_t")).distinct()
        ids = table.select(F.col("id").alias("_t")).distinct()
        r = rows.join(run_ids, (rows["run_id"] == run_ids["_r"]) & (rows["_target"] == run_ids["_t"]), "left_anti")
        return r.join(ids, r["_target"] == ids["_t"], "left_anti")

    to_posts = unresolved(c.where(F.col("_kind") == "t3_"), post_pulls, posts)
    to_comments = unresolved(c.where(F.col("_kind") == "t1_"), comment_pulls, comments)
    other = c.where(~F.col("_kind").isin("t3_", "t1_") | F.col("_kind").isNull())
    cols = ["run_id", "id", "subreddit_id", "parent_id"]
    return to_posts.select(*cols).unionByName(to_comments.select(*cols)).unionByName(other.select(*cols))


def community_summary(communities: DataFrame, posts: DataFrame, comments: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per known community: its record, lifetime activity and its current top author.

    Everything joined here has one row per community, so the joins are cheap;
    the top author comes from a per-community top-1 that keeps a single row per
    community and task before its shuffle.
    """
    bare = F.regexp_replace(F.col("subreddit_id"), "^t5_", "")
    a = activity_union(posts, comments).withColumn("_cid", bare)
    is_post = F.col("kind") == "post"
    totals = a.groupBy("_cid").agg(
        F.count(F.when(is_post, 1)).alias("posts"),
        F.count(F.when(~is_post, 1)).alias("comments"),
        F.count_distinct(F.when(identified(F.col("author_id")), F.col("author_id"))).alias("active_authors"),
    )
    s = scores.withColumn("_influence", F.col("frequency_score") + F.col("engagement_score")).where(identified(F.col("author_id")))
    w = Window.partitionBy("subreddit_id").orderBy(F.col("_influence").desc(), F.col("author_id"))
    top = s.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).select(
        bare.alias("_cid"), F.col("author_id").alias("top_author"), F.col("_influence").alias("top_influence")
    )
    out = communities.withColumn("_cid", F.col("subreddit_id")).join(totals, "_cid", "left").join(top, "_cid", "left")
    return out.select(
        "subreddit_id",
        "subreddit_name",
        "subreddit_type",
        "subreddit_subscribers",
        F.coalesce(F.col("posts"), F.lit(0)).cast("long").alias("posts"),
        F.coalesce(F.col("comments"), F.lit(0)).cast("long").alias("comments"),
        F.coalesce(F.col("active_authors"), F.lit(0)).cast("long").alias("active_authors"),
        "top_author",
        "top_influence",
    )
