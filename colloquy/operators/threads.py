"""Comment threads: root posts, statistics, first replies, reach, and authors who turn up together.

Root resolution follows ``parent_id`` links by pointer jumping: every comment
holds a pointer (its parent comment, or a resolved root post) and a hop count;
in each round every unresolved comment jumps to its pointer's pointer, adding
that comment's hops. A chain of length L resolves in about log2(L) rounds, each
one join of the unresolved rows with the pointer table, and the table is
checkpointed between rounds so lineage stays short and lost executors
recompute only one round. Chains that end at a missing comment or an unknown
prefix resolve to NULL; chains still open after log2(n) + 2 rounds can only be
cycles and resolve to NULL too.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.operators.activity import identified
from colloquy.session import materialize

OPEN, DONE, DEAD = "open", "done", "dead"


def _initial_pointers(comments: DataFrame) -> DataFrame:
    prefix = F.substring("parent_id", 1, 3)
    target = F.substring("parent_id", 4, 1 << 30)
    status = F.when(prefix == "t1_", F.lit(OPEN)).when(prefix == "t3_", F.lit(DONE)).otherwise(F.lit(DEAD))
    return comments.select("id", "subreddit_id", status.alias("status"), target.alias("ptr"), F.lit(1).cast("long").alias("hops"))


def thread_roots(comments: DataFrame) -> DataFrame:
    """Per comment: the post at the root of its thread and the number of links followed."""
    state = _initial_pointers(comments).transform(materialize)
    n = state.count()
    max_rounds = math.ceil(math.log2(max(n, 2))) + 2
    for _ in range(max_rounds):
        if state.where(F.col("status") == OPEN).isEmpty():
            break
        look = state.select(F.col("id").alias("_lid"), F.col("status").alias("_ls"), F.col("ptr").alias("_lp"), F.col("hops").alias("_lh"))
        opened = state.where(F.col("status") == OPEN)
        stepped = opened.join(look, opened["ptr"] == look["_lid"], "left").select(
            "id",
            "subreddit_id",
            F.when(F.col("_ls").isNull(), F.lit(DEAD)).otherwise(F.col("_ls")).alias("status"),
            F.col("_lp").alias("ptr"),
            (F.col("hops") + F.coalesce(F.col("_lh"), F.lit(0))).alias("hops"),
        )
        state = state.where(F.col("status") != OPEN).unionByName(stepped).transform(materialize)
    done = F.col("status") == DONE
    return state.select(
        "id",
        "subreddit_id",
        F.when(done, F.col("ptr")).alias("root_post_id"),
        F.when(done, F.col("hops")).alias("hops"),
    )


def thread_stats(posts: DataFrame, comments: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Per post: comments found in its thread against its own counter, depth and commenters."""
    roots = roots if roots is not None else thread_roots(comments)
    r = roots.where(F.col("root_post_id").isNotNull()).select(F.col("id").alias("_cid"), F.col("subreddit_id").alias("_csid"), "root_post_id")
    c = comments.select(F.col("id").alias("_cid"), F.col("subreddit_id").alias("_csid"), "depth", "author_id")
    members = r.join(c, ["_cid", "_csid"])
    per_root = members.groupBy("root_post_id").agg(
        F.count(F.lit(1)).alias("comments_found"),
        F.max("depth").alias("max_depth"),
        F.count_distinct(F.when(identified(F.col("author_id")), F.col("author_id"))).alias("commenters"),
    )
    j = posts.select("id", "subreddit_id", "num_comments").join(per_root, F.col("id") == F.col("root_post_id"), "left")
    found = F.coalesce(F.col("comments_found"), F.lit(0)).cast("long")
    return j.select(
        "id",
        "subreddit_id",
        "num_comments",
        found.alias("comments_found"),
        "max_depth",
        F.coalesce(F.col("commenters"), F.lit(0)).cast("long").alias("commenters"),
        (F.col("num_comments") - found).alias("gap"),
    )


def response_time(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post with a direct reply: seconds to the earliest direct reply and the number of them."""
    direct = comments.where(F.col("parent_id").startswith("t3_")).select(
        "subreddit_id", F.substring("parent_id", 4, 1 << 30).alias("post_id"), "created"
    )
    first = direct.groupBy("subreddit_id", "post_id").agg(F.min("created").alias("first"), F.count(F.lit(1)).alias("direct_replies"))
    p = posts.select(F.col("id").alias("post_id"), "subreddit_id", "created_utc")
    j = p.join(first, ["post_id", "subreddit_id"])
    seconds = (F.unix_seconds("first") - F.unix_seconds("created_utc")).cast("long")
    return j.select(F.col("post_id").alias("id"), "subreddit_id", seconds.alias("first_reply_seconds"), "direct_replies")


def _ancestors(comments: DataFrame) -> DataFrame:
    """``id`` of every comment with each ``above`` it (prefixed ids, at any distance, found or not).

    Each round doubles the distance covered: what lies above the comment that is
    ``2**k`` links up lies above this one too.
    """
    step = comments.select("id", F.col("parent_id").alias("above")).transform(materialize)
    known = step
    for _ in range(math.ceil(math.log2(max(step.count(), 2))) + 1):
        up = F.concat(F.lit("t1_"), F.col("id"))
        known = known.unionByName(step.withColumnRenamed("above", "_up").join(known.select(up.alias("_up"), "above"), "_up").select("id", "above")).distinct().transform(materialize)
        step = step.withColumnRenamed("above", "_up").join(step.select(up.alias("_up"), "above"), "_up").select("id", "above").transform(materialize)
        if step.isEmpty():
            break
    return known


def discussion_reach(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments that each author's posts and comments drew from others at any depth, and from how many.

    A comment counts once for an author, however many of those above it they wrote.
    Removed authors count for nobody, but the discussion goes on below them.
    """
    wrote = posts.select(F.concat(F.lit("t3_"), F.col("id")).alias("above"), F.col("author_id").alias("author")).unionByName(
        comments.select(F.concat(F.lit("t1_"), F.col("id")).alias("above"), F.col("author_id").alias("author"))
    )
    drawn = _ancestors(comments).join(wrote.where(identified(F.col("author"))), "above").select("id", "author").distinct()
    by = comments.where(identified(F.col("author_id"))).select("id", "subreddit_id", "author_id")
    others = drawn.join(by, "id").where(F.col("author") != F.col("author_id"))
    return others.groupBy("subreddit_id", "author").agg(F.count("*").alias("comments_drawn"), F.count_distinct("author_id").alias("participants"))


def coordinated_authors(comments: DataFrame, span: dt.timedelta = dt.timedelta(minutes=10), least: int = 2) -> DataFrame:
    """Pairs of authors who commented in the same thread within ``span``, under at least ``least`` posts.

    ``posts`` counts those threads, ``share`` compares them with all threads that either
    commented in. Time is cut into pieces of ``span``: authors of one piece met, and those of
    neighbouring pieces did if one's last comment lies close enough to the other's first.
    Authors of fewer than ``least`` threads are left out before any pairs are formed.
    """
    roots = thread_roots(comments).where("root_post_id is not null").select("id", F.col("root_post_id").alias("post"))
    at = F.unix_micros("created")
    wrote = comments.where(identified(F.col("author_id"))).select("id", F.col("author_id").alias("author"), at.alias("at")).join(roots, "id")
    width = span // dt.timedelta(microseconds=1)
    pieces = wrote.groupBy("post", "author", F.floor(F.col("at") / max(width, 1)).alias("piece")).agg(F.min("at").alias("first"), F.max("at").alias("last")).transform(materialize)
    threads = pieces.select("author", "post").distinct().transform(materialize)
    busy = threads.groupBy("author").agg(F.count("*").alias("threads")).transform(materialize)
    able = pieces.join(busy.where(F.col("threads") >= least), "author", "left_semi")
    other = able.select("post", F.col("author").alias("_author"), F.col("first").alias("_first"), F.explode(F.array(F.col("piece"), F.col("piece") - 1)).alias("piece"))
    near = (F.col("author") != F.col("_author")) & (F.col("_first") - F.col("last") <= width)
    met = able.join(other, ["post", "piece"]).where(near).select(F.least("author", "_author").alias("author_a"), F.greatest("author", "_author").alias("author_b"), "post").distinct()
    pairs = met.groupBy("author_a", "author_b").agg(F.count("*").alias("posts")).where(F.col("posts") >= least).transform(materialize)
    for side in ("author_a", "author_b"):
        pairs = pairs.join(busy.select(F.col("author").alias(side), F.col("threads").alias(f"_{side}")), side)
    both = _threads_to_compare(pairs, threads).join(threads.withColumnRenamed("author", "_other"), ["_other", "post"])
    both = both.groupBy("author_a", "author_b", "posts", "_author_a", "_author_b").agg(F.count("*").alias("_both"))
    return both.select("author_a", "author_b", "posts", (F.col("posts") / (F.col("_author_a") + F.col("_author_b") - F.col("_both"))).alias("share"))


def _threads_to_compare(pairs: DataFrame, threads: DataFrame) -> DataFrame:
    """Each pair with every ``post`` of the author who has fewer, to be looked up among those of the ``_other``.

    A very busy author meets many others; their own threads are never listed once for each of these.
    """
    fewer = F.col("_author_a") <= F.col("_author_b")
    sides = pairs.withColumns({"_few": F.when(fewer, F.col("author_a")).otherwise(F.col("author_b")), "_other": F.when(fewer, F.col("author_b")).otherwise(F.col("author_a"))})
    return sides.join(threads.withColumnRenamed("author", "_few"), "_few")
