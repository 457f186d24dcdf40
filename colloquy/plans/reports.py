"""Report jobs: activity, moderation, threads, landed-run audits and graph analysis.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from colloquy.operators import activity as a
from colloquy.operators import graph as g
from colloquy.operators import merge
from colloquy.operators import metrics as m
from colloquy.operators import retention as ret
from colloquy.operators import segments as seg
from colloquy.operators import sentiment as sent
from colloquy.operators import sketches as sk
from colloquy.operators import threads as th
from colloquy.plans.scoring import AUTHOR_INFLUENCE_SQL
from colloquy.session import fresh_dir, materialize, prepare
from colloquy.sources import formats, tables


def _pc(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return tables.posts(spark, tables_dir), tables.comments(spark, tables_dir)


def weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly posts, comments, active authors and post karma per community."""
    return a.weekly_activity(*_pc(spark, tables_dir))


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and comments per community by UTC weekday and hour."""
    return a.hourly_activity(*_pc(spark, tables_dir))


def author_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime activity profile of every author across communities."""
    return a.author_activity_profile(*_pc(spark, tables_dir))


def new_vs_returning_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community and month, new and returning active authors."""
    return a.new_vs_returning_authors(*_pc(spark, tables_dir))


def deleted_author_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community, the share of activity from removed or unknown accounts."""
    return a.deleted_author_share(*_pc(spark, tables_dir))


def moderation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community, counts of moderated and flagged posts."""
    prepare(spark)
    return a.moderation_summary(tables.posts(spark, tables_dir))


def flair_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per community and flair, posts and the engagement they draw."""
    prepare(spark)
    return a.flair_breakdown(tables.posts(spark, tables_dir))


def controversial_authors(spark: SparkSession, tables_dir: str, min_comments: int = 5) -> DataFrame:
    """Authors whose comments are often marked controversial, per community."""
    prepare(spark)
    return a.controversial_authors(tables.comments(spark, tables_dir), min_comments)


def thread_depth_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments per nesting depth in each community."""
    prepare(spark)
    return a.thread_depth_distribution(tables.comments(spark, tables_dir))


def posts_with_community_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with their community's name and subscriber count."""
    prepare(spark)
    return a.posts_with_community_names(tables.posts(spark, tables_dir), tables.communities(spark, tables_dir))


def vote_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's votes and comment counter from run to run."""
    prepare(spark)
    return a.vote_trajectory(tables.post_pulls(spark, tables_dir))


def community_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber growth and type changes of each community from run to run."""
    prepare(spark)
    return a.community_growth(tables.community_pulls(spark, tables_dir))


def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, duplicated and late landings per community and expected daily run."""
    prepare(spark)
    return a.landing_audit(
        tables.community_pulls(spark, tables_dir), tables.post_pulls(spark, tables_dir), tables.comment_pulls(spark, tables_dir)
    )


def orphan_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed comments whose parent is absent from the same run and the cumulative tables."""
    prepare(spark)
    return a.orphan_comments(
        tables.comment_pulls(spark, tables_dir), tables.post_pulls(spark, tables_dir), tables.posts(spark, tables_dir), tables.comments(spark, tables_dir)
    )


def thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The root post of every comment's thread and the links followed to reach it."""
    prepare(spark)
    return th.thread_roots(tables.comments(spark, tables_dir))


def thread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, the comments held for its thread against its own comment counter."""
    return th.thread_stats(*_pc(spark, tables_dir))


def discussion_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much discussion each author sets off per community, at any depth, and among how many others."""
    return th.discussion_reach(*_pc(spark, tables_dir))


def coordinated_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author pairs who repeatedly comment in the same threads within minutes of each other."""
    prepare(spark)
    return th.coordinated_authors(tables.comments(spark, tables_dir))


def retention_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date | str = dt.date(2024, 2, 29)) -> DataFrame:
    """Which of each community's contributors will stay active in the 30 days after ``as_of``."""
    posts, comments = _pc(spark, tables_dir)
    posts = merge.catch_up_posts(posts, tables.post_pulls(spark, tables_dir))
    comments = merge.catch_up_comments(comments, tables.comment_pulls(spark, tables_dir))
    return ret.retention_forecast(posts, comments, as_of)


def response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How quickly each post draws its first direct reply."""
    return th.response_time(*_pc(spark, tables_dir))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commenting authors per community and day."""
    prepare(spark)
    return sk.approx_distinct_authors(tables.comment_pulls(spark, tables_dir))


def approx_karma_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comment karma per community."""
    prepare(spark)
    return sk.approx_karma_quantiles(tables.comments(spark, tables_dir))


def heavy_hitter_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors writing a large share of each community's comments."""
    prepare(spark)
    return sk.heavy_hitter_authors(tables.comments(spark, tables_dir))


def community_summary(spark: SparkSession, tables_dir: str, as_of=m.DEFAULT_AS_OF) -> DataFrame:
    """Per community: its record, lifetime posts, comments and active authors, and its top author."""
    posts, comments = _pc(spark, tables_dir)
    scores = m.author_influence(posts, comments, as_of)
    return a.community_summary(tables.communities(spark, tables_dir), posts, comments, scores)


def author_segments(spark: SparkSession, tables_dir: str, k: int = 4, as_of=m.DEFAULT_AS_OF) -> DataFrame:
    """Behavioural segments of authors from their trailing-month influence measures."""
    posts, comments = _pc(spark, tables_dir)
    return seg.author_segments(m.author_influence(posts, comments, as_of), k)


def comment_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly lexicon sentiment of comments per community."""
    prepare(spark)
    return sent.sentiment_trend(tables.comments(spark, tables_dir), tables.read_table(spark, tables_dir, "sentiment_lexicon"))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.interaction_edges(*_pc(spark, tables_dir))


def interaction_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted reply graph per community."""
    return _edges(spark, tables_dir)


def replies_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies each author draws per community, from how many others, and replies sent."""
    return g.replies_received(_edges(spark, tables_dir))


def reply_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author pairs who reply to each other in both directions."""
    return g.reply_reciprocity(_edges(spark, tables_dir))


def graph_export(spark: SparkSession, tables_dir: str, as_of=m.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write users and their replies as two sets of files, ``nodes`` and ``edges``, and return both as read back."""
    posts, comments = _pc(spark, tables_dir)
    edges = g.interaction_edges(posts, comments).transform(materialize)
    root = out_dir or fresh_dir(spark, "network")
    nodes, links = g.network(posts, comments, edges, m.author_influence(posts, comments, as_of))
    return formats.load(nodes, f"{root}/nodes", "replace").unionByName(formats.load(links, f"{root}/edges", "replace"))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of authors on each community's reply graph."""
    return g.pagerank(_edges(spark, tables_dir).transform(materialize))


def closeness(spark: SparkSession, tables_dir: str, hops: int = 3) -> DataFrame:
    """Hop-limited harmonic closeness of authors per community."""
    edges = _edges(spark, tables_dir).transform(materialize)
    return g.closeness(edges, hops)


def betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Betweenness centrality of authors per community."""
    return g.betweenness(_edges(spark, tables_dir).transform(materialize))


def user_clusters(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Clusters of interconnected authors per community by label propagation."""
    return g.label_propagation(_edges(spark, tables_dir).transform(materialize), rounds)


def author_overlap(spark: SparkSession, tables_dir: str, min_shared: int = 10) -> DataFrame:
    """Community pairs sharing many active authors, with Jaccard similarity."""
    return g.author_overlap(*_pc(spark, tables_dir), min_shared)


# ---------------------------------------------------------------------------
# The same results in plain SQL over tables named like the stored ones.
# ---------------------------------------------------------------------------

_UTC = "{c} AT TIME ZONE 'UTC'"

_ACTIVITY_SQL = """
activity AS (
    SELECT 'post' AS kind, subreddit_id, author_id, created_utc AT TIME ZONE 'UTC' AS created, ups, downs FROM post_table
    UNION ALL
    SELECT 'comment', subreddit_id, author_id, created AT TIME ZONE 'UTC', ups, downs FROM comment_table
)"""

WEEKLY_ACTIVITY_SQL = f"""
WITH {_ACTIVITY_SQL}
SELECT subreddit_id, CAST(date_trunc('week', created) AS DATE) AS week_start,
       count(*) FILTER (WHERE kind = 'post') AS posts,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(DISTINCT author_id) FILTER (WHERE author_id IS NOT NULL AND author_id <> '') AS active_authors,
       CAST(coalesce(sum(ups - downs) FILTER (WHERE kind = 'post'), 0) AS BIGINT) AS post_karma
FROM activity WHERE created IS NOT NULL GROUP BY ALL
"""

HOURLY_ACTIVITY_SQL = f"""
WITH {_ACTIVITY_SQL}
SELECT subreddit_id, CAST(isodow(created) AS INTEGER) AS weekday, CAST(hour(created) AS INTEGER) AS hour,
       count(*) FILTER (WHERE kind = 'post') AS posts,
       count(*) FILTER (WHERE kind = 'comment') AS comments
FROM activity WHERE created IS NOT NULL GROUP BY ALL
"""

AUTHOR_ACTIVITY_PROFILE_SQL = """
WITH activity AS (
    SELECT 'post' AS kind, subreddit_id, author_id, created_utc AS created FROM post_table
    UNION ALL
    SELECT 'comment', subreddit_id, author_id, created FROM comment_table
)
SELECT author_id,
       count(*) FILTER (WHERE kind = 'post') AS posts,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(DISTINCT subreddit_id) AS communities,
       min(created) AS first_seen, max(created) AS last_seen,
       count(DISTINCT CAST(created AT TIME ZONE 'UTC' AS DATE)) AS active_days
FROM activity WHERE author_id IS NOT NULL GROUP BY author_id
"""

NEW_VS_RETURNING_AUTHORS_SQL = f"""
WITH {_ACTIVITY_SQL},
m AS (
    SELECT DISTINCT subreddit_id, author_id, CAST(date_trunc('month', created) AS DATE) AS month
    FROM activity WHERE author_id IS NOT NULL AND author_id <> '' AND created IS NOT NULL
),
f AS (SELECT subreddit_id, author_id, min(month) AS first FROM m GROUP BY ALL)
SELECT m.subreddit_id, m.month, count(*) AS active,
       count(*) FILTER (WHERE m.month = f.first) AS new_authors,
       count(*) - count(*) FILTER (WHERE m.month = f.first) AS returning
FROM m JOIN f ON m.subreddit_id = f.subreddit_id AND m.author_id = f.author_id
GROUP BY ALL
"""

DELETED_AUTHOR_SHARE_SQL = f"""
WITH {_ACTIVITY_SQL}
SELECT subreddit_id,
       count(*) FILTER (WHERE kind = 'post') AS posts,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'post' AND author_id IS NULL) AS posts_null_author,
       count(*) FILTER (WHERE kind = 'comment' AND author_id = '') AS comments_empty_author,
       count(*) FILTER (WHERE kind = 'comment' AND author_id IS NULL) AS comments_null_author,
       (count(*) FILTER (WHERE kind = 'post' AND author_id IS NULL)
        + count(*) FILTER (WHERE kind = 'comment' AND author_id = '')
        + count(*) FILTER (WHERE kind = 'comment' AND author_id IS NULL)) / count(*) AS share
FROM activity GROUP BY subreddit_id
"""

MODERATION_SUMMARY_SQL = """
SELECT subreddit_id, count(*) AS posts,
       count(*) FILTER (WHERE stickied) AS stickied, count(*) FILTER (WHERE locked) AS locked,
       count(*) FILTER (WHERE over_18) AS over_18, count(*) FILTER (WHERE spoiler) AS spoiler,
       count(*) FILTER (WHERE quarantine) AS quarantine, count(approved_at_utc) AS approved
FROM post_table GROUP BY subreddit_id
"""

FLAIR_BREAKDOWN_SQL = """
SELECT subreddit_id, link_flair_text, count(*) AS posts, avg(ups - downs) AS avg_karma,
       avg(num_comments) AS avg_num_comments
FROM post_table GROUP BY ALL
"""

CONTROVERSIAL_AUTHORS_SQL = """
SELECT subreddit_id, author_id, count(*) AS comments,
       count(*) FILTER (WHERE controversiality = 1) AS controversial,
       count(*) FILTER (WHERE controversiality = 1) / count(*) AS share
FROM comment_table WHERE author_id IS NOT NULL AND author_id <> ''
GROUP BY ALL HAVING count(*) >= 5
"""

THREAD_DEPTH_DISTRIBUTION_SQL = """
SELECT subreddit_id, depth, count(*) AS comments,
       count(*) / sum(count(*)) OVER (PARTITION BY subreddit_id) AS share
FROM comment_table GROUP BY subreddit_id, depth
"""

POSTS_WITH_COMMUNITY_NAMES_SQL = """
SELECT p.id, p.subreddit_id, c.subreddit_name, c.subreddit_subscribers
FROM post_table p LEFT JOIN community_table c
  ON c.subreddit_id = CASE WHEN starts_with(p.subreddit_id, 't5_') THEN substr(p.subreddit_id, 4) ELSE p.subreddit_id END
"""

VOTE_TRAJECTORY_SQL = """
WITH r AS (SELECT DISTINCT id, subreddit_id, run_id, ups, num_comments FROM post_pulls)
SELECT id, subreddit_id, run_id, ups, num_comments,
       lag(run_id) OVER w AS prev_run_id,
       ups - lag(ups) OVER w AS ups_gain,
       num_comments - lag(num_comments) OVER w AS comments_gain
FROM r WINDOW w AS (PARTITION BY id, subreddit_id ORDER BY run_id)
"""

COMMUNITY_GROWTH_SQL = """
WITH r AS (SELECT DISTINCT subreddit_id, run_id, subreddit_subscribers, subreddit_type FROM community_pulls)
SELECT subreddit_id, run_id, subreddit_subscribers AS subscribers,
       lag(subreddit_subscribers) OVER w AS prev_subscribers,
       subreddit_subscribers - lag(subreddit_subscribers) OVER w AS change,
       CASE WHEN row_number() OVER w = 1 THEN false
            ELSE subreddit_type IS DISTINCT FROM lag(subreddit_type) OVER w END AS type_changed
FROM r WINDOW w AS (PARTITION BY subreddit_id ORDER BY run_id)
"""

LANDING_AUDIT_SQL = """
WITH runs AS (
    SELECT strftime(d + INTERVAL 6 HOUR, '%Y%m%dT%H:%M:%S') AS run_id
    FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(d)
), grid AS (
    SELECT c.subreddit_id, r.run_id FROM (SELECT DISTINCT subreddit_id FROM community_pulls) c, runs r
), cr AS (
    SELECT subreddit_id, run_id, count(*) AS n, count(*) - count(DISTINCT subreddit_id) AS dup,
           bool_or(landed_at > timezone('UTC', strptime(run_id, '%Y%m%dT%H:%M:%S') + INTERVAL 24 HOUR)) AS late
    FROM community_pulls GROUP BY ALL
), pr AS (
    SELECT substr(subreddit_id, 4) AS subreddit_id, run_id, count(*) AS n, count(*) - count(DISTINCT id) AS dup,
           bool_or(landed_at > timezone('UTC', strptime(run_id, '%Y%m%dT%H:%M:%S') + INTERVAL 24 HOUR)) AS late
    FROM post_pulls GROUP BY ALL
), mr AS (
    SELECT substr(subreddit_id, 4) AS subreddit_id, run_id, count(*) AS n, count(*) - count(DISTINCT id) AS dup,
           bool_or(landed_at > timezone('UTC', strptime(run_id, '%Y%m%dT%H:%M:%S') + INTERVAL 24 HOUR)) AS late
    FROM comment_pulls GROUP BY ALL
)
SELECT g.subreddit_id, g.run_id,
       coalesce(cr.n, 0) AS community_rows, coalesce(pr.n, 0) AS post_rows, coalesce(mr.n, 0) AS comment_rows,
       coalesce(cr.dup, 0) + coalesce(pr.dup, 0) + coalesce(mr.dup, 0) AS duplicate_rows,
       coalesce(cr.n, 0) = 0 AS missing,
       coalesce(cr.late, false) OR coalesce(pr.late, false) OR coalesce(mr.late, false) AS late
FROM grid g
LEFT JOIN cr ON g.subreddit_id = cr.subreddit_id AND g.run_id = cr.run_id
LEFT JOIN pr ON g.subreddit_id = pr.subreddit_id AND g.run_id = pr.run_id
LEFT JOIN mr ON g.subreddit_id = mr.subreddit_id AND g.run_id = mr.run_id
"""

ORPHAN_COMMENTS_SQL = """
WITH c AS (SELECT DISTINCT run_id, id, subreddit_id, parent_id FROM comment_pulls)
SELECT c.* FROM c
WHERE NOT (
    (starts_with(parent_id, 't3_') AND (
        EXISTS (SELECT 1 FROM post_pulls p WHERE p.run_id = c.run_id AND p.id = substr(c.parent_id, 4))
        OR EXISTS (SELECT 1 FROM post_table p WHERE p.id = substr(c.parent_id, 4))))
    OR (starts_with(parent_id, 't1_') AND (
        EXISTS (SELECT 1 FROM comment_pulls q WHERE q.run_id = c.run_id AND q.id = substr(c.parent_id, 4))
        OR EXISTS (SELECT 1 FROM comment_table q WHERE q.id = substr(c.parent_id, 4))))
)
"""

_ROOTS_SQL = """
chain AS (
    SELECT id AS start, subreddit_id, parent_id AS link, 1 AS hops FROM comment_table
    UNION ALL
    SELECT ch.start, ch.subreddit_id, c.parent_id, ch.hops + 1
    FROM chain ch JOIN comment_table c ON starts_with(ch.link, 't1_') AND c.id = substr(ch.link, 4)
    WHERE ch.hops < 100000
), roots AS (
    SELECT c.id, c.subreddit_id, r.root_post_id, r.hops
    FROM comment_table c LEFT JOIN (
        SELECT start, substr(link, 4) AS root_post_id, CAST(hops AS BIGINT) AS hops FROM chain WHERE starts_with(link, 't3_')
    ) r ON r.start = c.id
)"""

THREAD_ROOTS_SQL = f"""
WITH RECURSIVE {_ROOTS_SQL[1:]}
SELECT id, subreddit_id, root_post_id, hops FROM roots
"""

THREAD_STATS_SQL = f"""
WITH RECURSIVE {_ROOTS_SQL[1:]},
m AS (
    SELECT r.root_post_id, count(*) AS n, max(c.depth) AS max_depth,
           count(DISTINCT c.author_id) FILTER (WHERE c.author_id IS NOT NULL AND c.author_id <> '') AS commenters
    FROM roots r JOIN comment_table c ON c.id = r.id AND c.subreddit_id = r.subreddit_id
    WHERE r.root_post_id IS NOT NULL GROUP BY r.root_post_id
)
SELECT p.id, p.subreddit_id, p.num_comments, coalesce(m.n, 0) AS comments_found, m.max_depth,
       coalesce(m.commenters, 0) AS commenters, p.num_comments - coalesce(m.n, 0) AS gap
FROM post_table p LEFT JOIN m ON m.root_post_id = p.id
"""

DISCUSSION_REACH_SQL = """
WITH RECURSIVE above AS (
    SELECT id, subreddit_id, author_id AS b, parent_id AS up FROM comment_table
    UNION
    SELECT a.id, a.subreddit_id, a.b, c.parent_id FROM above a JOIN comment_table c ON a.up = 't1_' || c.id
), wrote AS (
    SELECT 't3_' || id AS up, author_id AS author FROM post_table UNION ALL SELECT 't1_' || id, author_id FROM comment_table
), drawn AS (
    SELECT DISTINCT a.id, a.subreddit_id, a.b, w.author FROM above a JOIN wrote w USING (up)
    WHERE w.author <> '' AND a.b <> '' AND w.author <> a.b
)
SELECT subreddit_id, author, count(*) AS comments_drawn, count(DISTINCT b) AS participants FROM drawn GROUP BY ALL
"""

COORDINATED_AUTHORS_SQL = f"""
WITH RECURSIVE {_ROOTS_SQL[1:]},
c AS (
    SELECT t.author_id AS author, t.created, r.root_post_id AS post
    FROM comment_table t JOIN roots r ON r.id = t.id AND r.subreddit_id = t.subreddit_id
    WHERE t.author_id <> '' AND r.root_post_id IS NOT NULL
), met AS (
    SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.post) AS posts
    FROM c a JOIN c b ON a.post = b.post AND a.author < b.author AND abs(epoch_us(a.created) - epoch_us(b.created)) <= 600000000
    GROUP BY ALL HAVING count(DISTINCT a.post) >= 2
)
SELECT author_a, author_b, posts, posts / (SELECT count(DISTINCT post) FROM c WHERE author IN (author_a, author_b)) AS share FROM met
"""

RESPONSE_TIME_SQL = """
WITH d AS (
    SELECT subreddit_id, substr(parent_id, 4) AS post_id, min(created) AS first, count(*) AS n
    FROM comment_table WHERE starts_with(parent_id, 't3_') GROUP BY ALL
)
SELECT p.id, p.subreddit_id, CAST(epoch(d.first) - epoch(p.created_utc) AS BIGINT) AS first_reply_seconds, d.n AS direct_replies
FROM post_table p JOIN d ON d.post_id = p.id AND d.subreddit_id = p.subreddit_id
"""

_EDGES_SQL = """
parents AS (
    SELECT 't3_' || id AS pid, author_id AS dst FROM post_table
    UNION ALL
    SELECT 't1_' || id, author_id FROM comment_table
), edges AS (
    SELECT c.subreddit_id, c.author_id AS src, p.dst, count(*) AS replies
    FROM comment_table c JOIN parents p ON p.pid = c.parent_id
    WHERE c.author_id IS NOT NULL AND c.author_id <> '' AND p.dst IS NOT NULL AND p.dst <> '' AND c.author_id <> p.dst
    GROUP BY ALL
)"""

INTERACTION_EDGES_SQL = f"WITH {_EDGES_SQL[1:]}\nSELECT * FROM edges"

REPLIES_RECEIVED_SQL = f"""
WITH {_EDGES_SQL[1:]}
SELECT e.subreddit_id, e.dst AS author, CAST(sum(e.replies) AS BIGINT) AS replies_in, count(*) AS repliers,
       CAST(coalesce((SELECT sum(o.replies) FROM edges o WHERE o.subreddit_id = e.subreddit_id AND o.src = e.dst), 0) AS BIGINT) AS replies_out
FROM edges e GROUP BY e.subreddit_id, e.dst
"""

REPLY_RECIPROCITY_SQL = f"""
WITH {_EDGES_SQL[1:]}
SELECT f.subreddit_id, f.src AS a, f.dst AS b, f.replies AS ab, r.replies AS ba, least(f.replies, r.replies) AS mutual
FROM edges f JOIN edges r ON r.subreddit_id = f.subreddit_id AND r.src = f.dst AND r.dst = f.src
WHERE f.src < f.dst
"""

# Harmonic closeness within 3 hops by breadth-first search from every node.
CLOSENESS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL[1:]},
adj AS (
    SELECT DISTINCT subreddit_id, src AS a, dst AS b FROM edges
    UNION
    SELECT DISTINCT subreddit_id, dst, src FROM edges
), nodes AS (SELECT DISTINCT subreddit_id, a AS node FROM adj),
n AS (SELECT subreddit_id, count(*) AS n FROM nodes GROUP BY ALL),
walk AS (
    SELECT subreddit_id, node AS s, node AS v, 0 AS d FROM nodes
    UNION
    SELECT w.subreddit_id, w.s, a.b, w.d + 1 FROM walk w JOIN adj a ON a.subreddit_id = w.subreddit_id AND a.a = w.v
    WHERE w.d < 3
), dist AS (SELECT subreddit_id, s, v, min(d) AS d FROM walk GROUP BY ALL)
SELECT nd.subreddit_id, nd.node AS author,
       CASE WHEN n.n <= 1 THEN 0.0
            ELSE (CAST(count(*) FILTER (WHERE d.d = 1) AS DOUBLE)
                  + count(*) FILTER (WHERE d.d = 2) / 2.0
                  + count(*) FILTER (WHERE d.d = 3) / 3.0) / (n.n - 1) END AS closeness,
       count(*) FILTER (WHERE d.d > 0) AS reached
FROM nodes nd JOIN n ON n.subreddit_id = nd.subreddit_id
LEFT JOIN dist d ON d.subreddit_id = nd.subreddit_id AND d.s = nd.node
GROUP BY nd.subreddit_id, nd.node, n.n
"""

_COMMUNITY_SUMMARY_TEMPLATE = f"""
WITH {_ACTIVITY_SQL},
s AS ({{score}}),
totals AS (
    SELECT CASE WHEN starts_with(subreddit_id, 't5_') THEN substr(subreddit_id, 4) ELSE subreddit_id END AS cid,
           count(*) FILTER (WHERE kind = 'post') AS posts,
           count(*) FILTER (WHERE kind = 'comment') AS comments,
           count(DISTINCT author_id) FILTER (WHERE author_id IS NOT NULL AND author_id <> '') AS active_authors
    FROM activity GROUP BY 1
),
top AS (
    SELECT cid, author_id AS top_author, influence AS top_influence FROM (
        SELECT CASE WHEN starts_with(subreddit_id, 't5_') THEN substr(subreddit_id, 4) ELSE subreddit_id END AS cid,
               author_id, frequency_score + engagement_score AS influence,
               row_number() OVER (PARTITION BY subreddit_id ORDER BY frequency_score + engagement_score DESC, author_id) AS pos
        FROM s WHERE author_id IS NOT NULL AND author_id <> '')
    WHERE pos = 1
)
SELECT c.subreddit_id, c.subreddit_name, c.subreddit_type, c.subreddit_subscribers,
       coalesce(t.posts, 0) AS posts, coalesce(t.comments, 0) AS comments,
       coalesce(t.active_authors, 0) AS active_authors, p.top_author, p.top_influence
FROM community_table c LEFT JOIN totals t ON t.cid = c.subreddit_id LEFT JOIN top p ON p.cid = c.subreddit_id
"""

AUTHOR_OVERLAP_SQL = """
WITH m AS (
    SELECT DISTINCT subreddit_id, author_id FROM (
        SELECT subreddit_id, author_id FROM post_table UNION ALL SELECT subreddit_id, author_id FROM comment_table)
    WHERE author_id IS NOT NULL AND author_id <> ''
), s AS (SELECT subreddit_id, count(*) AS n FROM m GROUP BY ALL),
p AS (
    SELECT x.subreddit_id AS a, y.subreddit_id AS b, count(*) AS shared
    FROM m x JOIN m y ON x.author_id = y.author_id AND x.subreddit_id < y.subreddit_id
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT p.a, p.b, p.shared, sa.n + sb.n - p.shared AS either, p.shared / (sa.n + sb.n - p.shared) AS jaccard
FROM p JOIN s sa ON sa.subreddit_id = p.a JOIN s sb ON sb.subreddit_id = p.b
"""


# Per community record, lifetime activity and top author (scores as of 2024-02-29).
COMMUNITY_SUMMARY_SQL = _COMMUNITY_SUMMARY_TEMPLATE.replace("{score}", AUTHOR_INFLUENCE_SQL)

GRAPH_EXPORT_SQL = f"""
WITH {_EDGES_SQL[1:]}, users AS (
    SELECT subreddit_id, author_id AS source FROM post_table WHERE author_id <> ''
    UNION SELECT subreddit_id, author_id FROM comment_table WHERE author_id <> ''
    UNION SELECT subreddit_id, src FROM edges UNION SELECT subreddit_id, dst FROM edges
)
SELECT 'node' AS kind, u.subreddit_id, u.source, NULL AS target, coalesce(s.frequency_score + s.engagement_score, 0) AS weight
FROM users u LEFT JOIN ({AUTHOR_INFLUENCE_SQL}) s ON s.subreddit_id = u.subreddit_id AND s.author_id = u.source
UNION ALL SELECT 'edge', subreddit_id, src, dst, CAST(replies AS DOUBLE) FROM edges
"""
