"""Reports: SQL cross-checks, graph algorithms against brute force, sketch tolerances."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from colloquy.operators import activity
from colloquy.operators import retention
from colloquy.operators import sentiment
from colloquy.operators import threads as th
from colloquy.plans import reports
from tests.conftest import assert_same_as_sql

SQL_CASES = [
    (reports.weekly_activity, reports.WEEKLY_ACTIVITY_SQL),
    (reports.hourly_activity, reports.HOURLY_ACTIVITY_SQL),
    (reports.author_activity_profile, reports.AUTHOR_ACTIVITY_PROFILE_SQL),
    (reports.new_vs_returning_authors, reports.NEW_VS_RETURNING_AUTHORS_SQL),
    (reports.deleted_author_share, reports.DELETED_AUTHOR_SHARE_SQL),
    (reports.moderation_summary, reports.MODERATION_SUMMARY_SQL),
    (reports.flair_breakdown, reports.FLAIR_BREAKDOWN_SQL),
    (reports.controversial_authors, reports.CONTROVERSIAL_AUTHORS_SQL),
    (reports.thread_depth_distribution, reports.THREAD_DEPTH_DISTRIBUTION_SQL),
    (reports.posts_with_community_names, reports.POSTS_WITH_COMMUNITY_NAMES_SQL),
    (reports.vote_trajectory, reports.VOTE_TRAJECTORY_SQL),
    (reports.community_growth, reports.COMMUNITY_GROWTH_SQL),
    (reports.landing_audit, reports.LANDING_AUDIT_SQL),
    (reports.orphan_comments, reports.ORPHAN_COMMENTS_SQL),
    (reports.thread_roots, reports.THREAD_ROOTS_SQL),
    (reports.thread_stats, reports.THREAD_STATS_SQL),
    (reports.response_time, reports.RESPONSE_TIME_SQL),
    (reports.interaction_edges, reports.INTERACTION_EDGES_SQL),
    (reports.replies_received, reports.REPLIES_RECEIVED_SQL),
    (reports.reply_reciprocity, reports.REPLY_RECIPROCITY_SQL),
    (reports.closeness, reports.CLOSENESS_SQL),
    (reports.discussion_reach, reports.DISCUSSION_REACH_SQL),
    (reports.coordinated_authors, reports.COORDINATED_AUTHORS_SQL),
    (reports.author_overlap, reports.AUTHOR_OVERLAP_SQL),
    (reports.community_summary, reports.COMMUNITY_SUMMARY_SQL),
    (reports.graph_export, reports.GRAPH_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_jobs_match_sql(spark, medium, job, sql):
    assert_same_as_sql(job(spark, medium), sql, medium)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_as_sql(job(spark, odd), sql, odd)


def test_busy_authors_threads_are_not_listed_for_every_pair(spark):
    # Invented: "a" commented in 1,000 threads, ten others in two of these each.
    threads = spark.sql("SELECT 'a' AS author, concat('p', id) AS post FROM range(1000) UNION ALL SELECT concat('b', id % 10), concat('p', id) FROM range(20)")
    pairs = spark.range(10).selectExpr("'a' AS author_a", "concat('b', id) AS author_b", "2L AS posts", "1000L AS _author_a", "2L AS _author_b")
    rows = th._threads_to_compare(pairs, threads).collect()
    assert len(rows) == 20
    assert {(r["_few"], r["_other"]) for r in rows} == {(f"b{i}", "a") for i in range(10)}


def test_thread_roots_on_broken_chains(spark):
    # Invented comments: a chain, a missing parent, an unknown prefix and a cycle.
    rows = [
        ("a", "t3_P"),
        ("b", "t1_a"),
        ("c", "t1_b"),
        ("d", "t1_gone"),
        ("e", "t9_x"),
        ("f", "t1_g"),
        ("g", "t1_f"),
    ]
    comments = spark.createDataFrame([(i, "t5_a", p) for i, p in rows], "id string, subreddit_id string, parent_id string")
    got = {r["id"]: (r["root_post_id"], r["hops"]) for r in th.thread_roots(comments).collect()}
    assert got == {"a": ("P", 1), "b": ("P", 2), "c": ("P", 3), "d": (None, None), "e": (None, None), "f": (None, None), "g": (None, None)}


def test_comments_without_a_parent_are_found(spark):
    # Invented landings: parents in the run, in a table, in another run only, nowhere, and of no known kind.
    pulls = [("r1", "a", "t3_p1"), ("r1", "b", "t1_a"), ("r2", "c", "t1_a"), ("r2", "d", "t3_p2"), ("r2", "e", "t3_p1"), ("r2", "f", "t1_old"), ("r2", "g", "x_p2"), ("r2", "g", "x_p2")]
    pulls = spark.createDataFrame([(r, i, "t5_a", p) for r, i, p in pulls], "run_id string, id string, subreddit_id string, parent_id string")
    landed = spark.createDataFrame([("r1", "p1")], "run_id string, id string")
    posts, comments = (spark.createDataFrame([(i,)], "id string") for i in ("p2", "old"))
    got = activity.orphan_comments(pulls, landed, posts, comments).collect()
    assert sorted((r["run_id"], r["id"]) for r in got) == [("r2", "c"), ("r2", "e"), ("r2", "g")]


def _by_community(edges):
    graphs = defaultdict(list)
    for r in edges.collect():
        graphs[r["subreddit_id"]].append((r["src"], r["dst"], r["replies"]))
    return graphs


def _pagerank(edge_list, d=0.85):
    nodes = sorted({u for u, _, _ in edge_list} | {v for _, v, _ in edge_list})
    n = len(nodes)
    out = defaultdict(float)
    for u, _, w in edge_list:
        out[u] += w
    pr = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(pr[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for u, v, w in edge_list:
            nxt[v] += d * pr[u] * w / out[u]
        if max(abs(nxt[v] - pr[v]) for v in nodes) < 1e-15:
            return nxt
        pr = nxt
    return pr


def _hot(spark):
    """Invented replies: one author whom all answer, a chain, a pair of its own and a second community."""
    rows = [("t5_a", f"u{i:03}", "hot", 1 + i % 3) for i in range(300)]
    rows += [("t5_a", f"u{i:03}", f"u{i + 1:03}", 2) for i in range(40)] + [("t5_a", "hot", "u007", 5), ("t5_a", "x", "y", 1), ("t5_b", "x", "y", 1)]
    rows += [("t5_b", f"v{i:02}", f"v{i + 1:02}", 1) for i in range(12)]
    return spark.createDataFrame(rows, "subreddit_id string, src string, dst string, replies long")


def _label_propagation(edge_list, rounds):
    w = defaultdict(float)
    for u, v, c in edge_list:
        w[(u, v)] += c
        w[(v, u)] += c
    nbrs = defaultdict(dict)
    for (u, v), c in w.items():
        nbrs[u][v] = c
    label = {v: v for v in nbrs}
    for _ in range(rounds):
        nxt = {}
        for v, ns in nbrs.items():
            votes = defaultdict(float)
            for u, c in ns.items():
                votes[label[u]] += c
            best = max(votes.values())
            nxt[v] = min(lab for lab, s in votes.items() if s == best)
        label = nxt
    return label


def _closeness(edge_list, hops):
    adj = defaultdict(set)
    for u, v, _ in edge_list:
        adj[u].add(v)
        adj[v].add(u)
    found = {}
    for s in adj:
        seen, level, score = {s}, {s}, 0.0
        for k in range(1, hops + 1):
            level = set().union(*(adj[v] for v in level)) - seen
            seen |= level
            score += len(level) / k
        found[s] = (score / (len(adj) - 1), len(seen) - 1)
    return found


def _betweenness(edge_list):
    adj = defaultdict(set)
    for u, v, _ in edge_list:
        adj[u].add(v)
        adj[v].add(u)
    bc = {v: 0.0 for v in adj}
    for s in adj:
        order, preds, sigma, dist = [], defaultdict(list), defaultdict(float), {s: 0}
        sigma[s] = 1.0
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = defaultdict(float)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    return {v: b / 2 for v, b in bc.items()}


def test_segments_cover_identified_authors_in_influence_order(spark, medium):
    out = reports.author_segments(spark, medium).collect()
    assert out and all(r["author_id"] not in (None, "") for r in out)
    assert {r["segment"] for r in out} == {0, 1, 2, 3}
    means = defaultdict(list)
    for r in out:
        means[r["segment"]].append(r["influence"])
    avg = [sum(means[k]) / len(means[k]) for k in range(4)]
    assert avg == sorted(avg)
    again = {(r["subreddit_id"], r["author_id"]): r["segment"] for r in reports.author_segments(spark, medium).collect()}
    assert again == {(r["subreddit_id"], r["author_id"]): r["segment"] for r in out}


def test_sentiment_scores_made_up_comments(spark):
    # Made-up comments for the test.
    rows = [
        ("a", "t5_x", "Great answer, thanks! Really helpful.", "2024-01-01 10:00:00"),
        ("b", "t5_x", "This is wrong and the tool is broken", "2024-01-02 10:00:00"),
        ("c", "t5_x", "good but slow", "2024-01-03 10:00:00"),
        ("d", "t5_x", "[deleted]", "2024-01-03 11:00:00"),
        ("e", "t5_x", None, "2024-01-03 12:00:00"),
        ("f", "t5_x", "Not good.", "2024-01-03 13:00:00"),
        ("g", "t5_x", "", "2024-01-03 14:00:00"),
    ]
    terms = [("great", 4, False), ("thanks", 2, False), ("helpful", 2, False), ("wrong", -2, False), ("broken", -3, False), ("good", 3, False), ("slow", -1, False), ("not", None, True), ("tool", None, False)]
    lexicon = spark.createDataFrame(terms, "term string, weight long, negates boolean")
    df = spark.createDataFrame(rows, "id string, subreddit_id string, body string, created string").withColumn("created", F.to_timestamp("created"))
    per = {r["id"]: (r["pos"], r["neg"], r["score"]) for r in sentiment.comment_sentiment(df, lexicon).collect()}
    assert per == {"a": (8, 0, 1.0), "b": (0, 5, -1.0), "c": (3, 1, 0.5), "f": (0, 3, -1.0), "g": (0, 0, 0.0)}
    trend = sentiment.sentiment_trend(df, lexicon).collect()
    assert [(r["comments"], r["positive"], r["negative"]) for r in trend] == [(5, 2, 2)]


PLAN_JOBS = [
    reports.weekly_activity,
    reports.hourly_activity,
    reports.author_activity_profile,
    reports.new_vs_returning_authors,
    reports.deleted_author_share,
    reports.moderation_summary,
    reports.flair_breakdown,
    reports.controversial_authors,
    reports.thread_depth_distribution,
    reports.posts_with_community_names,
    reports.vote_trajectory,
    reports.community_growth,
    reports.landing_audit,
    reports.orphan_comments,
    reports.response_time,
    reports.interaction_edges,
    reports.replies_received,
    reports.reply_reciprocity,
    reports.approx_distinct_authors,
    reports.approx_karma_quantiles,
    reports.heavy_hitter_authors,
    reports.comment_sentiment_trend,
    reports.community_summary,
]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plans_stay_distributed_and_in_the_jvm(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]:
        assert bad not in plan, bad


def test_retention_forecast_ranks_and_is_calibrated(spark, medium):
    rows = reports.retention_forecast(spark, medium).collect()
    stayed, left = ([r["stay_probability"] for r in rows if r["stayed"] == kind] for kind in (True, False))
    ahead = sum((a > b) + (a == b) / 2 for a in stayed for b in left) / (len(stayed) * len(left))
    assert len(rows) >= 500 and ahead >= 0.7
    assert abs(sum(r["stay_probability"] for r in rows) / len(rows) - len(stayed) / len(rows)) < 0.1


def test_later_activity_does_not_change_a_forecast(spark):
    # Invented activity: some authors come back within the 30 days after 1 March, some don't.
    days = {"stays": [1, 20, 40, 55], "leaves": [1, 2], "late": [35, 58], "new": [59], "": [40]}
    past = [("t5_a", f"{a}{i}" if a else a, dt.date(2024, 1, 1) + dt.timedelta(days=d)) for a, ds in days.items() for i in range(5) for d in ds]
    schema = "subreddit_id string, author_id string, created date"
    posts = spark.createDataFrame([], "subreddit_id string, author_id string, created_utc date")
    later = [("t5_a", "late0", dt.date(2024, 3, 5)), ("t5_a", "new1", dt.date(2024, 3, 31)), ("t5_a", "new2", dt.date(2024, 4, 1))]
    forecast = [{r[1]: r[2:] for r in retention.retention_forecast(posts, spark.createDataFrame(rows, schema), "2024-03-01").collect()} for rows in (past, past + later)]
    assert {a: p for a, (p, _) in forecast[0].items()} == {a: p for a, (p, _) in forecast[1].items()}
    assert not any(s for _, s in forecast[0].values()) and {a for a, (_, s) in forecast[1].items() if s} == {"late0", "new1"}
    assert {a[:-1] for a in forecast[0]} == {"stays", "late", "new"}
    assert retention.retention_forecast(posts, posts.withColumnRenamed("created_utc", "created"), "2024-03-01").isEmpty()
