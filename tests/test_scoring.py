"""Score table: hand-computed cases, SQL cross-checks, laws and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from colloquy import schemas
from colloquy.operators import metrics as m
from tests.conftest import rows_of

T = dt.datetime

# Invented posts and comments covering the window edges, NULL karma, NULL and
# empty authors, post-only and comment-only authors.
POSTS = [
    ("p1", "t5_a", "t2_u1", 10, 2, 4, 5, T(2024, 10, 1, 0, 0, 0)),
    ("p2", "t5_a", "t2_u1", 5, 0, 1, 0, T(2024, 10, 31, 23, 59, 59)),
    ("p3", "t5_a", "t2_u1", 999, 0, 99, 0, T(2024, 9, 30, 23, 59, 59)),
    ("p4", "t5_a", "t2_u2", 3, 7, 0, 0, T(2024, 10, 15, 12, 0, 0)),
    ("p5", "t5_b", "t2_u1", 8, None, 2, 0, T(2024, 10, 20, 12, 0, 0)),
    ("p6", "t5_b", "t2_u3", 50, 0, 5, 0, T(2024, 11, 1, 0, 0, 0)),
    ("p7", "t5_b", None, 2, 0, 1, 0, T(2024, 10, 21, 12, 0, 0)),
]
COMMENTS = [
    ("c1", "t5_a", "t2_u3", "t3_p1", 0, 6, 0, 1, T(2024, 10, 2, 12)),
    ("c2", "t5_a", "t2_u1", "t1_c1", 1, 3, 1, 2, T(2024, 10, 3, 12)),
    ("c3", "t5_a", "", "t1_c2", 2, 1, 0, 0, T(2024, 10, 4, 12)),
    ("c4", "t5_a", "", "t3_p1", 0, 4, 0, 0, T(2024, 10, 5, 12)),
    ("c5", "t5_b", None, "t3_p7", 0, 1, 0, 0, T(2024, 10, 22, 12)),
    ("c6", "t5_a", "t2_u3", "t3_p3", 0, 100, 0, 9, T(2024, 9, 30, 23, 59, 59)),
]
AS_OF = dt.date(2024, 10, 31)

EXPECTED = [
    ("t5_a", "t2_u1", 0.5, 0.25, 6.5, 2.0, 2.5, 2, 0.75, 13.0),
    ("t5_a", "t2_u3", 0.0, 0.25, 0.0, 6.0, 0.0, 1, 0.25, 7.0),
    ("t5_b", None, 0.25, 0.0, 2.0, 0.0, 1.0, 0, 0.25, 3.0),
    ("t5_a", "", 0.0, 0.5, 0.0, 2.5, 0.0, 0, 0.5, 2.5),
    ("t5_b", "t2_u1", 0.25, 0.0, 0.0, 0.0, 2.0, 0, 0.25, 2.0),
    ("t5_b", None, 0.0, 0.25, 0.0, 1.0, 0.0, 0, 0.25, 1.0),
    ("t5_a", "t2_u2", 0.25, 0.0, -4.0, 0.0, 0.0, 0, 0.25, -4.0),
]


@pytest.fixture(scope="module")
def posts(spark):
    cols = ["id", "subreddit_id", "author_id", "ups", "downs", "num_comments", "total_awards_received", "created_utc"]
    df = spark.createDataFrame(POSTS, cols)
    full = [F.col(c) if c in cols else F.lit(None).cast(t) for c, t in [(f.name, f.dataType) for f in schemas.POST.fields]]
    return df.select(*[c.alias(n) for c, n in zip(full, schemas.names(schemas.POST))])


@pytest.fixture(scope="module")
def comments(spark):
    cols = ["id", "subreddit_id", "author_id", "parent_id", "depth", "ups", "downs", "total_awards_received", "created"]
    df = spark.createDataFrame(COMMENTS, cols)
    full = [F.col(c) if c in cols else F.lit(None).cast(t) for c, t in [(f.name, f.dataType) for f in schemas.COMMENT.fields]]
    return df.select(*[c.alias(n) for c, n in zip(full, schemas.names(schemas.COMMENT))])


def test_hand_computed_scores(posts, comments):
    out = m.author_influence(posts, comments, AS_OF)
    assert out.columns == m.SCORE_COLUMNS
    got = rows_of(r[:-1] for r in out.collect())
    assert got == rows_of(EXPECTED)
    assert {r["load_date"] for r in out.collect()} == {AS_OF}


def test_distinct_id_counting_agrees(posts, comments):
    a = m.author_influence(posts, comments, AS_OF)
    b = m.author_influence(posts, comments, AS_OF, distinct_ids=True)
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_ranking_orders_ties_and_null_authors(posts, comments):
    ranked = m.influence_ranking(m.author_influence(posts, comments, AS_OF)).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 8))
    assert [(r["subreddit_id"], r["author_id"]) for r in ranked[:2]] == [("t5_a", "t2_u1"), ("t5_a", "t2_u3")]
    # influence 3.25 (t5_b, NULL author) precedes 3.0 (t5_a, empty author)
    assert ranked[2]["author_id"] is None and ranked[3]["author_id"] == ""


def test_unit_weights_reproduce_the_sort_key(posts, comments):
    scores = m.author_influence(posts, comments, AS_OF)
    w = m.weighted_influence(scores).collect()
    s = m.with_influence(scores).collect()
    assert sorted(r["influence_score"] for r in w) == pytest.approx(sorted(r["influence"] for r in s))


def test_weights_scale_each_measure(posts, comments):
    scores = m.author_influence(posts, comments, AS_OF)
    weights = (2, 1, 0.5, 0.5, 1, 3)
    got = {(r[0], r[1], round(r[2], 9)) for r in m.weighted_influence(scores, weights).collect()}
    want = set()
    for r in scores.collect():
        v = sum(w * r[c] for w, c in zip(weights, m.MEASURES))
        want.add((r[0], r[1], round(v, 9)))
    assert got == want


def test_top_authors_keeps_k_per_community(posts, comments):
    top = m.top_authors(m.author_influence(posts, comments, AS_OF), 2).collect()
    assert sorted((r["subreddit_id"], r["pos"], r["author_id"]) for r in top) == [
        ("t5_a", 1, "t2_u1"),
        ("t5_a", 2, "t2_u3"),
        ("t5_b", 1, None),
        ("t5_b", 2, "t2_u1"),
    ]


def test_percentile_ties_share_and_single_row_is_zero(spark):
    rows = [("a", "x", 1.0), ("a", "y", 1.0), ("a", "z", 3.0), ("b", "w", 5.0)]
    scores = spark.createDataFrame(rows, ["subreddit_id", "author_id", "frequency_score"]).withColumn("engagement_score", F.lit(0.0))
    got = {(r[0], r[1]): r["pct"] for r in m.influence_percentile(scores).collect()}
    assert got == {("a", "x"): 0.0, ("a", "y"): 0.0, ("a", "z"): 1.0, ("b", "w"): 0.0}


def test_window_filter_reaches_the_scan(spark, medium):
    df = m.post_metrics(spark.read.parquet(f"{medium}/post_table.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_utc), GreaterThanOrEqual(created_utc" in plan
    assert "ReadSchema: struct<id:string,subreddit_id:string,author_id:string,num_comments:bigint" in plan
    for unread in ["selftext", "title", "permalink", "link_flair_text"]:
        assert unread not in plan


def test_distributed_rank_matches_brute_force_on_a_hot_group(spark):
    from colloquy.operators.ranking import rank_within

    # One hot group holding most rows, many ties, and NULL values.
    rows = [("hot", f"a{i}", float(i % 37)) for i in range(3000)] + [("cold", f"b{i}", float(i % 3)) for i in range(20)]
    rows += [("hot", None, 5.0), ("hot", None, 5.0), (None, "z", 1.0)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    got = rank_within(df, [F.col("v").desc()], group=["g"], rank_col="r", size_col="n", partitions=13).collect()
    by_group = {}
    for g_, k, v in rows:
        by_group.setdefault(g_, []).append(v)
    for r in got:
        values = by_group[r["g"]]
        assert r["r"] == 1 + sum(1 for x in values if x > r["v"])
        assert r["n"] == len(values)
    assert len(got) == len(rows)


def test_removed_author_can_be_left_out(posts, comments):
    out = m.author_influence(posts, comments, AS_OF, keep_removed_author=False).collect()
    assert "" not in {r["author_id"] for r in out}
    assert len(out) == len(EXPECTED) - 1


def test_omitted_as_of_means_today(posts, comments):
    out = m.author_influence(posts, comments, None)
    assert {r["load_date"] for r in out.collect()} <= {dt.datetime.now(dt.timezone.utc).date()}


def test_sql_over_registered_tables(spark, medium):
    from colloquy.sources import sql

    sql.register_tables(spark, medium)
    got = sql.query(spark, "SELECT count(*) AS n FROM comment_table WHERE depth >= :d", {"d": 1}).first()["n"]
    want = spark.read.parquet(f"{medium}/comment_table.parquet").where("depth >= 1").count()
    assert got == want
