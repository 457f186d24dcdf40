"""Upserts, latest-run selection, catch-up and the refresh job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import PythonException

from colloquy import schemas
from colloquy.functions import time as t
from colloquy.operators import merge
from colloquy.plans import loading
from tests.conftest import assert_same_as_sql, rows_of

KEY = ["id", "subreddit_id"]


def _table(spark, rows):
    return spark.createDataFrame(rows, "id string, subreddit_id string, ups bigint, link_flair_text string")


def test_upsert_cases(spark):
    target = _table(spark, [("p1", "t5_a", 10, "Help"), ("p2", "t5_a", 5, "Blog"), ("p3", "t5_a", 7, "Meme")])
    source = _table(spark, [("p1", "t5_a", 25, "Help"), ("p2", "t5_a", 4, None), ("p4", "t5_a", 1, "Help"), ("p1", "t5_b", 2, None)])
    out = merge.upsert(target, merge.unique_by_key(source, KEY), KEY)
    assert rows_of(out.collect()) == rows_of(
        [("p1", "t5_a", 25, "Help"), ("p2", "t5_a", 4, None), ("p3", "t5_a", 7, "Meme"), ("p4", "t5_a", 1, "Help"), ("p1", "t5_b", 2, None)]
    )


def test_upsert_laws(spark):
    target = _table(spark, [("p1", "t5_a", 10, "Help"), ("p2", None, 5, "Blog")])
    source = merge.unique_by_key(_table(spark, [("p1", "t5_a", 11, None), ("p9", "t5_a", 1, "x")]), KEY)
    once = merge.upsert(target, source, KEY)
    twice = merge.upsert(once, source, KEY)
    assert rows_of(once.collect()) == rows_of(twice.collect())
    empty = spark.createDataFrame([], target.schema)
    assert rows_of(merge.upsert(target, empty, KEY).collect()) == rows_of(target.collect())
    assert rows_of(merge.upsert(empty, source, KEY).collect()) == rows_of(source.collect())
    # A NULL key in the target never matches and is kept.
    assert ("p2", None, 5, "Blog") in rows_of(once.collect())


def test_copies_count_once(spark):
    source = _table(spark, [("p1", "t5_a", 1, None), ("p1", "t5_a", 1, None)])
    assert merge.unique_by_key(source, KEY).count() == 1


@pytest.mark.parametrize(
    "rows",
    [
        [("p1", "t5_a", 1, "x"), ("p1", "t5_a", 2, "x")],
        [("p1", "t5_a", 1, "x"), ("p1", "t5_a", 1, None)],
        [(None, "t5_a", 1, "x")],
    ],
    ids=["conflicting-values", "conflicting-null", "null-key"],
)
def test_bad_source_keys_fail_the_job(spark, rows):
    with pytest.raises(Exception) as err:
        merge.unique_by_key(_table(spark, rows), KEY).collect()
    assert not isinstance(err.value, PythonException)
    assert "key" in str(err.value)


def test_epoch_rounding(spark):
    df = spark.createDataFrame([(1727740800.0,), (1727740799.4,), (1727740799.5,), (None,), (-0.5,)], "e double")
    got = [r[0] for r in df.select(t.epoch_to_whole_ts("e")).collect()]
    utc = dt.timezone.utc
    want = [
        dt.datetime(2024, 10, 1, tzinfo=utc),
        dt.datetime(2024, 9, 30, 23, 59, 59, tzinfo=utc),
        dt.datetime(2024, 10, 1, tzinfo=utc),
        None,
        dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=utc),
    ]
    assert [None if g is None else g.astimezone(utc) for g in got] == want


def test_latest_run_ignores_landing_time(spark):
    rows = [
        ("p1", "t5_a", 1, "a", "20240301T06:00:00", dt.datetime(2024, 3, 9)),
        ("p1", "t5_a", 2, "b", "20240302T06:00:00", dt.datetime(2024, 3, 2)),
    ]
    df = spark.createDataFrame(rows, "id string, subreddit_id string, ups bigint, link_flair_text string, run_id string, landed_at timestamp")
    out = merge.latest_by_run(df, KEY).collect()
    assert [(r["ups"], r["run_id"]) for r in out] == [(2, "20240302T06:00:00")]


def test_catch_up_equals_runs_applied_one_by_one(spark, small):
    posts = spark.read.parquet(f"{small}/post_table.parquet")
    pulls = spark.read.parquet(f"{small}/post_pulls.parquet")
    runs = sorted(r[0] for r in pulls.select("run_id").distinct().collect())
    stepwise = posts
    for run in runs:
        stepwise = merge.upsert_posts(stepwise, pulls, run).checkpoint(eager=True)
    at_once = merge.catch_up_posts(posts, pulls)
    assert rows_of(stepwise.collect()) == rows_of(at_once.collect())


def test_fold_newer_ignores_arrival_order(spark, small):
    posts = spark.read.parquet(f"{small}/post_table.parquet").withColumn("run_id", F.lit(None).cast("string"))
    pulls = spark.read.parquet(f"{small}/post_pulls.parquet")
    newer = pulls.where(F.col("run_id") >= "20240315T06:00:00")
    older = pulls.where(F.col("run_id") < "20240315T06:00:00")
    state = merge.fold_newer(posts, newer, KEY, merge.convert_posts).checkpoint(eager=True)
    state = merge.fold_newer(state, older, KEY, merge.convert_posts).drop("run_id")
    expected = merge.catch_up_posts(spark.read.parquet(f"{small}/post_table.parquet"), pulls)
    assert rows_of(state.collect()) == rows_of(expected.collect())


def test_publish_refuses_its_own_input(spark, small, tmp_path):
    path = str(tmp_path / "t")
    loading.publish(spark.read.parquet(f"{small}/community_table.parquet"), path)
    again = spark.read.parquet(path)
    with pytest.raises(ValueError):
        loading.publish(again, path)
    assert spark.read.parquet(path).count() == again.count()


def test_refresh_is_repeatable(spark, small):
    a = loading.refresh(spark, small)
    b = loading.refresh(spark, small)
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_refresh_limited_to_communities_still_scores_all(spark, small):
    # The window reaches back into February, before any landed run.
    only = loading.refresh(spark, small, as_of=dt.date(2024, 3, 2), community_ids=["1063z"])
    assert only.select("subreddit_id").distinct().count() > 1
    march = loading.refresh(spark, small, community_ids=["1063z"])
    assert {r[0] for r in march.select("subreddit_id").distinct().collect()} == {"t5_1063z"}


def test_stage_run_of_an_empty_run_has_the_schema(spark, small):
    out = loading.stage_run(spark, small, run_id="19990101T06:00:00")
    assert out.count() == 0
    assert out.schema == schemas.COMMENT_STAGED


SQL_CASES = [
    (loading.stage_run, loading.STAGE_RUN_SQL),
    (loading.upsert_communities, loading.UPSERT_COMMUNITIES_SQL),
    (loading.upsert_posts, loading.UPSERT_POSTS_SQL),
    (loading.upsert_comments, loading.UPSERT_COMMENTS_SQL),
    (loading.latest_snapshot, loading.LATEST_SNAPSHOT_SQL),
    (loading.catch_up_posts, loading.CATCH_UP_POSTS_SQL),
    (loading.catch_up_comments, loading.CATCH_UP_COMMENTS_SQL),
    (loading.refresh, loading.REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_jobs_match_sql(spark, medium, job, sql):
    assert_same_as_sql(job(spark, medium), sql, medium)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_as_sql(job(spark, odd), sql, odd)


def test_published_scores_equal_a_fold_for_every_morning(spark, small):
    assert_same_as_sql(loading.published_scores(spark, small), loading.PUBLISHED_SCORES_SQL, small)
    last = loading.published_scores(spark, small, "2024-03-31", "2024-03-31")
    assert rows_of(last.collect()) == rows_of(loading.published_scores(spark, small).where("load_date = '2024-03-31'").collect())


def test_versions_hold_until_a_greater_run_lands(spark):
    stored = spark.createDataFrame([("a", 0), ("b", 0)], "id string, n int")
    # Invented landings: run 2 arrives before run 1, run 3 just after the morning's merge, run 2 twice.
    landed = [("a", "2", 2, "2024-03-02 07:00:00"), ("a", "2", 2, "2024-03-05 00:00:00"), ("a", "1", 1, "2024-03-04 06:00:00"), ("a", "3", 3, "2024-03-06 07:00:01"), ("c", "1", 1, "2024-03-01 00:00:00")]
    rows = spark.createDataFrame(landed, "id string, run_id string, n int, landed_at string").withColumn("landed_at", F.to_timestamp("landed_at"))
    found = {(r["id"], r["n"]): (str(r["since"])[5:], str(r["until"])[5:]) for r in merge.current_dates(stored, rows, ["id"], ["n"], dt.time(7)).collect()}
    assert found == {("a", 0): ("01-01", "03-01"), ("a", 2): ("03-02", "03-06"), ("a", 3): ("03-07", "12-31"), ("b", 0): ("01-01", "12-31"), ("c", 1): ("03-01", "12-31")}
    with pytest.raises(Exception, match="two different rows"):
        merge.current_dates(stored, rows.withColumn("n", F.expr("day(landed_at)")), ["id"], ["n"], dt.time(7)).collect()
