"""Extraction: selection window and cap, validation, comment trees, landing."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from colloquy import schemas
from colloquy.plans import extraction
from tests.conftest import assert_same_as_sql, rows_of

RUN = "20241031T06:00:00"
END = dt.datetime(2024, 10, 31, 6, 0, 0, tzinfo=dt.timezone.utc).timestamp()


def _comment(cid, parent, depth, replies=(), author="t2_c", drop=()):
    c = {
        "id": cid,
        "name": f"t1_{cid}",
        "parent_id": parent,
        "subreddit_id": "t5_a",
        "comment_type": None,
        "total_awards_received": 0,
        "top_awarded_type": None,
        "likes": None,
        "body": f"body of {cid}",
        "ups": 1,
        "downs": 0,
        "score": 1,
        "stickied": False,
        "permalink": f"/r/a/comments/x/{cid}/",
        "created": END + 60,
        "created_utc": END + 60,
        "controversiality": 0,
        "depth": depth,
        "replies": list(replies),
        "author_fullname": author,
    }
    for k in drop:
        c.pop(k)
    return c


def _post(pid, created, comments=(), drop=(), **extra):
    p = {
        "id": pid,
        "name": f"t3_{pid}",
        "subreddit": "a",
        "subreddit_id": "t5_a",
        "author_fullname": "t2_p",
        "title": f"title {pid}",
        "selftext": "",
        "permalink": f"/r/a/comments/{pid}/",
        "ups": 3,
        "downs": 0,
        "num_comments": len(comments),
        "num_crossposts": 0,
        "total_awards_received": 0,
        "locked": False,
        "stickied": False,
        "quarantine": False,
        "spoiler": False,
        "over_18": False,
        "link_flair_text": "Help",
        "link_flair_text_color": "dark",
        "link_flair_background_color": "",
        "created_utc": created,
        "approved_at_utc": None,
        "comments": list(comments),
    }
    p.update(extra)
    for k in drop:
        p.pop(k)
    return p


def _exports(spark, posts, extra_lines=()):
    # Made-up export lines for the test; one line is deliberately truncated.
    rows = [(i, RUN, "post", "a", json.dumps(p)) for i, p in enumerate(posts)]
    rows += [(100 + i, RUN, "post", "a", line) for i, line in enumerate(extra_lines)]
    return spark.createDataFrame(rows, schemas.API_EXPORT)


@pytest.fixture(scope="module")
def case(spark):
    chain = _comment("c1", "t3_r2", 0, [_comment("c2", "t1_c1", 1, [_comment("c3", "t1_c2", 2)])])
    top = _comment("c4", "t3_r2", 0, author=None)
    gone = _comment("c5", "t3_r3", 0, drop=("author_fullname",))
    posts = [
        _post("r1", END + 1),
        _post("r2", END, [chain, top], link_flair_text=None),
        _post("r3", END - 12 * 3600, [gone], drop=("author_fullname",)),
        _post("r4", END - 18 * 3600, author_fullname=None),
        _post("r5", END - 24 * 3600, drop=("spoiler",)),
        _post("r6", END - 48 * 3600),
        _post("r7", END - 48 * 3600 - 1, [_comment("c9", "t3_r7", 0)]),
    ]
    return _exports(spark, posts, ['{"id": "r8", "subreddit_id": "t5_a", "created_utc": 1730300000'])


SQL_CASES = [
    (extraction.parse_post_lines, extraction.PARSE_POST_LINES_SQL),
    (extraction.accepted_posts, extraction.ACCEPTED_POSTS_SQL),
    (extraction.rejected_posts, extraction.REJECTED_POSTS_SQL),
    (extraction.project_communities, extraction.PROJECT_COMMUNITIES_SQL),
    (extraction.flatten_comments, extraction.FLATTEN_COMMENTS_SQL),
    (extraction.project_comments, extraction.PROJECT_COMMENTS_SQL),
    (extraction.strict_comment_check, extraction.STRICT_COMMENT_CHECK_SQL),
    (extraction.recent_posts, extraction.RECENT_POSTS_SQL),
    (extraction.comments_of_recent_posts, extraction.COMMENTS_OF_RECENT_POSTS_SQL),
    (extraction.run_counts, extraction.RUN_COUNTS_SQL),
    (extraction.extract_snapshot, extraction.EXTRACT_SNAPSHOT_SQL),
    (extraction.extract_and_stage_posts, extraction.EXTRACT_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_jobs_match_sql(spark, medium, job, sql):
    assert_same_as_sql(job(spark, medium), sql, medium)


@pytest.mark.parametrize("job,sql", SQL_CASES[:4], ids=[j.__name__ for j, _ in SQL_CASES[:4]])
def test_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_as_sql(job(spark, odd), sql, odd)


def _exported(spark, *lines):
    return spark.createDataFrame([(i, RUN, "a", "post", line) for i, line in enumerate(lines)], "line_no long, run_id string, requested_name string, kind string, line string")


def test_backfill_of_a_period(spark, medium, odd, tmp_path):
    for folder in (medium, odd):
        assert_same_as_sql(extraction.backfill_period(spark, folder), extraction.BACKFILL_PERIOD_SQL, folder)
    with pytest.raises(ValueError, match="starts after it ends"):
        extraction.backfill_period(spark, medium, dt.datetime(2024, 4, 2), dt.datetime(2024, 4, 1))


def test_merging_a_period_again_changes_nothing(spark, medium, tmp_path):
    exports, when = spark.read.parquet(f"{medium}/api_exports.parquet"), (dt.datetime(2024, 3, 30), dt.datetime(2024, 4, 2, 6))
    before = [spark.read.parquet(f"{medium}/{name}.parquet") for name in ("post_table", "comment_table")]
    once = extraction.merge_period(exports, *before, *when, f"{tmp_path}/once")
    twice = extraction.merge_period(exports, *once, *when, f"{tmp_path}/twice")
    assert [rows_of(df.collect()) for df in once] == [rows_of(df.collect()) for df in twice]
    assert all(new.count() > old.count() for old, new in zip(before, once, strict=True))
    quiet = extraction.merge_period(exports, *before, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2), f"{tmp_path}/quiet")
    assert [rows_of(df.collect()) for df in quiet] == [rows_of(df.collect()) for df in before]


def test_few_export_lines_reach_python_at_once(spark, small):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    extraction.flatten_comments(spark, small)
    assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) == extraction.BATCH_LINES < 1000
