"""Entity schemas, keys and required fields.

Column names and order are shared by every stage of the pipeline. The three
entities exist in three forms:

* final (cumulative) tables, with creation times as timestamps,
* staged records, with creation times as epoch seconds (doubles),
* landed records: staged records plus ``run_id`` and ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, B, D, TS = StringType(), LongType(), BooleanType(), DoubleType(), TimestampType()


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


COMMUNITY = _struct(
    ("subreddit_id", S),
    ("subreddit_name", S),
    ("subreddit_subscribers", L),
    ("subreddit_type", S),
)

_POST_HEAD = [
    ("id", S),
    ("subreddit_id", S),
    ("author_id", S),
    ("title", S),
    ("selftext", S),
    ("permalink", S),
    ("num_comments", L),
    ("ups", L),
    ("downs", L),
    ("total_awards_received", L),
    ("num_crossposts", L),
    ("link_flair_text", S),
    ("link_flair_text_color", S),
    ("link_flair_background_color", S),
    ("stickied", B),
    ("over_18", B),
    ("spoiler", B),
    ("locked", B),
    ("quarantine", B),
]
POST = _struct(*_POST_HEAD, ("created_utc", TS), ("approved_at_utc", TS))
POST_STAGED = _struct(*_POST_HEAD, ("created_utc", D), ("approved_at_utc", D))

_COMMENT_HEAD = [
    ("id", S),
    ("subreddit_id", S),
    ("author_id", S),
    ("parent_id", S),
    ("depth", L),
    ("body", S),
    ("comment_type", S),
    ("permalink", S),
    ("ups", L),
    ("downs", L),
    ("likes", B),
    ("total_awards_received", L),
    ("top_awarded_type", S),
    ("stickied", B),
    ("controversiality", L),
]
COMMENT = _struct(*_COMMENT_HEAD, ("created", TS))
COMMENT_STAGED = _struct(*_COMMENT_HEAD, ("created", D))

_LANDING = [("run_id", S), ("landed_at", TS)]
COMMUNITY_LANDED = StructType(COMMUNITY.fields + [StructField(n, t, True) for n, t in _LANDING])
POST_LANDED = StructType(POST_STAGED.fields + [StructField(n, t, True) for n, t in _LANDING])
COMMENT_LANDED = StructType(COMMENT_STAGED.fields + [StructField(n, t, True) for n, t in _LANDING])

API_EXPORT = _struct(("line_no", L), ("run_id", S), ("kind", S), ("requested_name", S), ("line", S))

SCORE = _struct(
    ("subreddit_id", S),
    ("author_id", S),
    ("post_frequency", D),
    ("comment_frequency", D),
    ("avg_post_karma", D),
    ("avg_comment_karma", D),
    ("avg_comments_per_post", D),
    ("total_awards", L),
    ("frequency_score", D),
    ("engagement_score", D),
    ("load_date", DateType()),
)

# Merge keys of the cumulative tables.
COMMUNITY_KEY = ["subreddit_id"]
POST_KEY = ["id", "subreddit_id"]
COMMENT_KEY = ["id", "subreddit_id"]

# Columns of a converted record whose epoch seconds become timestamps.
POST_EPOCH_COLUMNS = ["created_utc", "approved_at_utc"]
COMMENT_EPOCH_COLUMNS = ["created"]

# Keys a raw post object must carry to be landed: the 20 projected
# attributes plus the author's full name.
POST_PROJECTED_KEYS = [
    "id",
    "subreddit_id",
    "title",
    "selftext",
    "permalink",
    "ups",
    "downs",
    "num_comments",
    "num_crossposts",
    "total_awards_received",
    "locked",
    "stickied",
    "quarantine",
    "spoiler",
    "over_18",
    "link_flair_text",
    "link_flair_text_color",
    "link_flair_background_color",
    "created_utc",
    "approved_at_utc",
]
POST_REQUIRED_KEYS = POST_PROJECTED_KEYS + ["author_fullname"]

# Keys every raw comment object must carry; the author's full name is optional
# (an absent author becomes the empty string).
COMMENT_REQUIRED_KEYS = [
    "id",
    "parent_id",
    "subreddit_id",
    "comment_type",
    "total_awards_received",
    "top_awarded_type",
    "likes",
    "body",
    "ups",
    "downs",
    "stickied",
    "permalink",
    "created",
    "controversiality",
    "depth",
]

# Raw community object: attribute -> community record column.
COMMUNITY_RAW_FIELDS = [
    ("id", "subreddit_id", S),
    ("display_name", "subreddit_name", S),
    ("subscribers", "subreddit_subscribers", L),
    ("subreddit_type", "subreddit_type", S),
]

SCHEMAS = {
    "community_table": COMMUNITY,
    "post_table": POST,
    "comment_table": COMMENT,
    "community_pulls": COMMUNITY_LANDED,
    "post_pulls": POST_LANDED,
    "comment_pulls": COMMENT_LANDED,
    "api_exports": API_EXPORT,
}


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
