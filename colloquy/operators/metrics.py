"""Influence measures and scores per community and author.

Quantity is measured by weekly posting and commenting frequency; quality by
mean post and comment karma (ups minus downs), the mean of the posts' own
comment counters and the awards drawn by comments. Frequency score plus
engagement score is the influence used for ordering.

The measures are computed with two aggregations (posts, comments) grouped by
``(subreddit_id, author_id)`` before they are joined, so the join never
multiplies rows and partial aggregation absorbs hot communities and the pooled
empty author on the map side. The full outer join then runs on the two
aggregate outputs, which are already hash-partitioned on the join keys.

Distinct ids: the cumulative tables hold one row per ``(id, subreddit_id)`` and
every group fixes ``subreddit_id``, so counting rows counts distinct ids. Pass
``distinct_ids=True`` for inputs that may repeat an id inside a community; it
adds a shuffle on the id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colloquy.functions.time import date_literal, to_date, ts_literal, within_trailing_days
from colloquy.operators.ranking import rank_within

GROUP = ["subreddit_id", "author_id"]
MEASURES = [
    "post_frequency",
    "comment_frequency",
    "avg_post_karma",
    "avg_comment_karma",
    "avg_comments_per_post",
    "total_awards",
]
SCORE_COLUMNS = GROUP + MEASURES + ["frequency_score", "engagement_score", "load_date"]
DEFAULT_AS_OF = dt.date(2024, 2, 29)
DEFAULT_DAYS = 30
DEFAULT_WEEKS = 4

# Horizons as (days before as_of, weeks to divide by); (30, 4) is the trailing month.
DEFAULT_HORIZONS = [(7, 1), (14, 2), (30, 4), (59, 8)]


def _karma() -> Column:
    return F.col("ups") - F.col("downs")


def _count_ids(distinct_ids: bool) -> Column:
    return F.count_distinct("id") if distinct_ids else F.count("id")


def post_metrics(
    posts: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    weeks: int = DEFAULT_WEEKS,
    distinct_ids: bool = False,
) -> DataFrame:
    """Posting frequency, mean post karma and mean comment counter per community and author."""
    p = posts.where(within_trailing_days("created_utc", as_of, days))
    n = _count_ids(distinct_ids)
    return p.groupBy(*GROUP).agg(
        (n / F.lit(float(weeks))).alias("post_frequency"),
        F.avg(_karma()).alias("avg_post_karma"),
        (F.sum("num_comments") / n).alias("avg_comments_per_post"),
    )


def comment_metrics(
    comments: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    weeks: int = DEFAULT_WEEKS,
    distinct_ids: bool = False,
) -> DataFrame:
    """Commenting frequency, mean comment karma and total comment awards per community and author."""
    c = comments.where(within_trailing_days("created", as_of, days))
    return c.groupBy(*GROUP).agg(
        (_count_ids(distinct_ids) / F.lit(float(weeks))).alias("comment_frequency"),
        F.avg(_karma()).alias("avg_comment_karma"),
        F.sum("total_awards_received").alias("total_awards"),
    )


def combine_measures(pm: DataFrame, cm: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Full outer join of post and comment measures into the score columns.

    Keys compare with plain equality, so a NULL author present on both sides
    stays two rows. Absent measures become 0.
    """
    keys = list(extra_keys) + GROUP
    j = pm.join(cm, keys, "full")
    z = {m: F.coalesce(F.col(m), F.lit(0.0)) for m in MEASURES if m != "total_awards"}
    z["total_awards"] = F.coalesce(F.col("total_awards"), F.lit(0)).cast("long")
    out = j.select(*keys, *[z[m].alias(m) for m in MEASURES])
    return out.withColumns(
        {
            "frequency_score": F.col("post_frequency") + F.col("comment_frequency"),
            "engagement_score": F.col("avg_post_karma")
            + F.col("avg_comment_karma")
            + F.col("avg_comments_per_post")
            + F.col("total_awards"),
        }
    )


def author_influence(
    posts: DataFrame,
    comments: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    weeks: int = DEFAULT_WEEKS,
    distinct_ids: bool = False,
    keep_removed_author: bool = True,
) -> DataFrame:
    """The score table: six measures, two scores and the load date per community and author.

    ``as_of=None`` scores up to today's UTC date. Comments of removed accounts
    pool into the author ``''``, which is scored like any other author unless
    ``keep_removed_author`` is false.
    """
    as_of = to_date(as_of)
    if not keep_removed_author:
        comments = comments.where(F.col("author_id").isNull() | (F.col("author_id") != F.lit("")))
        posts = posts.where(F.col("author_id").isNull() | (F.col("author_id") != F.lit("")))
    pm = post_metrics(posts, as_of, days, weeks, distinct_ids)
    cm = comment_metrics(comments, as_of, days, weeks, distinct_ids)
    out = combine_measures(pm, cm).withColumn("load_date", date_literal(as_of))
    return out.select(*SCORE_COLUMNS)


def with_influence(scores: DataFrame, name: str = "influence") -> DataFrame:
    return scores.withColumn(name, F.col("frequency_score") + F.col("engagement_score"))


def weighted_influence(scores: DataFrame, weights: Sequence[float] = (1, 1, 1, 1, 1, 1)) -> DataFrame:
    """One score per community and author: the weighted sum of the six measures."""
    if len(weights) != len(MEASURES):
        raise ValueError(f"expected {len(MEASURES)} weights, got {len(weights)}")
    total = None
    for w, m in zip(weights, MEASURES):
        term = F.lit(float(w)) * F.col(m)
        total = term if total is None else total + term
    return scores.select(*GROUP, total.alias("influence_score"))


# ---------------------------------------------------------------------------
# Several windows in one pass: daily totals, then sums over the days of each window.
# ---------------------------------------------------------------------------


def _daily_post_partials(posts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    p = posts.where((F.col("created_utc") >= ts_literal(first)) & (F.col("created_utc") < ts_literal(last + dt.timedelta(days=1))))
    return p.groupBy(*GROUP, F.to_date("created_utc").alias("day")).agg(
        F.count("id").alias("p_n"),
        F.sum(_karma()).alias("p_karma_sum"),
        F.count(_karma()).alias("p_karma_n"),
        F.sum("num_comments").alias("p_nc_sum"),
    )


def _daily_comment_partials(comments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    c = comments.where((F.col("created") >= ts_literal(first)) & (F.col("created") < ts_literal(last + dt.timedelta(days=1))))
    return c.groupBy(*GROUP, F.to_date("created").alias("day")).agg(
        F.count("id").alias("c_n"),
        F.sum(_karma()).alias("c_karma_sum"),
        F.count(_karma()).alias("c_karma_n"),
        F.sum("total_awards_received").alias("c_awards"),
    )


def _post_measures(partials: DataFrame, keys: list[str]) -> DataFrame:
    agg = partials.groupBy(*keys, *GROUP).agg(
        F.sum("p_n").alias("n"),
        F.sum("p_karma_sum").alias("ks"),
        F.sum("p_karma_n").alias("kn"),
        F.sum("p_nc_sum").alias("ncs"),
        F.first("weeks").alias("weeks"),
    )
    return _post_values(agg, keys)


def _post_values(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(
        *keys,
        *GROUP,
        (F.col("n") / F.col("weeks")).alias("post_frequency"),
        F.when(F.col("kn") > 0, F.col("ks") / F.col("kn")).alias("avg_post_karma"),
        (F.col("ncs") / F.col("n")).alias("avg_comments_per_post"),
    )


def _comment_measures(partials: DataFrame, keys: list[str]) -> DataFrame:
    agg = partials.groupBy(*keys, *GROUP).agg(
        F.sum("c_n").alias("n"),
        F.sum("c_karma_sum").alias("ks"),
        F.sum("c_karma_n").alias("kn"),
        F.sum("c_awards").alias("total_awards"),
        F.first("weeks").alias("weeks"),
    )
    return _comment_values(agg, keys)


def _comment_values(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(
        *keys,
        *GROUP,
        (F.col("n") / F.col("weeks")).alias("comment_frequency"),
        F.when(F.col("kn") > 0, F.col("ks") / F.col("kn")).alias("avg_comment_karma"),
        F.col("total_awards"),
    )


def influence_by_horizon(
    posts: DataFrame,
    comments: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    horizons: Sequence[tuple[int, int]] = DEFAULT_HORIZONS,
) -> DataFrame:
    """The score table for several trailing horizons in one scan of each table.

    Rows are pre-aggregated per community, author and day, then each daily row
    is attached to every horizon whose window holds that day and aggregated
    again. The horizon list is a literal array, so no join is needed.
    """
    end = to_date(as_of)
    widest = max(d for d, _ in horizons)
    first = end - dt.timedelta(days=widest)
    hz = F.array(*[F.struct(F.lit(int(d)).alias("days"), F.lit(float(w)).alias("weeks")) for d, w in horizons])

    def attach(partials: DataFrame) -> DataFrame:
        age = F.datediff(date_literal(end), F.col("day"))
        picked = F.filter(hz, lambda h: age <= h["days"])
        e = partials.withColumn("h", F.explode(picked))
        return e.withColumn("horizon_days", F.col("h.days")).withColumn("weeks", F.col("h.weeks")).drop("h")

    pp = attach(_daily_post_partials(posts, first, end))
    cp = attach(_daily_comment_partials(comments, first, end))
    keys = ["horizon_days"]
    out = combine_measures(_post_measures(pp, keys), _comment_measures(cp, keys), keys)
    out = out.withColumn("load_date", date_literal(end)).withColumn("horizon_days", F.col("horizon_days").cast("int"))
    return out.select("horizon_days", *SCORE_COLUMNS)


def daily_influence_history(
    posts: DataFrame,
    comments: DataFrame,
    first: dt.date | str = dt.date(2024, 2, 1),
    last: dt.date | str = dt.date(2024, 2, 29),
    days: int = DEFAULT_DAYS,
    weeks: int = DEFAULT_WEEKS,
) -> DataFrame:
    """The score table recomputed for every as_of date from ``first`` to ``last``.

    One scan per table: daily totals enter the running sums on their day and leave
    them when the window has passed.
    """
    a, b = to_date(first), to_date(last)
    if a > b:
        raise ValueError("first date after last date")
    lo = a - dt.timedelta(days=days)

    def counted(partials: DataFrame, names: dict[str, str]) -> DataFrame:
        spans = partials.select(*GROUP, "day", F.date_add("day", days).alias("until"), *[F.col(c).alias(n) for n, c in names.items()])
        return _on_each_date(spans, "day", "until", list(names), a, b).withColumn("weeks", F.lit(float(weeks)))

    pp = counted(_daily_post_partials(posts, lo, b), {"n": "p_n", "ks": "p_karma_sum", "kn": "p_karma_n", "ncs": "p_nc_sum"})
    cp = counted(_daily_comment_partials(comments, lo, b), {"n": "c_n", "ks": "c_karma_sum", "kn": "c_karma_n", "total_awards": "c_awards"})
    keys = ["as_of"]
    out = combine_measures(_post_values(pp, keys), _comment_values(cp, keys), keys)
    return out.withColumn("load_date", F.col("as_of")).select("as_of", *SCORE_COLUMNS)


def _on_each_date(spans: DataFrame, since: str, until: str, sums: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Sums over the rows that hold on each date from ``first`` to ``last``, per community and author.

    A row holds from ``since`` through ``until``. It only adds two records, one that
    enters the running sums and one that leaves them, however many dates lie between.
    ``sums`` are whole numbers, the first of them counts rows; dates without any are left out.
    """
    held = spans.select(*GROUP, F.greatest(since, date_literal(first)).alias("in"), F.least(until, date_literal(last)).alias("out"), *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in sums])
    enter = F.struct(F.col("in").alias("day"), *sums)
    leave = F.struct(F.date_add("out", 1).alias("day"), *[(-F.col(s)).alias(s) for s in sums])
    changes = held.where(F.col("in") <= F.col("out")).select(*GROUP, F.inline(F.array(enter, leave)))
    changes = changes.groupBy(*GROUP, "day").agg(*[F.sum(s).alias(s) for s in sums])
    order = Window.partitionBy(*GROUP).orderBy("day")
    running = changes.select(*GROUP, "day", F.lead("day").over(order).alias("next"), *[F.sum(s).over(order).alias(s) for s in sums])
    dates = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("as_of")
    return running.where(F.col(sums[0]) > 0).select(*GROUP, dates, *sums)


def published_influence(
    posts: DataFrame,
    comments: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    days: int = DEFAULT_DAYS,
    weeks: int = DEFAULT_WEEKS,
) -> DataFrame:
    """The score table of every date from ``first`` to ``last``, each from the versions current on it.

    ``posts`` and ``comments`` hold versions of records with the dates ``since`` and
    ``until`` on which each is current (see :func:`colloquy.operators.merge.current_dates`).
    """
    a, b = to_date(first), to_date(last)
    if a > b:
        raise ValueError("first date after last date")

    def counted(versions: DataFrame, created: str, more: dict[str, str]) -> DataFrame:
        day = F.to_date(created)
        spans = versions.select(
            *GROUP,
            F.greatest("since", day).alias("since"),
            F.least("until", F.date_add(day, days)).alias("until"),
            F.lit(1).alias("n"),
            _karma().alias("ks"),
            _karma().isNotNull().cast("long").alias("kn"),
            *[F.col(c).alias(n) for n, c in more.items()],
        )
        return _on_each_date(spans, "since", "until", ["n", "ks", "kn", *more], a, b).withColumn("weeks", F.lit(float(weeks)))

    keys = ["as_of"]
    pm = _post_values(counted(posts, "created_utc", {"ncs": "num_comments"}), keys)
    cm = _comment_values(counted(comments, "created", {"total_awards": "total_awards_received"}), keys)
    return combine_measures(pm, cm, keys).withColumnRenamed("as_of", "load_date").select(*SCORE_COLUMNS)


# ---------------------------------------------------------------------------
# Orderings and comparisons over the score table.
# ---------------------------------------------------------------------------


def influence_ranking(scores: DataFrame) -> DataFrame:
    """Every scored row ranked across all communities by influence.

    Order: influence descending, subreddit_id, then author_id with NULL last.
    Rows equal on all three share a rank.
    """
    s = with_influence(scores).select(*GROUP, "frequency_score", "engagement_score", "influence")
    order = [F.col("influence").desc(), F.col("subreddit_id").asc_nulls_last(), F.col("author_id").asc_nulls_last()]
    return rank_within(s, order).select(*GROUP, "frequency_score", "engagement_score", "influence", "rank")


def top_authors(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most influential authors of each community, numbered 1..k.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per community on
    the map side before the shuffle, so a hot community ships ``k`` rows per task.
    """
    s = with_influence(scores)
    w = Window.partitionBy("subreddit_id").orderBy(
        F.col("influence").desc(), F.col("author_id").asc_nulls_last(), F.col("frequency_score").desc()
    )
    ranked = s.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return ranked.select("subreddit_id", F.col("pos").cast("int").alias("pos"), "author_id", "influence")


def influence_percentile(scores: DataFrame) -> DataFrame:
    """Percentile (0..1) of each row's influence within its community; ties share."""
    s = with_influence(scores).select(*GROUP, "influence")
    r = rank_within(s, [F.col("influence").asc()], group=["subreddit_id"], rank_col="r", size_col="n")
    pct = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise((F.col("r") - 1) / (F.col("n") - 1))
    return r.select(*GROUP, "influence", pct.alias("pct"))


def influence_change(scores_a: DataFrame, scores_b: DataFrame) -> DataFrame:
    """Influence and in-community rank on two dates, with the change between them."""

    def ranked(scores: DataFrame, tag: str) -> DataFrame:
        s = with_influence(scores).where(F.col("author_id").isNotNull()).select(*GROUP, "influence")
        r = rank_within(s, [F.col("influence").desc()], group=["subreddit_id"], rank_col="rank")
        return r.select(*GROUP, F.col("influence").alias(f"influence_{tag}"), F.col("rank").alias(f"rank_{tag}"))

    j = ranked(scores_a, "a").join(ranked(scores_b, "b"), GROUP, "full")
    ia = F.coalesce(F.col("influence_a"), F.lit(0.0))
    ib = F.coalesce(F.col("influence_b"), F.lit(0.0))
    return j.select(
        *GROUP,
        ia.alias("influence_a"),
        ib.alias("influence_b"),
        (ib - ia).alias("delta"),
        F.col("rank_a").cast("long").alias("rank_a"),
        F.col("rank_b").cast("long").alias("rank_b"),
    )


def cross_community_influence(scores: DataFrame) -> DataFrame:
    """Each identified author's influence summed over communities, with their best community."""
    s = with_influence(scores).where(F.col("author_id").isNotNull() & (F.col("author_id") != ""))
    best = F.min_by("subreddit_id", F.struct((-F.col("influence")).alias("neg"), F.col("subreddit_id").alias("sid")))
    # Totals add the author's communities in community order, so they do not
    # depend on the order in which partial sums meet (floating-point addition
    # is not associative). An author has at most one row per community.
    rows = F.array_sort(F.collect_list(F.struct("subreddit_id", "frequency_score", "engagement_score")))
    out = s.groupBy("author_id").agg(F.count(F.lit(1)).alias("communities"), rows.alias("_rows"), best.alias("best_subreddit_id"))
    out = out.select(
        "author_id",
        "communities",
        F.aggregate("_rows", F.lit(0.0), lambda acc, r: acc + r["frequency_score"]).alias("frequency_score"),
        F.aggregate("_rows", F.lit(0.0), lambda acc, r: acc + r["engagement_score"]).alias("engagement_score"),
        "best_subreddit_id",
    )
    return out.select(
        "author_id",
        "communities",
        "frequency_score",
        "engagement_score",
        (F.col("frequency_score") + F.col("engagement_score")).alias("influence"),
        "best_subreddit_id",
    )
