"""Which contributors of a community will stay active: a forecast learned from earlier periods.

An author's habits over a window (how much, on how many days, how recently and since
when they were active) are compared with whether they came back in the window after
it. A logistic regression learns this from windows that ended early enough for both to
lie before the date of the forecast, so nothing later can affect it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions.time import date_literal, to_date
from colloquy.operators.activity import identified
from colloquy.session import materialize

GROUP = ["subreddit_id", "author_id"]
HABITS = ["_amount", "_days", "_recent", "_since"]


def _window(daily: DataFrame, end: dt.date, days: int) -> DataFrame:
    """Authors active in the ``days`` dates up to ``end``: their habits, and whether they were active in as many after it."""
    age = F.datediff(date_literal(end), F.col("day"))
    near = daily.where((age > -days - 1) & (age < days)).withColumn("_age", age)
    now = F.col("_age") >= 0
    sums = near.groupBy(*GROUP).agg(
        F.log(F.sum(F.when(now, F.col("n")))).alias("_amount"),
        F.log(F.count(F.when(now, 1))).alias("_days"),
        (F.min(F.when(now, F.col("_age"))) / days).alias("_recent"),
        (F.max("_age") / days).alias("_since"),
        F.coalesce(F.max(~now), F.lit(False)).alias("stayed"),
    )
    return sums.where(F.col("_amount").isNotNull())


def retention_forecast(posts: DataFrame, comments: DataFrame, as_of: dt.date | str, days: int = 30, earlier: Sequence[int] = (30,)) -> DataFrame:
    """``stay_probability`` and ``stayed`` of every identified author active in the ``days`` dates up to ``as_of``.

    ``earlier`` lists how many days before ``as_of`` the windows to learn from ended, at
    least ``days``. Without authors who stayed and others who left in these, everyone gets
    the share that stayed, or a half if there was nobody.
    """
    if min(earlier) < days:
        raise ValueError("what followed a window to learn from must lie before the forecast")
    end = to_date(as_of)
    active = posts.select(*GROUP, F.to_date("created_utc").alias("day")).unionByName(comments.select(*GROUP, F.to_date("created").alias("day")))
    daily = active.where(identified(F.col("author_id"))).groupBy(*GROUP, "day").agg(F.count("*").alias("n")).transform(materialize)
    taught = reduce(DataFrame.unionByName, [_window(daily, end - dt.timedelta(days=n), days) for n in earlier])
    vectors = VectorAssembler(inputCols=HABITS, outputCol="features")
    taught = vectors.transform(taught.withColumn("label", F.col("stayed").cast("double"))).transform(materialize)
    rows = _window(daily, end, days)
    share, kinds = taught.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return rows.select(*GROUP, F.lit(0.5 if share is None else share).alias("stay_probability"), "stayed")
    model = LogisticRegression(regParam=1e-3).fit(taught)
    return model.transform(vectors.transform(rows)).select(*GROUP, vector_to_array("probability")[1].alias("stay_probability"), "stayed")
