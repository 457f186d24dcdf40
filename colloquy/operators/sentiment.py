"""Lexicon sentiment of comments and its weekly trend per community.

A lexicon rates single words (``term``, ``weight`` below 0 for negative ones) and
marks negators (``negates``), which turn the sense of the next word: "not good"
counts as negative. The strengths of a comment's positive and negative words give
it the score ``(pos - neg) / (pos + neg)`` in [-1, 1], or 0 without rated words.
Removed bodies (``[deleted]``, ``[removed]``) and null ones carry no sentiment and
are left out. Copies of a comment count as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.operators.sizing import bounded

REMOVED_BODIES = ["[deleted]", "[removed]"]


def comment_sentiment(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per comment with a body: strength of its positive and negative words and the score in [-1, 1]."""
    c = comments.where(F.col("body").isNotNull() & ~F.trim(F.col("body")).isin(REMOVED_BODIES))
    words = F.filter(F.split(F.lower("body"), r"[^\p{L}\p{M}\p{N}']+"), lambda w: w != "")
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i - 1).alias("before")))
    said = c.select("id", "subreddit_id", "created", words.alias("words")).select("id", "subreddit_id", "created", F.explode_outer(pairs).alias("w"))

    terms = lexicon.groupBy(F.lower("term").alias("term")).agg(F.max("weight").alias("weight"), F.max("negates").alias("negates"))
    rated, _ = bounded(terms.where("weight != 0").select(F.col("term").alias("word"), "weight"))
    negators, _ = bounded(terms.where("negates").select(F.col("term").alias("before"), F.lit(-1).alias("sense")))
    said = said.select("id", "subreddit_id", "created", "w.word", "w.before").join(rated, "word", "left").join(negators, "before", "left")
    strength = F.col("weight") * F.coalesce("sense", F.lit(1))
    scored = said.groupBy("id", "subreddit_id", "created").agg(
        F.sum(F.greatest(strength, F.lit(0))).alias("pos"),
        F.sum(F.greatest(-strength, F.lit(0))).alias("neg"),
    )
    return scored.withColumn("score", (F.col("pos") - F.col("neg")) / F.greatest(F.col("pos") + F.col("neg"), F.lit(1)))


def sentiment_trend(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Weekly (Monday-start, UTC) comment sentiment per community."""
    s = comment_sentiment(comments, lexicon).withColumn("week_start", F.to_date(F.date_trunc("week", "created")))
    return s.groupBy("subreddit_id", "week_start").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg("score").alias("avg_sentiment"),
        F.count(F.when(F.col("score") > 0, 1)).alias("positive"),
        F.count(F.when(F.col("score") < 0, 1)).alias("negative"),
    )
