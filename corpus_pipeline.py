"""From raw documents to token ids: quality, near duplicates, repeats, mixing, encoding.

``STAGES`` holds the stages in order. ``run`` applies them to the documents of a
table folder; each stage's result is written to the shared folder before the next
one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colloquy.llm import jobs
from colloquy.session import fresh_dir

STAGES = [
    ("quality", jobs.keep_good_quality),
    ("near_duplicates", jobs.keep_one_of_near_duplicates),
    ("repeated_passages", jobs.remove_repeated_passages),
    ("mixing", jobs.mix_languages),
    ("encoding", jobs.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
