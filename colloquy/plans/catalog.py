"""The daily run over named tables: staging, cumulative and score tables of two datasets.

Cumulative posts and comments have a folder for each month of creation. A run's
records are a few days old at most, so merging them rewrites a month or two.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from colloquy import schemas
from colloquy.functions import time as t
from colloquy.operators import merge
from colloquy.operators import metrics as m
from colloquy.plans import loading
from colloquy.plans.scoring import score_sql
from colloquy.session import prepare
from colloquy.sources import catalog, tables

# Each entity: stored table, schema, landed records, their schema, key, conversion to final form.
ENTITIES = {
    "communities": ("community_table", schemas.COMMUNITY, "community_pulls", schemas.COMMUNITY, schemas.COMMUNITY_KEY, lambda staged: staged),
    "posts": ("post_table", schemas.POST, "post_pulls", schemas.POST_STAGED, schemas.POST_KEY, merge.convert_posts),
    "comments": ("comment_table", schemas.COMMENT, "comment_pulls", schemas.COMMENT_STAGED, schemas.COMMENT_KEY, merge.convert_comments),
}


def _monthly(df: DataFrame, entity: str) -> DataFrame:
    time = loading.TIME_COLUMN.get(ENTITIES[entity][0])
    return df.withColumn("month", F.date_format(time, "yyyy-MM")) if time else df


def create_cumulative(spark: SparkSession, tables_dir: str, final: str) -> None:
    """Create the cumulative tables of dataset ``final`` and fill them with the stored ones."""
    catalog.create_dataset(spark, final)
    for entity, (stored, schema, *_) in ENTITIES.items():
        if stored in loading.TIME_COLUMN:
            catalog.create_table(spark, f"{final}.{entity}", StructType([*schema.fields, StructField("month", StringType())]), "month")
        else:
            catalog.create_table(spark, f"{final}.{entity}", schema)
        catalog.append(_monthly(tables.read_table(spark, tables_dir, stored), entity), f"{final}.{entity}")


def daily_run(spark: SparkSession, tables_dir: str, staging: str, final: str, run_id: str) -> None:
    """Stage one landed run, merge it into the cumulative tables and replace the score table, all by name."""
    for entity, (_, _, landed, staged, *_) in ENTITIES.items():
        batch = merge.run_batch(tables.read_table(spark, tables_dir, landed), run_id, schemas.names(staged))
        catalog.replace(batch, f"{staging}.{entity}")
    for entity, (stored, _, _, _, key, convert) in ENTITIES.items():
        source = convert(merge.unique_by_key(spark.table(f"{staging}.{entity}"), key))
        if stored in loading.TIME_COLUMN:
            catalog.merge(_monthly(source, entity), f"{final}.{entity}", key, "month")
        else:
            catalog.replace(merge.upsert(spark.table(f"{final}.{entity}"), source, key), f"{final}.{entity}")
    scores = m.author_influence(spark.table(f"{final}.posts"), spark.table(f"{final}.comments"), t.parse_run_id(run_id))
    catalog.replace(scores, f"{final}.scores")


def table_counts(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """Rows and communities of every table in ``datasets`` (shown name to catalog name)."""
    counts = [
        spark.table(f"{held}.{table.name}")
        .agg(F.count("*").alias("rows"), F.count_distinct("subreddit_id").alias("communities"))
        .select(F.lit(shown).alias("dataset"), F.lit(table.name).alias("table_name"), "rows", "communities")
        for shown, held in datasets.items()
        for table in spark.catalog.listTables(held)
        if not table.isTemporary
    ]
    return reduce(DataFrame.unionAll, counts)


def catalog_run(spark: SparkSession, tables_dir: str, run_id: str = loading.DEFAULT_RUN, prefix: str | None = None) -> DataFrame:
    """One daily run over the datasets ``staging`` and ``final``; rows and communities of each table afterwards.

    ``prefix`` starts the datasets' names in the catalog; by default it is new for every call.
    """
    prepare(spark)
    prefix = prefix or f"run_{uuid.uuid4().hex[:12]}"
    staging, final = f"{prefix}_staging", f"{prefix}_final"
    catalog.create_dataset(spark, staging)
    create_cumulative(spark, tables_dir, final)
    daily_run(spark, tables_dir, staging, final, run_id)
    return table_counts(spark, {"staging": staging, "final": final})


# The same counts in plain SQL over tables named like the stored ones, for the default run.
_TABLE_COUNTS = {
    ("staging", "communities"): "SELECT * FROM community_pulls WHERE run_id = '20240301T06:00:00'",
    ("staging", "posts"): "SELECT * FROM post_pulls WHERE run_id = '20240301T06:00:00'",
    ("staging", "comments"): "SELECT * FROM comment_pulls WHERE run_id = '20240301T06:00:00'",
    ("final", "communities"): loading.UPSERT_COMMUNITIES_SQL,
    ("final", "posts"): loading.UPSERT_POSTS_SQL,
    ("final", "comments"): loading.UPSERT_COMMENTS_SQL,
    ("final", "scores"): f"""
        WITH post_table AS ({loading.UPSERT_POSTS_SQL}), comment_table AS ({loading.UPSERT_COMMENTS_SQL})
        SELECT * FROM ({score_sql(start="2024-01-31", end="2024-03-01", weeks=4)})""",
}
CATALOG_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{dataset}' AS dataset, '{name}' AS table_name, count(*) AS rows, count(DISTINCT subreddit_id) AS communities FROM ({rows})"
    for (dataset, name), rows in _TABLE_COUNTS.items()
)
