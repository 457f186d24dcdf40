"""Named tables in Spark's catalog.

Every version of a table is a folder of its own under the shared folder. Replacing a
table writes the new version first and then points the name at it, so a job that
fails changes nothing, and a job may replace a table that it reads. Folders of former
versions stay, for jobs that still read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colloquy.session import fresh_dir, materialize
from colloquy.sources import formats


def create_dataset(spark: SparkSession, name: str) -> None:
    """Create an empty dataset (a database of the catalog); an existing name is an error."""
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_dir(spark, name)}'")


def create_table(spark: SparkSession, name: str, schema: StructType, partition: str | None = None) -> DataFrame:
    """Create the empty table ``name`` from an explicit schema; an existing name is an error and changes nothing.

    ``partition`` names the last column of ``schema`` if the table is to have a folder for each of its values.
    """
    parts = f"PARTITIONED BY ({partition})" if partition else ""
    spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {parts} LOCATION '{fresh_dir(spark, name)}'")
    return spark.table(name)


def append(df: DataFrame, name: str) -> DataFrame:
    """Append rows to an existing table, matched by column name, and return those that don't fit its schema.

    A missing table is an error. Rejected rows are returned as ``reason`` and ``row`` (JSON).
    """
    spark = df.sparkSession
    accepted, rejects = formats.cast_or_reject(df, spark.table(name).schema)
    accepted.write.insertInto(name)
    return rejects


def replace(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` the content of table ``name``, whether it exists or not."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    formats.write_files(df, path, "parquet", "errorifexists")
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in df.schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # only the name: its files stay
    return spark.catalog.createTable(name, path, "parquet", df.schema)


def merge(source: DataFrame, name: str, keys: Sequence[str], partition: str) -> DataFrame:
    """Upsert ``source`` (one row per key) into the partitioned table ``name``, writing only the partitions it touches.

    Those are the partitions of the new rows and of the rows they replace, which may
    lie elsewhere. They are written anew, then the table is pointed at them one by one;
    all others keep their files. A merge that stopped in between is put right by
    merging the same rows again. ``partition`` is never null.
    """
    spark = source.sparkSession
    held, keys = spark.table(name), list(keys)
    source = source.select(*held.columns).transform(materialize)
    replaced = held.select(*keys, partition).join(source.select(*keys), keys, "left_semi")
    touched = [r[0] for r in replaced.select(partition).union(source.select(partition)).distinct().collect()]
    if not touched:
        return held
    kept = held.where(F.col(partition).isin(touched)).join(source.select(*keys), keys, "left_anti")
    path = fresh_dir(spark, name)
    formats.write_files(kept.select(*held.columns).unionByName(source), path, "parquet", "errorifexists", [partition])
    for value in sorted(touched):
        place, folder = f"PARTITION ({partition} = '{value}')", f"{path}/{partition}={value}"
        if formats.table_exists(spark, folder):
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {place} LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {name} {place} SET LOCATION '{folder}'")
        else:  # all its rows have moved
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {place}")
    spark.catalog.refreshTable(name)
    return spark.table(name)
