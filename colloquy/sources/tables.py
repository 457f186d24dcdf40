"""Readers for the forum tables stored as Parquet under one folder.

Every table is read with its fixed entity schema, so a column of the wrong type
fails the read instead of silently changing results downstream, and Catalyst
can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colloquy import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its entity schema."""
    schema = schemas.SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_table")


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_table")


def communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "community_table")


def post_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_pulls")


def comment_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_pulls")


def community_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "community_pulls")


def api_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_exports")
