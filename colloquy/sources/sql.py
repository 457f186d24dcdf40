"""SQL over the forum tables.

Tables are registered as temporary views under their own names, and statements
run in Spark SQL with named parameters (``:name``), returning a distributed
DataFrame; nothing is downloaded to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from colloquy import schemas
from colloquy.session import prepare
from colloquy.sources import formats, tables


def register_tables(spark: SparkSession, tables_dir: str, names: Iterable[str] | None = None) -> list[str]:
    """Register the forum tables of ``tables_dir`` as temporary views; return their names."""
    prepare(spark)
    chosen = list(names) if names is not None else list(schemas.SCHEMAS)
    for name in chosen:
        tables.read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return chosen


def query(spark: SparkSession, statement: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run one SQL statement over the registered views, with named parameters."""
    return spark.sql(statement, args=dict(args or {}))


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a query result as a table at ``path``, replacing what was there; return it as read back."""
    return formats.load(df, path, mode="replace", fmt=fmt)
