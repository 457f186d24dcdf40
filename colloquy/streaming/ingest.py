"""Structured Streaming over landed files.

Landed JSON-lines files are read as a file stream with the fixed entity schema
(no inference) and written to Parquet tables with a checkpoint. The file source
records which files it has processed in the checkpoint and the Parquet sink
commits each micro-batch atomically through its own log, so a query that is
stopped and started again resumes exactly where it left off: no file is lost
and none is ingested twice.

Queries run with ``trigger(availableNow=True)``: each start processes every
file that has arrived and stops. A scheduler can start them as often as it
likes, which is how the daily runs use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def landed_stream(spark: SparkSession, landing_dir: str, schema: StructType, fmt: str = "json") -> DataFrame:
    """A stream of the records in files landing anywhere under ``landing_dir``."""
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if fmt == "json":
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    return reader.load(landing_dir)


def run_to_table(stream: DataFrame, table_dir: str, checkpoint_dir: str, partition_by: list[str] | None = None) -> None:
    """Append the stream to a Parquet table, processing everything available, then stop."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    if partition_by:
        w = w.partitionBy(*partition_by)
    query = w.trigger(availableNow=True).start(table_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest(spark: SparkSession, landing_dir: str, schema: StructType, table_dir: str, checkpoint_dir: str, tag: Column | None = None) -> None:
    """Ingest newly landed files into an append-only table.

    ``tag``, when given, is added as column ``cycle`` so the rows of this start
    can be told apart from earlier ones (the table is partitioned by it).
    """
    stream = landed_stream(spark, landing_dir, schema)
    if tag is not None:
        stream = stream.withColumn("cycle", tag)
        run_to_table(stream, table_dir, checkpoint_dir, ["cycle"])
    else:
        run_to_table(stream, table_dir, checkpoint_dir)


def distinct_rows(stream: DataFrame, table_dir: str, checkpoint_dir: str, tag: Column) -> None:
    """Append each distinct row of the stream once, however often it arrives, with ``tag`` as column ``cycle``.

    Streaming deduplication keeps the rows already seen in the checkpointed state
    store; with no watermark no row is ever dropped as late. The table is partitioned
    by ``cycle``, so the rows that were new to one start can be read alone.
    """
    run_to_table(stream.dropDuplicates(stream.columns).withColumn("cycle", tag), table_dir, checkpoint_dir, ["cycle"])
