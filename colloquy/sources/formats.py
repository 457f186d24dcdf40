"""File formats, load modes and table creation.

Loads go to path-based tables. Three load modes exist:

* ``append``  - add the batch to what the table holds (a missing table is created),
* ``replace`` - truncate, then write (an empty batch leaves an empty table with the schema),
* ``empty``   - write only into a missing or empty table; a table holding rows
  raises :class:`TableNotEmpty` and is left unchanged.

Any other mode name raises ``ValueError`` before anything is written. A load
never writes over the location its batch is read from.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Avro ships with Spark as an external module; its provider class name works
# where the short name "avro" is not registered.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = ("json", "csv", "avro", "parquet")
MODES = ("append", "replace", "empty")

# CSV options that keep free text intact: every value quoted (so '' stays an
# empty string), multi-line fields, doubled quotes, blanks kept, and NULL
# written as a NUL-delimited marker no text holds.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000null\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

# JSON options: every field written (nulls as null) and timestamps as ISO-8601
# instants to the microsecond.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
JSON_READ_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


class TableNotEmpty(RuntimeError):
    """Raised by an ``empty``-mode load into a table that holds rows."""


def _format_name(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; expected one of {FORMATS}")
    return AVRO if fmt == "avro" else fmt


def read_files(spark: SparkSession, path: str, fmt: str = "json", schema: StructType | None = None) -> DataFrame:
    """Read files of one format; without a schema it is inferred from the data."""
    reader = spark.read.format(_format_name(fmt))
    if fmt == "json":
        reader = reader.options(**JSON_READ_OPTIONS)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
        if schema is None:
            reader = reader.option("inferSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_files(df: DataFrame, path: str, fmt: str = "json", mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write files of one format. JSON keeps null fields; CSV keeps free text intact.

    A partitioned write is rebalanced on its partition columns first, so each
    small folder gets one file and a large one is split over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(_format_name(fmt)).mode(mode)
    if fmt == "json":
        w = w.options(**JSON_WRITE_OPTIONS)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    if fmt == "parquet":
        w = w.option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written table versions ``<path>/v<number>``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/v*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = [status.getPath().getParent().getName()[1:] for status in found or ()]
    return sorted(int(n) for n in names if n.isdigit())


def load(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet") -> DataFrame:
    """Load ``df`` into the table at ``path`` with a load mode; return the table as read back."""
    if mode not in MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {MODES}")
    spark = df.sparkSession
    _refuse_self_write(df, path)
    exists = table_exists(spark, path, fmt)
    if mode == "empty" and exists:
        held = read_files(spark, path, fmt, df.schema)
        if not held.isEmpty():
            raise TableNotEmpty(f"table at {path} holds rows")
    write_mode = "overwrite" if (mode == "replace" or (mode == "empty")) else "append"
    write_files(df, path, fmt, write_mode)
    return read_files(spark, path, fmt, df.schema)


def _normalize(path: str) -> str:
    return re.sub(r"^file:/*", "/", path).rstrip("/")


def _refuse_self_write(df: DataFrame, path: str) -> None:
    target = _normalize(path)
    for f in df.inputFiles():
        src = _normalize(f)
        if src == target or src.startswith(target + "/"):
            raise ValueError(f"refusing to write {path}: it is read by the batch being written")


def create_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Create an empty table from an explicit schema; an existing table is an error."""
    if table_exists(spark, path, fmt):
        raise FileExistsError(f"table at {path} already exists")
    write_files(spark.createDataFrame([], schema), path, fmt, "errorifexists")
    return read_files(spark, path, fmt, schema)


def cast_or_reject(df: DataFrame, schema: StructType, converters: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to ``schema`` column by column; split rows that cannot be cast.

    ``converters`` maps a column name to ``(expression, ok_expression)``: the
    value in the target type and a boolean that is false where the source value
    cannot be converted. Other columns use ``try_cast``, which yields NULL on
    failure; a NULL that was not NULL before marks the row as a reject. Returns
    ``(accepted, rejects)``, rejects carrying ``reason``.
    """
    converters = converters or {}
    casted, problems = [], []
    for field in schema.fields:
        name = field.name
        if name in converters:
            value, ok = converters[name]
            casted.append(value.alias(name))
            problems.append(F.when(~ok, F.lit(name)))
        elif name in df.columns:
            src = F.col(name)
            value = src.try_cast(field.dataType)
            casted.append(value.alias(name))
            problems.append(F.when(src.isNotNull() & value.isNull(), F.lit(name)))
        else:
            casted.append(F.lit(None).cast(field.dataType).alias(name))
    bad = F.filter(F.array(*problems), lambda x: x.isNotNull())
    tagged = df.select(*casted, bad.alias("_bad"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("_row"))
    tagged = tagged.withColumn("_nbad", F.size("_bad"))
    accepted = tagged.where(F.col("_nbad") == 0).select(*[f.name for f in schema.fields])
    rejects = tagged.where(F.col("_nbad") > 0).select(
        F.concat(F.lit("cannot convert: "), F.array_join("_bad", ", ")).alias("reason"), F.col("_row").alias("row")
    )
    return accepted, rejects
