"""Formats, round trips, load modes, landing and table creation."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from colloquy import schemas
from colloquy.functions import time as t
from colloquy.sources import formats
from tests.conftest import rows_of

# Made-up free text exercising CSV and JSON escaping.
ODD_TEXT = ['a,"b"\nc', "", None, "  padded  ", "back\\slash", "😀 中文 é", "\\N", "null", "\t"]


@pytest.fixture(scope="module")
def odd_comments(spark):
    base = spark.createDataFrame(
        [(f"x{i}", "t5_a", t, dt.datetime(2024, 1, 1, 0, 0, i)) for i, t in enumerate(ODD_TEXT)],
        "id string, subreddit_id string, body string, created timestamp",
    )
    cols = {f.name: F.lit(None).cast(f.dataType) for f in schemas.COMMENT.fields}
    cols.update({c: F.col(c) for c in base.columns})
    cols["author_id"] = F.col("body")
    return base.select(*[cols[n].alias(n) for n in schemas.names(schemas.COMMENT)])


@pytest.mark.parametrize("fmt", ["csv", "json", "avro", "parquet"])
def test_round_trip_keeps_text_and_nulls(spark, odd_comments, tmp_path, fmt):
    path = str(tmp_path / fmt)
    formats.write_files(odd_comments, path, fmt)
    back = formats.read_files(spark, path, fmt, schemas.COMMENT)
    assert rows_of(back.collect()) == rows_of(odd_comments.collect())


def test_empty_batch_round_trips_with_its_schema(spark, tmp_path):
    empty = spark.createDataFrame([], schemas.COMMENT)
    for fmt in ["json", "csv", "parquet"]:
        path = str(tmp_path / fmt)
        formats.write_files(empty, path, fmt)
        assert formats.read_files(spark, path, fmt, schemas.COMMENT).count() == 0


def _rows(spark, n):
    return spark.createDataFrame([(str(i),) for i in range(n)], "id string")


@pytest.mark.parametrize(
    "mode,expected",
    [("append", (2, 2, 5)), ("replace", (2, 2, 2)), ("empty", (2, 2, None))],
)
def test_load_modes(spark, tmp_path, mode, expected):
    batch = _rows(spark, 2)
    missing, empty, full = str(tmp_path / "missing"), str(tmp_path / "empty"), str(tmp_path / "full")
    formats.write_files(spark.createDataFrame([], "id string"), empty, "parquet")
    formats.write_files(_rows(spark, 3), full, "parquet")
    assert formats.load(batch, missing, mode).count() == expected[0]
    assert formats.load(batch, empty, mode).count() == expected[1]
    if expected[2] is None:
        with pytest.raises(formats.TableNotEmpty):
            formats.load(batch, full, mode)
        assert spark.read.parquet(full).count() == 3
    else:
        assert formats.load(batch, full, mode).count() == expected[2]


def test_unknown_mode_or_format_writes_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(ValueError):
        formats.load(_rows(spark, 1), path, "upsert")
    with pytest.raises(ValueError):
        formats.write_files(_rows(spark, 1), path, "xml")
    assert not formats.table_exists(spark, path)


def test_create_table_twice_is_an_error(spark, tmp_path):
    path = str(tmp_path / "t")
    formats.create_table(spark, path, schemas.POST)
    with pytest.raises(FileExistsError):
        formats.create_table(spark, path, schemas.POST)


def test_rows_that_cannot_be_converted_are_returned(spark):
    df = spark.createDataFrame([("1", 1.0e9), ("2", float("nan")), ("3", 1.0e15), ("4", None)], "id string, created_utc double")
    target = spark.createDataFrame([], "id string, created_utc timestamp").schema
    ok, bad = formats.cast_or_reject(df, target, {"created_utc": (t.epoch_to_whole_ts("created_utc"), t.convertible_epoch("created_utc"))})
    assert sorted(r["id"] for r in ok.collect()) == ["1", "4"]
    assert sorted(json.loads(r["row"])["id"] for r in bad.collect()) == ["2", "3"]
