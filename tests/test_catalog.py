"""Named tables: creating, appending, replacing, and the daily run over them."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from colloquy import schemas
from colloquy.plans import catalog as job
from colloquy.plans import loading
from colloquy.sources import catalog
from tests.conftest import assert_same_as_sql, rows_of


def test_errors_change_nothing(spark):
    catalog.create_dataset(spark, "errors")
    catalog.create_table(spark, "errors.t", schemas.COMMUNITY)
    rows = spark.createDataFrame([("a", "A", 1, "public")], schemas.COMMUNITY)
    assert catalog.append(rows, "errors.t").isEmpty()
    with pytest.raises(AnalysisException):
        catalog.create_table(spark, "errors.t", schemas.POST)
    with pytest.raises(AnalysisException):
        catalog.append(rows, "errors.missing")
    assert [t.name for t in spark.catalog.listTables("errors") if not t.isTemporary] == ["t"]
    assert rows_of(spark.table("errors.t").collect()) == rows_of(rows.collect())


def test_rows_that_do_not_fit_are_returned(spark):
    catalog.create_dataset(spark, "fitting")
    catalog.create_table(spark, "fitting.t", schemas.COMMUNITY)
    rows = spark.createDataFrame([("a", "A", "12", "public"), ("b", "B", "many", "public")], "subreddit_id string, subreddit_name string, subreddit_subscribers string, subreddit_type string")
    assert "many" in catalog.append(rows, "fitting.t").first()["row"]
    assert [r["subreddit_subscribers"] for r in spark.table("fitting.t").collect()] == [12]


def test_a_table_can_be_replaced_by_what_it_held(spark):
    catalog.create_dataset(spark, "replaced")
    catalog.replace(spark.range(5), "replaced.t")
    before = spark.table("replaced.t")
    catalog.replace(before.where("id > 2"), "replaced.t")
    assert sorted(r["id"] for r in spark.table("replaced.t").collect()) == [3, 4]
    catalog.replace(spark.table("replaced.t").selectExpr("id * 2 AS twice"), "replaced.t")
    assert sorted(r["twice"] for r in spark.table("replaced.t").collect()) == [6, 8]


def test_a_merge_writes_only_touched_partitions(spark):
    catalog.create_dataset(spark, "months")
    rows = [("a", 1, "2024-01"), ("b", 1, "2024-01"), ("c", 1, "2024-02"), ("d", 1, "2024-03"), ("e", 1, "2024-04")]
    schema = "id string, n int, month string"
    stored = spark.createDataFrame(rows, schema)
    catalog.create_table(spark, "months.t", stored.schema, "month")
    catalog.append(stored, "months.t")

    def files() -> dict[str, set[str]]:
        return {r[0]: set(r[1]) for r in spark.table("months.t").selectExpr("month", "_metadata.file_path AS f").groupBy("month").agg({"f": "collect_set"}).collect()}

    before = files()
    # c moves to a new month and leaves its own empty, d moves to another one's month, f is new.
    new = spark.createDataFrame([("c", 2, "2024-05"), ("d", 2, "2024-04"), ("f", 2, "2024-04")], schema)
    for _ in range(2):
        merged = catalog.merge(new, "months.t", ["id"], "month")
        assert rows_of(merged.collect()) == rows_of([rows[0], rows[1], rows[4], *new.collect()])
        after = files()
        assert after.keys() == {"2024-01", "2024-04", "2024-05"} and after["2024-01"] == before["2024-01"]
        assert not after["2024-04"] & before["2024-04"]
    assert rows_of(catalog.merge(new.limit(0), "months.t", ["id"], "month").collect()) == rows_of(merged.collect())


def test_daily_run_by_name(spark, small, odd):
    found = job.catalog_run(spark, small, prefix="daily")
    assert_same_as_sql(found, job.CATALOG_RUN_SQL, small)
    counts = rows_of(found.collect())
    job.daily_run(spark, small, "daily_staging", "daily_final", loading.DEFAULT_RUN)
    assert rows_of(job.table_counts(spark, {"staging": "daily_staging", "final": "daily_final"}).collect()) == counts
    assert_same_as_sql(job.catalog_run(spark, odd), job.CATALOG_RUN_SQL, odd)
