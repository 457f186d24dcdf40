"""The filter audit against plain SQL on made-up rows and on the test tables."""

from __future__ import annotations

from collections import Counter

import duckdb

from colloquy.llm import audit, jobs
from tests.conftest import data_dir

DOCS = "doc_id long, source string, text string, hash string, n long, part string"


def by_sql(**tables) -> Counter:
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame.toArrow())
    return Counter(con.sql(audit.FILTER_INTERACTIONS_SQL).fetchall())


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(300))
    # Made-up texts: copies, repeated and missing ids, shouting, symbols, white space, none at all.
    texts = [long, long, long + " $", "A B C", "word " * 400, "", None, " x y", "\t a\x0bb \r\n", long.upper(), long * 50]
    rows = [(i % 9, "s" if i % 4 else None, t, "h", 7, "p") for i, t in enumerate(texts * 3)]
    rows += [(None, "only", long, "h", 7, "p")] * 2 + [(0, "s", long, "h", 7, "p")] * 3
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    labels = spark.createDataFrame([(0, 1, 0), (0, 0, 1), (1, None, 1), (None, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    found = audit.filter_interactions(docs, labels)
    assert Counter(map(tuple, found.collect())) == by_sql(documents=docs, labels=labels)
    assert audit.filter_interactions(docs.limit(0), labels).isEmpty()


def test_tables(spark):
    for folder in ("odd", "sf0.001"):
        tables = {n: jobs.table(spark, data_dir(folder), n) for n in ("documents", "labels")}
        assert Counter(map(tuple, jobs.filter_audit(spark, data_dir(folder)).collect())) == by_sql(**tables)
