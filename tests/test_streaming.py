"""Streaming: restarts lose and repeat nothing; out-of-order runs never overwrite newer rows."""

from __future__ import annotations

import datetime as dt
import math
import shutil

import pytest
from colloquy.operators import merge
from colloquy.streaming import ingest


def test_different_rows_of_one_run_fail_across_arrivals(spark):
    # Invented rows: the same key and run arrive again, first alike, then changed.
    current = spark.createDataFrame([("a", 1, None, "r1")], "id string, n int, m int, run_id string")
    assert merge.fold_newer(current, current, ["id"]).count() == 1
    with pytest.raises(Exception, match="two different rows"):
        merge.fold_newer(current, current.selectExpr("id", "m AS n", "n AS m", "run_id"), ["id"])
