"""Size-checked broadcasts.

Per-community tables (community sizes, dangling mass, totals) have one row per
community, so joining them onto node- or author-level rows by community alone
would shuffle every row of a hot community into one task. Broadcasting them
avoids that shuffle, but only after their row count has been measured: above
the limit the join falls back to an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows shipped to every executor (per-community tables are
# a few bytes per row, so this stays well under typical broadcast budgets).
BROADCAST_ROW_LIMIT = 2_000_000


def bounded(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """``(df, True)`` marked for broadcast when it has at most ``limit`` rows, else ``(df, False)``."""
    rows = df.count()
    return (F.broadcast(df), True) if rows <= limit else (df, False)


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when an earlier count proved it small."""
    return F.broadcast(df) if small else df
