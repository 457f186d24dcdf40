"""Time expressions: epoch conversion, trailing windows and run times.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation, and window bounds are constant timestamps that Catalyst folds
and pushes into the Parquet scan as a range filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run ids are written as yyyyMMdd'T'HH:mm:ss; landing folders drop the colons.
RUN_ID_FORMAT = "yyyyMMdd'T'HH:mm:ss"
RUN_FOLDER_FORMAT = "yyyyMMdd'T'HHmmss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date(value: dt.date | str | None) -> dt.date:
    """A date from a date, datetime or ISO text; ``None`` means today in UTC, read once."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def epoch_to_whole_ts(c: Column | str) -> Column:
    """Epoch seconds to a UTC timestamp, rounded to a whole second (halves away from zero)."""
    return F.timestamp_seconds(F.round(_col(c).cast("double")).cast("long"))


# Largest epoch second that is still a valid timestamp (9999-12-31 23:59:59 UTC).
MAX_EPOCH_SECONDS = 253402300799.0


def convertible_epoch(c: Column | str) -> Column:
    """True when the value is NULL or a finite epoch inside the timestamp range."""
    x = _col(c).cast("double")
    return x.isNull() | (~F.isnan(x) & (F.abs(x) <= F.lit(MAX_EPOCH_SECONDS)))


def epoch_to_instant(c: Column | str) -> Column:
    """Epoch seconds to the UTC instant keeping the fraction, rounded to the microsecond."""
    return F.timestamp_micros(F.round(_col(c).cast("double") * F.lit(1_000_000.0)).cast("long"))


def ts_literal(value: dt.date | dt.datetime | str) -> Column:
    """A constant UTC timestamp (the session time zone is UTC)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = to_date(value).isoformat() + " 00:00:00"
    return F.lit(text).cast("timestamp")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(to_date(value).isoformat()).cast("date")


def within_trailing_days(ts: Column | str, as_of: dt.date | str, days: int) -> Column:
    """True when the UTC date of ``ts`` lies in ``[as_of - days, as_of]``.

    Written as a half-open timestamp range so that it is pushed into the scan:
    every second of both end dates counts.
    """
    end = to_date(as_of)
    start = end - dt.timedelta(days=days)
    stop = end + dt.timedelta(days=1)
    c = _col(ts)
    return (c >= ts_literal(start)) & (c < ts_literal(stop))


def run_time(run_id: Column | str) -> Column:
    """The run's scheduled time, parsed from its id."""
    return F.to_timestamp(_col(run_id), RUN_ID_FORMAT)


def run_folder(run_id: Column | str) -> Column:
    """Run id without colons, safe in paths and path patterns."""
    return F.date_format(run_time(run_id), RUN_FOLDER_FORMAT)


def parse_run_id(run_id: str) -> dt.datetime:
    return dt.datetime.strptime(run_id, "%Y%m%dT%H:%M:%S")


def format_run_id(when: dt.datetime) -> str:
    return when.strftime("%Y%m%dT%H:%M:%S")
