"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed through the optimizer like any other column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal from a Python datetime (or None).

    Built from its text, so neither the Python process's zone nor the
    session's zone can shift it (``lit(datetime)`` would make a zoned value).
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros_to_timestamp(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 to a timestamp without zone.

    No session time zone is involved, so the wall-clock value never shifts.
    """
    return F.timestamp_add("MICROSECOND", col_of(c), F.expr(EPOCH_NTZ))


def timestamp_to_epoch_micros(c: str | Column) -> Column:
    """A timestamp without zone to microseconds since 1970-01-01 00:00:00."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col_of(c))


def timestamp_to_epoch_seconds(c: str | Column) -> Column:
    """A timestamp without zone to (fractional) seconds since the epoch."""
    return timestamp_to_epoch_micros(c).cast("double") / F.lit(1_000_000.0)


def date_of(c: str | Column) -> Column:
    return F.to_date(col_of(c))


def date_key(d: str | Column) -> Column:
    """Integer YYYYMMDD of a date."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def is_weekend(d: str | Column) -> Column:
    """True on Saturday and Sunday, false otherwise (also for a null date)."""
    return F.coalesce(F.dayofweek(col_of(d)).isin(1, 7), F.lit(False))


def indicator(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def true_share(flag: str | Column) -> Column:
    """Share of rows whose flag is true; a null flag counts as not true."""
    return F.avg(indicator(col_of(flag)))


def flag_mean(flag: str | Column) -> Column:
    """Mean of a flag as 1/0 over its non-null values (null if none)."""
    return F.avg(col_of(flag).cast("double"))


def round_half_up(x: Column, places: int) -> Column:
    return F.round(x, places)


def round_half_even(x: Column, places: int) -> Column:
    return F.bround(x, places)


def safe_ratio(part: Column, whole: Column) -> Column:
    """part / whole, or 0.0 when whole is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(part.cast("double") / whole.cast("double"))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def day_gap(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of start to the date of end."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start))).cast("long")


def play_metrics(avg_name: str = "avg_stream_duration_seconds") -> list[Column]:
    """The mart play metrics: plays, rounded mean duration, completion and skip rates.

    Rates count a null flag as not true and round half-up to 4 places; the
    mean ignores null durations and rounds half-up to 2 places.
    """
    return [
        F.count(F.lit(1)).alias("total_streams"),
        round_half_up(F.avg("stream_duration_seconds"), 2).alias(avg_name),
        round_half_up(true_share("completed_flag"), 4).alias("completion_rate"),
        round_half_up(true_share("skip_flag"), 4).alias("skip_rate"),
    ]


def asc_last(cols: Iterable[str]) -> list[Column]:
    """Ascending sort keys with nulls after all values."""
    return [F.col(c).asc_nulls_last() for c in cols]


def desc_first(cols: Iterable[str]) -> list[Column]:
    """Descending sort keys with nulls before all values."""
    return [F.col(c).desc_nulls_first() for c in cols]
