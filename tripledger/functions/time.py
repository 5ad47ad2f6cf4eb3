"""Time expressions on stored wall-clock timestamps.

Trip times are ``TIMESTAMP_NTZ``: wall-clock values with no zone.  Every
expression here works on the stored fields directly, so results never depend
on the session time zone or on daylight-saving changes.  All of them are
built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions._cols import as_col



def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01, rounding down (also before 1970).

    ``unix_timestamp`` truncates toward zero, which differs from rounding down
    only for times before 1970 that carry a fraction of a second.
    """
    ts = as_col(ts)
    has_fraction = F.extract(F.lit("SECOND"), ts) != F.second(ts)
    before_epoch = F.year(ts) < 1970
    return F.unix_timestamp(ts) - (before_epoch & has_fraction).cast("long")


def elapsed_seconds(start, end) -> Column:
    """``end - start`` in whole seconds, each end cut to whole seconds first; may be negative."""
    return epoch_seconds(end) - epoch_seconds(start)


def duration_minutes(start="tpep_pickup_datetime", end="tpep_dropoff_datetime") -> Column:
    """Trip duration in minutes, keeping the fraction; NULL when either time is NULL."""
    return elapsed_seconds(start, end) / F.lit(60.0)


def calendar_date(ts="tpep_pickup_datetime") -> Column:
    """Calendar day of a stored timestamp."""
    return F.to_date(as_col(ts))


def hour_start(ts="tpep_pickup_datetime") -> Column:
    """The timestamp cut down to its whole hour, as a ``TIMESTAMP_NTZ``.

    Built from the date and hour fields, because ``date_trunc`` returns a
    zoned timestamp and would shift wall-clock values across time zones.
    """
    ts = as_col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def month_start(ts="tpep_pickup_datetime") -> Column:
    """First day of the calendar month of a stored timestamp."""
    return F.trunc(F.to_date(as_col(ts)), "month")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a stored wall-clock timestamp, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), as_col(ts))
