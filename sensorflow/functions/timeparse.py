"""Historian time texts to instants.

Sample times arrive as ``M/d/yyyy H:m:s`` text, padded or not, sometimes with a
trailing fraction or junk after the seconds.  Arrival times are written by the
archive as ``yyyy-MM-dd HH:mm:ss.SSS``.  All instants are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute:second at the start of the text (one or two digits
# each, four for the year); anything after the seconds is ignored.
SAMPLE_TIME_PREFIX = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}"
SAMPLE_TIME_FORMAT = "M/d/yyyy H:m:s XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sample_time(text: Column | str) -> Column:
    """Parse a sample-time text to a UTC timestamp; NULL when it has no valid prefix.

    One regular-expression match extracts the prefix, which is parsed with an
    explicit UTC offset so the result does not depend on the session zone.
    Impossible dates or times (month 13, March 32, hour 24, second 60) give NULL,
    as does a NULL text.  Runs entirely as JVM expressions.
    """
    prefix = F.regexp_extract(_col(text), SAMPLE_TIME_PREFIX, 0)
    return F.try_to_timestamp(F.concat(prefix, F.lit(" +00:00")), F.lit(SAMPLE_TIME_FORMAT))


def sample_epoch(text: Column | str) -> Column:
    """Unix seconds of :func:`sample_time`."""
    return F.unix_seconds(sample_time(text))


def arrival_time(text: Column | str) -> Column:
    """Parse an archive arrival text (``yyyy-MM-dd HH:mm:ss.SSS``, UTC) to a timestamp."""
    return F.try_to_timestamp(_col(text))


def hour_start(year="year", month="month", day="day", hour="hour") -> Column:
    """UTC start of an archive hour given its partition values."""
    return F.make_timestamp(_col(year), _col(month), _col(day), _col(hour), F.lit(0), F.lit(0), F.lit("UTC"))
