"""Event-time parsing and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The producer's event-time text format.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Text to ``timestamp_ntz``; NULL for NULL or any text not in ``fmt`` (never raises)."""
    if fmt == EVENT_TIME_FORMAT:  # read without a time zone, so no session setting can shift it
        written = _col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        return F.when(written, _col(text).try_cast("timestamp_ntz"))
    parsed = F.try_to_timestamp(_col(text), F.lit(fmt))
    return parsed.cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC wall-clock time.

    It is put together from the date and the time of day, as a cast to ``timestamp`` would go
    through the session's time zone and its summer time.
    """
    t = _col(ts).cast("timestamp_ntz")
    seconds = F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def floor_div(a: Column, b: int) -> Column:
    """Exact floor division of an integral column by a positive constant."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, floored (negative gaps floor downwards)."""
    return floor_div(epoch_micros(end) - epoch_micros(start), 1_000_000)


def weekday_name(ts: str | Column) -> Column:
    return F.date_format(_col(ts), "EEEE")
