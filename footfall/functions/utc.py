"""UTC date, hour and ISO 8601 helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_add,
    date_from_unix_date,
    left,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    substr,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# ISO 8601 date and time in extended format; seconds, fraction and offset are optional.
_ISO_DATE_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
_AFTER_MINUTES = len("YYYY-MM-DDTHH:MM") + 1


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def midnight(day: date) -> Column:
    """Return a timestamp literal for the start of a UTC date."""
    return lit(datetime.combine(day, time(), UTC))


def on_dates(
    start_date: date | None, end_date: date | None, ts_col: str = "timestamp"
) -> Column:
    """Build an inclusive date range predicate that can be pushed down to the Parquet scan."""
    in_range = col(ts_col).isNotNull()
    if start_date is not None:
        in_range &= col(ts_col) >= midnight(start_date)
    if end_date is not None:
        in_range &= col(ts_col) < midnight(end_date + DAY)
    return in_range


def period_number(ts: Column | str, interval: timedelta) -> Column:
    """Return a timestamp's interval index since the Unix epoch; negative before 1970."""
    micros = unix_micros(ts)
    step = lit(interval // MICROSECOND)
    return call_function("div", micros - pmod(micros, step), step)


def date_of(ts: Column | str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def hour_of(ts: Column | str = "timestamp") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_number(ts, HOUR), lit(24)).cast("int")


def hour_start(ts: Column | str = "timestamp") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(period_number(ts, HOUR) * (HOUR // MICROSECOND))


def week_of(ts: Column | str = "timestamp") -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(date_of(ts), "week")


def shift_timestamp(ts: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(ts) + delta // MICROSECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def dates_between(start_date: date, end_date: date) -> Column:
    """Return an array of all dates in the inclusive date range."""
    offsets = sequence(lit(0), lit((end_date - start_date).days), lit(1))
    return transform(offsets, lambda offset: date_add(lit(start_date), offset))


def hours_between(start_date: date, end_date: date) -> Column:
    """Return an array with the start of every hour in the inclusive date range."""
    start = unix_seconds(midnight(start_date))
    end = unix_seconds(midnight(end_date + DAY))
    seconds = sequence(start, end - 1, lit(int(HOUR.total_seconds())))
    return transform(seconds, lambda second: timestamp_seconds(second))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null for invalid input."""
    tail = substr(text, lit(_AFTER_MINUTES))
    normalized = concat(
        left(text, lit(_AFTER_MINUTES - 1)),
        when(tail.startswith(":"), "").otherwise(":00"),
        replace(tail, lit(","), lit(".")),
        when(
            tail.endswith("Z") | tail.contains("+") | tail.contains("-"), ""
        ).otherwise("Z"),
    )
    return when(text.rlike(_ISO_DATE_TIME), normalized.try_cast("timestamp"))


def format_iso(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with microsecond precision and no offset."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    ts_ntz = timestamp_add("MICROSECOND", unix_micros(ts), epoch)
    text = replace(ts_ntz.cast("string"), lit(" "), lit("T"))
    fraction = lpad(pmod(unix_micros(ts), lit(1_000_000)).cast("string"), 6, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)
