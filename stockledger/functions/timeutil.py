"""UTC time helpers that do not depend on the session time zone.

Event times are instants. Days and text forms are derived from the epoch value
so that a session configured for another zone still gets UTC days and UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Text form of event times on the topics: date, time, optional 1-3 digit fraction.
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)(\.\d{1,3})?\z"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column | None = None) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, truncated to milliseconds; the current time by default."""
    if ts is None:
        ts = F.current_timestamp()
    micros = F.unix_micros(ts)
    day_micros = F.pmod(micros, F.lit(MICROS_PER_DAY))
    millis = F.floor(day_micros / 1000)

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit(" "),
        two(F.floor(millis / 3_600_000)), F.lit(":"),
        two(F.floor(millis / 60_000) % 60), F.lit(":"),
        two(F.floor(millis / 1000) % 60), F.lit("."),
        F.lpad((millis % 1000).cast("string"), 3, "0"),
    )


def parse_utc_text(text: Column) -> Column:
    """Parse event-time text (see ``EVENT_TIME_PATTERN``) as a UTC instant.

    Returns null when the text does not have the form or names no real time
    (for example a 30th of February).
    """
    def part(i):
        return F.regexp_extract(text, EVENT_TIME_PATTERN, i)

    frac = part(7)
    seconds = F.concat(part(6), F.when(frac == "", F.lit("")).otherwise(frac)).cast("decimal(8,6)")
    made = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds, F.lit("UTC"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), made)
