"""Time functions.  All of them assume the session time zone is UTC (see
``postlens.session.use_utc``), so hours and weekdays are UTC ones."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', hour with optional minutes, seconds and a fraction of
# 1 to 9 digits after a point or comma, and a zone: 'Z' or an offset of hours with
# optional minutes.  Impossible dates and times match but do not parse.
ISO_INSTANT = (r"^(\d{4}-\d\d-\d\dT\d\d)(?::(\d\d)(?::(\d\d)(?:[.,](\d{1,9}))?)?)?"
               r"(?:(Z)|([+-]\d\d)(?::?(\d\d))?)\z")

# Full English day names, Monday first.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Poll rounds are five minutes long; round 1 starts at this instant.
POLL_START = _dt.datetime(2024, 3, 4, tzinfo=_dt.timezone.utc)
POLL_MINUTES = 5


def parse_created_at(text: Column) -> Column:
    """ISO instant text to a timestamp; anything else becomes null."""
    usual = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))

    # In the rarer forms, absent parts are filled in, so that one pattern fits all.
    def part(group: int, absent: str) -> Column:
        found = F.regexp_extract(text, ISO_INSTANT, group)
        return F.when(found == "", absent).otherwise(found)

    zone = F.when(F.regexp_extract(text, ISO_INSTANT, 5) == "Z", "+00:00").otherwise(
        F.concat(F.regexp_extract(text, ISO_INSTANT, 6), F.lit(":"), part(7, "00")))
    full = F.concat(F.regexp_extract(text, ISO_INSTANT, 1), F.lit(":"), part(2, "00"), F.lit(":"), part(3, "00"),
                    F.lit("."), part(4, "0"), zone)
    return F.coalesce(usual, F.try_to_timestamp(full, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSSxxx")))


def hour_parts(ts: Column) -> list[Column]:
    """Integer year, month, day and hour columns of a timestamp."""
    return [
        F.year(ts).cast("int").alias("year"),
        F.month(ts).cast("int").alias("month"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.hour(ts).cast("int").alias("hour"),
    ]


def is_weekend(ts: Column, days: tuple[int, ...] = (6, 7)) -> Column:
    """Spark day numbers run Sunday=1 to Saturday=7, so the default (6, 7)
    is Friday and Saturday; (1, 7) gives Saturday and Sunday."""
    return F.dayofweek(ts).isin(*days)


def weekday_name(ts: Column) -> Column:
    """Full English day name."""
    return F.date_format(ts, "EEEE")


def weekday_number(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def poll_round_start(round_no: Column, start: _dt.datetime = POLL_START,
                     minutes: int = POLL_MINUTES) -> Column:
    """Start instant of poll round ``round_no`` (round 1 starts at ``start``)."""
    seconds = (round_no.cast("long") - 1) * (minutes * 60) + int(start.timestamp())
    return F.timestamp_seconds(seconds)
