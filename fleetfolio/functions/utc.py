"""UTC date and time arithmetic that is independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)

_NAIVE_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"
# Capture groups: date, hour and minute, seconds with fraction, UTC offset.
_ISO_8601_PATTERN = r"^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def end_micros(end: Column | str) -> Column:
    """Convert an interval's end to epoch microseconds. Null means open-ended and maps to the maximum long."""
    return F.coalesce(F.unix_micros(end), F.lit(2**63 - 1))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round `time` down to a multiple of `interval` since the Unix epoch."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def _to_whole_units(duration_micros: Column, unit: timedelta) -> Column:
    return F.call_function("div", duration_micros, F.lit(to_micros(unit))).cast("int")


def clock_part(time: Column | str, unit: timedelta, period: timedelta) -> Column:
    """Return the number of whole `unit`s since the start of the enclosing `period`, e.g. the hour of the day."""
    return _to_whole_units(F.pmod(F.unix_micros(time), F.lit(to_micros(period))), unit)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(
        _to_whole_units(F.unix_micros(floor_time(time, DAY)), DAY)
    )


def midnight(date: Column) -> Column:
    return F.timestamp_micros(F.unix_date(date).cast("long") * to_micros(DAY))


def fortnight_index(date: Column | str) -> Column:
    """Return the index of the 14-day period containing `date`. Cardinality is low: about 261,000 in 10,000 years."""
    return F.floor(F.unix_date(date) / 14).cast("int")


def within_fortnights(
    value: Column, fortnights: Iterable[int], to_bound=lambda date: date, max_ranges=32
) -> Column:
    """Build a pushdown predicate that matches null and all values in the given fortnights.

    Ranges are merged across the smallest gaps to stay within `max_ranges`, so other values may also match.
    `to_bound` converts a date to the type of `value`.
    """
    indices = sorted(fortnights)
    predicate = value.isNull()
    gaps = nlargest(
        max_ranges - 1,
        (gap for gap in pairwise(indices) if gap[1] - gap[0] > 1),
        lambda g: g[1] - g[0],
    )
    endpoints = sorted(
        [*indices[:1], *(endpoint for gap in gaps for endpoint in gap), *indices[-1:]]
    )
    for first, last in zip(endpoints[0::2], endpoints[1::2]):
        start, end = (
            to_bound(F.date_from_unix_date(F.lit(14 * index)))
            for index in (first, last + 1)
        )
        predicate |= (value >= start) & (value < end)
    return predicate


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday on or before `time`."""
    return F.trunc(utc_date(time), "week")


def is_weekend(date: Column | str) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null."""
    return F.coalesce(F.weekday(date) >= 5, F.lit(False))


def calendar_parts(time: Column | str) -> dict[str, Column]:
    date = utc_date(time)
    day_names = F.lit(
        ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    )
    return {
        "date": date,
        "hour": clock_part(time, HOUR, DAY),
        "minute": clock_part(time, MINUTE, HOUR),
        "second": clock_part(time, SECOND, MINUTE),
        "day_of_week": F.get(day_names, F.weekday(date)),
        "month": F.month(date),
        "year": F.year(date),
        "is_weekend": is_weekend(date),
    }


def parse_iso(text: Column) -> Column:
    """Parse an extended ISO-8601 string as a timestamp, assuming UTC if it has no offset; null if invalid.

    A plain cast would also accept '2025', or resolve '12:30' against today's date.
    """

    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO_8601_PATTERN, group), F.lit("")),
            F.lit(default),
        )

    seconds = F.translate(extract_group(3, ":00"), ",", ".")
    normalised = F.concat(
        extract_group(1, ""),
        F.lit("T"),
        extract_group(2, "00:00"),
        seconds,
        extract_group(4, "Z"),
    )
    return (
        F.when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")))
        .when(text.rlike(_ISO_8601_PATTERN), normalised)
        .try_cast("timestamp")
    )


def format_iso(time: Column | str) -> Column:
    """Format `time` as ISO-8601 in UTC without an offset, with six fractional digits or none for a whole second."""
    # date_format converts through the session time zone, where a time such as 02:30 can fall in a DST gap.
    micros = F.pmod(F.unix_micros(time), F.lit(to_micros(SECOND)))
    truncated = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(time) - micros,
        F.expr("TIMESTAMP_NTZ '1970-01-01'"),
    )
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(
        F.replace(truncated.cast("string"), F.lit(" "), F.lit("T")), fraction
    )
