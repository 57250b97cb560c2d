"""Date and timestamp helpers. Timestamps are TIMESTAMP_NTZ values interpreted as UTC."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger.functions.columns import ColumnOrName, as_column

DATE_PART = r"[0-9]{1,4}"
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def parse_day(year: str, month: str, day: str) -> date:
    """Parse a date from three job arguments with optional zero padding. Raises ValueError if it is invalid."""
    if not all(re.fullmatch(DATE_PART, part) for part in (year, month, day)):
        raise ValueError(
            f"year, month and day must be one to four digits each, got {(year, month, day)}"
        )
    return date(int(year), int(month), int(day))


def day_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Parse a date from columns like `parse_day`, but return null for invalid input."""
    parts = [
        F.when(part.rlike(rf"\A{DATE_PART}\z"), part.try_cast("int"))
        for part in (year, month, day)
    ]
    return F.when(
        parts[0] > 0,
        F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date"),
    )


def date_range(start: date, end: date) -> list[date]:
    """Return every date in an inclusive range. Raises ValueError if `start` is after `end`."""
    validate_date_range(start, end)
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Expand each date by `before` preceding and `after` following days, clipped to the supported date range."""
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def validate_date_range(first: date, last: date) -> None:
    if first > last:
        raise ValueError(f"the range starts on {first}, after its end on {last}")


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal. A date maps to midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def as_date(ts: ColumnOrName) -> Column:
    return as_column(ts).cast("date")


def start_of_day(ts: ColumnOrName) -> Column:
    """Truncate `ts` to the start of its day."""
    return as_date(ts).cast("timestamp_ntz")


def within_days(ts: ColumnOrName, start: date, end: date) -> Column:
    """Check whether `ts` is in an inclusive date range, using two comparisons that allow predicate pushdown."""
    validate_date_range(start, end)
    return (as_column(ts) >= timestamp_literal(start)) & (
        as_column(ts) < timestamp_literal(end) + F.lit(DAY)
    )


def on_days(ts: ColumnOrName, days: Iterable[date]) -> Column:
    """Check whether `ts` falls on one of `days`. Uses epoch days, since date literals fail for very early years."""
    return F.unix_date(as_date(ts)).isin(
        [(day - date(1970, 1, 1)).days for day in sorted(days)]
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in seconds, as a decimal so that sums stay exact to the microsecond."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert `ts` to microseconds since the Unix epoch."""
    since_midnight = (
        (as_column(ts) - start_of_day(ts)) * (SECOND // MICROSECOND)
    ).cast("long")
    return F.unix_date(as_date(ts)).cast("long") * (DAY // MICROSECOND) + since_midnight


def slot_start(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the tumbling window containing `ts`. `width` must be whole seconds and evenly divide a day."""
    if width % SECOND or DAY % width:
        raise ValueError(f"slots of {width} do not divide a day into whole seconds")
    seconds = (as_column(ts) - start_of_day(ts)).cast("long")
    return start_of_day(ts) + (seconds - seconds % (width // SECOND)) * F.lit(SECOND)


def time_label(ts: ColumnOrName, separator: str) -> Column:
    """Format `ts` as `yyyy-MM-dd<separator>HH:mm:ss`, appending `.SSSSSS` if the fraction is nonzero."""
    text = F.replace(as_column(ts).cast("string"), F.lit(" "), F.lit(separator))
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)
