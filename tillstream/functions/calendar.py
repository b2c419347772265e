"""Date, hour and age helpers in the shop's time zone.

Results are independent of the session time zone. Only :func:`day_or_today` reads the system clock.
"""

import re
from datetime import date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    substring,
    substring_index,
    timestamp_millis,
    unix_millis,
    when,
)

# UTC+8 all year; the sign of the Etc zones is inverted by convention.
SHOP_TIMEZONE = "Etc/GMT-8"

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Epoch millisecond bounds for years 1 to 9999, the range that yyyy-MM-dd can represent.
_VALID_EPOCH_MS_RANGE = (-62_135_510_400_000, 253_402_214_400_000)
_DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_day(day: str | date) -> date:
    """Convert a ``yyyy-MM-dd`` string or date argument to a date, raising ``ValueError`` if it is invalid."""
    text = day.isoformat() if isinstance(day, date) else day
    if not isinstance(text, str) or not re.fullmatch(_DAY_PATTERN, text):
        raise ValueError(f"expected a day as yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(text)


def day_or_today(day: str | date | None, timezone: str = SHOP_TIMEZONE) -> date:
    """Parse ``day``, defaulting to the current date in ``timezone``."""
    return datetime.now(ZoneInfo(timezone)).date() if day is None else parse_day(day)


def epoch_ms_to_date(epoch_ms: int, timezone: str = SHOP_TIMEZONE) -> date:
    """Convert epoch milliseconds to a date in ``timezone``."""
    return datetime.fromtimestamp(epoch_ms // SECOND_MS, ZoneInfo(timezone)).date()


def day_start_ms(day: date, timezone: str = SHOP_TIMEZONE) -> int:
    """Return the start of a day in epoch milliseconds. Comparing ``ts`` with it allows Parquet predicate pushdown."""
    return (
        int(datetime.combine(day, time.min, ZoneInfo(timezone)).timestamp()) * SECOND_MS
    )


def _wall_clock_ms(ts: Column, timezone: str) -> Column:
    timestamp = timestamp_millis(when(ts.between(*_VALID_EPOCH_MS_RANGE), ts))
    return unix_millis(from_utc_timestamp(timestamp, timezone))


def local_date(ts: Column, timezone: str = SHOP_TIMEZONE) -> Column:
    """Convert epoch milliseconds to a local date, or null if outside years 1 to 9999."""
    return date_from_unix_date(floor(_wall_clock_ms(ts, timezone) / DAY_MS).cast("int"))


def local_day(ts: Column, timezone: str = SHOP_TIMEZONE) -> Column:
    """Format epoch milliseconds as a local ``yyyy-MM-dd`` date."""
    return local_date(ts, timezone).cast("string")


def hour_label(hour: Column) -> Column:
    """Format an hour of the day as ``HH``."""
    return lpad(hour.cast("string"), 2, "0")


def local_hour(ts: Column, timezone: str = SHOP_TIMEZONE) -> Column:
    """Extract the local hour from epoch milliseconds as ``HH``."""
    return hour_label(pmod(floor(_wall_clock_ms(ts, timezone) / HOUR_MS), 24))


def period_start(ts: Column, period_ms: int, timezone: str = SHOP_TIMEZONE) -> Column:
    """Truncate ``ts`` to the start of its local hour or day, as a wall-clock timestamp for watermarks."""
    local_ms = _wall_clock_ms(ts, timezone)
    return timestamp_millis(floor(local_ms / period_ms) * period_ms)


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string to a date, or null if invalid."""
    return when(text.rlike(rf"\A{_DAY_PATTERN}\z"), text.try_cast("date"))


def parse_date_prefix(text: Column) -> Column:
    """Parse a string's ``yyyy-MM-dd`` prefix to a date, or null if invalid."""
    return parse_date(substring(text, 1, 10))


def parse_epoch_ms(text: Column, timezone: str = SHOP_TIMEZONE) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string to epoch milliseconds, or null if invalid."""
    timestamp = concat(text, lit(f" {timezone}")).try_cast("timestamp_ltz")
    return when(
        text.rlike(rf"\A{_DAY_PATTERN} {_TIME_PATTERN}\z"), unix_millis(timestamp)
    )


def extract_day(text: Column) -> Column:
    """Extract the part of a timestamp string before the first space, without validating it."""
    return substring_index(text, " ", 1)


def extract_hour(text: Column) -> Column:
    """Extract the part of a timestamp string between the first space and the next colon, or null if it has no space."""
    return when(text.contains(" "), regexp_extract(text, " ([^:]*)", 1))


def age_years(birthday: Column, as_of: date) -> Column:
    """Compute the age in years at ``as_of`` from a ``yyyy-MM-dd`` birthday, truncated toward zero.

    The dates are subtracted as yyyyMMdd integers, which also handles 29 February correctly.
    """
    birthday_int = when(
        parse_date(birthday).isNotNull(), replace(birthday, lit("-")).try_cast("int")
    )
    return (
        (as_of.year * 10_000 + as_of.month * 100 + as_of.day - birthday_int) / 10_000
    ).cast("int")
