"""Epoch arithmetic: windows, UTC days and months, and strict timestamp parsing."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

DAY_SECONDS = 86_400
MIN_BIGINT = -(2**63)
MAX_TIMESTAMP_MS = 253_402_300_799_999
INVALID_MONTH = "invalid"

_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ZONE = rf"(?:Z|[+-]{_HOUR_AND_MINUTE})\z"
_ISO_TIMESTAMP = (
    rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?{_ZONE}"
)


def floor_div(number: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({number}) div {divisor} - IF(({number}) % {divisor} < 0, 1, 0))"


def floor_to(number: str, step: int) -> str:
    """Round `number` down to a multiple of `step`, clamping to `MIN_BIGINT` instead of overflowing."""
    lowest_multiple = MIN_BIGINT + -MIN_BIGINT % step
    return f"IF({number} < {lowest_multiple}, {MIN_BIGINT}, ({number}) - pmod({number}, {step}))"


def ceil_to(number: str, step: int) -> str:
    """Round `number` up to a multiple of `step`."""
    return f"(({number}) + pmod(-({number}), {step}))"


def period_start(timestamp: str, period_us: int) -> str:
    """Return the start of the epoch-aligned period containing `timestamp`."""
    return f"timestamp_micros({floor_to(f'unix_micros({timestamp})', period_us)})"


def micros_to_date(micros: str) -> str:
    """Convert epoch microseconds to a UTC date."""
    return f"date_from_unix_date(CAST({floor_div(micros, DAY_US)} AS INT))"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to a UTC date."""
    return micros_to_date(f"unix_micros({timestamp})")


def event_month(millis: str) -> str:
    """Return the UTC month of an event time as YYYY-MM, or 'invalid' outside the years 1970 to 9999."""
    day = f"date_from_unix_date(CAST({millis} div {DAY_MS} AS INT))"
    return f"IF({millis} BETWEEN 0 AND {MAX_TIMESTAMP_MS}, left(CAST({day} AS STRING), 7), '{INVALID_MONTH}')"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with a UTC offset and up to microsecond precision; null for any other input."""
    local_timestamp = f"try_cast(regexp_replace({text}, r'{_ZONE}', 'Z') AS TIMESTAMP)"
    offset_minutes = f"""IF(endswith({text}, 'Z'), 0,
        IF(substr({text}, -6, 1) = '-', -1, 1) * (bigint(substr({text}, -5, 2)) * 60 + bigint(right({text}, 2))))"""
    return f"""IF({text} RLIKE r'{_ISO_TIMESTAMP}',
        timestamp_micros(unix_micros({local_timestamp}) - {offset_minutes} * {MINUTE_US}), NULL)"""


def to_epoch_millis(iso_timestamp: str) -> int:
    """Convert an ISO 8601 job parameter to epoch milliseconds, treating naive timestamps as UTC."""
    parsed = datetime.fromisoformat(iso_timestamp)
    aware = parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    return (aware - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)
