"""UTC-based timestamp and date helpers."""

import functools
import zoneinfo
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The only accepted format for registry timestamps: 2020-01-02T03:04:05Z.
_REGISTRY_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def parse_registry_timestamp(text: Column) -> Column:
    """Parse a registry timestamp, returning null for other formats and for invalid dates or times."""
    return when(text.rlike(_REGISTRY_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_registry_date(text: Column) -> Column:
    """Extract the date from a valid registry timestamp."""
    return to_utc_date(parse_registry_timestamp(text))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to UTC wall-clock time as ``TIMESTAMP_NTZ``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def period_start(timestamp: Column, period_micros: int) -> Column:
    """Floor a timestamp to the start of its fixed-length, epoch-aligned period."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def to_local_ntz(timestamp: Column, zone_col: str) -> Column:
    """Convert a timestamp to wall-clock time in the zone given by ``zone_col``; null unless it is an IANA zone."""
    is_iana_zone = expr(f"`{zone_col}` IN {_iana_zones()}")
    is_known_to_jvm = expr(
        f"try_make_timestamp(2000, 1, 1, 0, 0, 0, `{zone_col}`)"
    ).isNotNull()
    return when(
        is_iana_zone & is_known_to_jvm,
        to_utc_ntz(from_utc_timestamp(timestamp, col(zone_col))),
    )


@functools.cache
def _iana_zones() -> tuple[str, ...]:
    return tuple(sorted(zoneinfo.available_timezones()))


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal that is independent of the system time zone."""
    return timestamp_micros(lit(to_micros(moment)))


def utc_now_truncated() -> datetime:
    """Return the current UTC time truncated to whole seconds."""
    return datetime.now(UTC).replace(microsecond=0)
