"""Date and timestamp expressions that use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tillstar.functions.sql import quote_literal, quoted

# An ISO 8601 date with optional time, fractional seconds and UTC offset.
ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def parse_iso_time(col_name: str) -> Column:
    """Parse ISO 8601 strings as timestamps, assuming UTC if there is no offset; null if invalid.

    A plain cast is too lenient: it accepts `2024` as a date and `10:30` as a time today.
    """
    text = f"trim({quoted(col_name)})"
    # The first condition is constant-folded, so UTC sessions skip the slow time zone parsing.
    zoned = f"""
        CASE
            WHEN current_timezone() IN ('UTC', 'Etc/UTC') THEN {text}
            WHEN length({text}) = length('yyyy-MM-dd') THEN {text} || 'T00:00:00Z'
            WHEN {text} RLIKE ':.*[Z+-]' THEN {text}
            ELSE {text} || 'Z'
        END
    """
    return F.expr(
        f"if({text} RLIKE {quote_literal(ISO_TIME_PATTERN)}, try_cast({zoned} AS timestamp), NULL)"
    )


def as_instant(col_name: str, data_type: DataType) -> Column:
    """Convert a time column of any type to timestamps, treating dates and NTZ values as UTC."""
    match data_type:
        case TimestampType():
            return F.col(quoted(col_name))
        case TimestampNTZType() | DateType():
            since_epoch = f"CAST({quoted(col_name)} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
            epoch_seconds = (
                f"CAST(CAST({since_epoch} AS INTERVAL SECOND) AS decimal(20,6))"
            )
            return F.expr(f"timestamp_seconds({epoch_seconds})")
    return parse_iso_time(col_name)


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    epoch_days = f"floor(unix_seconds({quoted(col_name)}) / {SECONDS_PER_DAY})"
    return F.expr(f"date_from_unix_date(CAST({epoch_days} AS int))")


def utc_year(col_name: str) -> Column:
    """Return the UTC year of a timestamp column."""
    return F.year(utc_date(col_name))


def utc_month(col_name: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return F.trunc(utc_date(col_name), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for a date, for computing differences in months."""
    return F.year(date_col) * 12 + F.month(date_col)


def to_microseconds(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are local time, as in PySpark."""
    return (dt.astimezone(UTC) - EPOCH) // timedelta(microseconds=1)


def from_microseconds(microseconds: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=microseconds)
