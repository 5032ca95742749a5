"""SQL expressions for TIMESTAMP_NTZ arithmetic, independent of the session time zone."""

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return SQL for the index of the fixed-width time bucket containing `timestamp`."""
    return f"(CAST({timestamp} - {_ORIGIN} AS BIGINT) DIV {bucket_seconds})"


def days_between(start: str, end: str) -> str:
    """Return SQL for the time from `start` to `end` in fractional days."""
    return (
        f"(CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE) / {SECONDS_PER_DAY})"
    )


def week_start(timestamp: str) -> str:
    """Return SQL that truncates `timestamp` to the Monday of its week."""
    return f"trunc(CAST({timestamp} AS DATE), 'WEEK')"


def month_start(timestamp: str) -> str:
    """Return SQL that truncates `timestamp` to the first day of its month."""
    return f"trunc(CAST({timestamp} AS DATE), 'MONTH')"


def from_epoch_millis(millis: str) -> str:
    """Return SQL that converts Unix epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return f"(TIMESTAMP_NTZ'1970-01-01 00:00:00' + {millis} * INTERVAL '0.001' SECOND)"
