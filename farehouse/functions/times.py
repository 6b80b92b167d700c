"""Wall-clock timestamp arithmetic.

``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone, which shifts 02:30 on the
day daylight saving time starts. This module uses only ``timestamp_ntz`` and intervals instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from farehouse.schema import CALENDAR_PARTS


def calendar_parts(timestamp: str, prefix: str) -> dict[str, Column]:
    """Extract the hour, day of month, month, year and weekday (Monday is 0) as ``<prefix>_<part>`` columns."""
    return {f"{prefix}_{part}": expr(f"{part}({timestamp})") for part in CALENDAR_PARTS}


def _start_of_day_sql(timestamp: str) -> str:
    return f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"


def truncate_to_second(timestamp: str) -> Column:
    """Truncate a timestamp to the second."""
    return expr(
        f"{_start_of_day_sql(timestamp)} + INTERVAL 1 SECOND * CAST({timestamp} - {_start_of_day_sql(timestamp)} AS BIGINT)"
    )


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(f"{_start_of_day_sql(timestamp)} + INTERVAL 1 HOUR * hour({timestamp})")


def seconds_between(start: str, end: str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, including fractional seconds."""
    return expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)")


def format_timestamp(timestamp: str, separator: str = "T") -> Column:
    """Format a timestamp as an ISO string, with six fractional digits only if the fraction is nonzero."""
    unpadded = f"CAST({timestamp} AS STRING)"
    padded = f"rpad({unpadded}, if(extract(SECOND FROM {timestamp}) = second({timestamp}), 19, 26), '0')"
    return expr(f"replace({padded}, ' ', '{separator}')")
