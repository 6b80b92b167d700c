"""Monthly partition keys. A key is a yyyyMM integer such as 202401; rows without a month go to partition 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, month, year

from farehouse.functions.parsing import parse_timestamp

PICKUP_MONTH = "pickup_month"


def parse_pickup_time(rows: DataFrame) -> Column:
    """Return the pickup time from a timestamp or string column, or null if it is missing or unparseable."""
    is_string = dict(rows.dtypes)["pickup_datetime"] == "string"
    return parse_timestamp("pickup_datetime") if is_string else col("pickup_datetime")


def month_key(timestamp: Column) -> Column:
    return coalesce(year(timestamp) * 100 + month(timestamp), lit(0))


def trip_month(rows: DataFrame) -> Column:
    return month_key(parse_pickup_time(rows))


def key_month(rows: DataFrame) -> Column:
    """Extract the month prefix of ``datetime_id``. Externally generated keys have none and map to 0."""
    return expr(
        "coalesce(try_cast(regexp_extract(datetime_id, '^([0-9]+)[0-9]{4}_') AS INT), 0)"
    )
