"""Lookup and validation of surrogate keys from a legacy system, which may be missing or duplicated."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farehouse.operators.records import value_digest
from farehouse.operators.skew import fits_broadcast, hot_keys, lookup_join
from farehouse.runtime import materialize
from farehouse.schema import TIMESTAMP_COLUMNS
from farehouse.star import DIMENSIONS, Dimension, Star


def attach_issued_keys(
    trips: DataFrame, issued_keys: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add each trip's smallest matching surrogate key per dimension, and the number of matches as ``<key>_count``.

    The joins are null-safe and never drop or duplicate trips. All input tables must already be cleaned.
    """
    keyed_trips = trips.select(
        "trip_id", *(name for dimension in issued_keys for name in dimension.natural)
    )
    for dimension, keys in issued_keys.items():
        key = dimension.key
        natural_key = dimension.natural
        key_rows = keys.count()
        members = keys.groupBy(*natural_key).agg(
            F.min(key).alias(key), expr(f"count(*) AS {key}_count")
        )
        skewed_keys = (
            None if fits_broadcast(members, key_rows) else hot_keys(trips, natural_key)
        )
        keyed_trips = lookup_join(
            keyed_trips,
            members,
            natural_key,
            table_rows=key_rows,
            hot=skewed_keys,
            match_nulls=True,
        )
    return keyed_trips.fillna(
        {f"{dimension.key}_count": 0 for dimension in issued_keys}
    )


def audit_keys(
    trips: DataFrame, keys: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row counting duplicate and unused members in ``keys``, and trips with zero, one or multiple matches."""
    # Union and aggregate instead of joining, so partial aggregation reduces skewed keys before the shuffle.
    tagged = keys.selectExpr(*join_keys, "1 AS is_key").union(
        trips.selectExpr(*join_keys, "0")
    )
    member_counts = tagged.groupBy(*join_keys).agg(
        expr("sum(is_key) AS keys"), expr("sum(1 - is_key) AS trips")
    )
    return member_counts.selectExpr(
        "coalesce(sum(keys), 0) AS key_rows",
        "count_if(keys > 0) AS members",
        "count_if(keys > 1) AS doubled_members",
        "count_if(trips = 0) AS unused_members",
        "coalesce(sum(trips) FILTER (WHERE keys = 0), 0) AS trips_unkeyed",
        "coalesce(sum(trips) FILTER (WHERE keys = 1), 0) AS trips_keyed_once",
        "coalesce(sum(trips) FILTER (WHERE keys > 1), 0) AS trips_ambiguous",
    )


def check_star_integrity(star: Star) -> DataFrame:
    """Count members, duplicate keys, unused members and orphaned facts per dimension.

    The last three counts are all 0 in a valid star schema.
    """
    checks = (
        audit_keys(star.fact, star[dimension], [dimension.key]).selectExpr(
            f"'{dimension.table}' AS table_name",
            "members",
            "doubled_members AS repeated_keys",
            "unused_members",
            "trips_unkeyed AS unresolved_facts",
        )
        for dimension in DIMENSIONS
    )
    return reduce(DataFrame.union, checks)


def find_fact_key_collisions(trips: DataFrame) -> DataFrame:
    """Find trips that would collide in a fact table keyed by vendor, pickup time and dropoff time.

    ``distinct_trips`` is 1 when the colliding rows are exact duplicates.
    """
    pair_counts = trips.groupBy(*TIMESTAMP_COLUMNS).agg(
        expr("count(*) AS pair_trip_count")
    )
    duplicate_pairs = materialize(pair_counts.filter("pair_trip_count > 1"))
    trip_digests = trips.select(
        "trip_id", "vendor_id", *TIMESTAMP_COLUMNS, value_digest().alias("digest")
    )
    return (
        lookup_join(
            trip_digests,
            duplicate_pairs.frame,
            TIMESTAMP_COLUMNS,
            "inner",
            table_rows=duplicate_pairs.rows,
            match_nulls=True,
        )
        .groupBy("vendor_id", *TIMESTAMP_COLUMNS)
        .agg(
            expr("count(*) AS trip_count"),
            expr("count(DISTINCT digest) AS distinct_trips"),
            expr("max(pair_trip_count) AS pair_trip_count"),
        )
        .filter("trip_count > 1")
    )
