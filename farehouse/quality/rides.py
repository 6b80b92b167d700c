"""Record linkage for rows of the same ride: versions, refunds and resubmissions. Inputs must already be cleaned."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, when

from farehouse.functions.geo import is_valid_position
from farehouse.functions.keys import changed_fields, digest
from farehouse.operators.components import connected_components
from farehouse.operators.ordered import Lead, Lag, RunningSum, scan_groups
from farehouse.operators.skew import broadcast_if_small, lookup_join
from farehouse.operators.upsert import WRITE_ORDER
from farehouse.runtime import materialize
from farehouse.schema import (
    DROPOFF_COLUMNS,
    PICKUP_COLUMNS,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
)


def build_version_history(trips: DataFrame, writes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each updated trip, with validity intervals and changed columns.

    The history starts from the trip's stored row.
    """
    updated_ids = broadcast_if_small(
        writes.select("trip_id").distinct(), writes.count()
    )
    originals = trips.join(updated_ids, "trip_id", "semi")
    # Stored rows have a null write time, so they sort first.
    versions = writes.distinct().unionByName(originals, allowMissingColumns=True)
    ordered_versions = scan_groups(
        versions.select(
            "trip_id",
            *WRITE_ORDER,
            struct(*TRIP_COLUMNS).alias("trip"),
            lit(1).alias("one"),
        ),
        ["trip_id"],
        WRITE_ORDER,
        version_no=RunningSum("one"),
        earlier=Lag("trip"),
        valid_to=Lead("written_at"),
    )
    return ordered_versions.select(
        "trip_id",
        expr("int(version_no) AS version_no"),
        "write_id",
        expr("written_at AS valid_from"),
        "valid_to",
        "trip.total_amount",
        when(
            expr("version_no > 1"), changed_fields("earlier", "trip", TRIP_COLUMNS)
        ).alias("changed_columns"),
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match each refund to one charge with the same vendor, timestamps, coordinates and amount, in FIFO order.

    Refunds and charges are numbered separately and joined on row number, avoiding a cross join within each group.
    """
    payments = trips.select(
        "trip_id",
        "batch_id",
        "total_amount",
        digest(
            "vendor_id",
            *TIMESTAMP_COLUMNS,
            *PICKUP_COLUMNS,
            *DROPOFF_COLUMNS,
            "abs(total_amount)",
        ).alias("payment"),
        expr("total_amount < 0 AS is_refund"),
        lit(1).alias("one"),
    )
    refunds = materialize(payments.filter("is_refund"))
    refund_keys = refunds.frame.select("payment").distinct()
    charges = lookup_join(
        payments.filter("total_amount > 0"),
        refund_keys,
        ["payment"],
        "semi",
        table_rows=refunds.rows,
    )
    candidates = refunds.frame.unionByName(charges)
    numbered = scan_groups(
        candidates,
        ["payment", "is_refund"],
        ["batch_id", "trip_id"],
        turn=RunningSum("one"),
    )
    numbered_charges = numbered.filter("NOT is_refund").selectExpr(
        "payment", "turn", "trip_id AS charge_trip_id"
    )
    return (
        numbered.filter("is_refund")
        .join(numbered_charges, ["payment", "turn"], "left")
        .selectExpr(
            "trip_id AS refund_trip_id",
            "charge_trip_id",
            "-total_amount AS refund_amount",
        )
    )


def group_same_ride_trips(trips: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Cluster rows that describe the same ride, returning the smallest trip ID as ``ride_id`` and the ``group_size``.

    Two rows with the same vendor and pickup position match if they have the same pickup and dropoff times, or the same
    dropoff position and distance with pickups at most ``within_seconds`` apart. Matching is transitive.
    """
    blocking_keys = ("vendor_id", *PICKUP_COLUMNS)
    # Rows that match on timestamps share a node, so only time-window matches need edges.
    trip_nodes = trips.filter(
        is_valid_position("pickup") & expr("pickup_datetime IS NOT NULL")
    ).select(
        "trip_id",
        "pickup_datetime",
        digest(*blocking_keys, *TIMESTAMP_COLUMNS).alias("node"),
        digest(*blocking_keys, *DROPOFF_COLUMNS, "trip_distance").alias("path"),
    )
    # Linking each row to its predecessor on the same path gives the same components as linking all pairs in the window.
    with_previous = scan_groups(
        trip_nodes.drop("trip_id").distinct(),
        ["path"],
        ["pickup_datetime", "node"],
        earlier_node=Lag("node"),
        earlier_pickup=Lag("pickup_datetime"),
    )
    edges = with_previous.filter(
        f"pickup_datetime - earlier_pickup <= INTERVAL {within_seconds} SECONDS"
    )
    components = connected_components(
        edges.selectExpr("node AS a", "earlier_node AS b")
    )

    with_components = lookup_join(
        trip_nodes.select("trip_id", "node"),
        components.frame,
        ["node"],
        table_rows=components.rows,
    )
    ride_members = materialize(
        with_components.selectExpr("trip_id", "coalesce(component, node) AS ride")
    ).frame
    rides = ride_members.groupBy("ride").agg(
        expr("min(trip_id) AS ride_id"), expr("count(*) AS group_size")
    )
    return lookup_join(
        ride_members, rides.filter("group_size > 1"), ["ride"], "inner"
    ).drop("ride")
