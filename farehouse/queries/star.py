"""Jobs that build, replace, join and publish the star schema."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, sort_array, when

from farehouse.operators.upsert import get_latest_writes
from farehouse.plans import gold
from farehouse.plans.corrections import merge_members
from farehouse.plans.month_ends import (
    publish_month_end_snapshots,
    build_retention_report,
)
from farehouse.plans.serving import publish_star
from farehouse.plans.silver import promote_pending
from farehouse.quality.keys import attach_issued_keys, check_star_integrity
from farehouse.schema import GOLD_TABLES, TRIP_COLUMNS
from farehouse.sources.database import Database
from farehouse.sources.tables import (
    read_normalized_table,
    read_legacy_star,
    read_table,
    read_trips,
    create_scratch_warehouse,
)
from farehouse.sources.warehouse import Warehouse
from farehouse.star import (
    DATETIME,
    DIMENSIONS,
    DISTANCE,
    DROPOFF_LOCATION,
    FACT_TABLE,
    PASSENGER_COUNT,
    PAYMENT_TYPE,
    PICKUP_LOCATION,
    RATE_CODE,
    Dimension,
    Star,
    facts,
)

RESOLVED_COLUMNS = (
    "trip_id",
    *(dimension.key for dimension in DIMENSIONS),
    *TRIP_COLUMNS,
)


def build_star_warehouse(
    spark: SparkSession, data_dir: str, **seed_tables: str
) -> Warehouse:
    """Create a scratch warehouse and build the star schema from all silver trips."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, silver="silver_trips", **seed_tables
    )
    gold.rebuild_star(warehouse)
    return warehouse


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from all of silver and return the stored fact table joined to every dimension."""
    return _read_resolved_facts(build_star_warehouse(spark, data_dir))


def _read_resolved_facts(warehouse: Warehouse) -> DataFrame:
    calendar_columns = [
        name for name in GOLD_TABLES[DATETIME.table] if name not in RESOLVED_COLUMNS
    ]
    resolved_df = Star.published(warehouse).join(*DIMENSIONS)
    return resolved_df.select(
        *RESOLVED_COLUMNS, *calendar_columns, "rate_code_desc", "payment_type_desc"
    )


def star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a corrupt legacy star schema with silver, preserving its keys, and return the resolved facts."""
    warehouse = create_scratch_warehouse(spark, data_dir, silver="silver_trips")
    gold.repair_star(warehouse, read_legacy_star(spark, data_dir))
    new_member_tables = [
        when(col(dimension.key) == dimension.key_value(), dimension.table)
        for dimension in DIMENSIONS
    ]
    return _read_resolved_facts(warehouse).withColumn(
        "new_members", sort_array(array_compact(array(*new_member_tables)))
    )


def expire_replaced_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot as of each month's last logged run, expire those replaced over 30 days ago, and list all."""
    run_log_df = read_table(spark, data_dir, "run_log")
    warehouse = create_scratch_warehouse(spark)
    snapshots = publish_month_end_snapshots(
        warehouse, read_trips(spark, data_dir), run_log_df
    )
    warehouse.expire(
        timedelta(days=30), now=run_log_df.agg(F.max("finished_at")).first()[0]
    )
    return build_retention_report(warehouse, snapshots)


def gold_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, overwriting stale location dimensions, and return row counts for its eight tables."""
    stale_tables = {
        PICKUP_LOCATION.table: "pickup_keys",
        DROPOFF_LOCATION.table: "dropoff_keys",
    }
    return build_star_warehouse(spark, data_dir, **stale_tables).count_rows(GOLD_TABLES)


def gold_rebuild_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts a reader sees after an interrupted rebuild, a restart and a rebuild with empty input."""
    warehouse = create_scratch_warehouse(spark, data_dir, silver="silver_trips")
    location = warehouse.files.folder
    all_parts = warehouse.parts("silver")
    silver_df = warehouse.read("silver")

    def count_visible_rows(checkpoint: str) -> DataFrame:
        return (
            Warehouse(spark, location)
            .count_rows(GOLD_TABLES)
            .select(lit(checkpoint).alias("moment"), "*")
        )

    warehouse.replace(
        "silver",
        silver_df.filter(col("batch_id") < silver_df.agg(F.max("batch_id")).scalar()),
    )
    gold.rebuild_star(warehouse)
    warehouse.publish(replace=all_parts)
    gold.write_star(warehouse, [FACT_TABLE, DATETIME.table, DISTANCE.table])
    stopped_counts_df = count_visible_rows("stopped")

    warehouse = Warehouse(spark, location)
    gold.rebuild_star(warehouse)
    restarted_counts_df = count_visible_rows("restarted")

    warehouse.truncate("silver")
    gold.rebuild_star(warehouse)
    return stopped_counts_df.union(restarted_counts_df).union(
        count_visible_rows("empty_input")
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending writes incrementally to the stored star schema and return change counts per table."""
    return gold.refresh_star(
        build_star_warehouse(spark, data_dir),
        get_latest_writes(read_table(spark, data_dir, "trip_rewrites")),
    )


def gold_extend_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote pending batches, append only their trips to the stored star schema, and return row counts per table."""
    warehouse = build_star_warehouse(
        spark, data_dir, bronze="bronze_trips", run_log="run_log"
    )
    promote_pending(warehouse)
    gold.extend_star(warehouse)
    return warehouse.count_rows(GOLD_TABLES)


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema and check each dimension for duplicate keys, unused members and orphaned facts."""
    return check_star_integrity(Star.published(build_star_warehouse(spark, data_dir)))


def publish_star_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema, replace its eight tables in the serving database, and return counts per table."""
    return publish_star(
        build_star_warehouse(spark, data_dir),
        Database.from_session(spark, or_embedded=True),
    )


def star_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored star schema as SQL views and query them for row counts of the five dashboard tables."""
    Star.published(build_star_warehouse(spark, data_dir)).create_views()
    tables = [
        FACT_TABLE,
        *(
            dimension.table
            for dimension in (DATETIME, DISTANCE, PASSENGER_COUNT, PAYMENT_TYPE)
        ),
    ]
    count_queries = (
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in tables
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def _rebuild_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> list[DataFrame]:
    return gold.replace_dimensions(
        create_scratch_warehouse(spark), read_trips(spark, data_dir), *dimensions
    )


def dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the datetime dimension: one row per distinct pickup and dropoff time pair, with calendar attributes."""
    return _rebuild_dimensions(spark, data_dir, DATETIME)[0]


def dim_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the passenger count dimension: one row per distinct count."""
    return _rebuild_dimensions(spark, data_dir, PASSENGER_COUNT)[0]


def dim_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distance dimension: one row per exact distance, with its distance band."""
    return _rebuild_dimensions(spark, data_dir, DISTANCE)[0]


def dim_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate code dimension: one row per code in use, with its label."""
    return _rebuild_dimensions(spark, data_dir, RATE_CODE)[0]


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment type dimension: one row per code in use, with its label."""
    return _rebuild_dimensions(spark, data_dir, PAYMENT_TYPE)[0]


def dim_pickup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pickup location dimension: one row per exact coordinate pair."""
    return _rebuild_dimensions(spark, data_dir, PICKUP_LOCATION)[0]


def dim_dropoff_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dropoff location dimension: one row per exact coordinate pair."""
    return _rebuild_dimensions(spark, data_dir, DROPOFF_LOCATION)[0]


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both location dimensions and return the union of their members."""
    pickup_df, dropoff_df = _rebuild_dimensions(
        spark, data_dir, PICKUP_LOCATION, DROPOFF_LOCATION
    )
    members_df = pickup_df.selectExpr("'pickup'", "*").union(
        dropoff_df.selectExpr("'dropoff'", "*")
    )
    return members_df.toDF("side", "loc_id", "latitude", "longitude")


def dim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the passenger count, payment type and rate code dimensions and return the union of their members."""
    passenger_df, payment_df, rate_code_df = _rebuild_dimensions(
        spark, data_dir, PASSENGER_COUNT, PAYMENT_TYPE, RATE_CODE
    )
    member_dfs = [
        passenger_df.selectExpr("'passenger_count'", "*", "string(NULL)"),
        payment_df.selectExpr("'payment_type'", "*"),
        rate_code_df.selectExpr("'rate_code'", "*"),
    ]
    return reduce(DataFrame.union, member_dfs).toDF(
        "dimension", "member_id", "code", "label"
    )


def pickup_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge silver's pickup locations into the existing dimension, preserving existing surrogate keys."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, pickup_location_dim="pickup_keys"
    )
    return merge_members(warehouse, PICKUP_LOCATION, read_trips(spark, data_dir))


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per trip, with seven surrogate keys in place of the natural keys."""
    return facts(read_trips(spark, data_dir))


def lookup_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's existing pickup and dropoff surrogate keys, returning null for unmatched locations."""
    key_tables = {PICKUP_LOCATION: "pickup_keys", DROPOFF_LOCATION: "dropoff_keys"}
    issued_keys = {
        dimension: read_normalized_table(spark, data_dir, name)
        for dimension, name in key_tables.items()
    }
    return attach_issued_keys(read_trips(spark, data_dir), issued_keys).select(
        "trip_id", "pickup_loc_id", "dropoff_loc_id"
    )


def _lookup_issued_keys(
    spark: SparkSession, data_dir: str, dimension: Dimension, table: str
) -> DataFrame:
    keyed_df = attach_issued_keys(
        read_trips(spark, data_dir),
        {dimension: read_normalized_table(spark, data_dir, table)},
    )
    return keyed_df.selectExpr(
        "trip_id", dimension.key, f"{dimension.key}_count AS candidate_count"
    )


def lookup_datetime_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's existing datetime key and the number of candidate keys for its timestamp pair."""
    return _lookup_issued_keys(spark, data_dir, DATETIME, "datetime_keys")


def lookup_pickup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's existing pickup key and the number of candidate keys for its location."""
    return _lookup_issued_keys(spark, data_dir, PICKUP_LOCATION, "pickup_keys")


def lookup_dropoff_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's existing dropoff key and the number of candidate keys for its location."""
    return _lookup_issued_keys(spark, data_dir, DROPOFF_LOCATION, "dropoff_keys")


def _lookup_dimension_keys(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    keyed_df = attach_issued_keys(
        read_trips(spark, data_dir),
        {dimension: _rebuild_dimensions(spark, data_dir, dimension)[0]},
    )
    return keyed_df.select("trip_id", *dimension.natural, dimension.key)


def lookup_passenger_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's surrogate key in the stored passenger count dimension by natural key."""
    return _lookup_dimension_keys(spark, data_dir, PASSENGER_COUNT)


def lookup_distance_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's surrogate key in the stored distance dimension by exact distance."""
    return _lookup_dimension_keys(spark, data_dir, DISTANCE)


def lookup_rate_code_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's surrogate key in the stored rate code dimension by natural key."""
    return _lookup_dimension_keys(spark, data_dir, RATE_CODE)


def lookup_payment_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's surrogate key in the stored payment type dimension by natural key."""
    return _lookup_dimension_keys(spark, data_dir, PAYMENT_TYPE)


def facts_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's total amount with its distance and distance band."""
    joined_df = Star.over(read_trips(spark, data_dir), counted=[DISTANCE]).join(
        DISTANCE
    )
    return joined_df.select(
        "trip_id", "vendor_id", "total_amount", "trip_distance", "distance_category"
    )


def facts_with_time_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's tip amount with its pickup calendar attributes and distance."""
    joined_df = Star.over(
        read_trips(spark, data_dir), DATETIME, counted=[DISTANCE]
    ).join(DATETIME, DISTANCE)
    return joined_df.select(
        "trip_id", "tip_amount", joined_df.colRegex("`pick_.*`"), "trip_distance"
    )


def facts_with_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's total amount with its payment code and label."""
    joined_df = Star.over(read_trips(spark, data_dir), counted=[PAYMENT_TYPE]).join(
        PAYMENT_TYPE
    )
    return joined_df.select(
        "trip_id", "total_amount", "payment_type", "payment_type_desc"
    )
