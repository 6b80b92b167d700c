"""Readers for the input tables in ``schema.INPUT_TABLES``, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.records import normalize_doubles, truncate_timestamps
from farehouse.operators.upsert import get_last_per_key
from farehouse.runtime import create_scratch_folder
from farehouse.schema import INPUT_TABLES, to_ddl
from farehouse.sources.archive import Archive
from farehouse.sources.warehouse import Warehouse
from farehouse.star import DIMENSIONS, FACT_TABLE, PRIMARY_KEYS, Star


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_normalized_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a typed input table, converting NaN to null and negative zero to zero."""
    return normalize_doubles(read_table(spark, data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed trips used as input to reports and models."""
    return read_normalized_table(spark, data_dir, "silver_trips")


def silver_rows(silver_df: DataFrame) -> DataFrame:
    """Project and normalize a warehouse's silver table to match the output of ``read_trips``."""
    return normalize_doubles(silver_df.select(*INPUT_TABLES["silver_trips"]))


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Read the archived landing folder."""
    return Archive(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "landing_lines"),
    )


def read_legacy_star(spark: SparkSession, data_dir: str) -> Star:
    """Read a legacy star schema stored without key constraints, keeping and normalizing the latest row per key."""
    tables = {FACT_TABLE: read_table(spark, data_dir, "stored_fact_table")}
    for dimension in DIMENSIONS:
        columns = "row_id", dimension.key, *dimension.natural
        if f"stored_{dimension.table}" in INPUT_TABLES:
            tables[dimension.table] = read_table(
                spark, data_dir, f"stored_{dimension.table}"
            ).select(*columns)
        else:
            codes_df = read_table(spark, data_dir, "stored_code_dims").filter(
                f"table_name = '{dimension.table}'"
            )
            tables[dimension.table] = codes_df.select(
                "row_id", "member_id", "code"
            ).toDF(*columns)

    def deduplicate_and_normalize(df: DataFrame, key: str) -> DataFrame:
        return truncate_timestamps(
            normalize_doubles(
                get_last_per_key(df.dropna(subset=key), [key], ["row_id"]).drop(
                    "row_id"
                )
            )
        )

    return Star(
        {
            name: deduplicate_and_normalize(df, PRIMARY_KEYS[name])
            for name, df in tables.items()
        }
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str | None = None, **seed_tables: str
) -> Warehouse:
    """Create a warehouse in scratch storage. ``silver="silver_trips"`` seeds its silver table from that input table.

    Inputs are neither copied nor modified, so a job can be tested against production tables of any size.
    """
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    if seed_tables:
        warehouse.adopt(
            {table: table_path(data_dir, name) for table, name in seed_tables.items()}
        )
    return warehouse
