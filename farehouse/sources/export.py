"""CSV export of typed trips, using the same schema as source deliveries."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.records import (
    cast_to_strings,
    rename_to_source_columns,
    rename_to_table_columns,
)
from farehouse.schema import DOUBLE_COLUMNS, SOURCE_COLUMN_NAMES, TRIP_COLUMNS, to_ddl

# Escape quotes by doubling them and preserve whitespace. By default, Spark's writer uses backslashes and trims fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(trips: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Write trips as CSV to a folder that must not exist yet. Every file has a header, and nulls are empty fields."""
    export_df = rename_to_source_columns(cast_to_strings(trips.select(*TRIP_COLUMNS)))
    export_df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, parsing doubles and leaving other fields as strings. Fails on a bad header or malformed line."""
    schema = {
        source: "double" if name in DOUBLE_COLUMNS else "string"
        for name, source in SOURCE_COLUMN_NAMES.items()
    }
    reader = spark.read.schema(to_ddl(schema)).options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return rename_to_table_columns(
        reader.options(multiLine=True, lineSep="\n").csv(path)
    )
