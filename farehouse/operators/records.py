"""Conversions between raw (string) and typed trip records, and the digests used to compare each form."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from farehouse.functions.keys import digest
from farehouse.functions.numbers import normalize_double
from farehouse.functions.parsing import (
    is_fast_path_row,
    nullify_missing,
    cast_fields,
    numeric_comparison_key,
    invalid_fields,
    parse_fields,
    month_first_to_iso,
    normalize_timestamp,
    strip_unit,
)
from farehouse.functions.times import format_timestamp, truncate_to_second
from farehouse.operators.upsert import get_first_per_key
from farehouse.runtime import with_pushdown_barrier
from farehouse.schema import (
    DOUBLE_COLUMNS,
    NUMERIC_COLUMNS,
    SOURCE_COLUMN_NAMES,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
    TRIP_TYPES,
)


def normalize_doubles(trips: DataFrame) -> DataFrame:
    """Replace NaN with null and negative zero with zero in whichever trip double columns are present."""
    present_cols = set(trips.columns)
    return trips.withColumns(
        {
            name: normalize_double(name)
            for name in DOUBLE_COLUMNS
            if name in present_cols
        }
    )


def truncate_timestamps(trips: DataFrame) -> DataFrame:
    """Truncate whichever trip timestamp columns are present to whole seconds, matching the star schema."""
    return trips.withColumns(
        {
            name: truncate_to_second(name)
            for name in TIMESTAMP_COLUMNS
            if name in trips.columns
        }
    )


def _with_fast_path_flag(raw_df: DataFrame) -> DataFrame:
    return with_pushdown_barrier(raw_df, "_plain", is_fast_path_row(TRIP_TYPES))


def _validate_flagged(flagged_df: DataFrame) -> DataFrame:
    is_fast_path = col("_plain")
    typed_df = with_pushdown_barrier(
        flagged_df,
        "typed",
        when(is_fast_path, cast_fields(TRIP_TYPES)).otherwise(parse_fields(TRIP_TYPES)),
    )
    validated_df = with_pushdown_barrier(
        typed_df,
        "errors",
        when(is_fast_path, array()).otherwise(invalid_fields(TRIP_TYPES, "typed")),
    )
    return validated_df.withColumn("valid", expr("size(errors) = 0")).drop("_plain")


def validate_rows(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows, adding the struct ``typed``, the flag ``valid`` and the invalid column names as ``errors``.

    A missing or unparseable field is null in ``typed``. Implausible values are not treated as errors.
    """
    return _validate_flagged(_with_fast_path_flag(raw_df))


def get_valid_rows(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` followed by the typed values of each valid raw row."""
    return validate_rows(raw_df).filter("valid").select(*passthrough_cols, "typed.*")


def get_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the invalid raw rows unchanged, with their ``errors``. Fast-path rows are skipped without parsing."""
    return (
        _validate_flagged(_with_fast_path_flag(raw_df).filter("NOT _plain"))
        .filter("NOT valid")
        .drop("typed", "valid")
    )


def normalize_timestamps(raw_df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Text rows in which times that fit one of the ``patterns``, such as ``M/d/yyyy H:mm``, have become readable."""
    return (
        raw_df.withColumns(
            {name: normalize_timestamp(name, patterns) for name in TIMESTAMP_COLUMNS}
        )
        if patterns
        else raw_df
    )


def repair(raw_df: DataFrame) -> DataFrame:
    """Convert month-first timestamps to ISO and strip currency signs and units. Parseable fields are unchanged."""
    timestamp_cols = {name: month_first_to_iso(name) for name in TIMESTAMP_COLUMNS}
    return raw_df.withColumns(
        timestamp_cols | {name: strip_unit(name) for name in DOUBLE_COLUMNS}
    )


def value_digest(struct_col: str | None = None) -> Column:
    """Return a digest of a normalized typed row's 19 trip values, read from its columns or from ``struct_col``."""
    return digest(
        *(f"{struct_col}.{name}" if struct_col else name for name in TRIP_COLUMNS)
    )


def with_value_digest(trips: DataFrame) -> DataFrame:
    return trips.withColumn("digest", value_digest())


def with_text_digest(raw_df: DataFrame) -> DataFrame:
    """Add a ``digest`` of each raw row that ignores differences in how numbers and missing values are formatted."""
    non_numeric_cols = [name for name in TRIP_COLUMNS if name not in NUMERIC_COLUMNS]
    comparison_cols = {"_numbers": numeric_comparison_key(NUMERIC_COLUMNS)} | {
        f"_{name}": nullify_missing(name) for name in non_numeric_cols
    }
    return (
        raw_df.withColumns(comparison_cols)
        .withColumn("digest", digest(*comparison_cols))
        .drop(*comparison_cols)
    )


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips by their typed values, adding ``digest`` and keeping the row with the smallest ``batch_id``."""
    return get_first_per_key(with_value_digest(trips), ["digest"], ["batch_id"])


def cast_to_strings(trips: DataFrame) -> DataFrame:
    """Convert typed values to strings that round-trip exactly."""
    numeric_casts = {name: expr(f"CAST({name} AS STRING)") for name in NUMERIC_COLUMNS}
    return normalize_doubles(trips).withColumns(
        numeric_casts
        | {name: format_timestamp(name, " ") for name in TIMESTAMP_COLUMNS}
    )


def rename_to_source_columns(trips: DataFrame) -> DataFrame:
    """Rename the trip columns to their CSV header names."""
    return trips.withColumnsRenamed(SOURCE_COLUMN_NAMES)


def rename_to_table_columns(records: DataFrame) -> DataFrame:
    """Rename columns from their CSV header names to the trip column names."""
    return records.withColumnsRenamed(
        {source_name: name for name, source_name in SOURCE_COLUMN_NAMES.items()}
    )
