"""Read a folder of trip CSV files with differing headers.

A plain ``spark.read.csv`` maps columns by position, so one reordered file would silently swap fares and distances.
Instead, the folder is read as text in a single splittable scan, regardless of the number of files and schemas. Each
line is then joined to its file's header, which gives the position of each trip column.

A trip file is a ``.csv`` file at the top level of the folder, with LF, CRLF or CR line endings. Hidden files (names
starting with a dot or an underscore) are included, unless ``skip_hidden`` excludes them as in-progress uploads.
"""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from farehouse.functions.csv import count_fields, split_fields
from farehouse.functions.parsing import select_fields
from farehouse.operators.records import with_text_digest
from farehouse.operators.skew import hot_keys, lookup_join
from farehouse.runtime import with_pushdown_barrier, literal_table, materialize
from farehouse.schema import SOURCE_COLUMN_NAMES, TRIP_COLUMNS
from farehouse.sources.files import HadoopFolder

# By default, Spark's file stream source silently skips any file that is a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "10000000d"}

# The local file system's checksum layer cannot handle file names that contain a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_LINE_EXPRS = ("_metadata.file_block_start = 0 AS in_first_block", "value AS line_text")
_FILE_VERSION_EXPRS = (
    "length AS size",
    "unix_millis(modificationTime) AS modified_millis",
)


@dataclass(frozen=True)
class Delivery:
    """The headers and data lines of a set of trip files.

    ``headers`` has one row per file, with ``absent_columns`` and ``extra_columns``. ``body`` has the ``line_text`` of
    each line after the header, with the header's width and column positions. Both include ``file_name``.
    """

    headers: DataFrame
    body: DataFrame

    def lines(self) -> DataFrame:
        """Return each line with its ``kind`` (record, malformed or blank) and ``is_short``, without splitting it."""
        counted_df = with_pushdown_barrier(
            self.body, "field_count", count_fields("line_text")
        )
        return counted_df.withColumns(
            {
                "kind": _classify_line("field_count"),
                "is_short": F.expr("field_count < width"),
            }
        )

    def records(self, *passthrough_columns: str) -> DataFrame:
        """Parse well-formed lines into string columns, preceded by ``passthrough_columns``. Missing fields are null."""
        fields_df = with_pushdown_barrier(
            self.body, "fields", split_fields("line_text")
        ).filter(_classify_line("size(fields)") == "record")
        field_exprs = (
            f"picked[{index}] AS {name}" for index, name in enumerate(TRIP_COLUMNS)
        )
        return fields_df.withColumn(
            "picked", select_fields("fields", "positions")
        ).selectExpr(*passthrough_columns, *field_exprs)

    def hot_records(self) -> list[int]:
        """Return the ``hot_keys`` among the records' text digests, parsing only a sample of the lines."""
        return hot_keys(
            self.body,
            ["digest"],
            lambda sample_df: with_text_digest(replace(self, body=sample_df).records()),
        )


def is_trip_file(path_column: str) -> Column:
    return F.expr(
        f"endswith({path_column}, '.csv') AND NOT contains({path_column}, '/')"
    )


def parse_headers(headers_df: DataFrame) -> DataFrame:
    """Replace ``header_line`` with its ``width``, the trip columns' ``positions``, and any absent or extra columns."""
    expected_names = (
        "array(" + ", ".join(f"'{name}'" for name in SOURCE_COLUMN_NAMES.values()) + ")"
    )
    clean_header_expr = r"nullif(regexp_replace(header_line, r'^\x{FEFF}', ''), '')"
    header_names = coalesce(
        split_fields("header_line"),
        F.expr("split(header_line, ',')"),
        F.expr("array()"),
    )
    schema_exprs = {
        "width": "size(names)",
        "positions": f"transform({expected_names}, name -> int(array_position(names, name)) - 1)",
        "absent_columns": f"array_except({expected_names}, names)",
        "extra_columns": f"filter(names, name -> NOT array_contains({expected_names}, name))",
    }
    parsed_df = headers_df.withColumn(
        "header_line", F.expr(clean_header_expr)
    ).withColumn("names", header_names)
    return parsed_df.withColumns(
        {name: F.expr(expr) for name, expr in schema_exprs.items()}
    ).drop("header_line", "names")


def _classify_line(field_count_expr: str) -> Column:
    return F.expr(f"""
        CASE
          WHEN {field_count_expr} = 1 AND trim(line_text) = '' THEN 'blank'
          WHEN {field_count_expr} BETWEEN 1 AND width THEN 'record'
          ELSE 'malformed'
        END""")


@dataclass(frozen=True)
class Landing:
    """Reader for the trip files in a landing folder.

    Every DataFrame includes the URL-encoded file name. Filtering on it prunes files before they are read.
    """

    files: HadoopFolder
    spark: SparkSession
    hidden: list[str]

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, skip_hidden: bool = False
    ) -> "Landing":
        files = HadoopFolder(spark, folder)
        return cls(
            files, spark, [] if skip_hidden else sorted(files.sizes("{[._]*,}.csv"))
        )

    def text(self, hidden_only: bool = False) -> DataFrame:
        """Read all lines, including headers."""
        return self._read("text", _LINE_EXPRS, hidden_only)

    def versions(self, hidden_only: bool = False) -> DataFrame:
        """Return the size and modification time of each non-empty file, without opening it."""
        return self._read("binaryFile", _FILE_VERSION_EXPRS, hidden_only)

    def stream(self, **options) -> DataFrame:
        """Stream the lines of new files, regardless of age. Spark's file stream source cannot see hidden files."""
        return self._visible(
            self.spark.readStream.format("text").options(
                **NO_FILE_AGE_LIMIT_OPTIONS | options
            ),
            _LINE_EXPRS,
        )

    def _read(
        self, file_format: str, select_exprs: Sequence[str], hidden_only: bool
    ) -> DataFrame:
        scans = (
            []
            if hidden_only
            else [self._visible(self.spark.read.format(file_format), select_exprs)]
        )
        scans += (
            [self._hidden(self.spark.read.format(file_format), select_exprs)]
            if self.hidden
            else []
        )
        return reduce(DataFrame.union, scans)

    def _visible(
        self, reader: DataFrameReader | DataStreamReader, select_exprs: Sequence[str]
    ) -> DataFrame:
        # Recursive lookup disables partition discovery for subfolders named like ``year=2024``. The path filter then
        # prunes subfolders before any file is opened.
        df = reader.options(
            pathGlobFilter="*.csv", recursiveFileLookup=True, **_RAW_LOCAL_FS_OPTIONS
        ).load(self.files.folder)
        top_level_df = df.filter(
            f"_metadata.file_path RLIKE '^[^/]*(//[^/]*)?(/[^/]+){{{self.files.depth() + 1}}}$'"
        )
        return top_level_df.selectExpr(
            "_metadata.file_name AS encoded_name", *select_exprs
        )

    def _hidden(
        self, reader: DataFrameReader, select_exprs: Sequence[str]
    ) -> DataFrame:
        """Read hidden files via hex aliases in a ViewFS mount table, as Spark skips them even when given their paths."""
        uri_by_alias = {
            name.encode().hex(): self.files.uri(name) for name in self.hidden
        }
        mount_table = (
            "landing" + hashlib.sha256(repr(uri_by_alias).encode()).hexdigest()[:32]
        )
        mount_options = {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
            for alias, uri in uri_by_alias.items()
        }
        df = reader.options(**mount_options, **_RAW_LOCAL_FS_OPTIONS).load(
            [f"viewfs://{mount_table}/{alias}" for alias in uri_by_alias]
        )
        return df.selectExpr(
            "regexp_replace(_metadata.file_name, '..', '%$0') AS encoded_name",
            *select_exprs,
        )


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines of the folder's trip files, including headers."""
    return Landing.at(spark, folder).text()


@contextmanager
def open_delivery(text: DataFrame) -> Iterator[Delivery]:
    """Parse one batch from ``read_text``, assigning each line a ``line_id``. Consume the lines before the context exits."""
    # Persisting pins the file splits, so line ids are stable across passes and when a lost block is recomputed.
    lines_df = text.withColumn("line_id", monotonically_increasing_id()).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        header_lines_df = (
            lines_df.filter("in_first_block")
            .groupBy("encoded_name")
            .agg(
                F.min("line_id").alias("header_id"),
                min_by("line_text", "line_id").alias("header_line"),
            )
            .withColumn(
                "file_name", F.expr("url_decode(replace(encoded_name, '+', '%2B'))")
            )
        )
        headers = materialize(parse_headers(header_lines_df))
        file_schemas_df = headers.frame.select(
            "encoded_name", "file_name", "header_id", "width", "positions"
        )
        joined_df = lookup_join(
            lines_df,
            file_schemas_df,
            ["encoded_name"],
            "inner",
            table_rows=headers.rows,
        )
        body_df = joined_df.filter("line_id != header_id").drop(
            "encoded_name", "in_first_block", "header_id"
        )
        yield Delivery(headers.frame, body_df)
    finally:
        lines_df.unpersist()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative ``file_path`` of every file in a folder, including non-trip files."""
    return literal_table(
        spark,
        {"file_path": "string"},
        ((path,) for path in HadoopFolder(spark, folder).walk()),
    )
