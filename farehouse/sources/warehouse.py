"""Table storage: plain Parquet folders, with a versioned manifest that lists the current ones.

    <root>/<table>/<random name>/pickup_month=202401/part-*.parquet
    <root>/_manifests/0000000007.json

Each write is staged in a new folder that is invisible to readers. Publishing adds the next manifest, which commits any
number of tables atomically. A job that fails at any point therefore leaves the warehouse unchanged, and no data is
overwritten while it is being read. The warehouse supports a single writer and any number of concurrent readers.

Tables that grow with the number of trips are partitioned by pickup month, so a job reads only the months it touches.
"""

import json
import re
import threading
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, count, expr, lit

from farehouse.functions.keys import ROW_ADDRESS_COLUMNS, with_address
from farehouse.functions.months import PICKUP_MONTH, key_month, trip_month
from farehouse.runtime import (
    KEY_CODEC,
    run_concurrently,
    literal_table,
    write_with_metrics,
)
from farehouse.schema import GOLD_TABLES, LOAD_TABLES, to_ddl
from farehouse.sources.files import HadoopFolder

FIXED_SCHEMAS = LOAD_TABLES | GOLD_TABLES
MONTH_PARTITIONERS = {
    "bronze": trip_month,
    "silver": trip_month,
    "fact_table": key_month,
    "datetime_dim": key_month,
}

_MANAGED_FOLDER_PATTERN = re.compile(r"\w+/[0-9a-f]{32}")
_PARTITION_PATTERN = re.compile(r"\w+=(-?[0-9]+)")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published since this one opened the warehouse."""


@dataclass(frozen=True)
class Part:
    """A fully written Parquet folder of a table. ``path`` is relative to the warehouse, unless the part was adopted.

    ``entries`` lists the live paths in the folder: the whole folder (an empty string), its partitions, or the
    individual files remaining after a correction. ``batches`` lists the ``batch_id`` values it was written with.
    """

    table: str
    path: str
    rows: int
    columns: dict[str, str]
    entries: list[str] = field(default_factory=lambda: [""])
    batches: list[int] = field(default_factory=list)

    @classmethod
    def empty(cls, table: str) -> "Part":
        return cls(table, "", 0, FIXED_SCHEMAS[table], entries=[])

    @property
    def is_adopted(self) -> bool:
        return ":/" in self.path

    def listed_under(self, table: str) -> "Part":
        """Return the same files as a part of another table. They must contain all of that table's columns."""
        columns = {
            name: self.columns[name] for name in FIXED_SCHEMAS.get(table, self.columns)
        }
        return replace(self, table=table, columns=columns)

    def entries_in(self, partitions: Collection[int] | None) -> list[str]:
        """Return the entries that may contain rows of the given partitions. Adopted data is never pruned."""
        if partitions is None or self.is_adopted:
            return self.entries
        partition_matches = {
            entry: _PARTITION_PATTERN.match(entry) for entry in self.entries
        }
        return [
            entry
            for entry, match in partition_matches.items()
            if not match or int(match[1]) in partitions
        ]


class Warehouse:
    """A snapshot of the tables under ``root`` at construction time, plus any changes this instance publishes.

    Pass ``version`` to time travel to an earlier snapshot.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.files = HadoopFolder(spark, root)
        self._publishing = threading.Lock()
        if version is None:
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in self.files.names("_manifests")
                ),
                default=0,
            )
        self.version = version
        self._tables = self._manifest(version)["tables"] if version else {}

    def _manifest(self, version: int) -> dict:
        return json.loads(self.files.read_text(f"_manifests/{version:010d}.json"))

    def exists(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def parts(self, table: str) -> list[Part]:
        table_metadata = self._tables.get(table, {"parts": {}})
        return [
            Part(table, path, columns=table_metadata["columns"], **part_metadata)
            for path, part_metadata in table_metadata["parts"].items()
        ]

    def rows(self, table: str) -> int:
        """Return the table's row count from the manifest, without scanning data."""
        return sum(part.rows for part in self.parts(table))

    def batches(self, table: str) -> set[int]:
        """Return the ids of the batches written to the table, without scanning data."""
        return {batch_id for part in self.parts(table) for batch_id in part.batches}

    def read(
        self,
        table: str,
        *,
        adopted: bool = True,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the published rows of a table. Pass ``adopted=False`` to exclude adopted (external) data.

        ``partitions`` prunes the files of other partitions. It is not a row filter, because adopted data is read in
        full until it is compacted. A table with a fixed schema reads as empty until it is first written.
        """
        parts = [part for part in self.parts(table) if adopted or not part.is_adopted]
        return self.read_parts(table, parts, partitions)

    def read_batches(self, table: str, batch_ids: Iterable[int]) -> DataFrame:
        """Read the rows of the given batches, scanning only the parts that contain them."""
        requested_ids = set(batch_ids)
        parts = [
            part
            for part in self.parts(table)
            if requested_ids.intersection(part.batches)
        ]
        return self.read_parts(table, parts).filter(col("batch_id").isin(requested_ids))

    def read_parts(
        self,
        table: str,
        parts: Sequence[Part],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the given parts of a table, whether or not they are published."""
        if scans := list(self._scans(parts, partitions)):
            return reduce(
                DataFrame.union, (scan.select(*parts[0].columns) for scan in scans)
            )
        columns = (
            parts[0].columns
            if parts
            else FIXED_SCHEMAS.get(table) or self._tables[table]["columns"]
        )
        return literal_table(self.spark, columns)

    def read_addressed(self, table: str, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts of a table, adding ``ROW_ADDRESS_COLUMNS`` to each row."""
        if scans := [
            with_address(scan, scan_index)
            for scan_index, scan in enumerate(self._scans(parts, None))
        ]:
            return reduce(
                DataFrame.union,
                (
                    scan.select(*parts[0].columns, *ROW_ADDRESS_COLUMNS)
                    for scan in scans
                ),
            )
        return self.read_parts(table, parts).withColumns(
            dict.fromkeys(ROW_ADDRESS_COLUMNS, lit(0).cast("bigint"))
        )

    def _folder(self, part: Part) -> str:
        return part.path if part.is_adopted else self.files.path(part.path)

    def _scans(
        self, parts: Sequence[Part], partitions: Collection[int] | None
    ) -> Iterator[DataFrame]:
        """Yield one scan per adopted part, whose paths may encode partition columns, and one for all managed parts."""
        managed_parts = [part for part in parts if not part.is_adopted]
        for group in [*([part] for part in parts if part.is_adopted), managed_parts]:
            if paths := [
                f"{self._folder(part)}/{entry}"
                for part in group
                for entry in part.entries_in(partitions)
            ]:
                options = (
                    {}
                    if group is managed_parts or group[0].entries == [""]
                    else {"basePath": group[0].path}
                )
                yield self.spark.read.options(**options).schema(
                    to_ddl(group[0].columns)
                ).parquet(*paths)

    def take_files(
        self, table: str, keys_df: DataFrame, partitions: Collection[int] | None = None
    ) -> tuple[DataFrame, list[Part]]:
        """Prepare a copy-on-write update of the rows that match ``keys_df``, whose keys must be distinct.

        Returns all rows of the affected files, and the table's parts with those files excluded. Finding the files
        scans only the key columns, and only in the given ``partitions``.
        """
        file_row_counts = {}
        for scan in self._scans(self.parts(table), partitions):
            file_keys_df = scan.select(*keys_df.columns, "_metadata.file_path")
            flagged_df = file_keys_df.join(
                keys_df.withColumn("is_wanted", lit(True)), keys_df.columns, "left"
            )
            file_stats_df = flagged_df.groupBy("file_path").agg(
                expr("count(*) AS rows"), expr("any(is_wanted) AS is_wanted")
            )
            for uri, row_count, _ in file_stats_df.filter("is_wanted").collect():
                file_row_counts[unquote(uri).replace(":///", ":/", 1)] = row_count

        affected_parts, remaining_parts = [], []
        for part in self.parts(table):
            folder = f"{self._folder(part)}/"
            affected_files = {
                path[len(folder) :]: file_row_counts.pop(path)
                for path in list(file_row_counts)
                if f"{path}/".startswith(folder)
            }
            remaining_entries = (
                _exclude_files_from_entries(
                    HadoopFolder(self.spark, folder), part.entries, affected_files
                )
                if affected_files
                else part.entries
            )
            affected_parts.append(replace(part, entries=sorted(affected_files)))
            remaining_parts.append(
                replace(
                    part,
                    entries=remaining_entries,
                    rows=part.rows - sum(affected_files.values()),
                )
            )
        if file_row_counts:
            raise RuntimeError(
                f"{min(file_row_counts)} was read for {table}, but is in none of its parts"
            )
        return self.read_parts(table, affected_parts), [
            part for part in remaining_parts if part.rows
        ]

    def count_rows(self, tables: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count``, computed from the published files rather than the manifest."""
        counts = (
            self.read(name).selectExpr(
                f"'{name}' AS table_name", "count(*) AS row_count"
            )
            for name in tables
        )
        return reduce(DataFrame.unionByName, counts)

    def write(
        self,
        table: str,
        df: DataFrame,
        resume_key: str | None = None,
        *,
        home: str | None = None,
        bucket: Column | None = None,
    ) -> Part:
        """Stage rows in a new folder, which is invisible to readers until it is published.

        If a write to this table with the same ``resume_key`` has already completed, return its part without running a
        job. If a longer-lived table will also reference the rows, pass it as ``home`` to store them in its folder. A
        table that is not partitioned by month can be partitioned by any integer ``bucket`` expression.
        """
        receipt_path = f"_receipts/{resume_key}-{table}.json"
        if resume_key and self.files.exists(receipt_path):
            completed_part = Part(**json.loads(self.files.read_text(receipt_path)))
            return (
                completed_part
                if self.files.exists(completed_part.path)
                else self.write(table, df, home=home, bucket=bucket)
            )
        if schema := FIXED_SCHEMAS.get(table):
            df = df.selectExpr(*schema)
            if dict(df.dtypes) != schema:
                raise TypeError(
                    f"{table} holds ({to_ddl(schema)}), not ({to_ddl(dict(df.dtypes))})"
                )

        columns = dict(df.dtypes)
        path = self.files.new_name(home or table)
        partition_columns = {} if bucket is None else {"bucket": bucket}
        if month_partitioner := MONTH_PARTITIONERS.get(home or table):
            partition_columns = {PICKUP_MONTH: month_partitioner(df)}
        codec = KEY_CODEC if table.startswith(tuple(GOLD_TABLES)) else None
        metrics = write_with_metrics(
            df,
            self.files.path(path),
            partition_columns,
            codec,
            **_batch_id_metrics(columns),
        )
        entries = self.files.names(path) if partition_columns else [""]
        part = Part(
            table,
            path,
            metrics["rows"],
            columns,
            entries,
            sorted(metrics.get("batches", [])),
        )
        if resume_key:
            self.files.write_text(receipt_path, json.dumps(asdict(part)))
        return part

    def write_all(
        self, dfs_by_table: Mapping[str, DataFrame], resume_key: str | None = None
    ) -> list[Part]:
        """Run ``write`` for several tables concurrently."""
        return run_concurrently(
            self.spark,
            (partial(self.write, *item, resume_key) for item in dfs_by_table.items()),
        )

    def publish(
        self,
        *,
        replace: Iterable[Part] = (),
        append: Iterable[Part] = (),
        at: datetime | None = None,
    ) -> None:
        """Commit parts atomically, timestamped ``at`` (default: now). Tables in ``replace`` lose their existing parts."""
        replace = list(replace)
        with self._publishing:
            tables = self._tables | {part.table: {"parts": {}} for part in replace}
            for part in [*replace, *append]:
                existing_parts = tables.get(part.table, {"parts": {}})["parts"]
                part_metadata = {
                    "rows": part.rows,
                    "entries": part.entries,
                    "batches": part.batches,
                }
                new_parts = {part.path: part_metadata} if part.rows else {}
                tables[part.table] = {
                    "columns": part.columns,
                    "parts": existing_parts | new_parts,
                }
            manifest = {
                "published_at": (at or datetime.now()).isoformat(),
                "tables": tables,
            }
            try:
                self.files.write_text(
                    f"_manifests/{self.version + 1:010d}.json", json.dumps(manifest)
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.files.folder} has moved past version {self.version}"
                ) from error
            self.version, self._tables = self.version + 1, tables

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite and publish a table, then return the stored rows. ``df`` may read from the table it replaces."""
        self.publish(replace=[self.write(table, df)])
        return self.read(table)

    def truncate(self, table: str) -> None:
        """Publish an empty version of a table with a fixed schema."""
        self.publish(replace=[Part.empty(table)])

    def ensure(self, *tables: str) -> list[str]:
        """Create any missing tables as empty tables with their fixed schema, and return their names."""
        missing_tables = [table for table in tables if not self.exists(table)]
        if missing_tables:
            self.publish(append=[Part.empty(table) for table in missing_tables])
        return missing_tables

    def adopt(self, paths: Mapping[str, str]) -> None:
        """Add external Parquet data to tables without copying it. The data must not change; missing columns are null."""

        def build_external_part(table: str, path: str) -> Part:
            schema = FIXED_SCHEMAS[table]
            location = HadoopFolder(self.spark, path).folder
            df = self.spark.read.schema(to_ddl(schema)).parquet(location)
            row_count, batch_ids = df.agg(
                count("*"), _batch_id_metrics(schema).get("batches", array())
            ).first()
            return Part(table, location, row_count, schema, batches=sorted(batch_ids))

        self.publish(
            append=run_concurrently(
                self.spark,
                (partial(build_external_part, *item) for item in paths.items()),
            )
        )

    def compact(self, table: str) -> None:
        """Rewrite a table with multiple parts or adopted data as one partitioned folder of well-sized files."""
        parts, df = self.parts(table), self.read(table)
        if len(parts) > 1 or any(part.is_adopted for part in parts):
            partition_columns = (
                {PICKUP_MONTH: MONTH_PARTITIONERS[table](df)}
                if table in MONTH_PARTITIONERS
                else {}
            )
            self.replace(
                table,
                df.withColumns(partition_columns)
                .hint("rebalance", *partition_columns)
                .drop(*partition_columns),
            )

    def unused_folders(self) -> list[str]:
        """List data folders that no current table references, including those of in-progress writes."""
        referenced_paths = {
            part.path for table in self._tables for part in self.parts(table)
        }
        stored_paths = (
            f"{table}/{name}"
            for table in self.files.names()
            for name in self.files.names(table)
        )
        return [
            self.files.path(path)
            for path in stored_paths
            if _MANAGED_FOLDER_PATTERN.fullmatch(path) and path not in referenced_paths
        ]

    def expire(self, retention: timedelta, now: datetime | None = None) -> list[str]:
        """Delete folders referenced only by versions superseded more than ``retention`` ago. Adopted data is kept.

        Only folders written by this instance are deleted. Expired folders from earlier runs are returned instead, for
        the storage administrator to delete.
        """
        cutoff = (now or datetime.now()) - retention
        retained_paths = set()
        expired_paths = set()
        is_retained = True
        for manifest in map(self._manifest, range(self.version, 0, -1)):
            paths = (
                path for table in manifest["tables"].values() for path in table["parts"]
            )
            (retained_paths if is_retained else expired_paths).update(
                filter(_MANAGED_FOLDER_PATTERN.fullmatch, paths)
            )
            is_retained = datetime.fromisoformat(manifest["published_at"]) >= cutoff
        deletable_paths = filter(
            self.files.exists, sorted(expired_paths - retained_paths)
        )
        return [
            self.files.path(path)
            for path in deletable_paths
            if not self.files.remove_if_own(path)
        ]


def _batch_id_metrics(columns: Collection[str]) -> dict[str, Column]:
    return {"batches": collect_set("batch_id")} if "batch_id" in columns else {}


def _exclude_files_from_entries(
    folder: HadoopFolder, entries: Sequence[str], excluded_files: Collection[str]
) -> list[str]:
    """Return ``entries`` without ``excluded_files``, expanding only the folders that contain an excluded file."""
    parent_folders = {""} | {
        name[:index]
        for name in excluded_files
        for index, char in enumerate(name)
        if char == "/"
    }

    def expand_entry(entry: str) -> Iterator[str]:
        if entry in parent_folders and entry not in excluded_files:
            for name in folder.names(entry):
                yield from expand_entry(f"{entry}/{name}".lstrip("/"))
        elif entry not in excluded_files:
            yield entry

    return [path for entry in entries for path in expand_entry(entry)]
