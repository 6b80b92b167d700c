"""A landing folder archived as two tables: one with a row per file and one with a row per line.

An archive can be queried directly, or restored to files so that past deliveries can be replayed through the load.
"""

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first

from farehouse.operators.skew import lookup_join
from farehouse.runtime import literal_table, create_scratch_folder
from farehouse.session import limit, get_parallelism
from farehouse.sources.files import HadoopFolder
from farehouse.sources.landing import Delivery, parse_headers, is_trip_file

LINE_KEY_COLUMNS = ("file_id", "line_no")

_UNSAFE_PATH_CHARS = re.compile(r"[%\x00-\x1f]")


def restored_file_name(file_path: str, chunk_index: int) -> str:
    """Return the name for one chunk of an archived file. It is a trip file name if and only if ``file_path`` is."""
    escaped = _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", file_path)
    # The prefix prevents path traversal through ``..``.
    segments = [
        f"%{segment}" if segment in ("", ".", "..") else segment
        for segment in escaped.split("/")
    ]
    if chunk_index:
        segments[-1] = f"%piece{chunk_index}%{segments[-1]}"
    return "/".join(segments)


@dataclass(frozen=True)
class _FileChunk:
    file_path: str
    name: str
    delivery: int
    held_in: str


class RestoredFolder:
    """A landing folder in scratch storage. It starts empty, and ``deliver`` moves restored files into it."""

    def __init__(
        self,
        spark: SparkSession,
        staging_folder: HadoopFolder,
        pieces: list[_FileChunk],
    ):
        self._spark = spark
        self._holding = staging_folder
        self._pieces = pieces
        self._landing = HadoopFolder(spark, create_scratch_folder(spark, "landing"))
        self.path = self._landing.folder
        self.deliveries = sorted({chunk.delivery for chunk in pieces})

    def deliver(self, delivery: int | None = None) -> str:
        """Move one delivery's files (all files by default) into the landing folder and return the folder's path."""
        for chunk in self._pieces:
            if delivery in (None, chunk.delivery):
                if part_files := self._holding.names(chunk.held_in):
                    self._landing.move_in(
                        self._holding.path(f"{chunk.held_in}/{part_files[0]}"),
                        chunk.name,
                    )
                else:
                    self._landing.write_text(chunk.name, "")
        return self.path

    def names(self) -> DataFrame:
        """Return a table that maps each archived ``file_path`` to the ``file_name`` of each of its restored chunks."""
        pairs = [(chunk.file_path, chunk.name) for chunk in self._pieces]
        return literal_table(
            self._spark, {"file_path": "string", "file_name": "string"}, pairs
        )


@dataclass(frozen=True)
class Archive:
    files: DataFrame
    lines: DataFrame

    def read(self) -> Delivery:
        """Parse the archived trip files the same way the load does. Lines keep their ``file_id`` and ``line_no``."""
        trip_files = self.files.filter(is_trip_file("file_path")).withColumnRenamed(
            "file_path", "file_name"
        )
        headers = parse_headers(trip_files)
        layouts = headers.select("file_id", "file_name", "width", "positions")
        lines = lookup_join(
            self.lines, layouts, ["file_id"], "inner", table_rows=self.files.count()
        )
        return Delivery(headers, lines)

    def restore(self) -> RestoredFolder:
        """Write the archive out as files.

        A file can only be written by one task, so large files are split into chunks that each repeat the header.
        The file listing is held on the driver, as it is for any folder Spark reads; the lines are never collected.
        """
        spark = self.files.sparkSession
        line_counts = self.files.join(
            self.lines.groupBy("file_id").count(), "file_id", "left"
        )
        listing = line_counts.selectExpr(
            "file_id", "file_path", "delivery", "coalesce(count, 0) AS lines"
        ).collect()
        num_partitions = get_parallelism(spark)
        lines_per_chunk = max(
            limit(spark, "hotKeyRows"),
            sum(file.lines for file in listing) / (4 * num_partitions),
        )
        chunk_counts = {
            file.file_id: max(1, math.ceil(file.lines / lines_per_chunk))
            for file in listing
        }

        chunk_plan = literal_table(
            spark,
            {"file_id": "bigint", "pieces": "int", "has_lines": "boolean"},
            [
                (file.file_id, chunk_counts[file.file_id], file.lines > 0)
                for file in listing
            ],
        )
        header_lines = (
            self.files.join(chunk_plan, "file_id")
            .filter("has_lines OR header_line IS NOT NULL")
            .selectExpr(
                "file_id",
                "explode(sequence(0, pieces - 1)) AS piece",
                "nvl(header_line, '') AS line_text",
            )
        )
        data_lines = lookup_join(
            self.lines, chunk_plan, ["file_id"], "inner", table_rows=len(listing)
        ).selectExpr(
            "file_id", "pmod(hash(line_no), pieces) AS piece", "line_text", "line_no"
        )
        staging_folder = HadoopFolder(
            spark, f"{create_scratch_folder(spark, 'restoring')}/files"
        )
        (
            data_lines.unionByName(header_lines, allowMissingColumns=True)
            .repartition(num_partitions, "file_id", "piece")
            .sortWithinPartitions("file_id", "piece", asc_nulls_first("line_no"))
            .drop("line_no")
            .write.options(maxRecordsPerFile=0, compression="none")
            .partitionBy("file_id", "piece")
            .text(staging_folder.folder)
        )
        chunks = [
            _FileChunk(
                path,
                restored_file_name(path, chunk_index),
                delivery,
                f"file_id={file_id}/piece={chunk_index}",
            )
            for file_id, path, delivery, _ in listing
            for chunk_index in range(chunk_counts[file_id])
        ]
        return RestoredFolder(spark, staging_folder, chunks)
