"""Scratch storage, lineage truncation and concurrent job submission."""

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from farehouse.schema import to_ddl
from farehouse.session import is_local
from farehouse.sources.files import TemporaryFolder

T = TypeVar("T")

# Keys and trip IDs are random hex strings. Zstd halves their size, whereas Snappy does not compress them at all.
KEY_CODEC = "zstd"

_scratch_scope_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farehouse-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that tasks can import it."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source_file.relative_to(package_dir.parent)),
                    source_file.read_bytes(),
                )
        folder = TemporaryFolder(spark, _get_shared_folder(spark), "code")
        folder.write_bytes("farehouse-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(folder.path("farehouse-tasks.zip"))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder shared by all executors. It is deleted when its ``scratch_scope`` or the application ends."""
    temp_folder = TemporaryFolder(spark, _get_shared_folder(spark), prefix)
    if (scope_folders := _scratch_scope_folders.get()) is not None:
        scope_folders.append(temp_folder)
    return temp_folder.folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they do not accumulate in long-running jobs."""
    scope_folders = []
    token = _scratch_scope_folders.set(scope_folders)
    try:
        yield
    finally:
        _scratch_scope_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


def write_with_metrics(
    frame: DataFrame,
    path: str,
    partition_by: Mapping[str, Column] | None = None,
    codec: str | None = None,
    /,
    **metrics: Column,
) -> dict[str, Any]:
    """Write Parquet to a new folder and return the row count (``rows``) and ``metrics``, observed in the same job.

    ``partition_by`` defines additional columns to partition the output by. ``codec`` overrides the session's
    compression codec.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed = frame.observe(observation, expr("count(1) AS rows"), *metric_columns)
    writer = (
        observed.withColumns(partition_by).write.partitionBy(*partition_by)
        if partition_by
        else observed.write
    )
    writer.parquet(path, compression=codec)
    return observation.get


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame backed by shared storage, with the row count and metrics observed while writing it."""

    frame: DataFrame
    rows: int
    metrics: Mapping[str, Any] = field(default_factory=dict)


def materialize(
    frame: DataFrame, codec: str | None = None, /, **metrics: Column
) -> MaterializedFrame:
    """Compute a DataFrame once and truncate its lineage by writing to shared storage, which survives executor loss."""
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    write_metrics = write_with_metrics(frame, path, None, codec, **metrics)
    return MaterializedFrame(
        spark.read.schema(frame.schema).parquet(path),
        write_metrics["rows"],
        write_metrics,
    )


def with_pushdown_barrier(frame: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column as a generator output, which blocks predicate pushdown on that column.

    Catalyst inlines a projected expression into every filter on it. If that expression references many columns, the
    number of inferred constraints also doubles for each of those columns that is later aliased.
    """
    return frame.withColumn(name, expression).withColumn(
        name, expr(f"explode(array({name}))")
    )


def literal_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and no Python worker starts."""
    rows = list(rows)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema)
    }
    return spark.createDataFrame(pa.table(column_values), to_ddl(schema))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently, so that one job's stragglers overlap with the other jobs."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
