"""Helpers to start streaming queries that write to a warehouse and to replay stored tables through them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from farehouse.runtime import (
    KEY_CODEC,
    literal_table,
    create_scratch_folder,
    scratch_scope,
)
from farehouse.session import get_parallelism
from farehouse.sources.files import HadoopFolder
from farehouse.sources.landing import NO_FILE_AGE_LIMIT_OPTIONS
from farehouse.sources.warehouse import Warehouse

# State without a watermark grows without bound, so it is kept on disk rather than on the executors' heaps.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session, for streams started inside the block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its batch ID, resuming from the checkpoint for ``name``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running. Otherwise it processes all available
    data and stops.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.files.path(f"_streams/{name}"))
        .foreachBatch(scratch_scope()(process_batch))
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with _with_default_conf(
        spark,
        _ROCKSDB_STATE_STORE_CONF
        | {"spark.sql.shuffle.partitions": str(get_parallelism(spark))},
    ):
        return triggered_writer.start()


@scratch_scope()
def replay(
    table: DataFrame, follow: Callable[[DataFrame], StreamingQuery], drops: int = 2
) -> None:
    """Backfill a streaming job from a stored table.

    All rows are split into ``drops`` batches in no particular order; duplicate rows can land in different batches.
    The job is started for each batch and stops after it, so every run but the first resumes from a checkpoint.
    """
    spark = table.sparkSession
    staging_dir = HadoopFolder(spark, f"{create_scratch_folder(spark, 'drops')}/rows")
    source_dir = HadoopFolder(spark, create_scratch_folder(spark, "feed"))
    batched_df = table.withColumn(
        "drop", expr(f"pmod(hash(monotonically_increasing_id()), {drops})")
    )
    batched_df.write.partitionBy("drop").parquet(
        staging_dir.folder, compression=KEY_CODEC
    )
    for batch_index in range(drops):
        if staging_dir.exists(f"drop={batch_index}"):
            source_dir.move_in(
                staging_dir.path(f"drop={batch_index}"), str(batch_index)
            )
        else:
            literal_table(spark, dict(table.dtypes)).write.parquet(
                source_dir.path(str(batch_index))
            )
        stream_df = (
            spark.readStream.schema(table.schema)
            .options(recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS)
            .parquet(source_dir.folder)
        )
        follow(stream_df).awaitTermination()
