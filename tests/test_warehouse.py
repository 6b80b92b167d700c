import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit

from farehouse import Warehouse, runtime
from farehouse.plans import audit
from farehouse.sources.files import HadoopFolder
from farehouse.sources.warehouse import ConcurrentWriteError
from tests.support import make_bronze_df, sorted_rows


def test_write_is_not_visible_until_published(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    part = warehouse.write("bronze", make_bronze_df(spark, {}, {}))
    assert Warehouse(spark, tmp_path).read("bronze").isEmpty()
    warehouse.publish(append=[part])
    assert (
        Warehouse(spark, tmp_path).read("bronze").count()
        == Warehouse(spark, tmp_path).rows("bronze")
        == 2
    )


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    writer.replace("numbers", spark.range(2))
    reader = Warehouse(spark, tmp_path)
    writer.replace("numbers", writer.read("numbers").selectExpr("id + 10 AS id"))
    assert sorted_rows(reader.read("numbers")) == [(0,), (1,)]
    assert sorted_rows(Warehouse(spark, tmp_path).read("numbers")) == [(10,), (11,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(
            "numbers", spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert Warehouse(spark, tmp_path).read("numbers").count() == 2


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.ensure("bronze")
    with pytest.raises(ConcurrentWriteError):
        second_writer.ensure("silver")


def test_write_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(TypeError, match="bronze holds"):
        Warehouse(spark, tmp_path).write(
            "bronze", make_bronze_df(spark, {}).withColumn("vendor_id", lit(1))
        )


def test_compaction_preserves_rows_and_deletes_no_files(spark, tmp_path):
    make_bronze_df(spark, {}).write.parquet(str(tmp_path / "elsewhere"))
    warehouse = Warehouse(spark, tmp_path)
    warehouse.adopt({"bronze": str(tmp_path / "elsewhere")})
    managed_part = warehouse.write("bronze", make_bronze_df(spark, {"trip_id": "own"}))
    warehouse.publish(append=[managed_part])
    files_before = set(tmp_path.rglob("*.parquet"))

    warehouse.compact("bronze")

    assert len(warehouse.parts("bronze")) == 1
    assert sorted_rows(warehouse.read("bronze").select("trip_id")) == [
        ("own",),
        ("t0000",),
    ]
    assert warehouse.unused_folders() == [warehouse.files.path(managed_part.path)]
    assert all(map(Path.exists, files_before))


def test_expire_deletes_only_current_run_parts_and_lists_those_from_previous_runs(
    spark, tmp_path
):
    make_bronze_df(spark, {}).write.parquet(str(tmp_path / "elsewhere"))
    previous_run = Warehouse(spark, tmp_path)
    previous_run.adopt({"bronze": str(tmp_path / "elsewhere")})
    previous_run.compact("bronze")
    warehouse = Warehouse(spark, tmp_path)
    written_parts = []
    start_time = datetime.now()
    for days in (2, 3, 4):
        written_parts.append(warehouse.write("bronze", warehouse.read("bronze")))
        warehouse.publish(replace=written_parts[-1:], at=start_time + timedelta(days))
    unpublished_part, (previous_part,) = warehouse.write(
        "bronze", make_bronze_df(spark, {})
    ), previous_run.parts("bronze")

    for _ in range(2):
        assert warehouse.expire(timedelta(days=6), start_time + timedelta(10)) == [
            warehouse.files.path(previous_part.path)
        ]
        parts_exist = [
            (tmp_path / part.path).exists()
            for part in (previous_part, *written_parts, unpublished_part)
        ]
        assert (
            parts_exist == [True, False, True, True, True]
            and (tmp_path / "elsewhere").exists()
        )
    assert Warehouse(spark, tmp_path, warehouse.version - 1).read("bronze").count() == 1


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    path, *_ = runtime.materialize(spark.range(3)).frame.inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = HadoopFolder(
        spark, runtime.create_scratch_folder(spark, "outside")
    )
    with runtime.scratch_scope():
        (scoped_folder,) = runtime.run_concurrently(
            spark,
            [
                lambda: HadoopFolder(
                    spark, runtime.create_scratch_folder(spark, "inside")
                )
            ],
        )
        assert scoped_folder.exists("")
    assert unscoped_folder.exists("") and not scoped_folder.exists("")


def test_completed_write_is_reused_only_if_its_folder_exists(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    first_part = warehouse.write("numbers", spark.range(2), "key")
    assert warehouse.write("numbers", spark.range(2), "key") == first_part
    shutil.rmtree(tmp_path / first_part.path)
    assert (
        warehouse.read_parts(
            "numbers", [warehouse.write("numbers", spark.range(2), "key")]
        ).count()
        == 2
    )


def test_run_log_is_compacted_without_losing_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    batch_ids = range(audit.MAX_LOG_PARTS + 2)
    for batch_id in batch_ids:
        audit.commit_stage(
            warehouse, "bronze", batch_id, 0, finished_batches=[batch_id]
        )
    assert len(warehouse.parts("run_log")) == 2
    assert sorted(sorted_rows(warehouse.read("run_log").select("batch_id"))) == [
        (batch_id,) for batch_id in batch_ids
    ]
