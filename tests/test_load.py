"""End-to-end tests of the CSV to star schema load, using synthetic trips with hand-computed expected results."""

import json
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pytest

from farehouse import Star, Warehouse, cli, run_load
from farehouse.plans import gold
from farehouse.plans.audit import get_run_history
from farehouse.plans.bronze import ingest_folder
from farehouse.plans.silver import (
    InvalidRowsError,
    get_pending_batches,
    promote_pending,
    promote_staging,
    replay_rejects,
)
from farehouse.quality.deliveries import build_file_report
from farehouse.reports import dashboard
from farehouse.schema import GOLD_TABLES, TRIP_COLUMNS
from farehouse.sources.export import export_csv, read_export
from farehouse.sources.landing import open_delivery, read_text
from tests.support import (
    HEADER,
    assert_rows_equal,
    csv_line,
    get_plan_leaves,
    sorted_rows,
    make_trips_df,
    write_csv,
)

# Covers three copies of one trip, trips with identical timestamps, unknown codes, missing values, and a refund.
CSV_LINES = """\
1,2024-01-01 00:10:00,2024-01-01 00:20:00,1,1.0,-73.98,40.75,1,N,-73.97,40.76,1,10.0,0.5,0.5,2.0,0.0,0.3,13.3
1,2024-01-01 00:10:00,2024-01-01 00:20:00,1,1.0,-73.98,40.75,1,N,-73.97,40.76,1,10.0,0.5,0.5,2.0,0.0,0.3,13.3
1,2024-01-01 00:10:00,2024-01-01 00:20:00,1,1.00,-73.98,40.75,1,N,-73.97,40.76,1,10,0.5,0.5,2.0,0.0,0.3,13.30
2,2024-01-01 00:10:00,2024-01-01 00:20:00,2,2.0,-73.99,40.73,1,N,-73.97,40.76,2,20.0,0.5,0.5,0.0,0.0,0.3,21.3
1,2024-01-07 23:50:00,2024-01-08 00:10:00,1,5.0,-73.98,40.75,1,Y,-73.95,40.80,1,30.0,0.5,0.5,5.0,0.0,0.3,36.3
1,2024-01-07 23:50:00,2024-01-08 00:10:00,3,1.0,-73.99,40.73,1,N,-73.97,40.76,2,8.0,0.5,0.5,0.0,0.0,0.3,9.3
2,2024-03-10 02:30:00,2024-03-10 02:31:00,0,0.0,0.0,0.0,99,N,0.0,0.0,7,3.0,0.5,0.5,0.0,0.0,0.3,4.3
2,2024-02-29 12:00:00,2024-02-29 12:40:00,1,12.5,-73.78,40.64,2,,,,1,52.0,0.5,0.5,NA,0.0,0.3,53.3
1,2023-12-31 23:55:00,2024-01-01 00:05:00,1,1.0,-73.98,40.75,1,N,-73.97,40.76,4,-5.0,-0.5,-0.5,0.0,0.0,-0.3,-6.3
""".splitlines()


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in coming").mkdir()
    return tmp_path / "in coming"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("deliveries")
    write_csv(source_dir / "a.csv", *CSV_LINES[:5])
    reordered_lines = [
        ",".join(["note", *reversed(line.split(","))])
        for line in (HEADER, *CSV_LINES[5:])
    ]
    write_csv(source_dir / "b.csv", *reordered_lines[1:], header=reordered_lines[0])
    for ignored_path in (
        "notes.txt",
        "c.CSV",
        "old/d.csv",
        "year=2024/e.csv",
        "old/_f.csv",
    ):
        write_csv(source_dir / ignored_path, csv_line(vendor_id=9))
    return run_load(spark, source_dir, tmp_path_factory.mktemp("warehouse"))


def test_table_row_counts(loaded):
    assert [
        loaded.rows(table) for table in ("bronze", "staging", "rejects", "silver")
    ] == [9, 9, 0, 7]
    assert all(part.path.startswith("bronze/") for part in loaded.parts("bronze"))
    assert [loaded.rows(table) for table in GOLD_TABLES] == [7, 5, 4, 5, 3, 4, 4, 4]
    assert_rows_equal(
        loaded.read("run_log").select("batch_id", "stage"),
        [(1, "bronze"), (1, "silver"), (1, "gold")],
    )


def test_hourly_report(loaded):
    expected = [
        (0, 2, 1.5, 2.0, 1.0),
        (2, 1, 0.0, 0.0, 0.0),
        (12, 1, 12.5, 0.0, None),
        (23, 3, 7 / 3, 5.0, 5 / 3),
    ]
    assert_rows_equal(dashboard.hourly_stats(Star.published(loaded)), expected)


def test_payment_report(loaded):
    shares_df = dashboard.with_revenue_share(
        dashboard.revenue_by_payment(Star.published(loaded))
    )
    assert_rows_equal(
        shares_df,
        [
            ("Cash", 30.6, 30.6 / 133.5),
            ("Credit card", 102.9, 102.9 / 133.5),
            ("Dispute", -6.3, None),
        ],
    )


def test_distance_report(loaded):
    bands_df = dashboard.distance_bands(Star.published(loaded))
    assert_rows_equal(
        bands_df.selectExpr(
            "band_order", "trip_count", "avg_total_amount", "round(std_total_amount, 4)"
        ),
        [
            (1, 3, 16.3 / 3, 10.3563),
            (2, 1, 21.3, None),
            (3, 1, 36.3, None),
            (4, 0, None, None),
            (5, 1, 53.3, None),
        ],
    )


def test_cli_prints_dashboard_and_runs_sql(loaded, capsys):
    cli.main(["dashboard", loaded.files.folder])
    summary = json.loads(capsys.readouterr().out)["summary"]
    assert summary == {
        "total_trips": "7",
        "total_revenue": "$131.50",
        "avg_distance": "4.10 miles",
    }
    query = "SELECT max(rate_code_desc) FROM fact_table JOIN rate_code_dim USING (rate_code_dim_id)"
    cli.main(["sql", loaded.files.folder, query])
    assert "Standard rate" in capsys.readouterr().out


def test_export_round_trip_preserves_trips(loaded, warehouse, tmp_path):
    cli.main(["export", loaded.files.folder, str(tmp_path / "export")])
    ingest_folder(warehouse, tmp_path / "export")
    promote_staging(warehouse)
    reloaded, original = (
        sorted_rows(wh.read("silver").select(*TRIP_COLUMNS))
        for wh in (warehouse, loaded)
    )
    assert reloaded == original


def test_export_preserves_flags_that_need_quoting(spark, tmp_path):
    flags = [
        "two\nlines",
        "a\r\nb",
        "end\r",
        '"',
        '""',
        ",",
        " \t",
        "\\",
        "\N{BYTE ORDER MARK}",
    ]
    export_csv(
        make_trips_df(spark, *({"store_and_fwd_flag": flag} for flag in flags)),
        str(tmp_path / "export"),
    )
    exported_df = read_export(spark, str(tmp_path / "export"))
    assert_rows_equal(
        exported_df.select("store_and_fwd_flag"), [(flag,) for flag in flags]
    )


def test_incremental_runs_append_only_new_records(source, warehouse):
    iso_timestamp_line = CSV_LINES[0].replace("01 00:10", "01T00:10")
    for lines in (
        [CSV_LINES[0], 'un"closed'],
        [*CSV_LINES[:3], 'un"closed'],
        [*CSV_LINES, iso_timestamp_line],
    ):
        write_csv(source / "trips.csv", *lines)
        promote_pending(warehouse, run_id=ingest_folder(warehouse, source))
    history_df = get_run_history(warehouse).select(
        "batch_id", "records_read", "staged", "silver_added"
    )
    assert_rows_equal(history_df, [(1, 1, 1, 1), (2, 3, 0, 0), (3, 10, 7, 6)])
    assert_rows_equal(
        warehouse.read("malformed_lines"), [("trips.csv", 'un"closed', 1, 1)]
    )


def test_well_formed_delivery_does_not_read_quarantine_table(source, warehouse):
    for name in ("a.csv", "b.csv"):
        write_csv(source / name, 'un"closed')
        ingest_folder(warehouse, source, changed_only=True)
    quarantined_df = warehouse.read("malformed_lines")
    assert_rows_equal(
        quarantined_df.select("file_name", "batch_id"), [("a.csv", 1), ("b.csv", 2)]
    )
    # Corrupt the quarantine files so that reading any of them fails the load.
    for uri in quarantined_df.inputFiles():
        Path(unquote(uri).removeprefix("file:")).write_bytes(b"not Parquet")
    write_csv(source / "c.csv", csv_line())
    ingest_folder(warehouse, source, changed_only=True)
    assert (warehouse.rows("bronze"), warehouse.rows("malformed_lines")) == (1, 2)


def test_changed_only_reads_new_and_modified_files(source, warehouse):
    write_csv(source / "kept.csv", *CSV_LINES)
    write_csv(source / "edited é+1.csv", csv_line(vendor_id=7))
    ingest_folder(warehouse, source, changed_only=True)
    write_csv(source / "edited é+1.csv", csv_line(vendor_id=7), csv_line(vendor_id=8))
    for _ in range(2):
        ingest_folder(warehouse, source, changed_only=True)
    history_df = get_run_history(warehouse).select("batch_id", "records_read", "staged")
    assert_rows_equal(history_df, [(1, 10, 10), (2, 2, 1), (3, 0, 0)])


def test_file_name_filter_prunes_files_from_scan(spark, source):
    for name in ("a.csv", "b.csv", "old/a.csv"):
        write_csv(source / name, csv_line())
    text_df = read_text(spark, source).filter("encoded_name IN ('a.csv', 'c.csv')")
    (source / "b.csv").unlink()
    (source / "old" / "a.csv").unlink()
    assert len(text_df.collect()) == 2


def test_small_delivery_is_deduplicated_against_long_history(tmp_path, warehouse):
    repeated_lines = [
        csv_line(),
        csv_line(pickup_datetime="NA"),
        csv_line(pickup_datetime="soon"),
    ]
    historical_lines = [
        csv_line(pickup_datetime=f"{year}-01-01 00:00:00") for year in range(1900, 2000)
    ]
    reformatted_lines = [
        csv_line(pickup_datetime=""),
        csv_line(pickup_datetime="1950-01-01T00:00:00"),
    ]
    for name, lines in {
        "first": repeated_lines + historical_lines,
        "second": [*repeated_lines, *reformatted_lines, csv_line(vendor_id=2)],
    }.items():
        write_csv(tmp_path / name / "trips.csv", *lines)
        ingest_folder(warehouse, tmp_path / name)
        promotion = promote_staging(warehouse)
    assert (promotion.rows_read, promotion.rejected, promotion.added) == (2, 0, 1)


def test_invalid_row_policies_fail_refuse_and_quarantine(source, warehouse):
    invalid_lines = [
        csv_line(passenger_count=""),
        csv_line(passenger_count=1.5, pickup_datetime="soon"),
        csv_line(fare_amount="$9"),
    ]
    write_csv(source / "trips.csv", csv_line(), *invalid_lines)
    ingest_folder(warehouse, source)

    with pytest.raises(InvalidRowsError, match="{1: 3}"):
        promote_pending(warehouse, "fail")
    assert promote_pending(warehouse, "refuse").added == 0
    assert get_pending_batches(warehouse) == {1: 4}

    assert promote_pending(warehouse).added == 1
    expected_errors = [
        (["fare_amount"],),
        (["passenger_count"],),
        (["pickup_datetime", "passenger_count"],),
    ]
    assert_rows_equal(warehouse.read("rejects").select("errors"), expected_errors)
    rerun = promote_staging(warehouse)
    assert (rerun.rejected, rerun.added, get_pending_batches(warehouse)) == (0, 0, {})

    replay_rejects(warehouse)
    assert (warehouse.rows("rejects"), warehouse.rows("silver")) == (2, 2)


def test_load_parses_custom_timestamp_formats(source, warehouse):
    pickup_times = [
        "3/10/2024 2:30",
        "2024-03-10 02:30:00",
        " 05.11.2023 ",
        "2/30/2024 1:00",
        "NA",
    ]
    write_csv(
        source / "trips.csv",
        *(csv_line(pickup_datetime=pickup_time) for pickup_time in pickup_times),
    )
    cli.main(
        [
            "load",
            str(source),
            warehouse.files.folder,
            "--time-formats",
            "M/d/yyyy H:mm",
            "dd.MM.yyyy",
        ]
    )
    reopened = Warehouse(warehouse.spark, warehouse.files.folder)
    expected = [(datetime(2024, 3, 10, 2, 30),), (datetime(2023, 11, 5),), (None,)]
    assert_rows_equal(reopened.read("silver").select("pickup_datetime"), expected)
    assert_rows_equal(
        reopened.read("rejects").select("pickup_datetime"), [("2/30/2024 1:00",)]
    )


@pytest.mark.parametrize("failing_table", ["bronze", "silver", "trip_distance_dim"])
def test_rerun_recovers_from_failure_at_any_stage(
    spark, source, tmp_path, monkeypatch, loaded, failing_table
):
    write_csv(source / "trips.csv", *CSV_LINES, csv_line(vendor_id="two"))
    original_write = Warehouse.write

    def write_then_fail(self, table, frame, *args, **kwargs):
        if table == failing_table and str(tmp_path) in self.files.folder:
            original_write(self, table, frame)
            raise ConnectionError("made-up outage")
        return original_write(self, table, frame, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "write", write_then_fail)
        run_load(spark, source, tmp_path / "warehouse")
    assert Warehouse(spark, tmp_path / "warehouse").rows("fact_table") == 0

    recovered = run_load(spark, source, tmp_path / "warehouse")
    assert (recovered.rows("bronze"), recovered.rows("rejects")) == (10, 1)
    assert_rows_equal(
        recovered.count_rows(["silver", *GOLD_TABLES]),
        loaded.count_rows(["silver", *GOLD_TABLES]),
    )
    assert len(recovered.files.names("fact_table")) == 1


def test_interrupted_rebuild_output_is_not_reused_after_silver_changes(
    source, warehouse
):
    for vendor_id in (1, 2):
        write_csv(source / f"{vendor_id}.csv", csv_line(vendor_id=vendor_id))
        ingest_folder(warehouse, source)
        promote_staging(warehouse)
        (fact,) = gold.write_star(warehouse, ["fact_table"])
        assert fact.rows == vendor_id


def test_multi_split_file_skips_only_first_line_as_header(spark, source, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    lines = [HEADER, *[csv_line()] * 100, HEADER, csv_line(vendor_id=2)]
    (source / "large.csv").write_bytes(
        ("\N{BYTE ORDER MARK}" + "\r\n".join([HEADER, *lines])).encode()
    )
    warehouse = Warehouse(session, tmp_path / "warehouse")
    ingest_folder(warehouse, source)
    bronze_df = warehouse.read("bronze")
    assert_rows_equal(
        bronze_df.groupBy("vendor_id", "total_amount").count(),
        [("1", "13.3", 100), ("2", "13.3", 1), ("VendorID", "total_amount", 2)],
    )
    assert bronze_df.select("trip_id").distinct().count() == 103


@pytest.mark.parametrize("changed_only", [False, True])
def test_loads_and_reports_files_with_unusual_names_and_line_endings(
    spark, source, warehouse, changed_only
):
    line_endings = {
        "a.csv": "\r",
        "_b.csv": "\n",
        ".c é[1].csv": "\r\n",
        "9:00.csv": "\n",
        "_9:0.csv": "\r",
        ".csv": "\n",
    }
    for vendor_id, (name, newline) in enumerate(line_endings.items()):
        (source / name).write_bytes(
            newline.join([HEADER, csv_line(vendor_id=vendor_id), 'x"', ""]).encode()
        )
    ingest_folder(warehouse, source, changed_only=changed_only)
    assert_rows_equal(
        warehouse.read("bronze").select("vendor_id", "total_amount"),
        [(str(n), "13.3") for n in range(6)],
    )
    assert_rows_equal(
        warehouse.read("malformed_lines").select("file_name"),
        [(name,) for name in line_endings],
    )
    report_df = build_file_report(spark, source).select(
        "file_path", "record_count", "malformed_count"
    )
    assert_rows_equal(report_df, [(name, 1, 1) for name in line_endings])
    assert {path.name for path in source.iterdir()} == line_endings.keys()


def test_skip_hidden_ignores_in_progress_uploads(source, warehouse):
    for vendor_id, name in enumerate(["a.csv", "_b.csv", ".c.csv"]):
        write_csv(source / name, csv_line(vendor_id=vendor_id))
    ingest_folder(warehouse, source, skip_hidden=True)
    assert warehouse.rows("bronze") == 1


def test_archived_rows_are_not_reingested_when_many_files_change(source, warehouse):
    write_csv(source / "old.csv", csv_line(vendor_id=-1))
    ingest_folder(warehouse, source, changed_only=True)
    warehouse.truncate("bronze")
    for i in range(60):
        write_csv(source / f"{'_' * (i % 2)}{i}.csv", csv_line(vendor_id=i))
    ingest_folder(warehouse, source, changed_only=True)
    assert_rows_equal(
        warehouse.read("staging").select("vendor_id"), [(str(i),) for i in range(60)]
    )


def test_line_ids_are_stable_after_cache_eviction(spark, source):
    for name in "abc":
        write_csv(source / f"{name}.csv", *CSV_LINES)
    with open_delivery(read_text(spark, source)) as delivery:
        original_rows = sorted_rows(delivery.records("line_id"))
        (cached_relation,) = (
            leaf
            for leaf in get_plan_leaves(delivery.body)
            if leaf.nodeName() == "InMemoryRelation"
        )
        cached_relation.cacheBuilder().cachedColumnBuffers().unpersist(True)
        assert sorted_rows(delivery.records("line_id")) == original_rows
    assert len(original_rows) == 27


def test_file_report_uses_on_disk_file_names(spark, source):
    write_csv(
        source / "a b+c%20é.csv",
        csv_line(),
        "1,2",
        "",
        'x"',
        header=HEADER.replace("extra", "Extra"),
    )
    write_csv(source / "old" / "b.csv", csv_line())
    expected = [
        ("a b+c%20é.csv", True, ["extra"], ["Extra"], 2, 1, 1, 1),
        ("old/b.csv", False, *[None] * 6),
    ]
    assert_rows_equal(build_file_report(spark, source), expected)
