"""Command-line interface: ``python -m farehouse <command> ...``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.audit import get_run_history
from farehouse.plans.corrections import apply_corrections
from farehouse.plans.gold import rebuild_star
from farehouse.plans.load import DATA_TABLES, run_load
from farehouse.plans.serving import publish_star
from farehouse.plans.silver import deduplicate_silver, replay_rejects
from farehouse.quality.deliveries import build_file_report
from farehouse.queries import all_jobs
from farehouse.reports.dashboard import (
    build_chart_datasets,
    compute_kpis,
    with_formatted_kpis,
)
from farehouse.schema import INPUT_TABLES, to_ddl
from farehouse.session import create_session
from farehouse.sources.database import Database
from farehouse.sources.export import export_csv
from farehouse.sources.warehouse import Warehouse
from farehouse.star import Star
from farehouse.streaming.loads import follow_folder

MAX_DISPLAY_ROWS = 100

ARGUMENTS = {
    "source": {"help": "the folder of delivered CSV files"},
    "warehouse": {"help": "the warehouse's folder"},
    "writes": {"help": "Parquet data in the layout of trip_rewrites"},
    "folder": {"help": "a folder that does not exist yet"},
    "table": {"help": "a table of the warehouse"},
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "help": "a function in farehouse.queries, such as quality.refund_matching"
    },
    "data_dir": {"help": "the folder of input tables"},
    "--on-error": {
        "choices": ["quarantine", "refuse", "fail"],
        "default": "quarantine",
        "help": "what an invalid row does",
    },
    "--incremental": {
        "action": "store_true",
        "help": "read only changed files, and extend the star",
    },
    "--time-formats": {
        "nargs": "+",
        "default": (),
        "help": "patterns to accept besides ISO, such as 'M/d/yyyy H:mm'",
    },
    "--skip-hidden": {
        "action": "store_true",
        "help": "take names that start with . or _ for uploads in progress",
    },
    "--retention-days": {
        "type": float,
        "default": 30,
        "help": "how long replaced tables must stay readable",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
}


def load(spark: SparkSession, source: str, warehouse: str, **options) -> DataFrame:
    """Load new data from a folder of CSV files, resume interrupted batches and rebuild the star schema."""
    return run_load(spark, source, warehouse, **options).count_rows(DATA_TABLES)


def follow(
    spark: SparkSession, source: str, warehouse: str, every: str | None, **options
) -> None:
    """Stream newly arrived CSV files into bronze, silver and the star schema."""
    follow_folder(
        Warehouse(spark, warehouse), source, every, to_star=True, **options
    ).awaitTermination()


def check(spark: SparkSession, source: str) -> DataFrame:
    """Report the data quality of each source file without loading it."""
    return build_file_report(spark, source).orderBy("file_path")


def _open_existing_warehouse(spark: SparkSession, location: str) -> Warehouse:
    warehouse = Warehouse(spark, location)
    if not warehouse.version:
        raise SystemExit(f"There is no warehouse at {location}")
    return warehouse


def rebuild(spark: SparkSession, warehouse: str) -> None:
    """Rebuild the star schema from silver."""
    rebuild_star(_open_existing_warehouse(spark, warehouse))


def correct(spark: SparkSession, warehouse: str, writes: str) -> DataFrame:
    """Apply full-row corrections to silver and the star schema."""
    corrections_df = spark.read.schema(to_ddl(INPUT_TABLES["trip_rewrites"])).parquet(
        writes
    )
    return apply_corrections(_open_existing_warehouse(spark, warehouse), corrections_df)


def recover(spark: SparkSession, warehouse: str) -> DataFrame:
    """Reprocess quarantined rows and move those that pass validation to silver."""
    return (
        replay_rejects(_open_existing_warehouse(spark, warehouse))
        .groupBy("recovered")
        .count()
    )


def deduplicate(spark: SparkSession, warehouse: str) -> None:
    """Remove duplicate trips from silver."""
    deduplicate_silver(_open_existing_warehouse(spark, warehouse))


def compact(spark: SparkSession, warehouse: str, table: str) -> None:
    """Compact a table's small appends or imported data into well-sized files, partitioned by month if applicable."""
    _open_existing_warehouse(spark, warehouse).compact(table)


def expired(spark: SparkSession, warehouse: str, retention_days: float) -> None:
    """List folders that are safe to delete because only table versions past the retention period use them."""
    for folder in _open_existing_warehouse(spark, warehouse).expire(
        timedelta(days=retention_days)
    ):
        print(folder)


def history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Show what each run read, staged, rejected and stored."""
    return get_run_history(_open_existing_warehouse(spark, warehouse)).orderBy(
        "batch_id"
    )


def dashboard(spark: SparkSession, warehouse: str) -> None:
    """Print the KPIs and all chart data (at most 122 points) as one JSON object."""
    star = Star.published(_open_existing_warehouse(spark, warehouse))
    summary = json.loads(with_formatted_kpis(compute_kpis(star)).first().kpis_json)
    points = (
        build_chart_datasets(star)
        .orderBy("report", "metric", "label_order")
        .toJSON()
        .collect()
    )
    print(
        json.dumps(
            {"summary": summary, "charts": [json.loads(point) for point in points]}
        )
    )


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables."""
    opened_warehouse = _open_existing_warehouse(spark, warehouse)
    for table in opened_warehouse.tables():
        opened_warehouse.read(table).createOrReplaceTempView(table)
    return spark.sql(statement)


def export(spark: SparkSession, warehouse: str, folder: str) -> None:
    """Export silver as CSV files in the source file format."""
    export_csv(_open_existing_warehouse(spark, warehouse).read("silver"), folder)


def publish(spark: SparkSession, warehouse: str) -> DataFrame:
    """Overwrite the star schema tables in the database configured by spark.farehouse.jdbc.url."""
    return publish_star(
        _open_existing_warehouse(spark, warehouse), Database.from_session(spark)
    )


def jobs(spark: SparkSession) -> None:
    """List the built-in jobs and their descriptions."""
    for name, job_fn in all_jobs().items():
        print(f"{name}: {job_fn.__doc__}")


def job(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in job on a folder of input tables."""
    if not (job_fn := all_jobs().get(name)):
        raise SystemExit(f"There is no job {name}; the command 'jobs' lists them")
    return job_fn(spark, data_dir)


COMMANDS = {
    load: [
        "source",
        "warehouse",
        "--on-error",
        "--incremental",
        "--time-formats",
        "--skip-hidden",
    ],
    follow: [
        "source",
        "warehouse",
        "--every",
        "--on-error",
        "--time-formats",
        "--skip-hidden",
    ],
    check: ["source"],
    rebuild: ["warehouse"],
    correct: ["warehouse", "writes"],
    recover: ["warehouse"],
    deduplicate: ["warehouse"],
    compact: ["warehouse", "table"],
    expired: ["warehouse", "--retention-days"],
    history: ["warehouse"],
    dashboard: ["warehouse"],
    sql: ["warehouse", "statement"],
    export: ["warehouse", "folder"],
    publish: ["warehouse"],
    jobs: [],
    job: ["name", "data_dir"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="farehouse", description="A taxi-trip warehouse on Apache Spark."
    )
    parser.add_argument(
        "--output",
        help=f"a new Parquet folder for the result; else {MAX_DISPLAY_ROWS} rows are shown",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])

    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    command = args.pop("command")
    output_path = args.pop("output")
    spark_conf = {
        key: value
        for key, _, value in (entry.partition("=") for entry in args.pop("conf"))
    }
    result = command(
        SparkSession.getActiveSession() or create_session(settings=spark_conf), **args
    )
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
