"""Predefined jobs with the signature ``job(spark, data_dir) -> DataFrame``, run on a directory of input tables.

Input tables are defined in ``schema.INPUT_TABLES`` and are never modified. Jobs that write tables use a scratch
warehouse under ``spark.checkpoint.dir`` and return the data read back from it.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "landing",
    "records",
    "loads",
    "star",
    "dashboard",
    "analysis",
    "quality",
    "streams",
    "models",
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs keyed by qualified name, such as ``quality.refund_matching``."""
    modules = {
        topic: importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS
    }
    return {
        f"{topic}.{name}": job
        for topic, module in modules.items()
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and job.__annotations__["return"] is DataFrame
    }
