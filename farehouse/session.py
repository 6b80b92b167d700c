"""SparkSession creation and the tuning settings that control how work is distributed."""

from pyspark.sql import SparkSession

CONFIG_PREFIX = "spark.farehouse."

# Thresholds that select between equivalent execution strategies. They affect performance only, never results.
DEFAULT_LIMITS = {
    # A key with more rows than this is treated as skewed and split across several tasks.
    "hotKeyRows": 50_000,
    # A table with a known row count at or below this is broadcast instead of shuffled.
    "broadcastRows": 250_000,
    # Maximum number of graph edges that a task merges at a time.
    "taskEdges": 500_000,
    # A group with more distinct candidates than this is searched in tiles or through joins instead of row by row.
    "directCandidates": 32,
    # Joins continue until a tiled comparison of the rest of a group needs at most this many pairs per row.
    "directPairs": 250_000,
}


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's ``spark.farehouse.<name>`` setting, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(CONFIG_PREFIX + name, str(DEFAULT_LIMITS[name])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the target tasks per stage: the shuffle partition count if set, otherwise the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("farehouse").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Capturing a Python call site for every column expression makes wide plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # The JVM does not JIT-compile methods above this size, so Spark should generate smaller ones instead.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            # A load generates several hundred classes, and every run or micro-batch needs the same ones again. They
            # are only reused if the codegen cache holds them all and sessions share a class loader.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            # The web UI is disabled, so skip rendering the formatted plan after every stage.
            "spark.sql.ui.explainMode": "simple",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
