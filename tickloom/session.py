"""Spark session creation and parallelism helpers.

Query results do not depend on the session time zone or any other configuration set here.
"""

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tickloom


def create_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` to inherit it from ``spark-submit``."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(conf or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return _tune_local(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def _tune_local(spark: SparkSession) -> SparkSession:
    """Apply local-mode defaults without overriding explicit settings."""
    if is_local(spark):
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            # Loading the ICU case mappings delays the first upper() call in each JVM by seconds.
            "spark.sql.icu.caseMappings.enabled": "false",
        }
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilise the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(tickloom)
