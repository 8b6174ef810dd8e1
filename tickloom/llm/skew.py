"""Salted joins of per-key aggregates back onto rows with skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import get_parallelism


class Salting:
    """Distributes each key's rows across tasks using a salt hashed from ``salt_cols``.

    The aggregation collects the salts that occur for each key, and its result is replicated only
    for those salts. Hot keys are spread over all tasks without inflating the long tail of rare keys.
    """

    def __init__(self, spark: SparkSession, *salt_cols: str):
        self._salt = F.pmod(F.xxhash64(*salt_cols), F.lit(get_parallelism(spark))).cast(
            "int"
        )

    def salts(self) -> Column:
        """Return the ``salts`` expression, which must be among the aggregates passed to ``join``."""
        return F.collect_set(self._salt).alias("salts")

    def join(
        self, df: DataFrame, aggregates: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Run ``df.join(aggregates, join_key, how)`` with salting. Supports inner and left joins."""
        replicated = aggregates.withColumn("_salt", F.explode("salts")).drop("salts")
        return (
            df.withColumn("_salt", self._salt)
            .join(replicated, [join_key, "_salt"], how)
            .drop("_salt")
        )
