"""Utilities for joining a large, skewed table to a lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tickloom.functions.numbers import bitmap_word_agg, word_and_bit

BROADCAST_BYTES = 32 << 20
SALTS = 32
# About half a million 64-bit words, which caps the broadcast size in bitmap_split().
_BITMAP_BITS = 1 << 25


def partition_salt(num_salts: int) -> Column:
    """Return a salt below ``num_salts`` that spreads even duplicates and is stable on task retry."""
    return F.pmod(F.spark_partition_id(), F.lit(num_salts))


def explode_salts(num_salts: int) -> Column:
    """Replicate each row once per salt value to match the salted side of a join."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))


class Lookup:
    """The smaller side of a join, with its size estimated once.

    It is broadcast if it fits in ``max_bytes``. Otherwise a salted shuffle join spreads the other
    side's hot keys across tasks, and inner and semi joins prefilter most non-matching rows.
    Estimating the size evaluates ``rows``; materialise it first if that is expensive.
    """

    def __init__(self, rows: DataFrame, max_bytes: int = BROADCAST_BYTES):
        self.rows = rows
        self.count, size_bytes = rows.agg(
            F.count("*"), F.sum(_estimate_row_bytes(rows))
        ).first()
        self._fits = (size_bytes or 0) <= max_bytes

    def join(self, other: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
        """Return ``other.join(lookup, on, how)`` for an inner, left, semi or anti join."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"unsupported kind of join: {how}")
        if self._fits:
            return other.join(F.broadcast(self.rows), on, how)
        if how in ("inner", "left_semi"):
            other = bitmap_filter(other, self.rows.select(*on))
        replicated = self.rows.withColumn("_salt", explode_salts(SALTS)).hint("merge")
        salted = other.withColumn("_salt", partition_salt(SALTS))
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def bitmap_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the ``rows`` that match ``keys`` without shuffling them. False positives are possible."""
    return bitmap_split(rows, keys)[0]


def bitmap_split(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``keys``.

    Keys are hashed into a fixed-size broadcast bitmap (a single-hash Bloom filter). More keys
    only raise the false positive rate, which is about 3% at a million keys.
    """
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        raise TypeError(
            f"{keys.columns} must have the same types on both sides to hash alike"
        )
    word, bit = word_and_bit(F.pmod(F.xxhash64(*keys.columns), F.lit(_BITMAP_BITS)))
    bitmap = keys.groupBy(word.alias("_word")).agg(bitmap_word_agg(bit).alias("_bits"))
    hashed = rows.select(
        F.struct("*").alias("_row"), word.alias("_word"), bit.alias("_bit")
    )
    joined = hashed.join(F.broadcast(bitmap), "_word", "left")
    may_match = (F.getbit("_bits", "_bit") == 1).eqNullSafe(True)
    return joined.filter(may_match).select("_row.*"), joined.filter(~may_match).select(
        "_row.*"
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size_bytes = F.lit(16 * (len(rows.columns) + 1)).cast("bigint")
    for field in rows.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size_bytes
