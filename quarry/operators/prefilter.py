"""Cheap removal of rows that cannot find a partner in a later join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 2**24


def prefilter(rows: DataFrame, column: str, keys: DataFrame, key: str, bits: int = BITS) -> DataFrame:
    """Drop most ``rows`` whose ``column`` is not among ``keys``, before they are
    shuffled. Some such rows stay (few, while there are far fewer keys than
    ``bits``), so an exact join must follow. No row with a partner is lost.

    The keys' hashes set bits of a Bloom filter, which every task gets as a table
    of 64-bit words: at most ``bits`` / 64 rows, whatever the number of keys.
    """
    def place(name: str):
        return F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(bits))
    words = keys.filter(F.col(key).isNotNull()).select(place(key).alias("place")).groupBy(F.shiftright("place", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("_bits"))
    probed = rows.withColumn("_place", place(column)).withColumn("_word", F.shiftright("_place", 6))
    return probed.join(F.broadcast(words), "_word").filter(
        F.getbit("_bits", (F.col("_place").bitwiseAND(63)).cast("int")) == 1).select(*rows.columns)
