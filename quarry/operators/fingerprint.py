"""Order-free checksum of a table, to detect a changed answer.

Each row becomes the comma-joined text of its non-NULL values (so
``(a, NULL)`` and ``(NULL, a)`` hash alike), hashed with CRC-32 and summed
as a 64-bit integer. The sum is computed with partial aggregation, so the
result does not depend on row order or partitioning, and an exact repeat
adds its hash again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame) -> Column:
    text = F.concat_ws(",", *[F.col(f"`{c}`").cast("string") for c in df.columns])
    return F.crc32(text.cast("binary"))


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``fingerprint`` (NULL for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.sum(row_hash(df)).cast("bigint").alias("fingerprint"))
