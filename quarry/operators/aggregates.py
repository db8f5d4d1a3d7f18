"""User-defined aggregates expressed as mergeable partials.

Spark combines built-in aggregates map-side and merges the partials after
the shuffle, so these never gather a group's rows into one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def geometric_mean(x: Column) -> Column:
    """n-th root of the product of the non-NULL values: 0 if any value is 0,
    NULL if there are none. Computed as ``exp(avg(ln x))`` and kept inside
    the group's [min, max] against rounding."""
    raw = F.exp(F.avg(F.ln(x.cast("double"))))
    lo, hi = F.min(x).cast("double"), F.max(x).cast("double")
    return (F.when(F.count(x) == 0, F.lit(None).cast("double"))
            .when(F.count_if(x == 0) > 0, F.lit(0.0))
            .otherwise(F.least(F.greatest(raw, lo), hi)))


def mergeable_average(df: DataFrame, col: str) -> DataFrame:
    """Mean of ``col`` as a typed aggregator would compute it: each
    partition reduces its rows to one (sum, count) buffer in pandas, and
    the buffers are merged by summing. Returns one row with ``mean``."""
    def partials(batches):
        total, count = 0.0, 0
        for pdf in batches:
            values = pdf[col].dropna()
            total += float(values.sum())
            count += int(values.count())
        yield pd.DataFrame({"s": [total], "n": [count]})

    buffers = df.select(col).mapInPandas(partials, "s double, n long")
    return buffers.agg((F.sum("s") / F.sum("n")).alias("mean"))
