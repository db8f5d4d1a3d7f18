"""Sums over matching lines of several fact tables, without building the matches.

If three lines of one table match four of another, their join has twelve rows,
and a popular customer or item makes that number grow with the product of both
tables. Sums over those rows need only each side's own sums: a sum over the
left lines counts once for every line on the right.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LineTotals:
    """``table`` has ``keys``, ``n_lines`` and a decimal sum per name in ``sums``."""

    table: DataFrame
    keys: tuple[str, ...]
    sums: tuple[str, ...]

    @staticmethod
    def of(lines: DataFrame, keys: dict[str, str], sums: dict[str, Column]) -> LineTotals:
        """Count ``lines`` and sum columns by ``keys`` (name in the result: column)."""
        wide = {name: F.sum(column) for name, column in sums.items()}
        table = lines.groupBy(*(F.col(column).alias(name) for name, column in keys.items())).agg(
            F.count(F.lit(1)).cast("decimal(38,0)").alias("n_lines"), *(total.cast("decimal(38,2)").alias(name) for name, total in wide.items()))
        return LineTotals(table, tuple(keys), tuple(sums))

    def by(self, *keys: str) -> LineTotals:
        """The same lines by fewer or other columns of the table."""
        return LineTotals(self.table.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in ("n_lines", *self.sums))), keys, self.sums)

    def matched_with(self, other: LineTotals) -> LineTotals:
        """Totals over all pairs of lines that agree on the keys that both have.
        NULL keys match nothing."""
        shared = [key for key in self.keys if key in other.keys]
        ours, theirs = F.col("n_lines"), F.col("other_lines")
        own = {name: (F.col(name) * theirs).cast("decimal(38,2)") for name in self.sums}
        new = {name: (F.col(name) * ours).cast("decimal(38,2)") for name in other.sums}
        keys = (*self.keys, *(key for key in other.keys if key not in shared))
        joined = self.table.join(other.table.withColumnRenamed("n_lines", "other_lines"), shared).select(
            *keys, (ours * theirs).cast("decimal(38,0)").alias("n_lines"), *(c.alias(name) for name, c in (own | new).items()))
        return LineTotals(joined, keys, (*self.sums, *other.sums))


def moments(name: str, value: str) -> dict[str, Column]:
    """What :func:`describe` needs to know about an integer column."""
    number = F.col(value).cast("bigint")
    return {f"{name}_count": F.when(number.isNotNull(), 1), f"{name}_sum": number, f"{name}_squares": number * number}


def describe(name: str) -> list[Column]:
    """Count, mean, sample deviation and their ratio from summed moments."""
    n, total, squares = (F.coalesce(F.col(f"{name}_{part}"), F.lit(0)).cast("double") for part in ("count", "sum", "squares"))
    mean = F.try_divide(total, n)
    deviation = F.when(n > 1, F.sqrt(F.greatest(squares - total * mean, F.lit(0.0)) / (n - 1)))
    return [n.cast("bigint").alias(f"{name}_count"), mean.alias(f"{name}_ave"), deviation.alias(f"{name}_stdev"),
            F.try_divide(deviation, mean).alias(f"{name}_cov")]
