"""Typed rows from delimited text lines, with a quarantine for bad lines.

Flat-file exports arrive as one string per line. Parsing is a projection of
built-in string functions (``split`` with a negative limit keeps empty
fields, ``trim``, ``rlike`` and ``try_cast``), so it runs inside generated
code on every executor with no Python in the row path. Each line yields
either one typed row or one quarantine row carrying its file, line number
and the first reason it failed; none is dropped silently.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+$"
_MONEY = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"


@dataclass(frozen=True)
class Field:
    name: str
    type: str          # "bigint", "int" or "decimal(p,s)"
    required: bool = False

    def pattern(self) -> str:
        return _MONEY if self.type.startswith("decimal") else _WHOLE


# The 24 web-return fields of the flat-file export, in file order.
WEB_RETURN_FIELDS = [
    Field("wr_returned_date_sk", "bigint"),
    Field("wr_returned_time_sk", "bigint"),
    Field("wr_item_sk", "bigint", required=True),
    Field("wr_refunded_customer_sk", "bigint"),
    Field("wr_refunded_cdemo_sk", "bigint"),
    Field("wr_refunded_hdemo_sk", "bigint"),
    Field("wr_refunded_addr_sk", "bigint"),
    Field("wr_returning_customer_sk", "bigint"),
    Field("wr_returning_cdemo_sk", "bigint"),
    Field("wr_returning_hdemo_sk", "bigint"),
    Field("wr_returning_addr_sk", "bigint"),
    Field("wr_web_page_sk", "bigint"),
    Field("wr_reason_sk", "bigint"),
    Field("wr_order_number", "bigint", required=True),
    Field("wr_return_quantity", "int"),
    Field("wr_return_amt", "decimal(7,2)"),
    Field("wr_return_tax", "decimal(7,2)"),
    Field("wr_return_amt_inc_tax", "decimal(7,2)"),
    Field("wr_fee", "decimal(7,2)"),
    Field("wr_return_ship_cost", "decimal(7,2)"),
    Field("wr_refunded_cash", "decimal(7,2)"),
    Field("wr_reversed_charge", "decimal(7,2)"),
    Field("wr_account_credit", "decimal(7,2)"),
    Field("wr_net_loss", "decimal(7,2)"),
]


def schema_ddl(fields: list[Field]) -> str:
    return ", ".join(f"{f.name} {f.type}" for f in fields)


def split_fields(line: Column, sep: str = "|") -> Column:
    """Split one line into its fields: one trailing carriage return is
    removed, empty fields are kept, and the empty field after a final
    separator is dropped."""
    body = F.regexp_replace(line, "\r\\z", "")
    parts = F.split(body, re.escape(sep), -1)
    return F.when(F.element_at(parts, -1) == F.lit(""),
                  F.slice(parts, F.lit(1), F.size(parts) - F.lit(1))).otherwise(parts)


def parse_lines(lines: DataFrame, fields: list[Field], line_col: str = "line",
                sep: str = "|", keep: tuple[str, ...] = ("file_name", "line_no")
                ) -> tuple[DataFrame, DataFrame]:
    """Parse delimited lines against a declared field list.

    Returns ``(rows, quarantine)``. ``rows`` has one typed row per good line,
    columns named after ``fields``; ``quarantine`` has the ``keep`` columns,
    the raw line and a ``reason`` for every other line. An empty field is
    NULL; a non-empty one must parse after trimming spaces.
    """
    n = len(fields)
    staged = lines.select(*keep, F.col(line_col).alias("_line"),
                          split_fields(F.col(line_col), sep).alias("_f"))
    staged = staged.select(*keep, "_line", F.size("_f").alias("_n"),
                           F.transform("_f", lambda x: F.trim(x)).alias("_t"))
    # Fields are checked run by run (consecutive fields of one type) with an
    # array lambda each, which keeps the generated code small however many
    # fields a line has; the first failing field names the reason.
    flags = []
    for start, run in _type_runs(fields):
        f = run[0]
        part = F.slice(F.col("_t"), start + 1, len(run))
        flags.append(F.transform(part, _field_ok(f)))
    first_bad = F.array_position(F.concat(*flags), F.lit(False))
    names = F.array(*[F.lit(f.name) for f in fields])
    checks = [F.when(F.col("_n") == 0, F.lit("empty line")),
              F.when(F.col("_n") != n,
                     F.concat(F.lit(f"expected {n} fields, found "), F.col("_n").cast("string"))),
              F.when(first_bad > 0, F.concat(F.lit("bad "), F.element_at(names, first_bad.cast("int"))))]
    for i, f in enumerate(fields):
        if f.required:
            checks.append(F.when(F.get(F.col("_t"), i) == F.lit(""), F.lit(f"missing {f.name}")))
    staged = staged.withColumn("_reason", F.coalesce(*checks))

    rows = staged.filter(F.col("_reason").isNull()).select(
        *[F.get(F.col("_t"), i).try_cast(f.type).alias(f.name) for i, f in enumerate(fields)])
    quarantine = staged.filter(F.col("_reason").isNotNull()).select(
        *keep, F.col("_line").alias("line"), F.col("_reason").alias("reason"))
    return rows, quarantine


def _field_ok(f: Field):
    """Lambda for one field text: empty, or parses as the field's type."""
    def ok(x: Column) -> Column:
        return (x == F.lit("")) | (x.rlike(f.pattern()) & x.try_cast(f.type).isNotNull())
    return ok


def _type_runs(fields: list[Field]) -> list[tuple[int, list[Field]]]:
    """Consecutive fields sharing a type, as (start index, fields)."""
    runs: list[tuple[int, list[Field]]] = []
    for i, f in enumerate(fields):
        if runs and runs[-1][1][0].type == f.type:
            runs[-1][1].append(f)
        else:
            runs.append((i, [f]))
    return runs


def parse_web_returns(web_return_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed web returns and quarantined lines from the raw export."""
    return parse_lines(web_return_lines, WEB_RETURN_FIELDS)


def web_returns(web_return_lines: DataFrame) -> DataFrame:
    """Just the good web-return rows, for reports that read returns."""
    return parse_web_returns(web_return_lines)[0]
