"""Text jobs: line and word counts, partial-count merging and a line-file
round trip.

Lines and tokens are produced with ``split``/``explode`` inside generated
code; counts are hash aggregations with map-side combining, so a very
frequent word is summed per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE_CLASS, line_total, text_lines
from quarry.session import new_work_dir
from quarry.sources.tables import read_table


def document_lines(documents: DataFrame) -> DataFrame:
    """One row per line of every document (empty lines kept)."""
    return documents.select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("line_no", "line"))


def _words(documents: DataFrame, *keep: str) -> DataFrame:
    """One row per white-space separated word (empty pieces from leading or
    trailing white space are dropped after the explode, in generated code)."""
    pieces = documents.select(*keep, F.explode(F.split(F.col("text"), WHITESPACE_CLASS + "+", -1)).alias("word"))
    return pieces.filter(F.col("word") != F.lit(""))


def line_count(documents: DataFrame) -> DataFrame:
    """Total number of lines over all document texts."""
    return documents.agg(F.coalesce(F.sum(line_total(F.col("text"))), F.lit(0)).cast("bigint").alias("lines"))


def word_count(documents: DataFrame) -> DataFrame:
    """Occurrences of each white-space separated word, case kept."""
    return (_words(documents).groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count_single_space(documents: DataFrame) -> DataFrame:
    """Word counts when lines are split on single spaces: lines of only
    spaces give nothing, trailing spaces are removed, and leading or doubled
    spaces give empty words."""
    lines = document_lines(documents).filter(~F.col("line").rlike("^ +$"))
    return (lines.select(F.explode(F.split(F.rtrim(F.col("line")), " ", -1)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def partial_counts(documents: DataFrame) -> DataFrame:
    """Mapper output: one ``word<TAB>n`` line per document and distinct word,
    with n the word's count in that document."""
    return (_words(documents, "doc_id").groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string")).alias("line")))


def merge_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Reducer: split each line at its first tab and sum the integer counts
    per word, skipping lines whose count is not an integer."""
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    word = F.substring(line, F.lit(1), tab - F.lit(1))
    count = F.trim(F.expr(f"substring(`{line_col}`, instr(`{line_col}`, '\t') + 1)"))
    valid = (tab > 0) & count.rlike("^[+-]?[0-9]+$") & count.try_cast("bigint").isNotNull()
    return (lines.filter(valid)
            .groupBy(word.alias("word"))
            .agg(F.sum(count.try_cast("bigint")).alias("total")))


def text_roundtrip(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Write every document line as UTF-8 line files, newline-separated so
    that carriage returns stay inside lines, and read the folder back."""
    document_lines(documents).select(F.col("line").alias("value")).write \
        .mode("overwrite").option("lineSep", "\n").text(path)
    return spark.read.option("lineSep", "\n").text(path)


def run_line_count(spark: SparkSession, root: str) -> DataFrame:
    return line_count(read_table(spark, root, "documents"))


def run_word_count(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_table(spark, root, "documents"))


def run_word_count_single_space(spark: SparkSession, root: str) -> DataFrame:
    return word_count_single_space(read_table(spark, root, "documents"))


def run_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return text_roundtrip(spark, read_table(spark, root, "documents"),
                          f"{new_work_dir(spark, 'text-lines')}/lines")
