"""User-defined functions, for the few places where built-in expressions do
not fit: a vectorized scalar function, a vector slice, a typed average from
mergeable partial buffers, user code over record batches, and a table
function that turns one line into many rows.

The functions work on Arrow batches; only the table function is called once
for each row, as that is its interface.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

from quarry.operators.aggregates import mergeable_average
from quarry.sources.tables import Tables


@pandas_udf(T.StringType())
def strip_version_suffix(versions: pd.Series) -> pd.Series:
    """``2.3.0-SNAPSHOT`` -> ``2.3.0``: one trailing ``-SNAPSHOT`` removed."""
    return versions.str.replace(r"-SNAPSHOT$", "", regex=True)


def udf_scalar(spark: SparkSession, root: str) -> DataFrame:
    runs = Tables(spark, root).run_records
    return runs.select("timestamp", "iteration",
                       strip_version_suffix(F.col("configuration.sparkVersion")).alias("version"))


def slice_vector(col, start: int, until: int):
    """Elements ``start`` (inclusive) to ``until`` (exclusive) of a vector."""
    return array_to_vector(F.slice(vector_to_array(col), start + 1, until - start))


def udf_vector_range(spark: SparkSession, root: str) -> DataFrame:
    emb = Tables(spark, root).embeddings.filter(F.col("embedding").isNotNull())
    vec = array_to_vector(F.transform("embedding", lambda x: x.cast("double")))
    return emb.select("vec_id", slice_vector(vec, 8, 16).alias("features"))


def udaf_average(spark: SparkSession, root: str) -> DataFrame:
    sales = Tables(spark, root).store_sales.select(F.col("ss_net_paid").cast("double").alias("paid"))
    return mergeable_average(sales, "paid")


def _per_unit(batches):
    for pdf in batches:
        keep = pdf[pdf["ss_quantity"].fillna(0) > 10]
        yield pd.DataFrame({
            "ss_ticket_number": keep["ss_ticket_number"],
            "ss_item_sk": keep["ss_item_sk"],
            "per_unit": keep["ss_net_paid"].astype("float64") / keep["ss_quantity"].astype("float64"),
        })


def udf_map_filter(spark: SparkSession, root: str) -> DataFrame:
    """User code over Arrow batches: keep lines of more than 10 units and
    map each to its net payment per unit."""
    sales = Tables(spark, root).store_sales.select("ss_ticket_number", "ss_item_sk", "ss_quantity", "ss_net_paid")
    return sales.mapInPandas(_per_unit, "ss_ticket_number long, ss_item_sk long, per_unit double")


@udtf(returnType=T.StructType([T.StructField("word", T.StringType()), T.StructField("one", T.IntegerType())]),
      useArrow=True)
class WordPairs:
    """Mapper as a table function: one text in, one ``(word, 1)`` row out per
    white-space separated word."""

    def eval(self, text: str):
        if text:
            for word in text.split():
                yield word, 1


def udtf_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """The table function applied to every document through a lateral join,
    then the pairs summed per word."""
    docs = Tables(spark, root).documents.select("text")
    spark.udtf.register("quarry_word_pairs", WordPairs)
    pairs = spark.sql("SELECT p.word, p.one FROM {docs}, LATERAL quarry_word_pairs(text) p", docs=docs)
    return pairs.groupBy("word").agg(F.sum("one").cast("bigint").alias("count"))
