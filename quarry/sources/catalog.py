"""Catalog work: registering table folders, statistics, managed tables and
a delimited text table's lifecycle.

Everything here issues the same statements a Spark user would (``CREATE
TABLE ... USING ... LOCATION``, ``MSCK REPAIR TABLE``, ``ANALYZE TABLE``,
``saveAsTable``) and returns small status DataFrames; the row counting and
statistics themselves run as ordinary distributed aggregations.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORK_DATABASE = "quarry_work"


def list_table_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Map lower-case table names to the folders or files directly under
    ``root``; ``name.parquet`` and ``name`` both name the table ``name``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        table = name[: -len(".parquet")] if name.endswith(".parquet") else name
        out[table.lower()] = status.getPath().toString()
    return dict(sorted(out.items()))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    if not spark.catalog.databaseExists(database):
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    return database


def _partition_columns_on_disk(spark: SparkSession, path: str) -> list[str]:
    """Partition columns Spark discovers from ``key=value`` folders: the
    columns of the whole folder that no data file stores."""
    stored = _data_schema(spark, path)
    return [c for c in spark.read.parquet(path).columns if c not in stored]


def _data_schema(spark: SparkSession, path: str) -> set[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(hpath).isDirectory():
        return set(spark.read.parquet(path).columns)
    # Read one leaf file to learn the columns stored inside the files.
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        f = it.next().getPath()
        if f.getName().endswith(".parquet"):
            return set(spark.read.parquet(f.toString()).columns)
    return set()


def register_tables(spark: SparkSession, root: str, database: str = WORK_DATABASE,
                    names: list[str] | None = None) -> list[str]:
    """Register every table folder (or file) under ``root`` as an external
    Parquet table named after it. Spark infers the schema and the
    ``key=value`` partition columns from the files; the partitions found on
    disk are then added to the catalog.

    Registering again replaces the catalog entries (the files are never
    touched). Returns the qualified table names."""
    ensure_database(spark, database)
    folders = list_table_folders(spark, root)
    if names is not None:
        wanted = {n.lower() for n in names}
        folders = {k: v for k, v in folders.items() if k in wanted}
    registered = []
    for table, path in folders.items():
        qualified = f"`{database}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        parts = _partition_columns_on_disk(spark, path)
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
        if parts:
            spark.sql(f"MSCK REPAIR TABLE {qualified}")
        registered.append(f"{database}.{table}")
    return registered


def describe_tables(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row per table: rows (repeats included), columns (partition columns
    too) and registered partitions (0 if unpartitioned)."""
    meta = []
    for qualified in tables:
        database, table = qualified.split(".", 1)
        cols = spark.catalog.listColumns(table, database)
        partitioned = any(c.isPartition for c in cols)
        n_parts = spark.sql(f"SHOW PARTITIONS `{database}`.`{table}`").count() if partitioned else 0
        meta.append((table, len(cols), n_parts))
    meta_df = spark.createDataFrame(
        meta, "table_name string, column_count int, partition_count bigint")
    counts = None
    for qualified in tables:
        one = spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(qualified.split(".", 1)[1]).alias("t_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    if counts is None:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int, partition_count bigint")
    return (meta_df.join(counts, F.col("table_name") == F.col("t_name"))
            .select("table_name", "row_count", "column_count", "partition_count"))


_SIMPLE = (T.NumericType, T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType,
           T.BooleanType, T.BinaryType)


def distinct_counts(df: DataFrame, columns: list[T.StructField]) -> DataFrame:
    """(column_name, distinct_count) of the columns that have a value.

    Each value gets a row of its own: the column's number, and one field for each
    type that occurs.
    With ``count_distinct`` for all columns at once, a task would hold every
    value in a row as wide as the table."""
    types = list(dict.fromkeys(f.dataType for f in columns))
    fields = [f"value_{k}" for k in range(len(types))]
    cells = []
    for number, f in enumerate(columns):
        cells += [F.lit(number), *[F.col(f"`{f.name}`") if t == f.dataType else F.lit(None).cast(t) for t in types]]
    values = df.select(F.stack(F.lit(len(columns)), *cells).alias("number", *fields))
    has_value = reduce(or_, [F.col(field).isNotNull() for field in fields])
    counts = values.filter(has_value).distinct().groupBy("number").agg(F.count(F.lit(1)).alias("distinct_count"))
    return counts.select(F.get(F.array(*[F.lit(f.name) for f in columns]), "number").alias("column_name"), "distinct_count")


def column_statistics(df: DataFrame, table_name: str) -> DataFrame:
    """Exact per-column statistics of one table: NULL count, distinct count,
    minimum and maximum (as strings). Map, struct and list columns get NULL
    distinct, minimum and maximum."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    simple = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, _SIMPLE):
            simple.append(f)
            aggs += [F.min(c).cast("string").alias(f"lo__{f.name}"),
                     F.max(c).cast("string").alias(f"hi__{f.name}")]
    wide = df.agg(*aggs)
    entries = []
    for f in df.schema.fields:
        is_simple = f in simple
        entries.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"`n__{f.name}`").alias("null_count"),
            F.lit(0 if is_simple else None).cast("bigint").alias("distinct_count"),
            (F.col(f"`lo__{f.name}`") if is_simple else F.lit(None).cast("string")).alias("min_value"),
            (F.col(f"`hi__{f.name}`") if is_simple else F.lit(None).cast("string")).alias("max_value"),
        ))
    found = wide.select(F.col("__rows").alias("row_count"), F.explode(F.array(*entries)).alias("s")).select("row_count", "s.*")
    if simple:
        found = found.unionByName(distinct_counts(df, simple), allowMissingColumns=True)
    # A column's distinct count comes in a row of its own, with NULL for the other figures.
    figures = ["row_count", "null_count", "distinct_count", "min_value", "max_value"]
    return (found.groupBy("column_name").agg(*[F.max(name).alias(name) for name in figures])
            .select(F.lit(table_name).alias("table_name"), "column_name", *figures))


def analyze_tables(spark: SparkSession, tables: list[str], columns: bool = True) -> None:
    """Save table (and column) statistics in the catalog for cost-based
    planning. Column statistics cover the types the planner supports."""
    for qualified in tables:
        database, table = qualified.split(".", 1)
        name = f"`{database}`.`{table}`"
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
        if columns:
            supported = [f.name for f in spark.table(qualified).schema.fields
                         if isinstance(f.dataType, _SIMPLE) and not isinstance(f.dataType, T.BinaryType)]
            if supported:
                cols = ", ".join(f"`{c}`" for c in supported)
                spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {cols}")


def materialize_table(spark: SparkSession, name: str, dataset: DataFrame) -> DataFrame:
    """Save ``dataset`` as a managed table ``name`` unless a table of that
    name exists; report whether this call created it and its row count."""
    created = False
    if not spark.catalog.tableExists(name):
        dataset.write.saveAsTable(name)
        created = True
    return (spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name.split(".")[-1]).alias("table_name"), F.lit(created).alias("created"),
                    "row_count"))


def delimited_table_lifecycle(spark: SparkSession, lines: DataFrame, location: str,
                              database: str = WORK_DATABASE, table: str = "kv") -> DataFrame:
    """Create a comma-delimited ``(key int, value string)`` table over
    ``location``, load ``lines`` (one ``key,value`` text per row) into it,
    then describe, select, count and drop it. Returns one row per step."""
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    steps = []
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (key INT, value STRING) USING csv "
              f"OPTIONS (sep ',', header 'false') LOCATION '{location}'")
    steps.append(("create", "ok"))
    lines.select(F.col(lines.columns[0]).alias("value")).write.mode("append").text(location)
    spark.sql(f"REFRESH TABLE {name}")
    steps.append(("load", "ok"))
    cols = spark.catalog.listColumns(table, database)
    steps.append(("describe", ",".join(f"{c.name}:{c.dataType}" for c in cols)))
    selected = spark.table(f"{database}.{table}").select("key", "value").count()
    steps.append(("select", str(selected)))
    counted = spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"]
    steps.append(("count", str(counted)))
    spark.sql(f"DROP TABLE {name}")
    steps.append(("drop", "ok" if not spark.catalog.tableExists(table, database) else "failed"))
    return spark.createDataFrame(steps, "step string, detail string")
