"""Loading, writing and registering tables, and the jobs that check them.

The ``run_*`` functions read the tables under a root, write whatever they
produce under a fresh folder of the session's shared work root (see
``quarry.session``), and return a DataFrame read back from what was written,
so each result proves its own round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import new_work_dir
from quarry.sources import catalog
from quarry.sources.delimited import WEB_RETURN_FIELDS, parse_web_returns, schema_ddl
from quarry.sources.sinks import write_partitioned, write_table
from quarry.sources.tables import Tables, read_table

PROJECT_TABLES = ["store_sales", "store_returns", "web_sales", "item", "date_dim", "store",
                  "rankings", "uservisits", "run_records", "file_listing", "file_accesses",
                  "web_return_lines"]
STATISTICS_TABLES = ["store_sales", "store_returns", "web_sales", "item", "date_dim", "store",
                     "rankings", "uservisits", "file_listing", "file_accesses"]


def load_web_returns(spark: SparkSession, web_return_lines: DataFrame, out_dir: str,
                     mode: str = "overwrite") -> tuple[DataFrame, DataFrame]:
    """Parse the raw export against its declared schema, write good rows
    partitioned by return day and bad lines to a quarantine table, and
    return both as read back from storage."""
    rows, quarantine = parse_web_returns(web_return_lines)
    write_partitioned(rows, f"{out_dir}/web_returns", ["wr_returned_date_sk"], mode=mode)
    write_table(quarantine, f"{out_dir}/web_returns_quarantine", mode=mode)
    schema = schema_ddl(WEB_RETURN_FIELDS)
    stored = (spark.read.schema(schema).parquet(f"{out_dir}/web_returns")
              .select(*[f.name for f in WEB_RETURN_FIELDS]))
    bad = spark.read.parquet(f"{out_dir}/web_returns_quarantine")
    return stored, bad


def run_load_web_returns(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "web-returns")
    rows, _ = load_web_returns(spark, read_table(spark, root, "web_return_lines"), out)
    return rows


def partition_row_counts(spark: SparkSession, path: str, key: str, key_type: str) -> DataFrame:
    """Rows stored in each partition folder of a written table."""
    return (spark.read.parquet(path)
            .groupBy(F.col(key).cast(key_type).alias(key))
            .agg(F.count(F.lit(1)).alias("row_count")))


def write_store_sales_partitioned(store_sales: DataFrame, path: str, mode: str = "overwrite",
                                  drop_null_keys: bool = False,
                                  max_records_per_file: int | None = None) -> bool:
    """Write store sales partitioned by sale day (NULL days kept in the
    default partition unless dropped)."""
    return write_partitioned(store_sales, path, ["ss_sold_date_sk"], mode=mode,
                             drop_null_keys=drop_null_keys,
                             max_records_per_file=max_records_per_file)


def run_write_store_sales_partitioned(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'store-sales')}/store_sales"
    write_store_sales_partitioned(read_table(spark, root, "store_sales"), path)
    return partition_row_counts(spark, path, "ss_sold_date_sk", "bigint")


def run_register_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the project tables under ``root`` plus a day-partitioned copy
    of store sales written to the work root, and describe them all."""
    work = new_work_dir(spark, "register")
    write_store_sales_partitioned(read_table(spark, root, "store_sales"), f"{work}/store_sales_by_day")
    tables = catalog.register_tables(spark, root, names=PROJECT_TABLES)
    tables += catalog.register_tables(spark, work, names=["store_sales_by_day"])
    return catalog.describe_tables(spark, tables)


def run_table_statistics(spark: SparkSession, root: str) -> DataFrame:
    tables = catalog.register_tables(spark, root, names=STATISTICS_TABLES)
    catalog.analyze_tables(spark, tables)
    out = None
    for qualified in tables:
        stats = catalog.column_statistics(spark.table(qualified), qualified.split(".", 1)[1])
        out = stats if out is None else out.unionByName(stats)
    return out


def sales_of_year(store_sales: DataFrame, date_dim: DataFrame, year: int = 2000) -> DataFrame:
    days = date_dim.filter(F.col("d_year") == year).select("d_date_sk")
    return store_sales.join(days, F.col("ss_sold_date_sk") == F.col("d_date_sk"), "left_semi")


def run_materialize_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    database = catalog.ensure_database(spark, catalog.WORK_DATABASE, new_work_dir(spark, "managed"))
    return catalog.materialize_table(spark, f"{database}.store_sales_2000",
                                     sales_of_year(t.store_sales, t.date_dim))


def convert_types(df: DataFrame, decimal_to_double: bool = True, date_to_string: bool = True) -> DataFrame:
    """Decimals to doubles and dates to ``yyyy-MM-dd`` strings, for engines
    without those types; other columns, their order and the rows unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if decimal_to_double and isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        elif date_to_string and isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def run_convert_types(spark: SparkSession, root: str) -> DataFrame:
    return convert_types(read_table(spark, root, "item"))


def scan_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Expose every table under ``root`` as a temporary view named after it
    and report each view's row count."""
    counts = None
    for name, path in catalog.list_table_folders(spark, root).items():
        if names is not None and name not in names:
            continue
        spark.read.parquet(path).createOrReplaceTempView(name)
        one = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_scan_tables(spark: SparkSession, root: str) -> DataFrame:
    return scan_tables(spark, root)


def run_write_table(spark: SparkSession, root: str) -> DataFrame:
    """Write store sales whole, then try again in skip-if-present mode, and
    report what the folder holds."""
    path = f"{new_work_dir(spark, 'table')}/store_sales"
    sales = read_table(spark, root, "store_sales")
    first = write_table(sales, path, mode="overwrite")
    second = write_table(sales.limit(1), path, mode="ignore")
    return (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(first).alias("written"), F.lit(second).alias("rewritten"), "row_count"))


RUN_RECORD_SCHEMA = (
    "timestamp bigint, iteration int, tags map<string,string>, "
    "configuration struct<sparkVersion: string, sqlConf: map<string,string>, defaultParallelism: int>, "
    "results array<struct<name: string, mode: string, parameters: map<string,string>, joinTypes: array<string>, "
    "tables: array<string>, parsingTime: double, analysisTime: double, optimizationTime: double, "
    "planningTime: double, executionTime: double, result: bigint, "
    "breakDown: array<struct<nodeName: string, nodeNameWithArgs: string, index: int, children: array<int>, "
    "executionTime: double, delta: double>>, queryExecution: string, "
    "failure: struct<className: string, message: string>>>"
)


def write_run_records(records: DataFrame, path: str, mode: str = "append") -> None:
    """Store run records as JSON lines partitioned by run timestamp."""
    records.write.mode(mode).partitionBy("timestamp").json(path)


def read_run_records(spark: SparkSession, path: str) -> DataFrame:
    """Read stored run records back with the declared schema (inference
    would turn the maps into structs)."""
    return spark.read.schema(RUN_RECORD_SCHEMA).json(path).select(
        "timestamp", "iteration", "tags", "configuration", "results")


def run_nested_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'runs-json')}/runs"
    write_run_records(read_table(spark, root, "run_records"), path, mode="overwrite")
    return read_run_records(spark, path)


def range_source(spark: SparkSession, end: int, start: int = 0, partitions: int | None = None) -> DataFrame:
    """Integers start..end-1 in ``partitions`` partitions."""
    return spark.range(start, end, 1, partitions) if partitions else spark.range(start, end)


def run_range_source(spark: SparkSession, root: str) -> DataFrame:
    n = read_table(spark, root, "store_sales").count()
    return range_source(spark, n, partitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
