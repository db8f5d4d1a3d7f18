"""Analytics over query-suite run records.

A run record is one iteration of a suite run: ``timestamp`` (run start in
epoch milliseconds, which identifies the run), ``iteration``, ``tags``,
``configuration`` and ``results`` (one struct per query with phase times,
a result hash, an operator breakdown and an optional failure).

Everything is a projection or aggregation over exploded ``results``. The
per-node self time is computed inside each result with higher-order
functions over its own breakdown array, so it needs neither a self-join nor
a record identifier, and records stored twice simply give rows twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_millis_to_utc
from quarry.operators.aggregates import geometric_mean
from quarry.operators.fingerprint import fingerprint
from quarry.sources.tables import read_table

PHASES = ["parsingTime", "analysisTime", "optimizationTime", "planningTime", "executionTime"]


def _tag(key: str) -> Column:
    return F.col("tags").getItem(key)


def _phase_sum(phases: list[str], prefix: str = "r.") -> Column:
    total = None
    for p in phases:
        c = F.col(prefix + p)
        total = c if total is None else total + c
    return total


def results(run_records: DataFrame) -> DataFrame:
    """One row per results element, with the record's run columns."""
    return run_records.select("timestamp", "iteration", "tags", "configuration",
                              F.explode("results").alias("r"))


def runs_flatten(run_records: DataFrame, phases: list[str] | None = None) -> DataFrame:
    """One row per query result with its total time in seconds over
    ``phases`` (all five by default; NULL if any is NULL)."""
    phases = phases or PHASES
    return results(run_records).select(
        "timestamp", "iteration",
        _tag("database").alias("database"),
        F.col("configuration.sparkVersion").alias("spark_version"),
        F.col("r.name").alias("name"),
        F.col("r.executionTime").alias("execution_ms"),
        (_phase_sum(phases) / F.lit(1000.0)).alias("total_seconds"),
        F.col("r.failure").isNotNull().alias("failed"),
    )


def runs_summary(run_records: DataFrame) -> DataFrame:
    """Minimum, maximum, mean and sample deviation of execution time per
    query name; failures (NULL times) are ignored."""
    t = F.col("r.executionTime")
    return (results(run_records).groupBy(F.col("r.name").alias("name"))
            .agg(F.min(t).alias("min_ms"), F.max(t).alias("max_ms"), F.avg(t).alias("avg_ms"),
                 F.stddev_samp(t).alias("stddev_ms")))


def runs_compare(run_records: DataFrame, baseline: int | Column | None = None,
                 current: int | Column | None = None) -> DataFrame:
    """Percent change of mean execution time per query between two runs
    (the earliest and latest by default); positive means faster."""
    base = F.lit(baseline) if isinstance(baseline, int) else baseline
    cur = F.lit(current) if isinstance(current, int) else current
    if base is None:
        base = run_records.select(F.min("timestamp")).scalar()
    if cur is None:
        cur = run_records.select(F.max("timestamp")).scalar()
    t = F.col("r.executionTime")
    in_base, in_cur = F.col("timestamp") == base, F.col("timestamp") == cur
    per_name = (results(run_records.filter(in_base | in_cur))
                .groupBy(F.col("r.name").alias("name"))
                .agg(F.avg(F.when(in_base, t)).alias("baseline_ms"),
                     F.avg(F.when(in_cur, t)).alias("current_ms"),
                     F.stddev_samp(F.when(in_base, t)).alias("stddev_ms")))
    change = F.when(F.col("baseline_ms") != 0,
                    (F.col("baseline_ms") - F.col("current_ms")) / F.col("baseline_ms") * F.lit(100.0))
    return per_name.filter(F.col("current_ms").isNotNull()).withColumn("percent_change", change)


def _version() -> Column:
    return F.regexp_replace(F.col("configuration.sparkVersion"), "-SNAPSHOT$", "")


def runs_recent(run_records: DataFrame, runtype: str = "daily", keep: int = 10) -> DataFrame:
    """The ``keep`` latest runs of a run type per engine version, numbered
    -1 (newest) down to -``keep``; iterations and repeats collapse."""
    runs = (run_records.filter(_tag("runtype") == runtype)
            .groupBy(_version().alias("spark_version"), "timestamp")
            .agg(F.min(_tag("database")).alias("database")))
    newest = Window.partitionBy("spark_version").orderBy(F.desc("timestamp"))
    return (runs.withColumn("n", F.dense_rank().over(newest))
            .filter(F.col("n") <= keep)
            .select("spark_version", (-F.col("n")).cast("int").alias("run_id"), "timestamp",
                    epoch_millis_to_utc(F.col("timestamp")).alias("start_time"), "database"))


def runs_smoothed(run_records: DataFrame, runtype: str = "daily", keep: int = 10) -> DataFrame:
    """Exact median runtime in seconds per recent run and query, leaving out
    the warm-up iteration 1 (parsing excluded, fractions kept)."""
    recent = runs_recent(run_records, runtype, keep).select(
        "run_id", F.col("spark_version").alias("rv"), F.col("timestamp").alias("rt"), "database")
    records = run_records.filter((_tag("runtype") == runtype) & (F.col("iteration") != 1))
    runtime = _phase_sum(PHASES[1:]) / F.lit(1000.0)
    return (results(records)
            .join(recent, (F.col("timestamp") == F.col("rt")) & (_version() == F.col("rv")))
            .groupBy("run_id", F.col("rv").alias("spark_version"), "database", F.col("r.name").alias("name"))
            .agg(F.percentile(runtime, 0.5).alias("median_seconds")))


def runs_suite_score(smoothed: DataFrame) -> DataFrame:
    """Sum and geometric mean of per-query medians for each recent run."""
    m = F.col("median_seconds")
    return (smoothed.groupBy("run_id", "spark_version", "database")
            .agg(F.count(m).alias("queries"), F.sum(m).alias("total_seconds"),
                 geometric_mean(m).alias("geo_mean_seconds")))


def runs_self_time(run_records: DataFrame) -> DataFrame:
    """Each plan node's own time: its execution time minus the execution
    times of the nodes of the same breakdown listed as its children."""
    def own(node):
        kids = F.filter(F.col("r.breakDown"), lambda c: F.array_contains(node["children"], c["index"]))
        kid_time = F.aggregate(kids, F.lit(0.0), lambda acc, c: acc + F.coalesce(c["executionTime"], F.lit(0.0)))
        return F.struct(node["index"].alias("node_index"), node["nodeName"].alias("node_name"),
                        node["executionTime"].alias("execution_ms"),
                        (node["executionTime"] - kid_time).alias("self_ms"))

    return (results(run_records)
            .select("timestamp", "iteration", F.col("r.name").alias("name"),
                    F.explode(F.transform(F.col("r.breakDown"), own)).alias("n"))
            .select("timestamp", "iteration", "name", "n.node_index", "n.node_name", "n.execution_ms", "n.self_ms"))


FRAME_PATTERN = r"^(.*)\.([^.(]+)\(([^:()]*)(?::([0-9]+))?\)$"


def stack_profile(samples: DataFrame, host_col: str = "host", stack_col: str = "stack") -> DataFrame:
    """Identical sampled call stacks counted across hosts, one row per frame
    of each distinct stack with the frame parsed into class, method, file
    and line (0 when the frame has none).

    Stacks are counted first (with map-side combining), so a hot stack is
    one row before its frames are parsed."""
    counted = (samples.groupBy(F.col(stack_col).alias("stack"))
               .agg(F.count(F.lit(1)).alias("samples"),
                    F.array_sort(F.collect_set(host_col)).alias("hosts")))
    frame = F.col("frame")
    return (counted.select(F.xxhash64("stack").alias("stack_id"), "samples", "hosts",
                           F.posexplode("stack").alias("depth", "frame"))
            .select("stack_id", "samples", "hosts", "depth", "frame",
                    F.regexp_extract(frame, FRAME_PATTERN, 1).alias("class_name"),
                    F.regexp_extract(frame, FRAME_PATTERN, 2).alias("method"),
                    F.regexp_extract(frame, FRAME_PATTERN, 3).alias("file"),
                    F.coalesce(F.regexp_extract(frame, FRAME_PATTERN, 4).try_cast("int"), F.lit(0)).alias("line")))


def run_flatten(spark: SparkSession, root: str) -> DataFrame:
    return runs_flatten(read_table(spark, root, "run_records"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs_summary(read_table(spark, root, "run_records"))


def run_compare(spark: SparkSession, root: str) -> DataFrame:
    return runs_compare(read_table(spark, root, "run_records"))


def run_recent(spark: SparkSession, root: str) -> DataFrame:
    return runs_recent(read_table(spark, root, "run_records"))


def run_smoothed(spark: SparkSession, root: str) -> DataFrame:
    return runs_smoothed(read_table(spark, root, "run_records"))


def run_suite_score(spark: SparkSession, root: str) -> DataFrame:
    return runs_suite_score(runs_smoothed(read_table(spark, root, "run_records")))


def run_self_time(spark: SparkSession, root: str) -> DataFrame:
    return runs_self_time(read_table(spark, root, "run_records"))


def run_result_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint(read_table(spark, root, "store_sales"))
