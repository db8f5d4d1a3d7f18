"""Run a named set of reports for several iterations and record each
iteration as one nested run record (the shape the run-log analytics read).

Each report is built, planned and executed to completion; its answer is
reduced on the cluster to an order-free fingerprint, so only one number per
report reaches the driver. A report runs in its own job group and is
cancelled when it passes its timeout. Records are appended as JSON lines
partitioned by run timestamp; running again with the same timestamp and
folder skips the reports already recorded for an iteration.
"""

from __future__ import annotations

import contextlib
import io
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.fingerprint import fingerprint
from quarry.plans import retail, tpch
from quarry.plans.loading import RUN_RECORD_SCHEMA, read_run_records, write_run_records
from quarry.session import new_work_dir



def _reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report of the order and retail modules by its benchmark name."""
    return {f"{prefix}_{name.removeprefix('run_')}": job for prefix, module in (("tpch", tpch), ("tpcds", retail))
            for name, job in vars(module).items() if name.startswith("run_")}


REPORTS = _reports()
Reports = dict[str, Callable[[SparkSession, str], DataFrame]]
DEFAULT_SUITE = ["tpcds_q3", "tpcds_q42", "tpcds_q52", "tpcds_q55", "tpcds_q96", "tpcds_ss_max"]


def _timed(fn):
    start = time.perf_counter()
    value = fn()
    return value, (time.perf_counter() - start) * 1000.0


def run_report(spark: SparkSession, root: str, name: str, timeout_s: float, reports: Reports = REPORTS) -> dict:
    """Build, plan and execute one report; return its result struct."""
    out: dict = {"name": name, "mode": "fingerprint", "parameters": {}, "joinTypes": [], "tables": [],
                 "parsingTime": None, "analysisTime": None, "optimizationTime": None, "planningTime": None,
                 "executionTime": None, "result": None, "breakDown": [], "queryExecution": None, "failure": None}
    group = f"quarry-suite-{name}-{uuid.uuid4().hex[:8]}"
    error: list[BaseException] = []

    def work():
        sc = spark.sparkContext
        sc.setJobGroup(group, f"suite report {name}", interruptOnCancel=True)
        try:
            df = fingerprint(reports[name](spark, root))
            plan = io.StringIO()
            with contextlib.redirect_stdout(plan):
                df.explain(mode="simple")
            row, executed = _timed(df.first)
            phases = df._jdf.queryExecution().tracker().phases()
            took = {phase: float(phases.apply(phase).durationMs()) if phases.contains(phase) else 0.0
                    for phase in ("parsing", "analysis", "optimization", "planning")}
            out.update({f"{phase}Time": ms for phase, ms in took.items()}, executionTime=executed,
                       result=row["fingerprint"], queryExecution=plan.getvalue())
        except BaseException as exc:
            error.append(exc)

    thread = threading.Thread(target=work, daemon=True)
    thread.start()
    thread.join(timeout_s)
    if thread.is_alive():
        spark.sparkContext.cancelJobGroup(group)
        thread.join(30)
        error.append(TimeoutError(f"{name} ran past {timeout_s} s"))
    if error:
        out.update(parsingTime=None, analysisTime=None, optimizationTime=None, planningTime=None,
                   executionTime=None, result=None,
                   failure={"className": type(error[0]).__name__, "message": str(error[0])})
    return out


def _recorded(spark: SparkSession, out_dir: str, run_ts: int) -> set[tuple[int, str]]:
    """(iteration, report) pairs of the run that are in the folder."""
    try:
        stored = read_run_records(spark, out_dir)
    except Exception:
        return set()
    return {(r["iteration"], r["name"]) for r in stored.filter(F.col("timestamp") == run_ts).select(
        "iteration", F.explode("results.name").alias("name")).collect()}


def run_query_suite(spark: SparkSession, root: str, names: list[str] | None = None, iterations: int = 3,
                    tags: dict[str, str] | None = None, out_dir: str | None = None,
                    run_timestamp: int | None = None, timeout_s: float = 900.0,
                    reports: Reports = REPORTS) -> DataFrame:
    """Run ``names`` for ``iterations`` iterations and return one row per
    (iteration, name) with the result hash, execution time and failure flag,
    read back from the stored records. ``reports`` maps any names to functions
    of (session, folder of tables)."""
    names = names or DEFAULT_SUITE
    out_dir = out_dir or f"{new_work_dir(spark, 'suite')}/runs"
    run_ts = run_timestamp or int(time.time() * 1000)
    tags = dict(tags or {"runtype": "adhoc", "database": "quarry"})
    config = {"sparkVersion": spark.version,
              "sqlConf": {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                                          "spark.sql.autoBroadcastJoinThreshold")},
              "defaultParallelism": spark.sparkContext.defaultParallelism}
    done = _recorded(spark, out_dir, run_ts)
    for iteration in range(1, iterations + 1):
        results = [run_report(spark, root, name, timeout_s, reports) for name in names if (iteration, name) not in done]
        if not results:
            continue
        record = spark.createDataFrame([(run_ts, iteration, tags, config, results)], RUN_RECORD_SCHEMA)
        write_run_records(record, out_dir)
    stored = read_run_records(spark, out_dir).filter(F.col("timestamp") == run_ts)
    return stored.select("iteration", F.explode("results").alias("r")).select(
        "iteration", F.col("r.name").alias("name"), F.col("r.result").alias("result"),
        F.col("r.executionTime").alias("execution_ms"), F.col("r.failure").isNotNull().alias("failed"))


def run_suite(spark: SparkSession, root: str) -> DataFrame:
    return run_query_suite(spark, root)

