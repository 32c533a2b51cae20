"""Run the chain on request: setup, bronze, silver, gold, daily.

Steps run in the given order (all five when none are given), each reading what
the previous one stored in the warehouse folder; the first failing step ends
the run.  Unknown step names are rejected before anything runs.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators.scoring import ModelFactory
from commentlens.plans.bronze import bronze_ingest
from commentlens.plans.daily import upsert_daily
from commentlens.plans.gold import gold_build
from commentlens.plans.report import StageReport
from commentlens.plans.silver import silver_build
from commentlens.schemas import WAREHOUSE_TABLES
from commentlens.sources.tables import ensure_tables, parquet_scan, read_warehouse, table_exists, warehouse_path

# One row for each step of each run.
RUN_LOG = ("run_id string, ended_at timestamp, run_status string, position int, step string, status string, "
           "message string, row_counts map<string, long>")
STEPS = ("setup", "bronze", "silver", "gold", "daily")


@dataclass
class RunResult:
    """Status of a run and the report of each step that ran."""

    status: str
    steps: list[str]
    reports: list[StageReport] = field(default_factory=list)
    failed_step: str | None = None
    error: str | None = None


def validate_steps(steps: list[str] | None) -> list[str]:
    """The steps to run; unknown names raise ``ValueError``."""
    if not steps:
        return list(STEPS)
    unknown = [s for s in steps if s not in STEPS]
    if unknown:
        raise ValueError(f"unknown steps: {', '.join(unknown)}; known: {', '.join(STEPS)}")
    return list(steps)


def full_run(spark: SparkSession, warehouse: str, *, log: DataFrame, scores: DataFrame | None = None,
             model: ModelFactory | None = None, steps: list[str] | None = None,
             as_of: _dt.datetime | str | None = None) -> RunResult:
    """Run the requested steps against ``warehouse``, stopping at the first failure."""
    order = validate_steps(steps)
    result = RunResult(status="running", steps=order)
    for step in order:
        try:
            if step == "setup":
                created = ensure_tables(spark, warehouse)
                report = StageReport("setup", written=bool(created), message=", ".join(created))
            elif step == "bronze":
                report = bronze_ingest(spark, log, warehouse_path(warehouse, "bronze"), as_of)
            elif step == "silver":
                bronze = parquet_scan(spark, warehouse_path(warehouse, "bronze"))
                report = silver_build(spark, bronze, warehouse_path(warehouse, "silver_comments"), scores, model,
                                      as_of)
            elif step == "gold":
                report = gold_build(spark, read_warehouse(spark, warehouse, "silver_comments"), warehouse)
            else:
                report = upsert_daily(spark, read_warehouse(spark, warehouse, "silver_comments"),
                                      warehouse_path(warehouse, "daily_video_stats"), as_of)
        except Exception as exc:
            result.status, result.failed_step, result.error = "failed", step, f"{type(exc).__name__}: {exc}"
            return result
        result.reports.append(report)
    result.status = "completed"
    return result


def record_run(spark: SparkSession, result: RunResult, warehouse: str) -> None:
    """Add the run to the warehouse's table ``runs``: its status, and one row for each step with what it said."""
    done = {report.stage: report for report in result.reports}
    ended = _dt.datetime.now(_dt.timezone.utc)
    run = uuid.uuid4().hex
    rows = [(run, ended, result.status, number, step,
             "failed" if step == result.failed_step else "completed" if step in done else "not run",
             result.error if step == result.failed_step else done[step].message if step in done else None,
             done[step].counts if step in done else None) for number, step in enumerate(result.steps)]
    spark.createDataFrame(rows, RUN_LOG).coalesce(1).write.mode("append").parquet(warehouse_path(warehouse, "runs"))


def table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Row count of each data table of the warehouse; 0 for a table never produced."""
    frames = []
    for name in WAREHOUSE_TABLES:
        path = warehouse_path(warehouse, name)
        if table_exists(spark, path):
            frames.append(read_warehouse(spark, warehouse, name).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), "row_count"))
        else:
            frames.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("row_count")))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
