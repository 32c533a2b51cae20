"""Daily statistics into the stored daily table: upsert and append.

The stored table is written partitioned by publication month (``comment_month``,
a storage column that readers drop).  An upsert only rewrites the months it
touches, and reads no others: their merged rows are staged in a fresh folder first (a
table cannot be overwritten while it is being read), then moved in with dynamic
partition overwrite.  Months rather than days keep the folder count small when
comments reach back years.  Rerunning with the same inputs and
run time gives the same table.  Only one writer may run at a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from commentlens.operators.daily import KEYS, STORED_COLUMNS, as_stored, daily_sentiment, daily_video_stats, has_key, merge_daily, merge_sentiment
from commentlens.plans.report import StageReport
from commentlens.schemas import DAILY, DAILY_SENTIMENT
from commentlens.session import materialize, new_work_dir, remove_own_folder, run_time
from commentlens.sources.tables import read_declared, table_exists


class DailyKeyClash(RuntimeError):
    """An append found keys that the stored table already holds."""


PARTITION = "comment_month"


def month_of(date_col) -> "F.Column":
    return F.date_format(date_col, "yyyy-MM")


def write_by_date(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write daily rows partitioned by month.

    Rows are clustered by month with a rebalance, so a small month is written
    as one file while adaptive execution splits a month that holds a large
    share of the rows over several tasks.
    """
    clustered = df.withColumn(PARTITION, month_of("comment_date")).hint("rebalance", PARTITION)
    writer = clustered.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PARTITION).parquet(path)


def _write_dates(df: DataFrame, path: str) -> None:
    write_by_date(df, path, mode="overwrite")


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily table, or an empty one when it does not exist yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], DAILY)
    return read_declared(spark, path, DAILY)


def read_months(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """The stored daily rows of the months that occur in ``new``; the folders of other months are not read.

    The driver gets the names of the months, which the calendar bounds.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], DAILY)
    months = [row[0] for row in new.select(month_of("comment_date")).distinct().collect()]
    stored = read_declared(spark, path, StructType([*DAILY.fields, StructField(PARTITION, StringType())]))
    return stored.where(F.col(PARTITION).isin(months)).drop(PARTITION)


def upsert_daily(spark: SparkSession, silver: DataFrame, path: str,
                 as_of: _dt.datetime | str | None = None) -> StageReport:
    """Aggregate silver per video and day and merge it into the table at ``path``.

    Groups with a null video or date are set aside and counted.
    """
    stamp = run_time(as_of)
    new = daily_video_stats(silver)
    aside = Observation("null_keys")
    new = materialize(new.observe(aside, F.count_if(~has_key(new)).alias("rows"), F.count(F.lit(1)).alias("groups")))
    before = read_daily(spark, path).count()
    merged = merge_daily(read_months(spark, path, new.where(has_key(new))), new, stamp)
    staged_path = new_work_dir(spark, "daily-stage")
    merged.select(*STORED_COLUMNS).write.parquet(staged_path)
    _write_dates(spark.read.parquet(staged_path).select(*STORED_COLUMNS), path)
    remove_own_folder(spark, staged_path)
    after = read_daily(spark, path).count()
    metrics = aside.get
    return StageReport("daily", written=True, counts={
        "daily_input": before, "daily_output": after, "new_groups": metrics["groups"],
        "null_key_groups": metrics["rows"]})


def upsert_sentiment(spark: SparkSession, silver: DataFrame, stored: DataFrame, path: str,
                     as_of: _dt.datetime | str | None = None) -> StageReport:
    """Merge silver's daily sentiment rows into ``stored`` and write the result to ``path``, a new version of the table.

    Groups with a null video or date are set aside and counted.
    """
    new = materialize(daily_sentiment(silver))
    write_by_date(merge_sentiment(stored, new, run_time(as_of)), path)
    written = spark.read.schema(DAILY_SENTIMENT).parquet(path)
    return StageReport("daily_sentiment", written=True, counts={
        "daily_input": stored.count(), "daily_output": written.count(), "null_key_groups": new.where(~has_key(new)).count()})


def append_daily(spark: SparkSession, new: DataFrame, path: str, as_of: _dt.datetime | str | None = None) -> StageReport:
    """Append new daily rows; refuse the whole batch if any key already exists.

    Null-key groups are set aside and counted; nothing is written on a clash.
    """
    stamp = run_time(as_of)
    new = materialize(new)
    nulls = new.where(~has_key(new)).count()
    fresh = as_stored(new.where(has_key(new)), stamp)
    clash = fresh.join(read_months(spark, path, fresh).select(*KEYS), KEYS, "left_semi")
    if not clash.isEmpty():
        raise DailyKeyClash("daily rows already stored for some (video_id, comment_date); nothing written")
    write_by_date(fresh, path, mode="append")
    return StageReport("daily_append", written=True, counts={"null_key_groups": nulls})
