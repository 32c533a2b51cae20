"""Session settings the jobs rely on, and where they keep intermediate data."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the application.

    When it is not installed on the executors, it is zipped once into the
    checkpoint folder and added with ``addPyFile``, so UDFs defined here import
    normally and keep per-worker caches (a loaded model) across tasks.
    """
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in package_dir or "dist-packages" in package_dir:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    target = new_work_dir(spark, "pyfiles")
    local = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local:
        local = tempfile.mkdtemp(prefix="commentlens-pyfiles-")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "commentlens.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def prepare(spark: SparkSession) -> SparkSession:
    """Session setup every job does: UTC time zone, and the package shipped to workers."""
    use_utc(spark)
    ship_package(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Fix the session time zone to UTC.

    Comment times are instants; dates, hours and weekdays of the reports are
    defined in UTC, so every job sets the zone before it builds a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the running context or from ``spark.checkpoint.dir``.  Only a
    local session without either gets a fresh temporary folder; on a cluster the
    setting must name shared storage, because executors can be lost at any time.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="commentlens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this call, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Fix a frame's rows in the shared checkpoint folder and cut its lineage.

    An eager reliable checkpoint computes the plan and writes it in one job, so
    nothing is cached first (caching would only add a pass).  The checkpoint
    survives executor loss, unlike a cache or a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in the same run.

    Only for folders named by ``new_work_dir`` inside the current call; never
    for a path that came from an argument, a setting or the data.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def run_time(as_of: _dt.datetime | str | None = None) -> Column:
    """The run's processing time as one literal.

    Captured once on the driver, so recomputing a lost partition or running a
    second action gives the same stamp.  Naive datetimes are taken as UTC.
    """
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc)
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return F.timestamp_micros(F.lit(micros))
