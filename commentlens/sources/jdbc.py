"""Relational tables over JDBC.

Reads split a numeric column into ranges so that many tasks read in parallel;
writes go in batches and overwrite by truncating, which keeps the table's
definition (keys, types) instead of recreating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, *, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a whole table, in ``num_partitions`` ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url=url, table=table, properties=props)
    return spark.read.jdbc(url=url, table=table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def jdbc_sink(df: DataFrame, url: str, table: str, *, mode: str = "overwrite", properties: dict | None = None,
              batch_size: int = 1_000, num_partitions: int | None = None, truncate: bool = True) -> None:
    """Write a frame to a table, overwriting it by default, ``batch_size`` rows per insert batch."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    props["truncate"] = "true" if truncate else "false"
    if num_partitions is not None:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)
