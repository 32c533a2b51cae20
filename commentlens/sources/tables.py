"""Parquet tables: the input folder, bronze, and the warehouse of derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commentlens.schemas import BRONZE, WAREHOUSE_TABLES


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema instead of the file footers.

    Declared columns missing from the files come back null; stored columns that
    are not declared are not read at all.
    """
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the bronze folder with the declared bronze schema."""
    return read_declared(spark, path, BRONZE)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the folder's content as a whole with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_empty(df: DataFrame) -> bool:
    """Whether a frame has no rows; stops at the first row found."""
    return df.isEmpty()


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty frame of a given schema."""
    return spark.createDataFrame([], schema)


def warehouse_path(warehouse: str, table: str) -> str:
    """Folder of a derived table inside a warehouse folder."""
    return f"{warehouse.rstrip('/')}/{table}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system without reading it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(found.getPath().getName() for found in system.listStatus(jpath)) if system.exists(jpath) else []


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table folder exists and its schema can be read."""
    if not path_exists(spark, path):
        return False
    try:
        columns = spark.read.parquet(path).columns
    except Exception:
        return False
    return len(columns) > 0


def ensure_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Create each derived table that is missing, empty and with its fixed schema.

    Returns the names of the tables it created.  Existing tables are left alone.
    """
    created = []
    for name, schema in WAREHOUSE_TABLES.items():
        path = warehouse_path(warehouse, name)
        if not path_exists(spark, path):
            empty_frame(spark, schema).write.mode("ignore").parquet(path)
            created.append(name)
    return created


def read_warehouse(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a derived table with its declared schema; one that was never written is empty."""
    path = warehouse_path(warehouse, name)
    if not path_exists(spark, path):
        return empty_frame(spark, WAREHOUSE_TABLES[name])
    return read_declared(spark, path, WAREHOUSE_TABLES[name])


def load_star(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The four gold tables as stored, and silver's id and cleaned text.

    A missing or unreadable silver table reads as an empty two-column frame.
    """
    star = {name: read_warehouse(spark, warehouse, name)
            for name in ("fact_sentiment", "dim_time", "dim_video", "dim_author")}
    silver_path = warehouse_path(warehouse, "silver_comments")
    text_schema = StructType([WAREHOUSE_TABLES["silver_comments"]["comment_id"],
                              WAREHOUSE_TABLES["silver_comments"]["text_cleaned"]])
    if table_exists(spark, silver_path):
        try:
            silver = spark.read.parquet(silver_path).select(
                F.col("comment_id").cast("string"), F.col("text_cleaned").cast("string"))
        except Exception:
            silver = empty_frame(spark, text_schema)
    else:
        silver = empty_frame(spark, text_schema)
    star["silver_text"] = silver
    return star
