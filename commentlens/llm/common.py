"""What the operators of this package share: session setup, sampling labelled rows, raw text access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentlens.session import prepare

#: Rows handed to Python at once.  Texts can be long, so batches are kept small.
BATCH_ROWS = 500


def ready(spark: SparkSession) -> SparkSession:
    """Session setup of every job here: workers can import the package and get small batches."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return ready(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, key: str, label: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``(key, label)``, spread evenly over the labels.

    Rows are taken in the order of a hash of their key, so the sample is the
    same in every run and does not depend on partitioning.  Rows without a
    label are left out.  Only hashes low enough to be among the first ``limit``
    of their label are ranked, so a label's ranking is small however common it is.
    """
    order = F.xxhash64(F.col("key"))
    known = rows.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key is not null and label is not null")
    # A share of the hashes that holds ``limit`` rows and six standard deviations more.
    share = F.lit(limit + 6 * limit ** 0.5 + 20) / F.count("*")
    highest = known.groupBy("label").agg((share * 2.0 ** 64 - 2.0 ** 63).alias("highest"))
    ranked = (known.join(highest, "label").where(order <= F.col("highest"))
              .withColumn("turn", F.row_number().over(Window.partitionBy("label").orderBy(order, "key")))
              .where(F.col("turn") <= limit))
    return ranked.orderBy("turn", order, "key", "label").limit(limit).select("key", "label")


def sample_texts(docs: DataFrame, sample: DataFrame, key: str, text: str) -> DataFrame:
    """The texts of a labelled sample.  The sample is bounded by its limit, so it is broadcast."""
    return (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(sample), "key").select("key", "label", "text"))


def as_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def gathered(batches: Iterator[pa.RecordBatch], column: str, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Join small batches until ``column`` holds about ``size`` bytes, for work that gains from seeing more at once."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch[column].nbytes
        if held >= size:
            yield pa.concat_batches(waiting)
            waiting, held = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int = 20_000, size: int = 48_000_000) -> Iterator[pa.RecordBatch]:
    """Join batches sorted by ``column`` into ones of about ``rows`` rows or ``size`` bytes that never part equal values."""
    waiting: list[pa.RecordBatch] = []
    count = held = 0
    for batch in batches:
        if count >= rows or held >= size:
            changes = np.flatnonzero(batch[column].to_numpy() != waiting[-1][column][-1].as_py())
            if len(changes):
                yield pa.concat_batches([*waiting, batch.slice(0, int(changes[0]))])
                batch, waiting, count, held = batch.slice(int(changes[0])), [], 0, 0
        waiting.append(batch)
        count, held = count + batch.num_rows, held + batch.nbytes
    if waiting:
        yield pa.concat_batches(waiting)


def in_blocks(rows: DataFrame, keys: list[str], node: str, size: int) -> DataFrame:
    """Deal rows into groups in which every two rows with equal ``keys`` meet, however many there are.

    Adds ``group`` and ``part``.  Two rows of a group are to be compared if their
    parts differ.  Keys of up to ``size`` rows are one group.  Larger ones are
    split into parts, and every pair of parts is a group, as is every part by
    itself, where each row counts as a part of its own.  Rows that are alone
    with their keys are dropped.  ``node`` names a column of distinct whole numbers.
    """
    sizes = rows.groupBy(*keys).count().where("count > 1").select(*keys, F.ceil(F.col("count") / size).alias("parts"))
    split = (rows.join(sizes, keys).withColumn("part", F.pmod(F.xxhash64(node), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    return split.select(*rows.columns, F.xxhash64(*keys, F.least("part", "other"), F.greatest("part", "other")).alias("group"),
                        F.when(F.col("part") == F.col("other"), F.col(node).cast("long")).otherwise(F.col("part")).alias("part"))


def roots(a: np.ndarray, b: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each position, the smallest name among those it is connected to by pairs of positions."""
    label = names.copy()
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        if (label == before).all():
            return label
