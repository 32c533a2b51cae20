"""Text quality learned from preferences between documents.

Every document gets a strength that is linear in features of its text.  In the
Bradley-Terry model the chance that one document is preferred to another is the
logistic function of the difference of their strengths, so the weights follow
from a logistic regression on feature differences of preference pairs.  Every
document labelled 1 is preferred to every one labelled 0, and all these pairs
count: their chances depend on two strengths only, so sums over documents of like
strength give the sums over all pairs.  The cut between documents to keep and to
drop is a quantile of the strengths of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.common import as_bytes, gathered
from commentlens.session import new_work_dir

#: The score that a document at the cut gets.
CUT_SCORE = 0.7
#: Bytes counted together, each as a share of the text.
SIGNS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#$%&*+=<>@\\^_`{}~[]/", b".,;:'\"()-", b" \t", b"\r\n")
#: Documents whose strengths differ by less than this share of the weights' length are summed up together.
LIKE = 0.01
SIGN_TABLE = np.stack([np.isin(np.arange(256), list(signs)) for signs in SIGNS], axis=1).astype(float)


def features(text: bytes) -> list[float]:
    """Shares of kinds of signs, repetition of words and lines, word length and text length."""
    size = max(len(text), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ SIGN_TABLE / size
    words, lines = text.split(), text.split(b"\n")
    count = max(len(words), 1)
    return [*np.sqrt(shares),
            sum(map(eq, words, words[1:])) / count,
            sum(map(eq, words, words[2:])) / count,
            len(set(words)) / count,
            len(set(lines)) / len(lines),
            np.log1p(size / count), np.log1p(size)]


@dataclass
class Ranking:
    """Weights of the features and the strength at which documents are cut."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """Features in units of their spread, without extremes."""
        return np.clip((rows - self.centre) / self.spread, -8, 8)

    def strength(self, rows: np.ndarray) -> np.ndarray:
        """Strength of documents given by their features."""
        return self.scaled(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Strengths from 0 to 1, with the cut at ``CUT_SCORE``."""
        above = np.clip(self.strength(rows) - self.cut, -500, 500)
        return 1 / (1 + np.exp(-above) * (1 - CUT_SCORE) / CUT_SCORE)


def steady(values: Iterable[float]) -> np.ndarray:
    """Numbers without their last digits, which depend on the order in which Spark adds them up."""
    return np.array([float(f"{x:.10g}") for x in values])


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def measured(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of all labelled documents: ``label``, ``n`` (how often it was given) and ``found``.

    Texts are measured before the join, so it shuffles a few numbers a document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(x) for x in as_bytes(batch["text"])], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["key"], found], ["key", "found"])

    kind = docs.schema["key"].dataType.simpleString()
    given = labels.groupBy("key", "label").agg(F.count("*").alias("n"))
    return docs.mapInArrow(run, f"key {kind}, found array<double>").join(given, "key").select("label", "n", "found")


def moments(rows: DataFrame, model: Ranking) -> tuple[np.ndarray, np.ndarray]:
    """Labels of groups of documents of like strength, and the sums of products of their features.

    A feature that is always 1 comes first, so a group's sums hold its size and the sums of its features too.
    """
    size = len(model.weights) + 1
    one, other = np.triu_indices(size)
    width = LIKE * (1 + np.linalg.norm(model.weights))
    names = [f"sum{k}" for k in range(len(one))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, "found", 2_000_000):
            scaled = model.scaled(matrix(batch["found"]))
            groups = 2 * np.floor(scaled @ model.weights / width).astype(np.int64) + batch["label"].to_numpy()
            order = np.argsort(groups, kind="stable")
            found, starts = np.unique(groups[order], return_index=True)
            scaled = np.column_stack([np.ones(len(scaled)), scaled])[order]
            products = scaled[:, one] * scaled[:, other] * batch["n"].to_numpy()[order, None]
            sums = np.add.reduceat(products, starts)
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums.T.copy())], ["like", *names])

    parts = rows.mapInArrow(run, ", ".join(["like bigint", *(f"{name} double" for name in names)]))
    found = np.array(sorted(parts.groupBy("like").agg(*map(F.sum, names)).collect()))
    sums = np.empty((len(found), size, size))
    sums[:, one, other] = sums[:, other, one] = found[:, 1:]
    return found[:, 0].astype(np.int64) % 2, sums


def newton_step(labels: np.ndarray, sums: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Change of the weights that lowers the logistic loss over all pairs of a document labelled 1 and one labelled 0."""
    (good, good_sums, good_products), (bad, bad_sums, bad_products) = (
        (s[:, 0, 0], s[:, 0, 1:], s[:, 1:, 1:]) for s in (sums[labels == 1], sums[labels == 0]))
    gaps = (good_sums @ weights / good)[:, None] - bad_sums @ weights / bad
    wrong = 1 / (1 + np.exp(np.clip(gaps, -30, 30)))
    unsure = wrong * (1 - wrong)
    pairs = good.sum() * bad.sum()
    slope = (good @ wrong @ bad_sums - wrong @ bad @ good_sums) / pairs + penalty * weights
    mixed = good_sums.T @ unsure @ bad_sums
    bend = (np.tensordot(unsure @ bad, good_products, 1) + np.tensordot(good @ unsure, bad_products, 1) - mixed - mixed.T) / pairs
    return -np.linalg.solve(bend + penalty * np.eye(len(slope)), slope)


def value_at(values: DataFrame, rank: int, parts: int = 2000) -> float:
    """The ``strength`` of the row with this rank, from 1, where every row stands for ``n``.

    Rows are counted in ranges, then those in the range that holds the rank in narrower ones, until it holds one value.
    """
    strength = F.col("strength")
    start, end = values.agg(F.min(strength), F.max(strength)).first()
    while start < end:
        part = F.least(F.floor((strength - start) / ((end - start) / parts)), F.lit(parts - 1))
        ranges = values.where(strength.between(start, end)).groupBy(part.alias("part")).agg(F.sum("n"), F.min(strength), F.max(strength))
        for _, count, start, end in sorted(ranges.collect()):
            if rank <= count:
                break
            rank -= count
    return start


def quantile_cut(rows: DataFrame, model: Ranking, below: int) -> float:
    """The strength that ``below`` of all labelled documents don't reach, midway between the two documents there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.round(model.strength(matrix(batch["found"])), 9)), batch["n"]], ["strength", "n"])

    values = rows.select("found", "n").mapInArrow(run, "strength double, n bigint")
    last = value_at(values, below)
    reached, following = values.agg(F.sum(F.when(F.col("strength") <= last, F.col("n"))),
                                    F.min(F.when(F.col("strength") > last, F.col("strength")))).first()
    return last if reached > below or following is None else (last + following) / 2


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        penalty: float = 1e-3, steps: int = 30) -> Ranking:
    """Learn the ranking from all labelled documents, by Newton's method.

    ``labels`` holds the rows to learn from; null labels are left out.  The cut
    is the quantile of strengths at the share of documents labelled 0.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("bigint").alias("label"))
    # Stored, since every step reads all of it.
    path = new_work_dir(docs.sparkSession, "features")
    measured(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")), known).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    width = len(features(b""))
    each = [F.col("found")[k] for k in range(width)]
    good, bad, *scale = rows.agg(*(F.coalesce(F.sum(F.when(F.col("label") == y, F.col("n"))), F.lit(0)) for y in (1, 0)),
                                 *map(F.avg, each), *map(F.stddev_pop, each)).first()
    model = Ranking(np.zeros(width), np.ones(width), np.zeros(width))
    if good or bad:
        model.centre, spread = steady(scale[:width]), steady(scale[width:])
        model.spread = np.where(spread > 1e-9, spread, 1.0)
    if good and bad:
        for _ in range(steps):
            change = newton_step(*moments(rows, model), model.weights, penalty)
            model.weights = steady(model.weights + change)
            if np.abs(change).max() < 1e-3:
                break
        model.cut = quantile_cut(rows, model, bad)
    return model


def score(docs: DataFrame, model: Ranking, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: ``key``, ``score`` from 0 to 1, at least ``CUT_SCORE`` for documents to keep.

    A null text counts as empty.  Repeated rows are scored each.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(x) for x in as_bytes(batch["text"])]).reshape(batch.num_rows, len(model.weights))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(model.score(rows))], ["key", "score"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
