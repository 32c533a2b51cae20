"""An emotion classifier trained on labelled comments.

A multinomial logistic regression over the words of the cleaned text.  Spark
counts the words and sums the gradients in tasks; the driver holds only the
weights, whose number is bounded by the size of the vocabulary.  The
model is stored as a table of words and weights, and scores texts through ``operators.scoring``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators.scoring import ModelFactory
from commentlens.sources.tables import path_exists

# The labels that a comment can have.
EMOTIONS = ("anger", "disgust", "fear", "joy", "neutral", "sadness", "surprise")
# What separates words: ASCII white space, signs and punctuation.
BETWEEN = r"[\x00-/:-@\[-`{-\x7f]+"
MODEL_SCHEMA = "word string, weights array<double>"


def words(text: Column) -> Column:
    """The distinct words of a cleaned text; none for a null one."""
    return F.array_distinct(F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN), lambda w: w != ""))


def train(examples: DataFrame, vocabulary: int = 50_000, penalty: float = 0.002) -> list[tuple[str | None, list[float]]]:
    """Weights of each word for each emotion; the row of the null word holds the constants.

    ``examples`` has ``text_cleaned`` and ``emotion_label``; other labels than the
    seven are left out.  The ``vocabulary`` commonest words that occur in two or more examples count.
    Without labelled examples there are no weights.
    """
    known = examples.where(F.col("emotion_label").isin(*EMOTIONS)).select(words(F.col("text_cleaned")).alias("words"), "emotion_label")
    counts = {r["emotion_label"]: r["count"] for r in known.groupBy("emotion_label").count().collect()}
    labels = sorted(counts)
    # A label that was never seen can't be told.
    constants = np.array([0.0 if e in counts else -1e9 for e in EMOTIONS])
    if len(labels) < 2:
        return [(None, constants.tolist())] if labels else []
    rows = known.withColumn("label", (F.array_position(F.lit(labels), F.col("emotion_label")) - 1).cast("double"))
    common = rows.select(F.explode("words").alias("word")).groupBy("word").count().where("count > 1")
    place = [EMOTIONS.index(label) for label in labels]
    if common.isEmpty():
        constants[place] = [np.log(counts[label]) for label in labels]
        return [(None, constants.tolist())]
    counted = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, minDF=2, binary=True).fit(rows)
    fitted = LogisticRegression(family="multinomial", regParam=penalty, maxIter=60, standardization=False).fit(counted.transform(rows))
    constants[place] = fitted.interceptVector.toArray()
    weights = np.zeros((len(counted.vocabulary), len(EMOTIONS)))
    weights[:, place] = fitted.coefficientMatrix.toArray().T
    return [(None, constants.tolist()), *zip(counted.vocabulary, weights.tolist())]


class TrainedModel:
    """Names the likeliest emotion of each text, and its probability."""

    def __init__(self, rows: list[tuple[str | None, list[float]]]) -> None:
        self.weights = {word: np.array(weights) for word, weights in rows}
        self.constants = self.weights.pop(None)
        self.between = re.compile(BETWEEN)

    def __call__(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        found = []
        for text in texts:
            known = [self.weights[w] for w in sorted({*self.between.split(text or "")}) if w in self.weights]
            scores = self.constants + sum(known)
            chances = np.exp(scores - scores.max())
            best = int(chances.argmax())
            found.append((EMOTIONS[best], float(chances[best] / chances.sum())))
        return found


def store_model(spark: SparkSession, rows: list[tuple[str | None, list[float]]], path: str) -> None:
    """Replace the model stored at ``path``; nothing is written if there is nothing to store."""
    if rows:
        spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def stored_model(spark: SparkSession, path: str) -> ModelFactory | None:
    """Factory of the model stored at ``path``, for ``operators.scoring``; None if there is none."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(MODEL_SCHEMA).parquet(path).orderBy("word").collect()
    return partial(TrainedModel, [(r["word"], r["weights"]) for r in rows])


def held_out_accuracy(scored: DataFrame, labelled: DataFrame, key: str) -> DataFrame:
    """Labelled examples, the share that a model named right, and the share of their commonest label, in one row."""
    both = scored.select(key, F.col("emotion_label").alias("named")).join(labelled.where(F.col("emotion_label").isin(*EMOTIONS)), key)
    each = both.groupBy("emotion_label").agg(F.count("*").alias("n"), F.count_if(F.col("named") == F.col("emotion_label")).alias("hits"))
    total = F.sum("n")
    return each.agg(F.coalesce(total, F.lit(0)).alias("examples"), (F.sum("hits") / total).alias("accuracy"), (F.max("n") / total).alias("commonest_share"))
