"""Emotion scoring with a supplied classifier, and attaching stored scores.

A classifier is any object built by a picklable factory that maps a list of
texts to ``(label, probability)`` pairs.  It is loaded lazily, once per Python
worker, and fed Arrow batches through an iterator pandas UDF, ``batch_size``
texts per call.  Texts are scored whole unless ``max_tokens`` is given.  A model
with its own tokenizer has a method ``cut(text, max_tokens)`` for that; for
others, tokens are separated by white space.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

SCORE_TYPE = StructType([StructField("emotion_label", StringType()), StructField("emotion_score", FloatType())])

ModelFactory = Callable[[], Callable[[Sequence[str]], Sequence[tuple[str, float]]]]

_MODELS: dict[str, object] = {}
_TOKEN = re.compile(r"\S+")


def truncate_tokens(text: str, max_tokens: int) -> str:
    """Cut a text after its ``max_tokens``-th white-space separated token."""
    end = None
    for count, match in enumerate(_TOKEN.finditer(text), start=1):
        if count == max_tokens:
            end = match.end()
            break
    return text if end is None else text[:end]


def _model_for(key: str, factory: ModelFactory):
    model = _MODELS.get(key)
    if model is None:
        model = factory()
        _MODELS[key] = model
    return model


def scoring_udf(factory: ModelFactory, batch_size: int = 16, max_tokens: int | None = None):
    """An iterator pandas UDF: cleaned text -> struct(emotion_label, emotion_score).

    Workers keep a model under a digest of its factory's pickled content, so
    every copy of one factory shares a model and different factories never do.
    """
    key = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model_for(key, factory)
        cut = getattr(model, "cut", truncate_tokens)
        for texts in batches:
            values = [t if max_tokens is None else cut(t, max_tokens) for t in texts.tolist()]
            labels: list[str] = []
            scores: list[float] = []
            for start in range(0, len(values), batch_size):
                for label, prob in model(values[start:start + batch_size]):
                    labels.append(label)
                    scores.append(prob)
            yield pd.DataFrame({"emotion_label": labels, "emotion_score": np.asarray(scores, dtype=np.float32)})

    return F.pandas_udf(score, SCORE_TYPE)


def score_emotions(comments: DataFrame, factory: ModelFactory, *, text_col: str = "text_cleaned",
                   batch_size: int = 16, max_tokens: int | None = None) -> DataFrame:
    """Top emotion and its probability for every comment, empty texts included."""
    udf = scoring_udf(factory, batch_size, max_tokens)
    scored = comments.select("comment_id", udf(F.coalesce(F.col(text_col), F.lit(""))).alias("s"))
    return scored.select("comment_id", "s.emotion_label", "s.emotion_score")


def attach_scores(comments: DataFrame, scores: DataFrame) -> DataFrame:
    """Stored label and score by exact comment id; unmatched comments get nulls.

    ``scores`` holds one row per id, so no comment is multiplied.  Both sides
    are shuffled on ``comment_id``, which the dedup step already partitions on.
    """
    return comments.join(scores.select("comment_id", "emotion_label", "emotion_score"), "comment_id", "left")


class LexiconModel:
    """A deterministic word-count classifier used as a stand-in model.

    It counts each label's words among the ``[a-z]+`` runs of a text.  The label
    with most hits wins, ties go to the first alphabetically and no hits means
    'neutral'.  The probability is ``(100*top + 1) / (100*total + 7)``.
    It is not an approximation of a trained emotion model.
    """

    # Words that count for each label.
    LEXICON = {
        "anger": ("hate", "furious", "idiot", "stupid"),
        "disgust": ("gross",),
        "fear": ("afraid",),
        "joy": ("love", "happy"),
        "neutral": ("okay",),
        "sadness": ("sad",),
        "surprise": ("wow",),
    }
    WORD = re.compile(r"[a-z]+")

    def __init__(self):
        self.labels = sorted(self.LEXICON)
        self.word_label = {w: label for label, words in self.LEXICON.items() for w in words}

    def __call__(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        out = []
        for text in texts:
            hits = dict.fromkeys(self.labels, 0)
            for word in self.WORD.findall(text or ""):
                label = self.word_label.get(word)
                if label is not None:
                    hits[label] += 1
            total = sum(hits.values())
            if total == 0:
                out.append(("neutral", float(np.float32(1 / 7))))
                continue
            top = max(hits.values())
            label = next(lbl for lbl in self.labels if hits[lbl] == top)
            out.append((label, float(np.float32((100 * top + 1) / (100 * total + 7)))))
        return out


def lexicon_model() -> LexiconModel:
    """Factory of the stand-in classifier."""
    return LexiconModel()


def lexicon_score(text: Column) -> Column:
    """The stand-in classifier as a JVM expression, for checking the Python path."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("([a-z]+)"), 1)
    def in_vocab(vocab):
        return lambda w: w.isin(*vocab)

    counts = {label: F.size(F.filter(words, in_vocab(vocab))) for label, vocab in LexiconModel.LEXICON.items()}
    total = sum(counts.values(), F.lit(0))
    top = F.greatest(*counts.values())
    label = F.coalesce(*[F.when(counts[lbl] == top, F.lit(lbl)) for lbl in sorted(counts)])
    label = F.when(total == 0, F.lit("neutral")).otherwise(label)
    score = ((top * 100 + 1).cast("double") / (total * 100 + 7).cast("double")).cast("float")
    return F.struct(label.alias("emotion_label"), score.alias("emotion_score"))
