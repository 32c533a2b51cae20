"""Sentiment derived from emotion labels, and display forms of labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Emotions counted as positive and as negative; every other label is neutral.
POSITIVE_EMOTIONS = ("joy", "surprise")
NEGATIVE_EMOTIONS = ("anger", "disgust", "fear", "sadness")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_label(emotion, positive=POSITIVE_EMOTIONS, negative=NEGATIVE_EMOTIONS) -> Column:
    """'positive', 'negative' or 'neutral'; null and unknown labels are neutral."""
    emotion = _as_col(emotion)
    return (
        F.when(emotion.isin(*positive), F.lit("positive"))
        .when(emotion.isin(*negative), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def sentiment_score(label, score) -> Column:
    """The emotion score widened to double, negated when negative, 0.0 when neutral."""
    label, score = _as_col(label), _as_col(score)
    wide = score.cast("double")
    return (
        F.when(label == "positive", wide)
        .when(label == "negative", -wide)
        .otherwise(F.lit(0.0))
    )


def capitalize(c) -> Column:
    """First character upper-cased, the rest lower-cased ('N/A' gives 'N/a')."""
    c = _as_col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))
