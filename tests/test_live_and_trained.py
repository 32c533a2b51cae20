"""Live daily statistics over made-up messages, and the trained emotion model over made-up comments."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from commentlens.operators import emotions, moments
from commentlens.operators.daily import daily_video_stats
from commentlens.operators.scoring import score_emotions
from commentlens.plans.silver import build_silver
from commentlens.schemas import LOG

STAMP = dt.datetime(2026, 1, 5)


def rows(frame):
    return sorted(map(repr, frame.collect()))


def messages(spark, draw, start, count):
    made = [{"comment_id": draw.choice(["a", "b", "c", "d", ""]), "video_id": draw.choice(["v", "w", None]), "text": draw.choice(["x", "xyz http://a.b", None]),
             "published_at": f"2026-01-0{draw.randint(1, 3)}T00:00:00Z", "like_count": draw.choice([None, 1, 8]),
             "fetched_at": f"2026-01-{draw.randint(1, 28):02d}T00:00:00Z"} for _ in range(count)]
    values = [json.dumps(m).encode() for m in made] + [b"junk", b"{}"]
    return spark.createDataFrame([(0, start + i, STAMP, v) for i, v in enumerate(values)], LOG)


def test_trained_model_names_unseen_comments(spark, tmp_path):
    draw, telling = random.Random(2), {"joy": ["great", "lovely"], "anger": ["awful", "furious"], "fear": ["scary", "creepy"]}
    filler = ["the", "video", "was", "very", "today", "again", "music"]

    def made(label):
        return " ".join([*draw.sample(filler, 4), draw.choice(telling[label])])

    examples = [(made(label), label) for label in telling for _ in range(40)] + [("the video", None), ("great", "delight"), (None, "joy")]
    frame = spark.createDataFrame(examples, "text_cleaned string, emotion_label string")
    path = str(tmp_path / "model")
    emotions.store_model(spark, emotions.train(frame), path)
    unseen = [(label, made(label)) for label in telling for _ in range(10)]
    model = emotions.stored_model(spark, path)
    found = score_emotions(spark.createDataFrame([*unseen, ("none", None), ("none", "")], "comment_id string, text_cleaned string"), model).collect()
    assert all(r.emotion_label == r.comment_id for r in found if r.comment_id != "none")
    assert all(1 / 7 <= r.emotion_score <= 1 for r in found)
    assert len({(r.emotion_label, r.emotion_score) for r in found if r.comment_id == "none"}) == 1
    # Nothing to learn from leaves the stored model as it is.
    emotions.store_model(spark, emotions.train(frame.where("false")), path)
    assert emotions.stored_model(spark, path)()(["great"]) == model()(["great"])


def test_bursts_and_titles_across_slices(spark):
    draw, hour = random.Random(7), moments.HOUR
    comments = [(f"c{i}", draw.choice(["v", "w", "V"]), draw.choice(["a", "b", None]), draw.randint(0, 40) * hour // 7) for i in range(150)]
    silver = spark.createDataFrame(comments, "comment_id string, video_id string, author string, at long").withColumn("published_at", F.timestamp_micros("at"))
    found = {r.video_id: (r.at, r.comments, r.authors) for r in moments.comment_bursts(silver, length=2 * hour).withColumn("at", F.unix_micros("burst_start")).collect()}
    for video in ("v", "w", "V"):
        hours = [(-sum(v == video and t <= x < t + hour for _, v, _, x in comments), t) for _, own, _, t in comments if own == video]
        count, start = min(hours)
        assert found[video] == (start, -count, len({a for _, v, a, x in comments if v == video and a and start <= x < start + hour}))
    hits = [(f"s{i:02d}", i % 3, draw.choice(["v", "w"]), draw.choice(["old", "new", None]), "ch", draw.randint(0, 12) * hour // 2) for i in range(25)]
    searched = spark.createDataFrame(hits, "search_id string, position int, video_id string, title string, channel string, at long")
    named = moments.title_when_commented(silver, searched.withColumn("fetched_at", F.timestamp_micros("at")).drop("at"), length=2 * hour)
    times = {c: (v, t) for c, v, _, t in comments}
    for row in named.withColumn("searched", F.unix_micros("searched_at")).collect():
        video, at = times[row.comment_id]
        best = min(((-t, s, p, title or "Unknown") for s, p, v, title, _, t in hits if v == video and t <= at), default=None)
        assert (row.title, row.searched) == (("Unknown", None) if best is None else (best[3], -best[0]))
    assert named.count() == len(comments)
