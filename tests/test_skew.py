"""Hot keys: a third of all rows under one comment id or one video."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from commentlens.operators.dedup import dedup_comments
from commentlens.operators.feeds import cap_per_video
from commentlens.schemas import BRONZE

P = dt.datetime(2026, 1, 1)


def test_dedup_with_a_hot_id(spark):
    rng = random.Random(3)
    rows = []
    for i in range(9000):
        cid = "" if i % 3 == 0 else f"c{i % 2000}"
        fetched = f"2026-01-{1 + rng.randrange(28):02d}T{rng.randrange(24):02d}:00:00Z"
        likes = None if rng.random() < 0.1 else rng.randrange(50)
        rows.append((cid, f"v{rng.randrange(5)}", f"a{rng.randrange(40)}", f"t{rng.randrange(9)}", "2025-12-01T00:00:00Z",
                     likes, fetched, P))
    df = spark.createDataFrame(rows, BRONZE).repartition(12)
    got = {r.comment_id: tuple(r) for r in dedup_comments(df).collect()}

    def preference(row):
        _, video, author, text, published, likes, fetched, processed = row
        return (fetched is None, [-ord(ch) for ch in fetched] if fetched else [], likes is None, -(likes or 0),
                video, author, text, published, processed)

    best = {}
    for row in rows:
        if row[0] not in best or preference(row) < preference(best[row[0]]):
            best[row[0]] = row
    assert got == best
    assert len(got) == 2001


def test_cap_with_a_hot_video(spark):
    rows = []
    for page in range(1, 301):
        items = [{"id": f"hot-{page}-{i}", "snippet": {"topLevelComment": {"snippet": {
            "authorDisplayName": "a", "textDisplay": "x", "publishedAt": "2026-01-01T00:00:00Z", "likeCount": i}}}}
            for i in range(20)]
        rows.append(("hot", page, P, json.dumps({"items": items})))
    for video in range(200):
        items = [{"id": f"v{video}-{i}"} for i in range(3)]
        rows.append((f"v{video}", 1, P, json.dumps({"items": items})))
    pages = spark.createDataFrame(rows, "video_id string, page int, fetched_at timestamp, body string").repartition(8)
    capped = cap_per_video(pages, max_results=150)
    hot = capped.where(F.col("video_id") == "hot").orderBy("rank").collect()
    assert [r.comment_id for r in hot] == [f"hot-{p}-{i}" for p in range(1, 9) for i in range(20)][:150]
    assert capped.where(F.col("video_id") != "hot").count() == 600
