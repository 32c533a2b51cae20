"""Rejected messages, lost offsets and collection rounds over made-up rows."""

import datetime as dt
import json

from commentlens.operators import feeds
from commentlens.schemas import LOG

STAMP = dt.datetime(2026, 1, 5)


def test_runs_of_offsets_join_across_slices(spark):
    offsets = {0: [*range(5, 25), 27, 28, 40], 1: [7], 2: [0, 1, 1, 10, 11, 12, 19, 20, 21]}
    log = spark.createDataFrame([(p, o, STAMP + dt.timedelta(seconds=o), None) for p, found in offsets.items() for o in found], LOG)
    found = feeds.log_runs(log, together=10).orderBy("partition", "first_offset").collect()
    assert [tuple(r)[:5] for r in found] == [
        (0, 5, 24, 20, 0), (0, 27, 28, 2, 2), (0, 40, 40, 1, 11), (1, 7, 7, 1, 0), (2, 0, 1, 2, 0), (2, 10, 12, 3, 8), (2, 19, 21, 3, 6)]
    assert all((r.last_time - r.first_time).seconds == r.messages - 1 for r in found)


def test_a_video_that_many_searches_find(spark, monkeypatch):
    monkeypatch.setattr(feeds, "HITS_TOGETHER", 7)
    hits = [(f"s{i}", p, "hot" if p == i % 3 else f"v{(i + p) % 40}", "t", "c", "2026-01-02T00:00:00Z") for i in range(60) for p in range(3)]
    hits += [("twice", 0, "hot", "t", "c", "2026-01-02T00:00:00Z"), ("twice", 1, "hot", "t", "c", "2026-01-02T00:00:00Z"),
             ("old", 0, "hot", "t", "c", "2025-01-02T00:00:00Z")]
    videos = ["hot", "v1", "v2", "Hot"]
    pages = [(v, page, STAMP, json.dumps({"items": [{"id": f"{v}-{page}-{i}"} for i in range(4)]})) for v in videos for page in (1, 2)]
    found = feeds.collect_comments(
        spark.createDataFrame(hits, "search_id string, position int, video_id string, title string, channel string, published_at string"),
        spark.createDataFrame(pages, "video_id string, page int, fetched_at timestamp, body string"), max_comments=6)
    expected = [(s, p + 1, r + 1, f"{v}-{1 + r // 4}-{r % 4}") for s, p, v, *_ in hits if s != "old" and v in videos for r in range(6)]
    assert sorted((r.search_id, r.video_rank, r.comment_rank, r.comment_id) for r in found.collect()) == sorted(expected)
