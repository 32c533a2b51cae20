"""Stored API pages and scoring, against plain-Python versions of the same rules."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from commentlens import jobs
from commentlens.operators.scoring import LexiconModel, lexicon_score, truncate_tokens

TS = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def python_ts(text):
    if text is None:
        return None
    s = text.strip(" \t\n\r\x0b\x0c")
    if not TS.match(s):
        return None
    s = s[:10] + "T" + s[11:]
    if not re.search(r"(Z|[+-]\d{2}:\d{2})$", s):
        s += "Z"
    try:
        value = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def items_of(body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("items"), list):
        return None
    return obj["items"]


def python_threads(rows):
    out = []
    for r in rows:
        for pos, item in enumerate(items_of(r.body) or []):
            snip = ((item.get("snippet") or {}).get("topLevelComment") or {}).get("snippet") or {}
            likes = snip.get("likeCount")
            out.append((r.video_id, r.page, pos, item.get("id"), snip.get("authorDisplayName"), snip.get("textDisplay"),
                        snip.get("publishedAt"), 0 if likes is None else likes))
    return out


def python_videos(rows):
    out = []
    for r in rows:
        for pos, item in enumerate(items_of(r.body) or []):
            vid = (item.get("id") or {}).get("videoId")
            if vid is None:
                continue
            snip = item.get("snippet") or {}
            out.append((r.search_id, pos, vid, snip.get("title"), snip.get("channelTitle"), snip.get("publishedAt")))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_flatten_threads(spark, folder):
    pages = spark.read.parquet(f"{folder}/thread_pages.parquet").collect()
    got = jobs.flatten_threads(spark, folder).select("video_id", "page", "position", "comment_id", "author", "text",
                                                      "published_at", "like_count").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(python_threads(pages), key=repr)


def test_cap_per_video(spark, folder):
    pages = spark.read.parquet(f"{folder}/thread_pages.parquet").collect()
    latest = {}
    for p in pages:
        key = (p.video_id, p.page)
        best = latest.get(key)
        if best is None or (p.fetched_at, -len(p.body or "")) > (best.fetched_at, -len(best.body or "")) or (
                p.fetched_at == best.fetched_at and (p.body or "") < (best.body or "")):
            latest[key] = p
    comments = sorted(python_threads(latest.values()), key=lambda c: (c[0], c[1], c[2]))
    expected, counts = [], {}
    for c in comments:
        counts[c[0]] = counts.get(c[0], 0) + 1
        if counts[c[0]] <= 100:
            expected.append((c[0], counts[c[0]], c[1], c[2], c[3]))
    got = jobs.cap_per_video(spark, folder).select("video_id", "rank", "page", "position", "comment_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_flatten_and_recent_videos(spark, folder):
    searches = spark.read.parquet(f"{folder}/search_pages.parquet").collect()
    hits = python_videos(searches)
    got = jobs.flatten_videos(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(hits, key=repr)
    cutoff = dt.datetime(2026, 1, 1)
    recent, counts = [], {}
    for h in sorted(hits, key=lambda h: (h[0], h[1])):
        ts = python_ts(h[5])
        if ts is not None and ts >= cutoff:
            counts[h[0]] = counts.get(h[0], 0) + 1
            if counts[h[0]] <= 5:
                recent.append((h[0], counts[h[0]], h[1], h[2], ts))
    got = jobs.recent_videos(spark, folder).select("search_id", "rank", "position", "video_id", "published_ts").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(recent, key=repr)


def test_dim_video_titles(spark, folder):
    searches = spark.read.parquet(f"{folder}/search_pages.parquet").collect()
    fetched = {s.search_id: s.fetched_at for s in searches}
    best = {}
    for h in python_videos(searches):
        key = (-fetched[h[0]].timestamp(), h[0], h[1])
        if h[2] not in best or key < best[h[2]][0]:
            best[h[2]] = (key, h[3], h[4])
    got = jobs.dim_video_titles(spark, folder).collect()
    videos = jobs.dim_video(spark, folder).collect()
    assert sorted((r.video_sk, r.video_id) for r in got if r.video_id) == sorted(
        (r.video_sk, r.video_id) for r in videos if r.video_id)
    for r in got:
        title, channel = ("Unknown", "Unknown")
        if r.video_id in best:
            title, channel = best[r.video_id][1] or "Unknown", best[r.video_id][2] or "Unknown"
        assert (r.title, r.channel, r.category) == (title, channel, "General")


def test_scoring_udf_matches_jvm_expression(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = jobs.score_emotions(spark, folder)
    cleaned = jobs.dedup_comments(spark, folder).select("comment_id", "text")
    from commentlens.functions.text import clean_text
    expected = cleaned.select("comment_id", lexicon_score(clean_text("text")).alias("e")).select(
        "comment_id", "e.emotion_label", "e.emotion_score")
    assert scored.exceptAll(expected).count() == 0 and expected.exceptAll(scored).count() == 0
    labels = {r.emotion_label for r in scored.select("emotion_label").distinct().collect()}
    assert labels <= set(LexiconModel.LEXICON)


def test_lexicon_scores():
    model = LexiconModel()
    out = model(["love it", "love happy", "hate love", "", "okay wow", "sad sad gross"])
    assert [label for label, _ in out] == ["joy", "joy", "anger", "neutral", "neutral", "sadness"]
    assert [round(score, 3) for _, score in out] == [0.944, 0.971, 0.488, 0.143, 0.488, 0.655]


def test_truncate_tokens():
    assert truncate_tokens("a b  c d", 2) == "a b"
    assert truncate_tokens("a b", 5) == "a b"
    assert truncate_tokens("", 3) == ""


def test_score_with_model_covers_every_comment(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = jobs.score_with_model(spark, folder)
    assert scored.count() == jobs.dedup_comments(spark, folder).count()
    assert scored.where(F.col("emotion_label").isNull() | F.col("emotion_score").isNull()).count() == 0
