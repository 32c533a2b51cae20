"""Monthly reach, telling words, drift and comment versions against plain Python."""

import math
import os
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from commentlens import jobs
from commentlens.operators import daily, summaries
from commentlens.operators.history import comment_history
from commentlens.schemas import BRONZE


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def check_reach(found, comments):
    """``comments`` maps each group to its authors and likes."""
    assert {key: row["total_comments"] for key, row in found.items()} == {key: len(rows) for key, rows in comments.items()}
    for key, rows in comments.items():
        authors = len({author for author, _ in rows if author is not None})
        assert abs(found[key]["authors"] - authors) <= max(1, 0.1 * authors)
        likes, median = [n for _, n in rows if n is not None], found[key]["median_likes"]
        assert (median is None) == (not likes)
        if likes:
            assert median in likes
            assert max(sum(n < median for n in likes), sum(n > median for n in likes)) <= 0.53 * len(likes)


def test_months_from_daily_summaries(spark, folder):
    comments = defaultdict(list)
    for r in jobs.silver_build(spark, folder).where("video_id is not null and published_at is not null").collect():
        comments[r["video_id"], r["published_at"].date().replace(day=1)].append((r["author"], r["like_count"]))
    check_reach({(r["video_id"], r["month"]): r for r in jobs.period_reach(spark, folder).collect()}, comments)


def test_large_periods_merged_in_two_steps(spark):
    draw = random.Random(3)
    made = [(f"v{i % 2}", draw.randrange(60), draw.choice(["", "a", "a ", None, *map(str, range(8000))]), int(draw.expovariate(0.01)))
            for i in range(30_000)]
    silver = spark.createDataFrame(made, "video_id string, day int, author string, like_count int").withColumn(
        "published_at", F.timestamp_seconds(F.col("day") * 86_400))
    weekly = summaries.merge_summaries(summaries.summarize_days(silver), "video_id", F.date_trunc("week", "comment_date").alias("comment_date"))
    comments = defaultdict(list)
    for video, _, author, likes in made:
        comments[video].append((author, likes))
    check_reach({r["video_id"]: r for r in summaries.period_reach(weekly, F.lit(1).alias("all")).collect()}, comments)


def words_of(text):
    # The standard library has no letter classes: mark each character by its category first.
    kinds = "".join({"L": "a", "N": "a", "M": "m"}.get(unicodedata.category(c)[0], " ") for c in text)
    return {text[m.start():m.end()] for m in re.finditer("a[am]*", kinds)}


def test_telling_words(spark, folder):
    sizes, counts, overall = Counter(), Counter(), Counter()
    for r in jobs.silver_build(spark, folder).where("video_id is not null").select("video_id", "text_cleaned").collect():
        sizes[r[0]] += 1
        for word in words_of(r[1] or ""):
            counts[r[0], word] += 1
            overall[word] += 1
    everything, expected = sum(sizes.values()), defaultdict(dict)
    for (video, word), a in counts.items():
        mean, total = sizes[video] * overall[word] / everything, overall[word]
        if a * everything > sizes[video] * total:
            rest = (total - a) * math.log((total - a) / (total - mean)) if total > a else 0
            expected[video][word] = a, 2 * (a * math.log(a / mean) + rest)
    found = defaultdict(list)
    for r in jobs.video_keywords(spark, folder).orderBy("video_id", "rank").collect():
        found[r["video_id"]].append(r)
    assert found.keys() == expected.keys()
    for video, rows in found.items():
        best = sorted((score for _, score in expected[video].values()), reverse=True)[:10]
        assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
        assert [r["score"] for r in rows] == pytest.approx(best)
        assert all((r["comments"], pytest.approx(r["score"])) == expected[video][r["word"]] for r in rows)


def test_drift_names_each_kind_and_ends_with_the_upsert(spark, folder):
    stored = {(r["video_id"], r["comment_date"]): r for r in spark.read.parquet(f"{folder}/daily_stats_stored.parquet").collect()}
    actual = {(r["video_id"], r["comment_date"]): r for r in jobs.daily_video_stats(spark, folder).collect() if None not in r[:2]}
    expected = set()
    for key in stored.keys() | actual.keys():
        a, b = stored.get(key), actual.get(key)
        same = a and b and all(a[c] == b[c] for c in ("total_comments", "avg_likes", "avg_length", "url_count"))
        if not same:
            kind = "missing" if not a else "unbacked" if not b else "outdated"
            expected.add((*key, kind, a and a["total_comments"], b and b["total_comments"]))
    found = {tuple(r) for r in jobs.daily_drift(spark, folder).collect()}
    assert found == expected
    after = daily.daily_drift(jobs.daily_upsert(spark, folder), jobs.daily_video_stats(spark, folder))
    assert {tuple(r) for r in after.collect()} == {r for r in expected if r[2] == "unbacked"}


def test_versions_do_not_depend_on_slices(spark):
    draw = random.Random(8)
    made = [(draw.choice(["", "a"]), "v", draw.choice(["x", None]), "t", None, draw.choice([None, 1]), f"2026-01-{draw.randint(1, 28):02d}T00:00:00Z", None)
            for _ in range(80)] + [("a", "v", "x", "t", None, 1, "never", None), (None, "v", "x", "t", None, 1, "2026-01-01T00:00:00Z", None)]
    bronze = spark.createDataFrame(made, BRONZE)
    short, long = (sorted(map(repr, comment_history(bronze, length).collect())) for length in (86_400_000_000 * 3, 10 ** 18))
    assert short == long and len(short) > 20
    assert comment_history(bronze.limit(0)).count() == 0
