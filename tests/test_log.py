"""Decoding log messages: hand-made cases and a brute-force decoder in Python."""

import json
import os

import pytest

from commentlens import jobs
from commentlens.schemas import LOG
from commentlens.sources.log import decode_messages, drop_missing_ids

MESSAGES = [
    (b'{"comment_id":"a","like_count":3,"extra":1}', ("a", 3)),
    (b'{"comment_id":"b","like_count":"many"}', ("b", None)),
    (b'{"comment_id":7,"like_count":3000000000}', ("7", None)),
    (b'{"comment_id":""}', ("", None)),
    (b'{"comment_id":"c"', None),
    (b"nope", None),
    (b'[{"comment_id":"z"}]', None),
    (None, None),
    (b"", None),
    (b'{"comment_id":"e","like_count":3.5}', ("e", None)),
    (b'  {\n "comment_id": "f", "like_count": -2147483648\n}\n', ("f", -2147483648)),
    (b'{"comment_id":"g"} trailing', None),
    (b'{"comment_id":"h\xffi"}', ("h�i", None)),
    (b'{"video_id":"v"}', ("<null>", None)),
    (b'{"comment_id":"x"}{"comment_id":"y"}', None),
    (b'{"comment_id":"x"},{"comment_id":"y"}', None),
    (b'{"comment_id":"q]"}', ("q]", None)),
]


def test_decoder_cases(spark):
    rows = [(0, i, None, m) for i, (m, _) in enumerate(MESSAGES)]
    log = spark.createDataFrame(rows, LOG)
    decoded = {r.offset: r for r in decode_messages(log).collect()}
    for i, (_, expected) in enumerate(MESSAGES):
        if expected is None:
            assert i not in decoded, MESSAGES[i][0]
        else:
            cid, likes = expected
            assert decoded[i].like_count == likes
            assert decoded[i].comment_id == (None if cid == "<null>" else cid)
    kept = drop_missing_ids(decode_messages(log)).collect()
    assert sorted(r.comment_id for r in kept) == sorted(
        e[0] for _, e in MESSAGES if e is not None and e[0] != "<null>")


def python_decode(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def text(x):
        if x is None or isinstance(x, str):
            return x
        if isinstance(x, bool):
            return "true" if x else "false"
        return json.dumps(x)

    likes = obj.get("like_count")
    if not (isinstance(likes, int) and not isinstance(likes, bool) and -2**31 <= likes < 2**31):
        likes = None
    return (text(obj.get("comment_id")), text(obj.get("video_id")), text(obj.get("author")), text(obj.get("text")),
            text(obj.get("published_at")), likes, text(obj.get("fetched_at")))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decoder_matches_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {(r.partition, r.offset): tuple(r)[2:] for r in jobs.decode_messages(spark, path).collect()}
    expected = {}
    for r in jobs.log_scan(spark, path).collect():
        d = python_decode(r.value)
        if d is not None:
            expected[(r.partition, r.offset)] = d
    assert got == expected


def test_bronze_counts(spark, small):
    log = jobs.log_scan(spark, small)
    assert log.count() == log.select("partition", "offset").distinct().count()
    bronze = jobs.bronze_ingest(spark, small)
    assert bronze.count() == jobs.drop_missing_ids(spark, small).count()
    assert bronze.where("processed_at is null").count() == 0


def test_log_audit(spark, small):
    rows = jobs.log_audit(spark, small).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3]
    assert all(r.total_messages == jobs.log_scan(spark, small).count() for r in rows)
    assert all(r.preview.endswith("...") and ": " in r.preview for r in rows)
