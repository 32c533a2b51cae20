"""Only texts that are one JSON object give rows.  The broken messages are made up for the tests."""

import pytest

from commentlens import jobs
from commentlens.sources.log import decode_messages
from commentlens.sources.pages import flatten_threads, flatten_videos

JUNK = ["{'comment_id':'x'}", '{"comment_id":"x"}] junk', '{"comment_id":"x"}, {"comment_id":"y"}', '{"comment_id":"x","like_count":NaN}', "[]", "1", "null",
        "", None, '{"comment_id":"x"', '{"comment_id":"x"} {}', '[{"comment_id":"x"}]', '"x"', ',{"comment_id":"x"}', '{"comment_id":"x"},']


@pytest.mark.parametrize("message", JUNK)
def test_junk_gives_no_message(spark, message):
    log = spark.createDataFrame([(0, 0, message), (0, 1, ' {"comment_id":"ok"}\n')], "partition int, offset long, value string")
    assert [r.comment_id for r in decode_messages(log.withColumn("value", log.value.cast("binary"))).collect()] == ["ok"]


def test_pages_with_more_than_an_object_give_no_rows(spark):
    thread, video = '{"items":[{"id":"c"}]}', '{"items":[{"id":{"videoId":"v"}}]}'
    for body, flatten, columns in ((thread, flatten_threads, "'v' as video_id, 1 as page, now() as fetched_at"), (video, flatten_videos, "'s' as search_id")):
        bodies = [body, body + "] junk", body + " {}", body.replace('"', "'"), f"[{body}]", None]
        pages = spark.createDataFrame([(b,) for b in bodies], "body string").selectExpr("body", *columns.split(", "))
        assert flatten(pages).count() == 1


def test_an_empty_log_gives_an_empty_bronze_table(spark, small, tmp_path):
    spark.read.parquet(f"{small}/comment_log.parquet").where("false").write.parquet(str(tmp_path / "comment_log.parquet"))
    assert jobs.bronze_ingest(spark, str(tmp_path)).count() == 0
