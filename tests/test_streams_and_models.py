"""Restartable page stream, and a scoring model loaded once per Python worker."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from commentlens import jobs
from commentlens.operators.feeds import thread_messages
from commentlens.operators.scoring import score_emotions
from commentlens.schemas import BRONZE_FIELDS, MESSAGE_FIELDS
from commentlens.sources.log import decode_messages

class CountingModel:
    """A stand-in model that labels everything 'neutral'."""

    def __call__(self, texts):
        assert len(texts) <= 16
        return [("neutral", 0.5) for _ in texts]


class CountingFactory:
    """Builds the stand-in model and leaves one file per build in ``folder``."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        with open(os.path.join(self.folder, f"{os.getpid()}-{uuid.uuid4().hex}"), "w") as fh:
            fh.write("loaded")
        return CountingModel()


def test_model_loaded_once_per_worker(spark, small, tmp_path):
    spark.sparkContext.addPyFile(__file__)
    comments = jobs.dedup_comments(spark, small).select("comment_id", F.col("text").alias("text_cleaned"))
    comments = comments.repartition(24)
    scored = score_emotions(comments, CountingFactory(str(tmp_path)), batch_size=16)
    assert scored.count() == comments.count()
    assert scored.where("emotion_label != 'neutral'").count() == 0
    loads = os.listdir(tmp_path)
    workers = {name.split("-")[0] for name in loads}
    assert len(loads) == len(workers)
    assert len(loads) <= spark.sparkContext.defaultParallelism


class LetterModel:
    """A stand-in model whose tokens are single characters; it fails on texts of more than 512."""

    def cut(self, text, max_tokens):
        return text[:max_tokens]

    def __call__(self, texts):
        assert all(len(t) <= 512 for t in texts)
        return [(t[:1], 0.5) for t in texts]


def test_long_texts_are_cut_by_the_models_own_tokens(spark):
    spark.sparkContext.addPyFile(__file__)
    comments = spark.createDataFrame([("a", "語" * 20_000), ("b", "word " * 1000), ("c", "")], "comment_id string, text_cleaned string")
    scored = score_emotions(comments, LetterModel, max_tokens=512)
    assert {r.comment_id: r.emotion_label for r in scored.collect()} == {"a": "語", "b": "w", "c": ""}


def test_texts_are_scored_whole_unless_a_limit_is_given(spark):
    comments = spark.createDataFrame([("a", "word " * 1000)], "comment_id string, text_cleaned string")
    factory = lambda: lambda texts: [(str(len(t.split())), 0.5) for t in texts]
    assert [score_emotions(comments, factory, max_tokens=n).first().emotion_label for n in (None, 512)] == ["1000", "512"]


def test_two_models_in_one_session_give_their_own_scores(spark):
    comments = spark.createDataFrame([("a", "x")], "comment_id string, text_cleaned string")
    factories = [lambda: lambda texts: [("joy", 0.5) for _ in texts], lambda: lambda texts: [("fear", 0.5) for _ in texts]]
    assert [score_emotions(comments, f).first().emotion_label for f in factories] == ["joy", "fear"]


@pytest.mark.parametrize("files", [1, 5])
def test_stream_jobs_match_their_batches_on_files_and_folders(spark, small, tmp_path, monkeypatch, files):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 2)
    for name in ("comment_log", "thread_pages"):
        source, target = os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet"
        if files == 1:
            os.symlink(source, target)
        else:
            spark.read.parquet(source).repartition(files).write.parquet(str(target))
    folder = str(tmp_path)
    for stream, batch, columns in ((jobs.bronze_stream, jobs.bronze_ingest, BRONZE_FIELDS[:-1]), (jobs.thread_stream, jobs.threads_to_bronze, MESSAGE_FIELDS)):
        streamed, whole = (job(spark, folder).select(*columns) for job in (stream, batch))
        assert streamed.count() == whole.count() > 0
        assert streamed.exceptAll(whole).isEmpty()
