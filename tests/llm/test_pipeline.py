"""The corpus pipeline, on real and odd documents."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")


def test_every_step_passes_on_what_it_keeps(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    names, counts = docs.columns, [docs.count()]
    for number, (_, step) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        step(spark, docs, small).write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == names
    assert counts[0] > counts[1] > counts[2] > counts[3] >= counts[4] > counts[0] // 4
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()


def test_steps_take_documents_with_nulls_repeats_and_none(spark, small):
    like = spark.read.parquet(f"{small}/documents.parquet").limit(3)
    nulls = like.selectExpr(*[f"cast(null as {kind}) as {name}" for name, kind in like.dtypes])
    for docs in (like.where("false"), like.union(like).union(nulls)):
        for _, step in corpus_pipeline.STAGES:
            assert step(spark, docs, small).count() >= 0


def test_near_copies_leave_one(spark, small):
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words[:-2]), " ".join(words[::-1])]
    first = spark.read.parquet(f"{small}/documents.parquet").limit(1)
    docs = first.drop("doc_id", "text").crossJoin(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select(*first.columns)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_repeated_rows_leave_one(spark, small):
    # Made-up texts of over 200 bytes.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(100)) for name in ("red", "green", "blue", "grey"))
    rows = [(1, a), (1, a), (None, b), (None, b), (3, c), (4, c + " more"), (4, d), (None, None), (None, None)]
    first = spark.read.parquet(f"{small}/documents.parquet").limit(1)
    docs = first.drop("doc_id", "text").crossJoin(spark.createDataFrame(rows, "doc_id long, text string")).select(*first.columns)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small)
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept.collect() if r["text"]) == sorted([(a, 1), (b, None), (c, 3), (d, 4)])
    assert kept.where("text is null").count() == 2
    left = corpus_pipeline.cut_repeats(spark, kept.where("text is not null"), small)
    assert {r["text"] for r in left.collect()} == {a, b, c, d}
