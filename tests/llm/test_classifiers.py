"""Toxicity, quality and language: accuracy on documents left out of the fit, and odd rows."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from commentlens.llm import language, quality, toxicity
from commentlens.llm.queries import languages, quality_scores, toxicity_scores

ODD = [(1, None), (2, ""), (3, "123 !?"), (3, "123 !?"), (None, "some words"), (5, "word " * 50_000)]


def accuracy(scored, truth, label: str, guess: str) -> float:
    held = scored.where("held_out").join(truth.select("doc_id", label).where(f"{label} is not null"), "doc_id")
    return held.agg(F.avg((F.col(guess) == F.col(label)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels, docs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("labels", "documents"))
    assert accuracy(toxicity_scores(spark, folder), labels, "toxic", "predicted") >= 0.95
    assert accuracy(quality_scores(spark, folder), labels, "quality", "predicted") >= 0.9
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    assert accuracy(languages(spark, folder), lettered, "lang", "lang_pred") >= 0.95


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in ODD], "doc_id long, text string, key string")


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 0)], [(5, 1)], [(3, None), (2, 0)]])
def test_odd_rows_and_few_labels(spark, odd, known):
    labels = spark.createDataFrame(known, "doc_id long, label int")
    for module in (toxicity, quality):
        rows = module.score(odd, module.fit(odd, labels, label="label")).collect()
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    named = labels.select("doc_id", F.col("label").cast("string").alias("lang"))
    rows = language.identify(odd, language.fit(odd, named)).collect()
    assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["language"] for r in rows if r["doc_id"] in (1, 2, 3)} == {"und"}


def test_nearest_examples_match_brute_force():
    draw = np.random.default_rng(4)
    weights = draw.random((500, 30)) * (draw.random((500, 30)) < 0.2)
    weights = weights[weights.any(axis=1)]
    weights = (weights / np.linalg.norm(weights, axis=1, keepdims=True)).astype(np.float32)
    labels = draw.integers(0, 2, len(weights))
    index = toxicity.Neighbours({}, np.ones(30), np.arange(len(weights)), labels, 0.5, (*np.nonzero(weights), weights[weights > 0]), np.ones(len(weights)), block=16)
    for _ in range(50):
        at = np.sort(draw.choice(30, 4, replace=False))
        query = draw.random(4)
        query /= np.linalg.norm(query)
        cosines = weights[:, at] @ query
        found, places = index.search(at, query)
        best = np.sort(cosines)[::-1][:len(found)]
        assert np.allclose(found, best) and np.allclose(cosines[places], found)


def test_few_long_texts_are_learned_from_as_a_whole(spark):
    # Made-up texts of 2,000 windows that differ everywhere but in four windows spread over them.
    texts = [[word * 64] * 2000 for word in ("zuz ", "qiq ")]
    for text in texts:
        for place in (0, 666, 1332, 1999):
            text[place] = "same" * 64
    docs = spark.createDataFrame([(i, "".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    network = language.fit(docs, spark.createDataFrame([(0, "z"), (1, "q")], "doc_id long, lang string"))
    assert [name for name, _ in network.predict([b"zuz " * 64, b"qiq " * 64])] == ["z", "q"]


def labelled_examples(texts, labels):
    rows = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(labels), pa.array(texts)], ["key", "label", "text"])
    return pa.Table.from_batches(toxicity.count_words([rows]))


def test_every_telling_word_counts():
    # Made-up words: each stands in 20 texts of label 1 and in none of label 0.
    words = [f"{i * 7919 % 1000003:06d}x{i}" for i in range(600)]
    texts = [word for word in words for _ in range(20)]
    plain = [f"plain {i}" for i in range(len(texts))]
    labels = [1] * len(texts) + [0] * len(plain)
    model = toxicity.fit_examples(labelled_examples(texts + plain, labels), 0.5)
    assert all(model.score(word.encode())[0] > 0.9 for word in words)
    assert model.score(b"plain 7")[0] < 0.5


def test_whole_scores_match_brute_force():
    # Made-up texts of few words, so that many examples are near each.
    draw = random.Random(6)
    made = lambda label: " ".join(draw.choices([f"w{i}" for i in range(60)], k=12) + ["bad"] * (label and draw.random() < 0.8))
    labels = [int(draw.random() < 0.3) for _ in range(1500)]
    texts = [made(label) for label in labels]
    share, count = 0.1, Counter(word for text in texts for word in set(text.split()))
    model = toxicity.fit_examples(labelled_examples(texts, labels), share)

    def vector(text):
        found = {word: (1 + math.log(n)) * (math.log((1 + len(texts)) / (1 + count[word])) + 0.1) * (toxicity.TELLING_WEIGHT if word == "bad" else 1)
                 for word, n in Counter(text.split()).items() if word in count}
        length = math.sqrt(sum(w * w for w in found.values()))
        return {word: w / length for word, w in found.items()}

    known = [vector(text) for text in texts]
    votes = [share / sum(labels), (1 - share) / (len(labels) - sum(labels))]
    for text in [made(i % 2) + " unseen" for i in range(40)]:
        asked = vector(text)
        nearest = sorted(((sum(w * other.get(word, 0) for word, w in asked.items()), label) for other, label in zip(known, labels)), reverse=True)[:25]
        toxic, clean = (sum(cosine * vote for cosine, label in nearest if label == kind) for kind, vote in zip((1, 0), votes))
        prior = 0.5 * min(votes)
        assert model.score(text.encode())[0] == pytest.approx((toxic + prior * share) / (toxic + clean + prior))


def test_runs_without_spaces_count_as_pairs_of_characters():
    run = "\u4f60\u597d" * 400_000
    assert toxicity.words(f"One, one {run}".encode()) == {b"one": 2, "\u4f60\u597d".encode(): 400_000, "\u597d\u4f60".encode(): 399_999}
    assert toxicity.words(b"ab " * 700_000) == {b"ab": 700_000}


def test_nearly_every_text_has_a_score_of_its_own(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").where("text != ''").select("doc_id"), "doc_id")
    most = scores.groupBy("score").count().agg(F.max("count")).first()[0]
    assert most < 0.05 * scores.count()


def test_scores_do_not_depend_on_partitions(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("documents", "labels"))
    for module in (toxicity, quality):
        results = [module.score(d, module.fit(d, l)).select("doc_id", F.round("score", 9)) for d, l in ((docs, labels), (docs.repartition(7), labels.repartition(5)))]
        assert results[0].exceptAll(results[1]).isEmpty()


def test_quality_learns_from_all_pairs_of_labelled_documents(spark):
    # Made-up texts; those of label 1 have longer words and fewer digits, mostly.
    draw = random.Random(8)
    given = [int(draw.random() < 0.7) for _ in range(300)]
    texts = [" ".join("ab1"[draw.randrange(2 + (draw.random() < 0.5 - 0.2 * y))] * draw.randint(1, 5 + 2 * y) for _ in range(draw.randint(3, 40))) for y in given]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # The first document is labelled three times, so it counts three times.
    labels = spark.createDataFrame([*enumerate(given), (0, given[0]), (0, given[0]), (1, None)], "doc_id long, quality int")
    model = quality.fit(docs, labels)

    rows = model.scaled(np.array([quality.features(text.encode()) for text in texts]))
    rows, known = np.concatenate([rows, rows[:1], rows[:1]]), np.array(given + given[:1] * 2)
    gaps = (rows[known == 1][:, None] - rows[known == 0]).reshape(-1, rows.shape[1])
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        wrong = 1 / (1 + np.exp(gaps @ weights))
        bend = gaps.T @ (gaps * (wrong * (1 - wrong))[:, None]) / len(gaps) + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, 1e-3 * weights - gaps.T @ wrong / len(gaps))
    assert np.allclose(model.weights, weights, atol=2e-3)
    assert (rows @ model.weights < model.cut).sum() == (known == 0).sum()


def test_rank_among_repeated_values(spark):
    values = [(-1.5, 2), (0.0, 1), (1e-9, 3), (1e-9, 1), (700.0, 1)]
    rows = spark.createDataFrame(values, "strength double, n long")
    assert [quality.value_at(rows, rank, parts=3) for rank in range(1, 9)] == [-1.5, -1.5, 0, 1e-9, 1e-9, 1e-9, 1e-9, 700]
