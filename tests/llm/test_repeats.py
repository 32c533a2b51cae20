"""Removal of repeated passages, against a count of all strings."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commentlens.llm import repeats

LENGTH = 64


def expected(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    """Size, removed bytes, runs and remaining bytes of each text, by counting every string."""
    whole = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in whole for i in range(len(t) - length + 1))
    out = []
    for t in whole:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out.append((len(t), sum(covered), runs, bytes(b for b, c in zip(t, covered) if not c)))
    return out


def made_up_texts() -> list[str | None]:
    """Texts with shared passages, copies, overlaps, runs of one letter and multi-byte characters."""
    draw = random.Random(3)
    word = lambda n: "".join(draw.choice("abcdefgh éß北 ") for _ in range(n))
    passage, short = word(150), word(30)
    same = word(400)
    return [
        None, "", "short", "a" * 500, "a" * 70, "b" * LENGTH, "c" * (LENGTH - 1), word(300) + passage + word(300), passage + word(50), word(90) + passage,
        word(200) + short + word(200), short + word(100), same, same, same, same[10:200] + word(100), "abcabcabc" * 40, word(40) + passage + passage[:100],
        *[word(20) + passage[k:k + 90] + word(20) for k in range(0, 60, 7)], "x" + same, word(2000),
    ]


@pytest.mark.parametrize("together", [100_000, 3])
def test_removes_what_a_count_of_all_strings_removes(spark, together):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(5)
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs, length=LENGTH, together=together).collect()}
    for i, (size, removed, runs, kept) in enumerate(expected(texts, LENGTH)):
        assert (rows[i]["n_bytes"], rows[i]["n_removed"], rows[i]["n_spans"], bytes(rows[i]["kept"])) == (size, removed, runs, kept), i


def test_texts_longer_than_one_part(spark, monkeypatch):
    draw = random.Random(5)
    passage = "".join(draw.choice("abcdef") for _ in range(100))
    texts = ["".join(draw.choice("abcdef") for _ in range(990)) + passage + "tail", passage + "other"]
    monkeypatch.setattr(repeats, "PART", 1000)
    cut = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=LENGTH)
    assert {r["doc_id"]: bytes(r["kept"]) for r in cut.collect()} == {i: x[3] for i, x in enumerate(expected(texts, LENGTH))}


def test_repeated_and_null_keys_keep_their_rows(spark):
    long = "".join(random.Random(9).choice("abcdef") for _ in range(100))
    docs = spark.createDataFrame([(1, long), (1, long), (None, "alone"), (None, None), (1, "alone too")], "doc_id long, text string")
    rows = repeats.remove_repeats(docs, length=LENGTH).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in rows) == [(0, 0), (5, 0), (9, 0), (100, 100), (100, 100)]


def test_whole_characters_leave_valid_text(spark):
    text = "é" * 100
    docs = spark.createDataFrame([(0, "a" + text), (1, "b" + text + "c")], "doc_id long, text string")
    rows = repeats.remove_repeats(docs, length=LENGTH, whole_characters=True).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == {0: "a", 1: "bc"}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_surroundings_are_passed_on_once(spark):
    # Made-up texts that end in the same long run of one phrase.
    texts = [f"text {i} begins, " + "over and over " * 100 for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").coalesce(1)
    found = repeats.parse(docs, LENGTH).groupBy("key").agg(F.collect_list(F.struct("gram", "at", "low", "high")).alias("spots"))
    spots = docs.join(found, "key").coalesce(1)
    rows = repeats.surroundings(spots, LENGTH).collect()
    places = sorted((p["key"], p["at"]) for r in rows for p in r["places"])
    assert places == sorted((r["key"], s["at"]) for r in found.collect() for s in r["spots"])
    assert len(places) > 4000 and len(rows) < len(places) / 5
