import random
from collections import Counter

from pyspark.sql import functions as F

from commentlens.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(words, least_count, ratio):
    count = {w: n for w, n in Counter(words).items() if n >= least_count}
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-count[x], x), default=None)
        form[w] = best if best is not None and count[best] >= ratio * count[w] else None
    rows = []
    for w in count:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, count[w], len(near[w]), count.get(form[w])))
    return sorted(rows)


def found(spark, words, **options):
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return sorted(tuple(r) for r in spelling.variants(frame, **options).collect())


def test_variants_match_brute_force(spark):
    draw = random.Random(5)
    words = ["".join(draw.choice("abé𝒳") for _ in range(int(draw.triangular(1, 12, 3)))) for _ in range(1500)]
    words += ["colour"] * 40 + ["color"] * 4 + ["colr"] * 2 + ["x" * 3000] * 30 + ["x" * 2999] * 3
    assert found(spark, words, ratio=3) == expected(words, 2, 3)


def test_large_groups_are_split_without_losing_pairs(spark, monkeypatch):
    draw = random.Random(6)
    words = [f"shared{draw.choice('abc')}{draw.choice('abc')}{draw.choice('abc')}ending" for _ in range(200)] + ["sharedaabending"] * 90
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 4)
    assert found(spark, words) == expected(words, 2, 10)


def test_odd_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [None, None, "once", "twice", "twice"]) == [("twice", None, "twice", 2, 0, None)]


def test_letter_runs(spark):
    frame = spark.createDataFrame([("Größe9ÉTÉ, a-bcĀd",), (None,), ("",)], "text string")
    runs = [r[0] for r in frame.select(spelling.letter_runs(F.col("text"), 2)).collect()]
    assert runs == [["größe", "ÉtÉ", "bc"], [], []]
