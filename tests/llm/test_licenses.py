import random

from commentlens.llm import licenses

COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def scanned(spark, texts):
    frame = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    return {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in licenses.scan(frame).collect()}


def test_phrases_match_brute_force(spark):
    draw = random.Random(3)
    parts = ["under", "the", "MIT", "license", "apache", "version", "2", "cc", "by", "nc", "under the mit license", "CC-BY-NC", "é"]
    texts = ["; ".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(300)]
    rows = scanned(spark, texts)
    for number, text in enumerate(texts):
        words = text.lower().replace(";", " ").replace("-", " ").split()
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        assert rows[number][:5] == (len(words), len(starts), min(starts, default=None), max(starts, default=None), labels)
        assert {*labels.split(",")} - {""} <= {*rows[number][5].split(",")}


def test_altered_notices(spark):
    rows = scanned(spark, [
        "You can not use this file except in full compliance with the License",
        "the software is provided 'as is', with no warranty of any kind, express or implied",
        "the file may be used in any way; a license is not needed",
    ])
    assert [rows[i][5] for i in range(3)] == ["apache-2", "mit", ""]
    assert 0.6 <= rows[0][6] < 1 and rows[0][1] == 0


def test_odd_rows(spark):
    long = "under the MIT license " * 30_000
    rows = scanned(spark, [None, "", "...", long])
    assert rows[0] == rows[1] == rows[2] == (0, 0, None, None, "", "", 0.0)
    assert rows[3] == (120_000, 30_000, 0, 119_996, "mit", "mit", 1.0)
    assert scanned(spark, []) == {}
    repeated = spark.createDataFrame([(None, "cc by nc"), (None, "cc by nc"), (7, "x"), (7, "cc by nc")], "doc_id long, text string")
    assert sorted(r["n_base"] for r in licenses.scan(repeated).collect()) == [0, 1, 1, 1]
