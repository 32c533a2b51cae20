"""Rounding, timestamps, labels and dense keys."""

import datetime as dt

from pyspark.sql import functions as F

from commentlens.functions.labels import capitalize, sentiment_label
from commentlens.functions.numbers import percent, rounded_mean, rounded_ratio
from commentlens.functions.times import format_iso_utc, parse_timestamp
from commentlens.operators.keys import number_rows


def test_rounded_mean(spark):
    df = spark.createDataFrame([(1, 1)] + [(1, 0)] * 200 + [(2, 2)] + [(2, 1)] * 199 + [(3, None)] + [(4, -3), (4, 0)],
                               "g int, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean("v").alias("m")).collect()}
    assert str(got[1]) == "0.00" and str(got[2]) == "1.01" and got[3] is None and str(got[4]) == "-1.50"
    one = spark.range(1).select(rounded_ratio(F.lit(-1), F.lit(8), 2).alias("a"), percent(F.lit(1), F.lit(3)).alias("b"),
                                percent(F.lit(1), F.lit(0)).alias("c")).first()
    assert (str(one.a), str(one.b), one.c) == ("-0.13", "33.3", None)


def test_parse_timestamps(spark):
    cases = [
        ("2026-01-03T23:30:00Z", dt.datetime(2026, 1, 3, 23, 30)),
        ("2026-01-03 23:30:00", dt.datetime(2026, 1, 3, 23, 30)),
        (" 2026-01-03T23:30:00.5+05:30 ", dt.datetime(2026, 1, 3, 18, 0, 0, 500000)),
        ("2026-01-03T23:30:00-01:00", dt.datetime(2026, 1, 4, 0, 30)),
        ("2026-01-03T23:30:00.1234567Z", None),
        ("2026-13-45T00:00:00Z", None),
        ("2026-02-30 00:00:00", None),
        ("03/01/2026 23:30", None),
        ("2026-01-03", None),
        ("not-a-date", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, s string")
    rows = df.select("i", parse_timestamp("s").alias("t")).orderBy("i").collect()
    assert [r.t for r in rows] == [c[1] for c in cases]


def test_format_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 3, 23, 30, 0, 120),), (dt.datetime(2026, 1, 3, 23, 30),)],
                               "t timestamp")
    rows = df.select(format_iso_utc("t").alias("s"), "t").select("s", "t", parse_timestamp("s").alias("back")).collect()
    assert [r.s for r in rows] == ["2026-01-03T23:30:00.000120Z", "2026-01-03T23:30:00Z"]
    assert all(r.back == r.t for r in rows)


def test_labels(spark):
    df = spark.createDataFrame([("joy",), ("surprise",), ("fear",), ("neutral",), ("Joy",), (None,), ("N/A",)],
                               "e string")
    rows = df.select(sentiment_label("e").alias("s"), capitalize("e").alias("c")).collect()
    assert [r.s for r in rows] == ["positive", "positive", "negative", "neutral", "neutral", "neutral", "neutral"]
    assert rows[-1].c == "N/a" and rows[0].c == "Joy"


def test_number_rows_ignores_partitioning(spark):
    base = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    base = base.unionByName(spark.createDataFrame([(None,)], "k string"))
    order = [F.col("k").asc_nulls_last()]
    results = []
    for parts, ranges in ((1, 1), (7, 3), (13, 17)):
        keyed = number_rows(base.repartition(parts), order, "sk", num_ranges=ranges)
        results.append(sorted((r.k or "~", r.sk) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    assert [sk for _, sk in results[0]] == list(range(5001))
    assert results[0][-1] == ("~", 5000)
