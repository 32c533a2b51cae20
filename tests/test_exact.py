"""Exact arithmetic and parsing against Python, over many generated and real values."""

import datetime as dt
import os
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from commentlens import jobs
from commentlens.functions.numbers import percent, rounded_mean

TS = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def half_away(value: Fraction, places: int) -> Decimal:
    """Round an exact fraction to ``places`` decimals, halves away from zero."""
    scaled = abs(value) * 10**places
    units = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    result = Decimal(units).scaleb(-places).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return -result if value < 0 else result


def test_rounded_mean_matches_fractions(spark):
    rng = random.Random(7)
    rows = []
    for g in range(1500):
        n = rng.choice([1, 2, 3, 7, 8, 200, 201, 999])
        big = rng.random() < 0.1
        for _ in range(n):
            v = rng.randint(-2**31, 2**31 - 1) if big else rng.randint(-50, 300)
            rows.append((g, None if rng.random() < 0.05 else v))
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean("v").alias("m")).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        kept = [v for v in values if v is not None]
        expected = half_away(Fraction(sum(kept), len(kept)), 2) if kept else None
        assert got[g] == expected, (g, kept[:5])


def test_percent_matches_fractions(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(0, n), n) for n in (rng.randint(1, 10**7) for _ in range(3000))]
    df = spark.createDataFrame(pairs, "part long, whole long")
    got = df.select("part", "whole", percent("part", "whole").alias("p")).collect()
    for r in got:
        assert r.p == half_away(Fraction(100 * r.part, r.whole), 1), (r.part, r.whole)


def python_ts(text):
    if text is None:
        return None
    s = re.sub(r"^[\t-\r\x1c-\x1f\x85\s]+|[\t-\r\x1c-\x1f\x85\s]+$", "", text)
    if not TS.match(s):
        return None
    s = s[:10] + "T" + s[11:]
    if not re.search(r"(Z|[+-]\d{2}:\d{2})$", s):
        s += "Z"
    try:
        value = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_parse_timestamps_match_python(spark, data_root):
    for folder in ("odd", "sf0.01"):
        rows = jobs.parse_timestamps(spark, os.path.join(data_root, folder)).collect()
        for r in rows:
            assert r.published_ts == python_ts(r.published_at), r.published_at
            assert r.fetched_ts == python_ts(r.fetched_at), r.fetched_at


def test_calendar_parts_match_python(spark, small):
    for r in jobs.calendar_parts(spark, small).collect():
        if r.published_at is None:
            assert (r.hour, r.day_of_week, r.is_weekend, r.week_of_year) == (None, None, False, None)
            continue
        t = r.published_at
        assert (r.hour, r.month, r.year) == (t.hour, t.month, t.year)
        assert r.day_of_week == t.isoweekday() % 7 + 1
        assert r.week_of_year == t.isocalendar()[1]
        assert r.is_weekend == (t.isoweekday() >= 6)
    assert jobs.calendar_parts(spark, small).where(F.col("is_weekend").isNull()).count() == 0
