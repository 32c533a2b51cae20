"""License notices in documents, whole and altered, by voting on diagonals.

Every run of three words of a document is looked up among those of known
notices.  Each hit votes for a diagonal: the word at which the notice would have
to begin.  A notice that stands there unaltered gets all of its votes on one
diagonal; words that were put in or left out move the rest to a diagonal
nearby, so neighbouring diagonals are merged into one span.  A span counts if
enough of the notice's words are found, against the longer of the two.

All of it is built from Spark's own functions.  The known notices are a fixed
list and are broadcast; of a document, only its hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.llm.common import ready
from commentlens.llm.spelling import lower_ascii

#: Phrases that name a license by themselves, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Wordings by which a notice is also recognised if it was altered, and their labels.
NOTICES = {
    "released under the terms of the mit license": "mit",
    "released under mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "the software is provided as is without warranty of any kind express or implied": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under apache license 2 0": "apache-2",
    "you may not use this file except in compliance with the license": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
}
#: Words of a run.
RUN = 3
#: A notice's words are marked in the bits of a whole number.
MOST_WORDS = 62
#: Stands after the last run of every document, so that each has a hit.
NO_RUN = "named_struct('hash', 0L, 'check', 0L)"
#: Characters between words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and all characters beyond ASCII, A-Z lower-cased; none for a null text."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN), lambda w: w != "")


def _run(words: Column, at: Column) -> Column:
    """The run of words at a place as two hashes: one to look it up by, one to make sure that it is the same."""
    run = [F.get(words, at + i) for i in range(RUN)]
    return F.struct(F.xxhash64(*run).alias("hash"), F.xxhash64(F.lit(RUN), *run).alias("check"))


def known_runs(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every run of words of the known wordings with its place; one more row, of wording -1, meets each document once."""
    rows = []
    for number, (wording, label) in enumerate([*phrases.items(), *notices.items()]):
        words = wording.split()
        if not RUN <= len(words) <= MOST_WORDS:
            raise ValueError(f"a wording needs {RUN} to {MOST_WORDS} words: {wording}")
        rows += [(number, number < len(phrases), label, len(words), at, words[at:at + RUN]) for at in range(len(words) - RUN + 1)]
    rows.append((-1, False, None, 0, 0, None))
    known = docs.sparkSession.createDataFrame(rows, "wording int, whole boolean, label string, size int, at int, words array<string>")
    run = F.when(F.col("wording") >= 0, _run(F.col("words"), F.lit(0))).otherwise(F.expr(NO_RUN))
    return known.select("wording", "whole", "label", "size", "at", run.alias("run")).select("*", "run.*").drop("run")


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, least: float = 0.6,
         drift: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses of every whole document: ``key``, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels``, ``score``.

    ``n_base`` counts the places where the words of a phrase stand next to each
    other; ``first_word`` and ``last_word`` are where the first and the last of
    them begin, from 0, null if there are none.  ``labels`` adds those of phrases
    and notices that are altered: with at least the share ``least`` of their words,
    at most ``drift`` words put in or left out at a time.  ``score`` is the largest share found,
    1 for a whole phrase and 0 if no three words of any wording occur.

    Null and empty texts have no words and no labels.  Repeated rows, and those
    with a repeated or null key, are scanned each.
    """
    ready(docs.sparkSession)
    words = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), words_of(F.col(text)).alias("words"))
    runs = words.select("key", "row", F.concat(F.transform("words", lambda w, i: _run(F.col("words"), i)), F.array(F.expr(NO_RUN))).alias("runs"))
    # The outer form keeps Spark from filtering on the size of the list first, which would make every list twice.
    places = runs.select("key", "row", F.posexplode_outer("runs").alias("place", "run")).select("key", "row", "place", "run.*")
    hits = places.join(F.broadcast(known_runs(docs, phrases, notices)), ["hash", "check"])

    # Votes: one row for each diagonal.  The bits of ``found`` are the words of the wording that stand there.
    bits = F.call_function("shiftleft", F.lit((1 << RUN) - 1).cast("long"), F.col("at"))
    begin = F.when(F.col("wording") >= 0, F.col("place") - F.col("at")).otherwise(0)
    lines = (hits.groupBy("row", "key", "wording", "whole", "label", "size", begin.alias("begin"))
             .agg(F.bit_or(bits).alias("found"), F.min("place").alias("low"), (F.max("place") + RUN).alias("high"),
                  F.max(F.when(F.col("wording") < 0, F.col("place"))).alias("n_words")))

    share = lambda found, low, high: F.bit_count(found) / F.greatest(F.col("size"), high - low)
    order = Window.partitionBy("row", "wording").orderBy("low", "begin")
    apart = (F.abs(F.col("begin") - F.lag("begin").over(order)) > drift) | (F.col("low") - F.lag("high").over(order) > drift)
    spans = (lines.withColumn("own", share(F.col("found"), F.col("low"), F.col("high")))
             .withColumn("base", F.col("whole") & (F.bit_count("found") == F.col("size")))
             .withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
             .groupBy("row", "key", "wording", "label", "size", "span")
             .agg(F.bit_or("found").alias("found"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("own").alias("own"),
                  F.count_if("base").alias("bases"), F.min(F.when(F.col("base"), F.col("begin"))).alias("first"),
                  F.max(F.when(F.col("base"), F.col("begin"))).alias("last"), F.max("n_words").alias("n_words"))
             .withColumn("share", F.when(F.col("wording") >= 0, F.greatest("own", share(F.col("found"), F.col("low"), F.col("high")))).otherwise(0.0)))

    named = lambda when: F.array_join(F.sort_array(F.collect_set(F.when(when, F.col("label")))), ",")
    return spans.groupBy("row", "key").agg(
        F.max("n_words").cast("long").alias("n_words"), F.sum("bases").alias("n_base"), F.min("first").cast("long").alias("first_word"),
        F.max("last").cast("long").alias("last_word"), named(F.col("bases") > 0).alias("base_labels"),
        named((F.col("bases") > 0) | (F.col("share") >= least)).alias("labels"), F.max("share").alias("score"),
    ).select(F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
