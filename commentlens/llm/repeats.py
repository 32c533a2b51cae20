"""Removal of long passages that occur more than once, by prefix-free parsing.

Sorting all suffixes of a corpus shows every repeated string side by side, but
the corpus is too large to sort.  Prefix-free parsing sorts much less:

1. A rolling hash runs over every text.  Positions where it is smallest among
   all those that one string of the sought length covers are triggers.  They
   depend on the nearby bytes only, so equal passages have equal triggers and
   are cut into equal phrases.
2. The dictionary counts the phrases' opening strings.  A repeated passage
   opens with one that occurs again; all other text is done with here.
3. Around the remaining triggers, the order of what follows a trigger (the
   parse) and of what precedes it (the dictionary's phrase endings) are found by
   sorting, with the lengths of common prefixes.  Together they give the corpus
   order of all strings that span the trigger, and so the repeated ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.common import as_bytes, whole_groups
from commentlens.session import new_work_dir

#: Bytes that the rolling hash covers.
GRAM = 48
#: Texts are parsed in parts of this many bytes.
PART = 4_000_000
#: Occurrences of one opening string that are put in order in one task at most.
TOGETHER = 100_000
#: Triggers whose surroundings are compared at once before they are passed on.
MERGED = 5_000
FACTORS = [np.uint64(x | 1) for x in np.random.default_rng(17).integers(1 << 62, 1 << 63, GRAM // 8 + 1, np.uint64).tolist()]
PLACE_BITS = 23


def rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position on."""
    count = len(data) - GRAM + 1
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    out = np.zeros(count, np.uint64)
    for k, factor in enumerate(FACTORS[:-1]):
        out = (out ^ words[8 * k:8 * k + count]) * factor
        out ^= out >> np.uint64(32)
    return out * FACTORS[-1]


def triggers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Triggers of a text: hash, position, and first and last start of the strings that each is the trigger of.

    A string's trigger is the position of the smallest hash in it, the first of equals.
    """
    hashes = rolling(data)
    span = length - GRAM + 1
    placed = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    least, reach = placed, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    count = len(hashes) - span + 1
    least = np.minimum(least[:count], least[span - reach:span - reach + count])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    at = (least[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return hashes[at].view(np.int64), at, first, np.append(first[1:], count) - 1


def parse(docs: DataFrame, length: int) -> DataFrame:
    """All triggers of all texts: ``gram``, ``key``, ``at``, ``low``, ``high``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            found, rows = [], []
            for row, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                for part in range(start, max(start + 1, end - length + 1), PART):
                    if end - part >= length:
                        own = triggers(data[part:min(end, part + PART + length - 1)], length)
                        found.append(np.stack([own[0], *(x + part - start for x in own[1:])]))
                        rows.append(np.full(len(own[0]), row))
            if found:
                columns = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0]), batch["key"].take(pa.array(np.concatenate(rows))), *(pa.array(c.astype(np.int32)) for c in columns[1:])],
                    ["gram", "key", "at", "low", "high"])

    return docs.mapInArrow(run, f"gram bigint, key {docs.schema['key'].dataType.simpleString()}, at int, low int, high int")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text begins and ends."""
    texts = as_bytes(column)
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def surroundings(docs: DataFrame, length: int) -> DataFrame:
    """The bytes before and after each trigger in ``spots``, in fixed places: ``length - GRAM`` before, ``length`` after.

    Triggers of nearby texts with equal surroundings share a row that lists their
    ``places``, so runs of one phrase and common passages are passed on once, not
    once per occurrence.  ``least`` and ``most`` are how far before the trigger its strings start.
    """
    before = length - GRAM
    width = before + length

    def around(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, (text, spots) in enumerate(zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spots"])):
            flat = pa.RecordBatch.from_struct_array(spots.values)
            padded = np.frombuffer(bytes(before) + text + bytes(length), np.uint8)
            view = np.lib.stride_tricks.sliding_window_view(padded, width)
            for start in range(0, flat.num_rows, MERGED):
                part = flat.slice(start, MERGED)
                at, low, high = (part[c].to_numpy() for c in ("at", "low", "high"))
                places = pa.py_buffer(np.arange(0, width * len(at) + 1, width, dtype=np.int32))
                column = pa.Array.from_buffers(pa.binary(), len(at), [None, places, pa.py_buffer(np.ascontiguousarray(view[at]))])
                yield pa.RecordBatch.from_arrays(
                    [part["gram"], column, pa.array(at - low), pa.array(at - high), batch["key"].take(pa.array(np.full(len(at), row))), part["at"]],
                    ["gram", "around", "most", "least", "key", "at"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for part in (part for batch in batches for part in around(batch)):
            waiting.append(part)
            count += part.num_rows
            if count >= MERGED:
                yield merged(pa.concat_batches(waiting))
                waiting, count = [], 0
        if waiting:
            yield merged(pa.concat_batches(waiting))

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"gram bigint, around binary, most int, least int, places array<struct<key: {kind}, at: int>>")


def merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    """One row for all triggers with equal surroundings, with the list of their places."""
    same = ["gram", "around", "most", "least"]
    numbered = pa.Table.from_batches([rows.select(same)]).append_column("row", pa.array(np.arange(rows.num_rows)))
    groups = numbered.group_by(same, use_threads=False).aggregate([("row", "list")]).combine_chunks().to_batches()[0]
    members = groups["row_list"]
    places = rows.select(["key", "at"]).to_struct_array().take(members.flatten())
    ends = np.append(0, np.cumsum(members.value_lengths().to_numpy())).astype(np.int32)
    return pa.RecordBatch.from_arrays([*(groups[c] for c in same), pa.ListArray.from_arrays(pa.array(ends), places)], [*same, "places"])


def ranked(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each row of bytes in sorted order, and the length of the common prefix with the row before it."""
    rows = np.ascontiguousarray(rows)
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    differs = rows[order[1:]] != rows[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    rank = np.empty(len(rows), np.int64)
    rank[order] = np.arange(len(rows))
    return rank, np.append(-1, common)


def repeated(around: np.ndarray, most: np.ndarray, least: np.ndarray, copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far before each trigger the first and the last repeated string starts; -1 where there is none.

    For strings that start ``r`` bytes before the trigger, two are equal if they
    agree in the ``r`` bytes before it and in the ``length - r`` bytes after it,
    that is if no shorter common prefix lies between them in either order.
    Where surroundings have several ``copies``, all their strings are repeated.
    """
    before = length - GRAM
    behind, behind_common = ranked(around[:, :before][:, ::-1])
    ahead, ahead_common = ranked(around[:, before:])
    far, near = np.where(copies > 1, most, -1), np.where(copies > 1, least, -1)
    for r in range(before + 1):
        rows = np.flatnonzero((least <= r) & (r <= most))
        if len(rows) < 2:
            continue
        strings = (np.cumsum(behind_common < r)[behind[rows]] * (len(around) + 1) + np.cumsum(ahead_common < length - r)[ahead[rows]])
        order = np.argsort(strings)
        same = strings[order[1:]] == strings[order[:-1]]
        again = rows[order[np.append(False, same) | np.append(same, False)]]
        near[again] = np.where(near[again] < 0, r, near[again])  # r grows, so the first one found is the nearest
        far[again] = np.maximum(far[again], r)
    return far, near


def in_order(rows: DataFrame, length: int) -> DataFrame:
    """Spans ``key``, ``start``, ``end`` of repeated strings at triggers, whose equal opening strings come together."""
    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        around = np.frombuffer(b"".join(batch["around"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        copies = batch["places"].value_lengths().to_numpy()
        far, near = (np.repeat(x, copies) for x in repeated(around, *(batch[c].to_numpy().astype(np.int64) for c in ("most", "least")), copies, length))
        places = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        found, at = np.flatnonzero(far >= 0), places["at"].to_numpy()
        return pa.RecordBatch.from_arrays([places["key"].take(pa.array(found)), pa.array((at - far)[found].astype(np.int32)),
                                           pa.array((at - near)[found].astype(np.int32) + np.int32(length))], ["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(spans, whole_groups(batches, "gram", rows=30_000))

    sorted_rows = rows.repartition("gram").sortWithinPartitions("gram")
    kind = rows.schema["places"].dataType.elementType["key"].dataType.simpleString()
    return sorted_rows.mapInArrow(run, f"key {kind}, start int, end int")


def counted(rows: DataFrame, length: int) -> DataFrame:
    """As ``in_order``, for opening strings that occur too often for one task: every string is counted by its digest.

    Equal surroundings are counted once with their number, so copies don't multiply.
    """
    shape = ["around", "most", "least"]
    kinds = rows.groupBy(*shape).agg(F.sum(F.size("places")).alias("copies"))
    strings = kinds.select("around", "most", "least", "copies", F.explode(F.sequence("least", "most")).alias("r")).withColumn(
        "string", F.md5(F.substring(F.col("around"), F.lit(length - GRAM + 1) - F.col("r"), F.lit(length))))
    again = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    reach = strings.join(again, "string").groupBy(*shape).agg(F.max("r").alias("far"), F.min("r").alias("near"))
    return rows.join(reach, shape).select("far", "near", F.inline("places")).select(
        "key", F.expr("at - far").alias("start"), F.expr(f"at - near + {length}").alias("end"))


def copied_texts(source: DataFrame, length: int) -> DataFrame:
    """A span over the whole of every text of ``length`` bytes or more that several rows share."""
    texts = source.select("key", F.octet_length("text").alias("end"), F.xxhash64(F.lit(2), "text").alias("check")).where(F.col("end") >= length)
    same = ["key.text", "check", "end"]
    copied = texts.groupBy(*same).count().where("count > 1").drop("count")
    return (texts.select("key", *same).join(copied, ["text", "check", "end"])
            .select("key", F.lit(0).alias("start"), F.col("end").cast("int").alias("end")))


def cut_out(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate runs that the spans cover."""
    kept, runs, done = [], 0, 0
    covered = -1
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > covered:
            runs += 1
            kept.append(text[done:start])
        covered = done = max(covered, end)
    return b"".join([*kept, text[done:]]), runs


def remove_repeats(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text", whole_characters: bool = False,
                   together: int = TOGETHER) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Returns a row per input row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept`` (the remaining UTF-8 bytes).  Strings don't cross texts, and may
    overlap.  All occurrences go, the first one too.  A null text counts as
    empty; keys may be null or repeated, since rows are told apart by key and text.
    ``length`` must be over ``GRAM`` by 8 at least.  A repeated string may begin or
    end inside a character; with ``whole_characters``, ``kept`` is a text without
    the remains of such characters.
    """
    marks = F.struct(F.xxhash64(text).alias("text"), F.xxhash64(F.lit(1), text, key).alias("row"))
    source = docs.select(marks.alias("key"), F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    parsed = parse(source.select("key", "text"), length)
    # Strings that occur again only because a whole text does are left to copied_texts().
    place = F.xxhash64("key.text", "at")
    # Stored first: a join with the aggregate itself would keep all places of a common string in one task.
    stored = new_work_dir(docs.sparkSession, "dictionary")
    (parsed.groupBy("gram").agg(F.count("*").alias("often"), F.min(place).alias("one"), F.max(place).alias("other"))
     .where("one != other").select("gram", "often").write.parquet(stored))
    dictionary = docs.sparkSession.read.parquet(stored)
    spots = (parsed.join(dictionary, "gram").groupBy("key")
             .agg(F.collect_set(F.struct("gram", "often", "at", "low", "high")).alias("spots")))

    def near(condition: Callable[[Column], Column]) -> DataFrame:
        """Surroundings of some triggers.  Texts are always joined with all their columns, so Spark can shuffle them once."""
        chosen = spots.select("key", F.filter("spots", lambda s: condition(s["often"])).alias("spots")).where(F.size("spots") > 0)
        return surroundings(source.join(chosen.hint("shuffle_hash"), "key").select("key", "id", "text", "spots"), length)

    spans = (in_order(near(lambda often: often <= together), length).union(counted(near(lambda often: often > together), length))
             .union(copied_texts(source, length)))
    by_text = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept, runs = [], [], [], []
            for content, found in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                rest, count = cut_out(content, found or [])
                sizes.append(len(content))
                kept.append(rest.decode("utf-8", "ignore") if whole_characters else rest)
                runs.append(count)
                removed.append(len(content) - len(rest))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                                              pa.array(kept, pa.string() if whole_characters else pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = source.join(by_text.hint("shuffle_hash"), "key", "left").select("id", "text", "spans")
    kind = joined.schema["id"].dataType.simpleString()
    return joined.mapInArrow(run, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept {'string' if whole_characters else 'binary'}").withColumnRenamed("id", key)
