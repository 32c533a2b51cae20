"""Spelling variants: rare words grouped with the common word one edit away.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  Near words share the beginning or the end, so words are dealt
into groups by either, and each group is one sorted list.  The list is scanned
for many words at once: the row of the edit matrix after a prefix is computed
once for all neighbours that share the prefix, only the band that one edit can
reach is kept, and a range of the list whose shared prefix is already more than
one edit away is skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.common import in_blocks, ready, whole_groups
from commentlens.session import materialize, new_work_dir

#: Runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words of a group that are compared in one task; larger groups are split.
BLOCK_WORDS = 20_000
#: Words that look for their neighbours at once.
SEARCHED = 2_000


def letter_runs(text: Column, least: int = 1) -> Column:
    """All whole runs of at least ``least`` Latin letters, A-Z lower-cased; none for a null text."""
    runs = F.regexp_extract_all(text, F.lit(f"({LETTERS}{{{least},}})"), F.lit(1))
    return F.transform(F.coalesce(runs, F.array().cast("array<string>")), lower_ascii)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shared_prefixes(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Code points that each word shares with the one before it; -1 for the first of a group."""
    shared = np.where(np.diff(groups, prepend=groups[:1]) == 0, 0, -1)
    shared[:1] = -1
    alive, depth = np.flatnonzero(shared == 0), 0
    while len(alive):
        alive = alive[np.minimum(sizes[alive - 1], sizes[alive]) > depth]
        alive = alive[codes[starts[alive - 1] + depth] == codes[starts[alive] + depth]]
        shared[alive] += 1
        depth += 1
    return shared


def one_edit_apart(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, groups: np.ndarray,
                   wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each wanted word and, beside it, of every word of its group that is one edit from it.

    ``codes`` holds the code points of all words, which are sorted by group, then
    by code points; a word has ``sizes`` of them from ``starts`` on.
    """
    shared = shared_prefixes(codes, starts, sizes, groups)
    first = np.flatnonzero(shared < 0)
    padded = np.concatenate([[-1], codes, [-1] * 4])
    words, found = [wanted[:0]], [wanted[:0]]
    for at in range(0, len(wanted), SEARCHED):
        word = wanted[at:at + SEARCHED]
        # A range of the list is known by its first word.  The band of the edit matrix holds the edits from the
        # range's shared prefix to as many code points of the word, one fewer and one more; 2 is 2 or more.
        here = first[np.searchsorted(first, word, "right") - 1]
        same = np.zeros(len(word), np.int64)
        fewer, more, depth = same + 2, same + 1, 0
        while len(word):
            # Cut each range where the next code point changes.
            cuts = np.flatnonzero(shared <= depth)
            ranges = np.append(np.flatnonzero(shared[cuts] < depth), len(cuts))
            part = np.searchsorted(cuts, here)
            parts = ranges[np.searchsorted(ranges, part, "right")] - part
            owner = np.repeat(np.arange(len(word)), parts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts) + part[owner]
            here, end = cuts[place], np.append(cuts[1:], len(shared))[place]
            word, fewer, same, more = word[owner], fewer[owner], same[owner], more[owner]
            rest = sizes[word] - depth
            over = sizes[here] == depth
            near = over & (np.select([rest == -1, rest == 0, rest == 1], [fewer, same, more], 2) == 1)
            words.append(word[near])
            found.append(here[near])
            alone = (here == word) & (end == here + 1)
            left = ~over & ~alone & (rest >= 0)
            word, here, fewer, same, more = word[left], here[left], fewer[left], same[left], more[left]
            letter, own = padded[starts[here] + depth + 1], starts[word] + depth
            fewer = np.minimum(fewer + (letter != padded[own]), same + 1)
            same = np.minimum(np.minimum(same + (letter != padded[own + 1]), more + 1), fewer + 1)
            more = np.minimum(np.minimum(more + (letter != padded[own + 2]), same + 1), 2)
            reached = np.minimum(np.minimum(fewer, same), more) < 2
            word, here = word[reached], here[reached]
            fewer, same, more = fewer[reached], same[reached], more[reached]
            depth += 1
    return np.concatenate(words), np.concatenate(found)


def near_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pairs of near words of a batch of whole groups, in either direction, with the second one's count."""
    batch = batch.take(pc.sort_indices(batch, [("group", "ascending"), ("turned", "ascending")]))
    text = batch["turned"].to_pylist()
    sizes = np.array([len(x) for x in text], np.int64)
    starts = np.cumsum(sizes) - sizes
    codes = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32).astype(np.int64)
    longer, part, by_end, front = (batch[c].to_numpy(zero_copy_only=False) for c in ("longer", "part", "by_end", "front"))
    a, b = one_edit_apart(codes, starts, sizes, batch["group"].to_numpy(), np.flatnonzero(longer))
    twice = part[a] == part[b]
    # Words that share the end are turned round.  Those that share the beginning too are found by that.
    left, depth = np.flatnonzero(by_end[a] & ~twice), 0
    while len(left):
        through = front[a[left]] == depth
        twice[left[through]] = True
        left = left[~through & (sizes[b[left]] > depth)]
        last = [starts[x[left]] + sizes[x[left]] - 1 - depth for x in (a, b)]
        left = left[codes[last[0]] == codes[last[1]]]
        depth += 1
    a, b = a[~twice], b[~twice]
    one_way = ~longer[b]
    word, near = np.concatenate([a, b[one_way]]), np.concatenate([b, a[one_way]])
    return pa.RecordBatch.from_arrays([batch["word"].take(pa.array(word)), batch["word"].take(pa.array(near)), batch["n"].take(pa.array(near))],
                                      ["word", "near", "near_n"])


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near``, ``near_n`` of distinct words that are one edit apart, in either direction.

    With ``m`` code points in the longer word, near words share their first
    ``(m + 1) / 2`` or their last ``m - (m + 1) / 2`` code points.  So each word
    is listed under both for its own length, where it looks for others, and for
    the next length, where longer words look for it.
    """
    size = F.length("word")

    def listed(more: int, by_end: bool) -> Column:
        longest = size + more
        front = F.floor((longest + 1) / 2).cast("int")
        share = F.right("word", longest - front) if by_end else F.left("word", front)
        return F.struct(F.lit(not more).alias("longer"), F.lit(by_end).alias("by_end"), longest.alias("longest"), share.alias("share"),
                        front.alias("front"), (F.reverse("word") if by_end else F.col("word")).alias("turned"))

    places = F.inline(F.array(*[listed(more, by_end) for more in (0, 1) for by_end in (False, True)]))
    rows = words.select("word", "n", F.xxhash64("word").alias("node"), places)
    groups = in_blocks(rows, ["by_end", "longest", "share"], "node", BLOCK_WORDS)
    dealt = (groups.select("group", "part", "word", "n", "longer", "by_end", "front", "turned")
             .repartition("group").sortWithinPartitions("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "group"):
            yield near_words(batch)

    return dealt.mapInArrow(run, "word string, near string, near_n long")


def variants(words: DataFrame, word: str = "word", least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The common form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has a row for each time that a word occurs; null words are left out.
    Words with fewer than ``least_count`` rows take no part.  A word's form is the commonest of its
    near words (on a tie the first in code-point order) if that is at least
    ``ratio`` times as common as the word; else it is null.  ``root`` is where
    following the forms ends, the word itself if it has none.  Without words
    there are no rows.
    """
    spark = ready(words.sparkSession)
    path = new_work_dir(spark, "vocabulary")
    (words.select(F.col(word).alias("word")).where("word is not null").groupBy("word").agg(F.count("*").alias("n"))
     .where(F.col("n") >= least_count).write.parquet(path))
    known = spark.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_pairs(known).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = materialize(known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")))
    # A form is commoner than its word, so the chains have an end; each step doubles how far they are followed.
    step = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(step.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        step = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(step, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
