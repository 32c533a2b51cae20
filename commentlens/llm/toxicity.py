"""Toxicity by the nearest labelled examples.

Texts are compared as TF-IDF vectors over all their words; words that tell the
labels of the examples apart weigh more.  The nearest examples by exact cosine
come from inverted lists, one per word, cut into blocks of examples: each list
keeps its largest weight in each block, which bounds the cosine of everything in
it, so blocks that cannot hold a nearer example are skipped.  Votes are weighted
by cosine and by how common each label is, which makes the score a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import InitVar, dataclass, field
from hashlib import blake2b
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.common import as_bytes, labelled_sample, sample_texts

#: Lower-case letters; white space and ASCII punctuation part words.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Bytes of the longest run that counts as one word.
LONGEST = 32
#: Bytes of a long text that are split into words at once.
PIECE = 1_000_000
#: How much more a word weighs that tells the labels apart.
TELLING_WEIGHT = 8


def words(text: bytes) -> Counter:
    """How often a text holds each word.  Longer runs, as in scripts without spaces, count as all their pairs of characters."""
    found: Counter = Counter()
    text, start = text.translate(FOLDED), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        found.update(text[start:end].split())
        start = end
    for run in [word for word in found if len(word) > LONGEST]:
        times, signs = found.pop(run), run.decode(errors="replace")
        for pair, count in Counter(map(add, signs, signs[1:])).items():
            found[pair.encode()] += times * count
    return found


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The whole numbers from each start to before its end, after the position of the range that each is from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return owner, np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class Neighbours:
    """Labelled examples and their block-max inverted lists."""

    vocabulary: dict[bytes, int]  # the position of each word of the examples in their vectors
    idf: np.ndarray  # by position, with the weight of telling words
    ids: np.ndarray
    labels: np.ndarray
    share: float  # of label 1 among all labelled rows
    vectors: InitVar[tuple[np.ndarray, np.ndarray, np.ndarray]]  # example, position and weight of each word; examples have unit length
    votes: np.ndarray
    nearest: int = 25
    block: int = 512
    places: np.ndarray = field(init=False)  # the example of each posting; postings lie by word, then by example
    weights: np.ndarray = field(init=False)  # of each posting
    runs: np.ndarray = field(init=False)  # where the postings of one word in one block begin, and the end of all
    blocks: np.ndarray = field(init=False)  # the block of each run
    bounds: np.ndarray = field(init=False)  # the largest weight of each run
    lists: np.ndarray = field(init=False)  # the first run of each word, and the end of all
    seen: dict = field(init=False, default_factory=dict)

    def __post_init__(self, vectors: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        order = np.lexsort(vectors[:2])
        self.places, at, self.weights = (x[order] for x in vectors)
        blocks = self.places // self.block
        starts = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0))
        self.runs, self.blocks = np.append(starts, len(at)), blocks[starts]
        self.bounds = np.maximum.reduceat(self.weights, starts) if len(starts) else self.weights
        self.lists = np.searchsorted(at[starts], np.arange(len(self.idf) + 1))

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions and weights of a text's words, as far as any example has them."""
        found = words(text)
        at = np.array([self.vocabulary.get(word, -1) for word in found], np.int64)
        order = np.argsort(at)[np.count_nonzero(at < 0):]
        at, counts = at[order], np.fromiter(found.values(), float, len(found))[order]
        weights = (1 + np.log(counts)) * self.idf[at]
        return at, weights / max(np.sqrt((weights ** 2).sum()), 1e-12)

    def search(self, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and positions of the nearest examples, nearest first, ties by position."""
        word, runs = ranges(self.lists[at], self.lists[at + 1])
        blocks = self.blocks[runs]
        bounds = np.bincount(blocks, self.bounds[runs] * weights[word])
        left = np.argsort(-bounds, kind="stable")
        left = left[bounds[left] > 0]
        found, places, together = np.zeros(0), np.zeros(0, np.int64), 4
        while len(left):
            # The blocks with the highest bounds first, twice as many each time.
            near = np.zeros(len(bounds), bool)
            near[left[:together]] = True
            here = np.flatnonzero(near[blocks])
            run, spots = ranges(self.runs[runs[here]], self.runs[runs[here] + 1])
            cosines = np.bincount(self.places[spots], self.weights[spots] * weights[word[here]][run])
            least = np.partition(cosines, -self.nearest)[-self.nearest] - 1e-8 if len(cosines) > self.nearest else 0
            near = np.flatnonzero(cosines > max(least, 0))
            found, places = np.concatenate((found, cosines[near])), np.concatenate((places, near))
            order = np.lexsort((places, -found.round(9)))[:self.nearest]
            found, places = found[order], places[order]
            left, together = left[together:], 2 * together
            if len(found) == self.nearest:
                left = left[bounds[left] >= found[-1] - 1e-9]
        return found, places

    def score(self, text: bytes) -> tuple[float, list[int]]:
        """Probability of label 1, and the ids of the three nearest examples as evidence."""
        at, weights = self.vector(text)
        key = blake2b(at.tobytes() + weights.round(6).tobytes(), digest_size=16).digest()
        if key not in self.seen:
            if len(self.seen) > 50_000:
                self.seen.clear()
            cosines, places = self.search(at, weights)
            votes = cosines * self.votes[places]
            prior = 0.5 * min(self.votes, default=1.0)
            toxic = votes[self.labels[places] == 1].sum() + prior * self.share
            self.seen[key] = float(toxic / (votes.sum() + prior)), self.ids[places[:3]].tolist()
        return self.seen[key]


def telling(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the presence of each word tells label 1 from label 0, by the log-likelihood ratio.

    ``counts`` holds, per label, the number of examples with each word.
    """
    total, rows = counts.sum(axis=0), max(sizes.sum(), 1)
    expected = total * (sizes / rows)[:, None]
    missing, lacking = sizes[:, None] - counts, (rows - total) * (sizes / rows)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * sum(np.nan_to_num(a * np.log(a / b)).sum(axis=0) for a, b in ((counts, expected), (missing, lacking)))
    return (counts[1] / max(sizes[1], 1) > 4 * counts[0] / max(sizes[0], 1)) & (total >= 4) & (ratio > 20)


def fit_examples(examples: pa.Table, share: float) -> Neighbours:
    """Index labelled examples over all their words.

    ``examples`` has ``key``, ``label``, ``words`` and ``counts`` (see ``count_words``);
    ``share`` is the part of label 1 among the rows that they stand for.
    """
    examples = examples.combine_chunks()
    labels, ids = (examples[c].to_numpy().astype(np.int64) for c in ("label", "key"))
    sizes = np.bincount(labels, minlength=2).astype(float)
    listed = pa.chunked_array(examples["words"].chunks, pa.list_(pa.binary()))
    owner = np.repeat(np.arange(len(labels)), pa.compute.list_value_length(listed).to_numpy())
    encoded = pa.compute.list_flatten(listed).combine_chunks().dictionary_encode()
    encoded = encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    at, names = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_pylist()
    counts = np.stack([np.bincount(at[labels[owner] == label], minlength=len(names)) for label in (0, 1)]).astype(float)
    idf = np.log((1 + len(labels)) / (1 + counts.sum(axis=0))) + 0.1
    idf *= np.where(telling(counts, sizes), TELLING_WEIGHT, 1)
    weights = (1 + np.log(pa.compute.list_flatten(examples["counts"]).to_numpy())) * idf[at]
    weights /= np.sqrt(np.bincount(owner, weights ** 2, minlength=len(labels)))[owner]
    # Examples with the same strongest word lie together, so that blocks differ in their bounds.
    strongest = np.full(len(labels), len(names))
    by_weight = np.argsort(weights, kind="stable")
    strongest[owner[by_weight]] = at[by_weight]
    order = np.argsort(strongest, kind="stable")
    place = np.argsort(order)
    votes = np.where(labels == 1, share, 1 - share) / np.maximum(sizes[labels], 1)
    return Neighbours(dict(zip(names, range(len(names)))), idf, ids[order], labels[order], share, (place[owner], at, weights), votes[order])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text of each labelled row by its words, in order, and how often it has each."""
    for batch in batches:
        bags = [sorted(words(text).items()) for text in as_bytes(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["label"].cast(pa.int64()), pa.array([[word for word, _ in bag] for bag in bags], pa.list_(pa.binary())),
             pa.array([[count for _, count in bag] for bag in bags], pa.list_(pa.int64()))], ["key", "label", "words", "counts"])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        examples: int = 4000) -> Neighbours:
    """Index at most ``examples`` labelled texts, as many of either label where there are enough.

    ``labels`` holds the rows to learn from; null labels are left out.  The bound
    on the examples keeps the index small enough to send to every worker.  Words
    are counted in tasks; only the distinct words of each example and their counts are gathered.
    """
    known = labels.where(F.col(label).isin(0, 1))
    sizes = {row[0]: row[1] for row in known.groupBy(label).count().collect()}
    sample = sample_texts(docs, labelled_sample(known, key, label, examples), key, text)
    sample = sample.withColumn("key", F.col("key").cast("long")).orderBy("key", "label", "text")
    found = sample.mapInArrow(count_words, "key bigint, label bigint, words array<binary>, counts array<bigint>").toArrow()
    return fit_examples(found, sizes.get(1, 0) / max(sum(sizes.values()), 1))


def score(docs: DataFrame, model: Neighbours, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: ``key``, ``score`` from 0 to 1, ``evidence`` (ids of the nearest examples).

    Empty and null texts, and those without a word of any example, get the share
    of toxic texts among all labelled rows.  Repeated rows are scored each.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(x) for x in as_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array([x[0] for x in found], pa.float64()),
                 pa.array([x[1] for x in found], pa.list_(pa.int64()))], ["key", "score", "evidence"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, score double, evidence array<bigint>").withColumnRenamed("key", key)
