"""Packing of tokenized documents into training sequences of balanced attention cost.

A sequence's cost is estimated as its tokens plus the square of each piece's
length, since tokens attend within their own document.  Documents are taken in
descending length; each goes to the sequence of lowest cost that has room for
it.  A document that fits nowhere whole is cut at the largest room left.
Capacities are set so that they add up to the tokens at hand: full sequences,
and for the rest sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.bpe import WORDS, ByteVocabulary

#: Tokens that are packed together; bounds a worker's memory.
TOKENS_TOGETHER = 2_000_000
#: Tokens at which the quadratic part of a piece's cost equals the linear part.
EVEN_COST_AT = 1024


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """A fast encoder over the tokenizer file's vocabulary, loaded once per worker.

    It merges by token id, so the file's ids must follow the order of its merges.
    """
    vocabulary = ByteVocabulary(path)
    results = [merged for _, _, merged in vocabulary.merges]
    if any(a >= b for a, b in zip(results, results[1:])):
        raise ValueError(f"the ids of {path} don't follow its merges")
    special = set(vocabulary.special.values())
    return tiktoken.Encoding("own", pat_str=WORDS, special_tokens=vocabulary.special,
                             mergeable_ranks={t: i for i, t in vocabulary.tokens.items() if i not in special})


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths: ``(document, start, length, sequence, offset)`` per piece.

    Empty documents get no piece.  Equal lengths keep their order.
    """
    pieces, sequence = [], 0
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            pieces.append((int(doc), start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    total = int(rest.sum())
    free = np.array([capacity] * (total // capacity)
                    + [1 << bit for bit in range(capacity.bit_length()) if total % capacity >> bit & 1], np.int64)
    size, cost = free.copy(), np.zeros(len(free))
    waiting = [(-int(rest[doc]), int(doc), int(lengths[doc] - rest[doc])) for doc in np.flatnonzero(rest)]
    heapq.heapify(waiting)
    while waiting:
        length, doc, start = heapq.heappop(waiting)
        length = -length
        at = int(np.where(free >= length, cost, np.inf).argmin())
        if free[at] < length:
            at = int(free.argmax())
            heapq.heappush(waiting, (int(free[at]) - length, doc, start + int(free[at])))
            length = int(free[at])
        pieces.append((doc, start, length, sequence + at, int(size[at] - free[at])))
        free[at] -= length
        cost[at] += length + length * length / EVEN_COST_AT
    return pieces


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every whole document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``key``, ``start`` and ``length`` in the document's
    ids, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids``
    (unsigned 32-bit little-endian).  A null or empty text is the end id alone.
    Repeated rows are packed each.  Documents are packed in the partitions they
    arrive in, so nothing is shuffled and no source or key can gather in one task.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def packed(keys: list, ids: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = np.array([len(x) for x in ids], np.int64)
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*assign(lengths, capacity)))
        tokens = [ids[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)]
        columns = [pa.array(keys).take(pa.array(doc)) if keys else None, *map(pa.array, (start, length, lengths[doc], sequence + first, offset)),
                   pa.array(tokens, pa.binary())]
        return (pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]),
                first + int(sequence.max()) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoding(tokenizer), np.array([end_id], "<u4")
        following = TaskContext.get().partitionId() << 33
        keys, ids, tokens = [], [], 0
        for batch in batches:
            for name, content in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                found = own.encode_to_numpy(content or "", allowed_special="all").astype("<u4")
                keys.append(name)
                ids.append(np.concatenate((found, end)))
                tokens += len(found) + 1
                if tokens >= TOKENS_TOGETHER:
                    out, following = packed(keys, ids, following)
                    yield out
                    keys, ids, tokens = [], [], 0
        if ids:
            yield packed(keys, ids, following)[0]

    kind = source.schema["key"].dataType.simpleString()
    schema = (f"key {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
              "offset bigint, ids binary")
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
