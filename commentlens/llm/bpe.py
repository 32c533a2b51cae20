"""Byte-pair encoding and decoding with an index of pair occurrences.

The distinct words of a batch are laid out in one symbol list.  An index maps
each mergeable pair to all its positions there.  Ranks are applied in ascending
order: every occurrence of the pair is merged, and the pairs that a merge
creates are added to the index.  A rule's result only takes part in later rules,
so each rank is visited once, and the outcome equals merging word by word.
Words are encoded once per worker and kept in a bounded cache.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.common import gathered

#: Byte-level pre-tokenization: contractions, then runs of letters, numbers, other signs and white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker keeps at most.
CACHED_WORDS = 800_000

ENDED, MERGED = -1, -2


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


class ByteVocabulary:
    """Tokens, merge rules and special tokens of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.tokens: dict[int, bytes] = {i: bytes(symbols[c] for c in t) for t, i in vocabulary.items()}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.merges = []
        for merge in spec["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.append((vocabulary[left], vocabulary[right], vocabulary[left + right]))


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class PairIndexCodec:
    """Encoder and decoder over one vocabulary."""

    def __init__(self, path: str) -> None:
        vocabulary = ByteVocabulary(path)
        self.rules = vocabulary.merges
        pairs = np.array([left << 20 | right for left, right, _ in self.rules], np.int64)
        self.by_pair = np.argsort(pairs)
        self.pairs = np.append(pairs[self.by_pair], np.iinfo(np.int64).max)
        self.tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens) + 1)]
        self.byte_ids = np.zeros(256, np.int64)
        for token_id, token in vocabulary.tokens.items():
            if len(token) == 1:
                self.byte_ids[token[0]] = token_id
        self.special = vocabulary.special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(WORDS)
        self.forget()

    def forget(self) -> None:
        """Empty the cache but for the special tokens."""
        self.numbers = Numbers((text, i) for i, text in enumerate(self.special))
        self.ids = np.array([*self.special.values()], np.int64)
        self.ends = np.arange(len(self.special) + 1)

    def split(self, text: str) -> list[str]:
        """Words of a text; a special token's string is a word of its own."""
        if not any(special in text for special in self.special):
            return self.words.findall(text)
        parts = self.special_pattern.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.words.findall(part))]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the rule that merges each pair, -1 where there is none."""
        pairs = np.where((left < 0) | (right < 0), -1, left << 20 | right)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.by_pair[np.minimum(at, len(self.by_pair) - 1)], -1)

    def learn(self, words: list[str]) -> None:
        """Encode distinct words together and append their ids to the cache."""
        encoded = [word.encode() for word in words]
        sizes = np.array([len(x) for x in encoded])
        symbols = np.full(int(sizes.sum()) + len(words) + 1, ENDED, np.int64)
        places = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(words)), sizes)
        symbols[places] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)

        index: dict[int, list[np.ndarray]] = {}  # each active pair, by its rank, with all its positions
        active: list[int] = []

        def note(ranks: np.ndarray, places: np.ndarray) -> None:
            found = ranks >= 0
            if not found.any():
                return
            ranks, places = ranks[found], places[found]
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for start, end in zip(cuts, cuts[1:]):
                rank = int(ranks[start])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[start:end])

        note(self.ranks(symbols[:-1], symbols[1:]), np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.rules[rank]
            found = index.pop(rank)
            i = found[0] if len(found) == 1 else np.concatenate(found)
            j = after[i]
            fresh = (symbols[i] == left) & (symbols[j] == right)  # not taken by an earlier merge
            i, j = i[fresh], j[fresh]
            if left == right and len(i) > 1:
                i = leftmost(np.unique(i), after)
                j = after[i]
            if not len(i):
                continue
            symbols[i], symbols[j] = merged, MERGED
            k = after[j]
            after[i], before[k] = k, i
            h = before[i]
            note(self.ranks(np.concatenate((symbols[h], symbols[i])), np.concatenate((symbols[i], symbols[k]))),
                 np.concatenate((h, i)))
        kept = symbols >= 0
        ends = np.cumsum(kept)[np.cumsum(sizes + 1) - 1]
        self.ends = np.concatenate((self.ends, self.ends[-1] + ends))
        self.ids = np.concatenate((self.ids, symbols[kept]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.numbers) > CACHED_WORDS:
            self.forget()
        number = self.numbers.__getitem__
        numbered = [np.array(array("q", map(number, self.split(text)))) for text in texts]
        if len(self.numbers) >= len(self.ends):
            self.learn(list(islice(self.numbers, len(self.ends) - 1, None)))
        out = []
        for words in numbered:
            start = self.ends[words]
            sizes = self.ends[words + 1] - start
            shift = start - np.cumsum(sizes) + sizes
            out.append(self.ids[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))])
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def leftmost(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping occurrences of a pair of equal symbols, every other one from the left."""
    kept, taken = [], -1
    for i, j in zip(places.tolist(), after[places].tolist()):
        if i != taken:
            kept.append(i)
            taken = j
    return np.array(kept, np.int64)


@lru_cache(maxsize=2)
def codec(path: str) -> PairIndexCodec:
    """The codec of a tokenizer file, loaded once per worker."""
    return PairIndexCodec(path)


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``key``, ``ids``.

    A null text counts as empty and has no ids.  Repeated rows are encoded each.
    ``tokenizer`` must be readable on every executor.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in gathered(batches, "text"):
            ids = own.encode([x or "" for x in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(ids, pa.list_(pa.int32()))], ["key", "ids"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Texts of token ids: ``key``, ``text``.  A null list gives an empty text."""
    source = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            texts = [own.decode(x or []) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(texts, pa.string())], ["key", "text"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, text string").withColumnRenamed("key", key)


def round_trip_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text in one pass, keeping only digests.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text), to compare tokenizers
    or runs without storing the ids.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        decimals = list(map(str, range(len(own.tokens))))
        for batch in gathered(batches, "text"):
            counts, id_digests, text_digests = [], [], []
            for ids in map(np.ndarray.tolist, own.encode([x or "" for x in batch["text"].to_pylist()])):
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(",".join(map(decimals.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.array(counts, np.int64)), pa.array(id_digests), pa.array(text_digests)],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)
