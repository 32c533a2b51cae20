"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes.  Each byte has a learned
code; filters of several widths slide over the codes, the largest answer of
each filter in a window feeds a softmax over the languages.  The network is
trained in numpy on windows of labelled texts.  A text's language is the one
with the highest mean log-probability over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.common import as_bytes, labelled_sample, sample_texts

#: Bytes in a window.
WINDOW = 256
#: What a text without letters gets.
NO_LANGUAGE = "und"
WIDTHS = (2, 3, 4)
CODE = 8
FILTERS = 12


def windows(text: bytes) -> bytes:
    """A text padded with zero bytes to whole windows, one at least."""
    return text.ljust(max(1, -(-len(text) // WINDOW)) * WINDOW, b"\0")


class ByteNetwork:
    """Byte codes, filters of several widths, max pooling and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        self.languages = languages
        widest, count = max(WIDTHS), FILTERS * len(WIDTHS)
        # Filters narrower than the widest have zeros in the places that they don't cover.
        self.mask = np.repeat([[w > k for w in WIDTHS for _ in range(FILTERS)] for k in range(widest)], CODE, axis=0).astype(np.float32)
        self.weights = {
            "codes": draw.normal(0, 0.5, (256, CODE)).astype(np.float32),
            "filters": (draw.normal(0, 0.25, (widest * CODE, count)) * self.mask).astype(np.float32),
            "out": draw.normal(0, 0.1, (count, len(languages))).astype(np.float32),
            "bias": np.zeros(len(languages), np.float32),
        }

    def patches(self, batch: np.ndarray) -> np.ndarray:
        """Codes of the bytes under the widest filter at every position."""
        codes = self.weights["codes"][batch].reshape(len(batch), -1)
        spots = batch.shape[1] - max(WIDTHS) + 1
        view = np.lib.stride_tricks.as_strided(codes, (len(batch), spots, max(WIDTHS) * CODE),
                                               (codes.strides[0], CODE * 4, 4))
        return np.ascontiguousarray(view)

    def answers(self, batch: np.ndarray) -> np.ndarray:
        """Filter answers at every position: windows, positions, filters."""
        patches = self.patches(batch)
        return (patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]).reshape(len(batch), patches.shape[1], -1)

    def log_chances(self, batch: np.ndarray, together: int = 32) -> np.ndarray:
        """Log-probability of each language for each window."""
        pooled = np.concatenate([self.answers(batch[i:i + together]).max(axis=1) for i in range(0, len(batch), together)])
        return self.softmax(np.maximum(pooled, 0))

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights["out"] + self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def slopes(self, batch: np.ndarray, given: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the cross-entropy of a batch of windows."""
        answers = self.answers(batch)
        spots = answers.argmax(axis=1)
        pooled = np.take_along_axis(answers, spots[:, None], axis=1)[:, 0]
        active = np.maximum(pooled, 0)
        error = np.exp(self.softmax(active))
        error[np.arange(len(batch)), given] -= 1
        error /= len(batch)
        back = error @ self.weights["out"].T * (pooled > 0)
        under = batch[np.arange(len(batch))[:, None, None], spots[:, :, None] + np.arange(max(WIDTHS))]
        codes = self.weights["codes"][under].reshape(len(batch), back.shape[1], -1)
        by_byte = (back[:, :, None] * self.weights["filters"].T).reshape(-1, CODE)
        to_codes = np.stack([np.bincount(under.ravel(), by_byte[:, c], 256) for c in range(CODE)], axis=1)
        return {"codes": to_codes, "filters": np.einsum("bf,bfk->kf", back, codes) * self.mask,
                "out": active.T @ error, "bias": error.sum(axis=0)}

    def train(self, batch: np.ndarray, given: np.ndarray, epochs: int = 6, together: int = 64, rate: float = 0.01) -> None:
        """Adam over shuffled batches, with a falling rate."""
        draw, step, steps = np.random.default_rng(3), 0, epochs * -(-len(batch) // together)
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = draw.permutation(len(batch))
            for start in range(0, len(batch), together):
                chosen = order[start:start + together]
                step += 1
                for name, slope in self.slopes(batch[chosen], given[chosen]).items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.01 * (slope ** 2 - second[name])
                    change = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-7)
                    self.weights[name] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Language and its probability for each text."""
        padded = [windows(text) for text in texts]
        every = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW)
        starts = np.cumsum([0, *(len(x) // WINDOW for x in padded[:-1])])
        filled = np.minimum(np.count_nonzero(every, axis=1) + 1, WINDOW)[:, None]
        chances = np.add.reduceat(self.log_chances(every) * filled, starts) / np.add.reduceat(filled, starts)
        chances = np.exp(chances - chances.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        return [(self.languages[row.argmax()], float(row.max())) for row in chances]


def has_letter(text: str) -> bool:
    """Whether a text holds any letter; stops at the first."""
    return any(map(str.isalpha, text))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
        examples: int = 4000, windows_each: int = 4) -> ByteNetwork | None:
    """Train on windows of at most ``examples`` labelled texts, spread evenly over the languages.

    ``windows_each`` is the number of windows, spread over the text, that are
    taken from each text when there are ``examples`` of them.  Every language has
    an equal share of all those windows, so the texts of a language with few of
    them give more each, up to the whole text.

    ``labels`` holds the rows to learn from; null labels are left out.  Returns
    None if no labelled text has a letter.
    """
    sample = labelled_sample(labels, key, label, examples)
    sizes = {str(row[0]): row[1] for row in sample.groupBy("label").count().collect()}
    wanted = {name: max(windows_each, examples * windows_each // (len(sizes) * size)) for name, size in sizes.items()}
    texts = sample_texts(docs, sample, key, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, given, content in zip(batch["key"].to_pylist(), batch["label"].to_pylist(), batch["text"].to_pylist()):
                if has_letter(content):
                    whole = windows(content.encode())
                    spots = np.unique(np.linspace(0, len(whole) // WINDOW - 1, wanted[str(given)]).astype(int))
                    found += [(str(name), str(given), whole[s * WINDOW:(s + 1) * WINDOW]) for s in spots]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.binary())], ["key", "label", "cut"])

    rows = texts.mapInArrow(cut, "key string, label string, cut binary").orderBy("key", "label", "cut").collect()
    if not rows:
        return None
    languages = sorted({r["label"] for r in rows})
    network = ByteNetwork(languages)
    network.train(np.frombuffer(b"".join(bytes(r["cut"]) for r in rows), np.uint8).reshape(-1, WINDOW),
                  np.array([languages.index(r["label"]) for r in rows]))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: ``key``, ``language``, ``score`` from 0 to 1.

    Texts that are null or without a letter get ``und`` with score 1, as does
    everything if there is no network.  Repeated rows are identified each.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [network is not None and has_letter(x or "") for x in batch["text"].to_pylist()]
            texts = [x for x, ok in zip(as_bytes(batch["text"]), known) if ok]
            found = iter(network.predict(texts) if texts else [])
            rows = [next(found) if ok else (NO_LANGUAGE, 1.0) for ok in known]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.float64())], ["key", "language", "score"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, language string, score double").withColumnRenamed("key", key)
