"""Hashed n-gram features of texts, and linear classifiers on them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Texts, owner_of, portions, window_hashes

ROWS = 512


def word_buckets(texts: Texts, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every run of `size` words."""
    owner = owner_of(texts.first)
    whole = np.arange(len(owner)) + size <= texts.first[1:][owner]
    at = np.flatnonzero(whole)
    return owner[at], (window_hashes(texts.word_hashes, size)[at] >> np.uint64(8)).astype(np.int64) % buckets


def byte_buckets(texts: Texts, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every run of `size` bytes."""
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.edges))
    n = max(0, len(owner) - size + 1)
    code = np.zeros(n, dtype=np.uint32)
    for k in range(size):
        code = code * np.uint32(0x01000193) + texts.data[k : k + n]
    whole = owner[:n] == owner[size - 1 :] if n else np.zeros(0, dtype=bool)
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(7)
    return owner[:n][whole], (code % np.uint32(buckets))[whole].astype(np.int64)


def features(texts: Texts, buckets: int, words: tuple[int, ...], characters: tuple[int, ...]) -> np.ndarray:
    """One row per text: the square root of each bucket's share of the text's n-grams, so
    every row but that of a text without n-grams has length one."""
    total = np.zeros(len(texts) * buckets, dtype=np.float32)
    for sizes, cut in ((words, word_buckets), (characters, byte_buckets)):
        for size in sizes:
            owner, bucket = cut(texts, size, buckets)
            total += np.bincount(owner.astype(np.int64) * buckets + bucket, minlength=len(total)).astype(np.float32)
    total = total.reshape(len(texts), buckets)
    return np.sqrt(total / np.maximum(total.sum(axis=1, keepdims=True), 1))


@dataclass
class Linear:
    """Logistic classifiers side by side: one column of weights for each."""

    weights: np.ndarray
    bias: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        return (x @ self.weights + self.bias).astype(np.float64)


def logistic(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 300) -> Linear:
    """x: rows of `features`; y: a column of 0 and 1 for each classifier. Accelerated
    gradient steps on the mean logistic loss, over centred features."""
    centre = x.mean(axis=0)
    # The centred rows are never stored: a second copy of all features would take as much again.
    times = lambda w: x @ w - centre @ w
    summed = lambda e: x.T @ e - np.multiply.outer(centre, e.sum(axis=0))
    power = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):
        power = summed(times(power))
        power /= max(np.linalg.norm(power), 1e-12)
    rate = 1 / (0.25 * max(float(np.linalg.norm(times(power)) ** 2) / len(x), 1e-9) * 1.1 + penalty)
    weights = ahead = np.zeros((x.shape[1], y.shape[1]), dtype=np.float32)
    bias = np.log((y.mean(axis=0) + 1e-3) / (1 - y.mean(axis=0) + 1e-3))
    for step in range(steps):
        error = (logistic(times(ahead) + bias) - y).astype(np.float32)
        new = ahead - np.float32(rate) * (summed(error) / len(x) + np.float32(penalty) * ahead)
        bias = bias - 2 * error.mean(axis=0)
        ahead = new + np.float32(step / (step + 3)) * (new - weights)
        weights = new
    return Linear(weights, bias - centre @ weights)


def collected_features(
    rows: DataFrame, buckets: int, words: tuple[int, ...], characters: tuple[int, ...], prepare: Callable[[pa.Array], Texts] = Texts.of
) -> tuple[np.ndarray, np.ndarray]:
    """Features and `target` of a bounded sample with the columns text and target. Texts
    stay on the executors; what comes back has a fixed size for each row. The rows are in the
    order of their features, however the sample was divided."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, most_rows=ROWS):
            made = features(prepare(part["text"]), buckets, words, characters).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part["target"], pa.array([x.tobytes() for x in made], pa.binary())], ["target", "features"])

    kind = rows.schema["target"].dataType.simpleString()
    table = rows.select("target", F.col("text").cast("string")).mapInArrow(each, f"target {kind}, features binary").toArrow()
    found = sorted(zip(table["features"].to_pylist(), table["target"].to_pylist()), key=lambda row: (row[0], str(row[1])))
    del table
    x = np.empty((len(found), buckets), dtype=np.float32)
    for i, (made, _) in enumerate(found):
        x[i] = np.frombuffer(made, np.float16)
    return x, np.array([target for _, target in found])
