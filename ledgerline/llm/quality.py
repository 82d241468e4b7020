"""Quality rules: counts that reject a text outright, then a trained classifier.

The classifier is a logistic regression on hashed word and character n-grams, fitted on
rows labelled good or bad. A part of them, kept from the fit, calibrates its margins into
probabilities, and a fixed threshold decides.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ngrams import ROWS, Linear, collected_features, features, fit_linear, logistic
from ledgerline.llm.samples import labelled_sample
from ledgerline.llm.words import IS_SPACE, Texts, mixed, owner_of, portions, window_hashes

BUCKETS = 8192
WORDS = (1,)
CHARACTERS = (3,)
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
KEEP_FROM = 0.3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeats(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have an equal one in the same text, and which an earlier one."""
    own = mixed(keys + mixed(owner.astype(np.uint64) + np.uint64(1)))
    _, first, group, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(own), dtype=bool)
    later[first] = False
    return count[group] > 1, later


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """n_words; word_chars, the code points in words; n_symbols, characters of #*$%&|<>;
    n_dup_lines, lines with a word that equal an earlier one; n_repeat_words, words in
    five-word windows that occur twice or more in the text."""
    starts, ends = texts.words
    owner = owner_of(texts.first)
    line_starts, line_ends = texts.spans(texts.data != 0x0A)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_owner = np.searchsorted(texts.edges, line_starts, "right") - 1
    _, again = _repeats(line_owner, texts.hashes(line_starts, line_ends))
    windows = np.flatnonzero(np.arange(len(starts)) + REPEAT_WINDOW <= texts.first[1:][owner])
    twice, _ = _repeats(owner[windows], window_hashes(texts.word_hashes, REPEAT_WINDOW)[windows])
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    cover[windows[twice]] += 1
    cover[windows[twice] + REPEAT_WINDOW] -= 1
    repeated = owner[np.cumsum(cover[:-1]) > 0]
    return {
        "n_words": np.diff(texts.first),
        "word_chars": texts.counts(~IS_SPACE[texts.data] & (texts.data & 0xC0 != 0x80)),
        "n_symbols": texts.counts(IS_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_owner[again], minlength=len(texts)),
        "n_repeat_words": np.bincount(repeated, minlength=len(texts)),
    }


@dataclass
class QualityModel:
    """Probability of good quality: logistic(scale * margin + shift)."""

    linear: Linear
    scale: float
    shift: float

    def good(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.scale * self.linear.margins(x)[:, 0] + self.shift)


def _calibration(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Newton steps for the scale and shift of least logistic loss, held near the identity."""
    a = np.array([1.0, 0.0])
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    for _ in range(25):
        p = logistic(x @ a)
        slope = x.T @ (p - y) + (a - [1.0, 0.0])
        a = a - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2), slope)
    return float(a[0]), float(a[1])


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 4000) -> QualityModel:
    """docs: doc_id and text; labels: doc_id and quality (1 good, 0 bad). Learns from at
    most `most` labelled rows (see `labelled_sample`); every fifth one calibrates."""
    sample = labelled_sample(docs, labels, "quality", most)
    x, y = collected_features(sample.select("text", F.col("quality").cast("double").alias("target")), BUCKETS, WORDS, CHARACTERS)
    if len(set(y.tolist())) < 2:
        return QualityModel(Linear(np.zeros((BUCKETS, 1), np.float32), np.zeros(1)), 1.0, 10.0)
    held = np.arange(len(y)) % 5 == 0
    apart, x = x[held], x[~held]
    linear = fit_linear(x, y[~held, None])
    return QualityModel(linear, *_calibration(linear.margins(apart)[:, 0], y[held]))


def judged(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: doc_id, the counts of `text_counts`, base_failed (under ten
    words, or over a fifth of them repeated), p_good and kept (base not failed, and p_good
    at the threshold or over).

    Needs the columns doc_id and text. Null, empty and blank texts have no words and fail.
    Repeated rows come back repeated.
    A model learned without both labels keeps all that pass the base rules.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, most_rows=ROWS):
            texts = Texts.of(part["text"])
            counts = text_counts(texts)
            failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
            good = shared.value.good(features(texts, BUCKETS, WORDS, CHARACTERS))
            columns = {"doc_id": part["doc_id"]} | {k: pa.array(v.astype(np.int64)) for k, v in counts.items()}
            columns |= {"base_failed": pa.array(failed), "p_good": pa.array(good), "kept": pa.array(~failed & (good >= KEEP_FROM))}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, " + "".join(f"{x} long, " for x in COUNTS) + "base_failed boolean, p_good double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, schema)
