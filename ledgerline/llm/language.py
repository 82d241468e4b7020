"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier on hashed character n-grams
predicts each bit, and a text gets the language whose codeword loses least against the
predictions, where a bit counts by how well its classifier separates the languages. A
wrong bit or two is outvoted; two languages that lose almost the same are flagged.

The codes only tell learned languages from each other. Whether a text is in one of them at
all is judged by how likely its n-grams are there. The average over a short text varies
more, so the bound follows the length, and a text too short to judge is never foreign.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.ngrams import ROWS, Linear, collected_features, features, fit_linear
from ledgerline.llm.words import Texts, portions

UNDETERMINED = "und"
BUCKETS = 4096
CHARACTERS = (2, 3)
AMBIGUOUS_BELOW = 0.6
#: A text is foreign from so many times the distance from its language's average that one
#: example in a hundred has, and so many deviations for its length.
FOREIGN_FROM = 4
IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
SHARES = 16


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """A row of 0 and 1 for each of n languages. Up to seven languages get every way to
    part them in two; more get the best of many random codes by least distance."""
    if n < 2:
        return np.zeros((n, 0), dtype=np.int8)
    if n <= 7:
        ways = np.arange(1, 2 ** (n - 1))
        return (ways[None, :] >> np.arange(n)[:, None] & 1).astype(np.int8)
    rng = np.random.default_rng(seed)
    length = 15 + 8 * int(np.ceil(np.log2(n)))
    codes = (rng.integers(0, 2, (n, length), dtype=np.int8) for _ in range(200))
    codes = [c for c in codes if (c.any(axis=0) & ~c.all(axis=0)).all()] or [np.eye(n, dtype=np.int8)]
    apart = lambda c: min(int((c[i] != c[i + 1 :]).sum(axis=1).min()) for i in range(n - 1))
    return max(codes, key=apart)


def letters(column: pa.Array) -> Texts:
    """The texts with their ASCII letters in lower case, and one space for every run of other
    ASCII characters."""
    texts = Texts.of(column)
    letter = IS_LETTER[texts.data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    opening = texts.edges[:-1][np.diff(texts.edges) > 0]
    kept[opening] = letter[opening]
    data = np.where(letter, texts.data, np.uint8(0x20))
    data += ((data >= 65) & (data <= 90)) * np.uint8(32)
    return Texts(data[kept], np.concatenate([[0], np.cumsum(kept)])[texts.edges])


@dataclass
class Profiles:
    """For every language: the log of each n-gram's share, and the average of these logs and
    their deviation over the n-grams of its examples. A text's distance is how far its own
    average is below that; `far` is the distance that one example in a hundred has."""

    logs: np.ndarray
    average: np.ndarray
    deviation: np.ndarray
    far: float = 0.0

    @classmethod
    def of(cls, x: np.ndarray, language: np.ndarray, n: int) -> "Profiles":
        """x: rows of `features`; language: the number of each row's language."""
        shares = np.stack([np.square(x[language == k]).mean(axis=0) for k in range(n)])
        logs = np.log((shares + 0.1 / x.shape[1]) / 1.1)
        average = (shares * logs).sum(axis=1)
        made = cls(logs, average, np.sqrt((shares * logs**2).sum(axis=1) - average**2))
        made.far = max(float(np.quantile(made.distance(x, language), 0.99)), 0.0)
        return made

    def distance(self, x: np.ndarray, language: np.ndarray) -> np.ndarray:
        return self.average[language] - np.einsum("ij,ij->i", np.square(x), self.logs[language])

    def foreign(self, x: np.ndarray, language: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether texts of so many letters are in another language than the one they fit best."""
        return self.distance(x, language) > FOREIGN_FROM * (self.far + self.deviation[language] / np.sqrt(np.maximum(size, 1)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    bits: Linear
    trust: np.ndarray
    profiles: Profiles | None = None

    def decoded(self, x: np.ndarray) -> np.ndarray:
        """For each text a share for each language, which add up to one."""
        signs = 2.0 * self.codes - 1
        margins = self.bits.margins(x)
        loss = np.stack([np.logaddexp(0, -margins * s) @ self.trust for s in signs], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return share / share.sum(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame, per_language: int = 800, most: int = 8000) -> LanguageModel:
    """labelled: columns doc_id, text and lang. Learns from at most `per_language` rows of
    each language and `most` in all, of every language alike, chosen by a hash of doc_id, and
    by their place where ids repeat or are missing. Rows without a text or a lang are skipped.
    labelled must be stored: rows are found again by their place in it."""
    placed = labelled.select("doc_id", "text", "lang", F.monotonically_increasing_id().alias("row"))
    keys = placed.where("lang is not null and text is not null").select("lang", "row", F.xxhash64("doc_id").alias("hash"))
    # A first choice within shares of each language keeps a common one from filling a task.
    chosen = keys.withColumn("share", F.pmod(F.hash("row"), F.lit(SHARES)))
    for group in (("lang", "share"), ("lang",)):
        by_hash = Window.partitionBy(*group).orderBy("hash", "row")
        chosen = chosen.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= per_language)
    chosen = chosen.orderBy("rank", "hash", "row").limit(most).select("row")
    sample = placed.join(F.broadcast(chosen), "row").select("text", F.col("lang").alias("target"))
    x, lang = collected_features(sample, BUCKETS, (), CHARACTERS, letters)
    languages = sorted(set(lang.tolist()))
    codes = codewords(len(languages))
    if not codes.size:
        return LanguageModel(languages, codes, Linear(np.zeros((BUCKETS, 0), np.float32), np.zeros(0)), np.zeros(0))
    number = np.searchsorted(languages, lang)
    y = codes[number]
    bits = fit_linear(x, y)
    right = ((bits.margins(x) > 0) == y).mean(axis=0)
    return LanguageModel(languages, codes, bits, np.maximum(2 * right - 1, 0.01), Profiles.of(x, number, len(languages)))


def identified(docs: DataFrame, model: LanguageModel, others: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (the share of that language, 0 to 1),
    ambiguous (no language has a clear lead), foreign (in none of the learned languages) and
    the columns named in `others`.

    Needs the columns doc_id and text. A null text, one without a letter, and every text
    when no language was learned get `und` and score 0, and are not foreign; nor is any text
    where only one language was learned. Repeated rows come back repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for part in portions(batches, most_rows=ROWS):
            known = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False).to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score, foreign = np.full(len(known), -1), np.zeros(len(known)), np.zeros(len(known), dtype=bool)
            if known.any():
                texts = letters(part["text"])
                x = features(texts, BUCKETS, (), CHARACTERS)
                share = model.decoded(x)
                best, score = np.where(known, share.argmax(axis=1), -1), np.where(known, share.max(axis=1), 0.0)
                if model.profiles:
                    foreign = known & model.profiles.foreign(x, best, np.diff(texts.edges))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(known & (score < AMBIGUOUS_BELOW)), pa.array(foreign), *[part[x] for x in others]],
                ["doc_id", "lang_pred", "score", "ambiguous", "foreign", *others],
            )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[x for x in others if x != "text"])
    made = StructType.fromDDL("doc_id long, lang_pred string, score double, ambiguous boolean, foreign boolean")
    return source.mapInArrow(each, StructType([*made, *[source.schema[x] for x in others]]))
