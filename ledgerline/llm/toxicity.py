"""Toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all words and the
beginnings of words, since insults are inflected and compounded. Document frequencies are
counted over all documents. Each term also weighs by how far its use in toxic examples
differs from that in others, so a term that no example has weighs nothing.

The examples lie in an inverted index: a posting list for every term. The short lists are
added up first. The long ones, of terms that many examples share, are cut into blocks with
their largest weights, and are only read in blocks that can still hold one of the nearest.
The votes of the nearest, weighted by closeness, are calibrated on the examples themselves.
An example never votes on a text equal to its own, so no label decides its own document's
score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.ngrams import logistic
from ledgerline.llm.samples import labelled_sample
from ledgerline.llm.words import Texts, mixed, portions
from ledgerline.sources.tables import ensure_checkpoint_dir

BEGINNINGS = range(3, 11)
ROWS = 256
BLOCK = 128
LONG_SHARE = 1 / 16
NEAREST = 15
IS_LETTER = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])


def _terms(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and hash of every word and of every word's first three to ten bytes."""
    starts, ends = texts.spans(IS_LETTER[texts.data])
    owner = np.searchsorted(texts.edges, starts, "right") - 1
    yield owner, mixed(texts.hashes(starts, ends) + np.uint64(1))
    for size in BEGINNINGS:
        longer = ends - starts > size
        starts, ends, owner = starts[longer], ends[longer], owner[longer]
        yield owner, texts.hashes(starts, starts + size)


def _lowered(column: pa.Array) -> Texts:
    return Texts.of(pc.utf8_lower(column))


@dataclass
class Vectors:
    """Sparse rows: the row, term and weight of every entry, in order of the rows."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


@dataclass
class Terms:
    """All terms of the examples in order of their hash, and what each weighs."""

    hashes: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self.first = np.searchsorted(self.hashes, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
        self.ended = np.append(self.hashes, np.uint64(2**64 - 1))

    def __reduce__(self):
        return Terms, (self.hashes, self.weights)

    def _places(self, term: np.ndarray) -> np.ndarray:
        """Where each term is or would be; hashes are even, so it is near the first one that
        begins with the same bits."""
        place = self.first[term >> np.uint64(44)]
        behind = np.flatnonzero(self.ended[place] < term)
        while len(behind):
            place[behind] += 1
            behind = behind[self.ended[place[behind]] < term[behind]]
        return place

    def counts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences, in order of text and term."""
        keys = [np.zeros(0, np.int64)]
        for owner, term in _terms(texts):
            place = self._places(term)
            hit = (self.ended[place] == term) & (place < len(self.hashes))
            keys.append(owner[hit] * len(self.hashes) + place[hit])
        keys, n = np.unique(np.concatenate(keys), return_counts=True)
        return *np.divmod(keys, len(self.hashes)), n

    def vectors(self, size: int, rows: np.ndarray, terms: np.ndarray, n: np.ndarray) -> Vectors:
        """TF-IDF rows of length one; a text without a term that weighs has no entries."""
        x = np.log1p(n, dtype=np.float32) * self.weights[terms]
        length = np.sqrt(np.bincount(rows, x * x, minlength=size))
        some = x > 0
        return Vectors(size, rows[some], terms[some], x[some] / length.astype(np.float32)[rows[some]])


class Examples:
    """Labelled vectors as posting lists."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, vectors: Vectors, n_terms: int, prints: np.ndarray | None = None):
        """prints: a hash of each example's text, by which equal texts are known."""
        self.ids, self.toxic = ids, toxic
        self.prints = np.zeros(0, np.int64) if prints is None else prints
        # Examples with the same heaviest term lie together, which keeps other blocks' maxima low.
        heaviest, largest = np.zeros(len(ids), np.int64), np.zeros(len(ids), vectors.weights.dtype)
        some, first = np.unique(vectors.rows, return_index=True)
        largest[some] = np.maximum.reduceat(vectors.weights, first) if len(first) else 0
        top = vectors.weights == largest[vectors.rows]
        heaviest[vectors.rows[top]] = vectors.terms[top]
        self.order = np.argsort(heaviest, kind="stable")
        places = np.argsort(self.order).astype(np.int32)
        place = places[vectors.rows]
        by_print = np.argsort(self.prints, kind="stable")
        self.sorted_prints, self.printed = self.prints[by_print], places[by_print]
        lengths = np.bincount(vectors.terms, minlength=n_terms)
        is_long = lengths > LONG_SHARE * len(ids)
        self.slots = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)
        self.long = np.zeros((int(is_long.sum()), len(ids)), np.float32)
        far = is_long[vectors.terms]
        self.long[self.slots[vectors.terms[far]], place[far]] = vectors.weights[far]
        self.starts = np.arange(0, len(ids), BLOCK)
        self.largest = np.maximum.reduceat(self.long, self.starts, axis=1) if len(ids) else self.long
        self.lists = np.concatenate([[0], np.cumsum(np.where(is_long, 0, lengths))])
        by_term = np.flatnonzero(~far)[np.argsort(vectors.terms[~far], kind="stable")]
        self.places, self.weights = place[by_term].astype(np.min_scalar_type(len(ids))), vectors.weights[by_term]

    def __getstate__(self) -> dict:
        """Tasks get the long lists without their zeros, which are most of the model's size."""
        at = np.flatnonzero(self.long)
        return self.__dict__ | {"long": (self.long.shape, at.astype(np.min_scalar_type(self.long.size)), self.long.ravel()[at])}

    def __setstate__(self, state: dict):
        shape, at, weights = state["long"]
        self.__dict__ = state | {"long": np.zeros(shape, np.float32)}
        self.long.ravel()[at] = weights

    def _short(self, x: Vectors) -> np.ndarray:
        """Every row's products with all examples over the short lists."""
        out = np.zeros((x.size, len(self.ids)), np.float32)
        begin = self.lists[x.terms]
        length = self.lists[x.terms + 1] - begin
        some = length > 0
        begin, length, weights = begin[some], length[some], x.weights[some]
        edges, steps = np.searchsorted(x.rows[some], np.arange(x.size + 1)), np.arange(0)
        for row, (a, b) in enumerate(zip(edges, edges[1:])):
            if a == b:
                continue
            n = length[a:b]
            upto = np.cumsum(n)
            if upto[-1] > len(steps):
                steps = np.arange(2 * upto[-1])
            posting = np.repeat(begin[a:b] - upto + n, n)
            posting += steps[: len(posting)]
            # All places are within the lists; "clip" only spares the check.
            product = self.weights.take(posting, mode="clip")
            product *= np.repeat(weights[a:b], n)
            out[row] = np.bincount(self.places.take(posting, mode="clip"), product, minlength=len(self.ids))
        return out

    def nearest(self, x: Vectors, k: int, prints: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For each row of x the k examples of largest cosine and these cosines; -1 and 0
        where fewer examples share a term. Examples with the print of a row are passed over;
        of equally near ones any may be taken."""
        cosine, most = self._short(x), min(k, len(self.ids))
        if prints is not None:
            first, last = (np.searchsorted(self.sorted_prints, prints, side) for side in ("left", "right"))
            for row in np.flatnonzero(last > first):
                cosine[row, self.printed[first[row] : last[row]]] = -np.inf
        wide = np.zeros((x.size, len(self.long)), np.float32)
        far = self.slots[x.terms] >= 0
        wide[x.rows[far], self.slots[x.terms[far]]] = x.weights[far]
        largest = np.maximum.reduceat(cosine, self.starts, axis=1)
        # As many blocks as examples are wanted hold one of at least this cosine.
        sure = np.partition(largest, -most, axis=1)[:, -most] if most <= len(self.starts) else np.partition(cosine, -most, axis=1)[:, -most]
        read = largest + wide @ self.largest >= sure[:, None] - 1e-5
        if read.mean() > 0.75:
            # One large product is faster than nearly all of the small ones.
            cosine += wide @ self.long
        else:
            for b, start in enumerate(self.starts):
                own = np.flatnonzero(read[:, b])
                cosine[own, start : start + BLOCK] += wide[own] @ self.long[:, start : start + BLOCK]
        top = np.argpartition(cosine, -most, axis=1)[:, -most:]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(cosine, top, 1), axis=1, kind="stable"), 1)
        found, best = np.full((x.size, k), -1), np.zeros((x.size, k))
        best[:, :most] = np.take_along_axis(cosine, top, 1)
        found[:, :most] = np.where(best[:, :most] > 0, self.order[top], -1)
        return found, np.where(found >= 0, best, 0)


@dataclass
class ToxicityModel:
    """base: the share of toxic ones among the examples without any of the terms."""

    terms: Terms
    examples: Examples | None
    base: float
    scale: float = 1.0
    shift: float = 0.0

    def votes(self, found: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Log odds of the nearest examples' votes, each weighted by its closeness."""
        weight = np.where(found >= 0, 1 / (1.05 - np.minimum(cosine, 1)), 0)
        toxic = (weight * self.examples.toxic[found]).sum(axis=1)
        return np.log((toxic + self.base) / (weight.sum(axis=1) - toxic + 1 - self.base))

    def scores(self, texts: Texts, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        score, found = np.full(len(texts), self.base), np.full((len(texts), NEAREST), -1)
        if self.examples:
            x = self.terms.vectors(len(texts), *self.terms.counts(texts))
            found, cosine = self.examples.nearest(x, NEAREST, prints)
            some = np.unique(x.rows)
            score[some] = logistic(self.scale * self.votes(found[some], cosine[some]) + self.shift)
        return score, found


def _counted(sample: DataFrame) -> pa.Table:
    """doc_id, toxic and the text's print of every example, with its terms' hashes and their
    numbers packed."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, most_rows=ROWS):
            found = list(_terms(_lowered(part["text"])))
            owner, term = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((term, owner))
            owner, term = owner[order], term[order]
            first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])])[: len(term)])
            n = np.diff(np.append(first, len(term))).astype(np.uint32)
            edges = np.searchsorted(owner[first], np.arange(part.num_rows + 1))
            packed = [pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in (term[first], n)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], part["print"], *packed], ["doc_id", "toxic", "print", "terms", "n"])

    source = sample.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("print"))
    return source.mapInArrow(each, "doc_id long, toxic long, print long, terms binary, n binary").toArrow()


def _frequencies(docs: DataFrame, terms: Terms) -> np.ndarray:
    """How many of all documents have each term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.hashes), np.int64)
        for part in portions(batches, most_rows=ROWS):
            total += np.bincount(shared.value.counts(_lowered(part["text"]))[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(each, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    out = np.ones(len(terms.hashes))
    out[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 8000) -> ToxicityModel:
    """docs: doc_id and text; labels: doc_id and toxic (1 or 0). Learns from at most `most`
    labelled rows (see `labelled_sample`)."""
    made = _counted(labelled_sample(docs, labels, "toxic", most))
    ids, label, prints = (made[c].to_numpy() for c in ("doc_id", "toxic", "print"))
    order = np.lexsort((prints, ids))
    ids, label, prints = ids[order], label[order].astype(float), prints[order]
    toxic, clean = label.sum(), (1 - label).sum()
    rows = np.repeat(np.arange(len(label), dtype=np.int32), pc.binary_length(made["terms"]).to_numpy()[order] // 8)
    # All entries of the examples are here at once, so each copy goes as soon as it can.
    n, each = (np.frombuffer(b"".join(memoryview(made[c][int(i)].as_buffer()) for i in order), kind) for c, kind in (("n", np.uint32), ("terms", np.uint64)))
    del made
    hashes = np.unique(each)
    place = np.searchsorted(hashes, each).astype(np.int32)
    del each
    terms = Terms(hashes, np.zeros(len(hashes), np.float32))
    if not (toxic and clean and len(hashes)):
        return ToxicityModel(terms, None, (toxic + 0.01) / (toxic + clean + 1))
    idf = np.log(np.maximum(docs.count() / _frequencies(docs, terms), 1))
    bad, all_of = np.bincount(place, label[rows]), np.bincount(place)
    share = all_of / len(label)
    spread = np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    terms.weights = (idf * np.abs(bad / toxic - (all_of - bad) / clean) / np.maximum(spread, 1e-9)).astype(np.float32)
    x = terms.vectors(len(label), rows, place, n)
    del rows, place, n
    bare = np.delete(label, np.unique(x.rows))
    model = ToxicityModel(terms, Examples(ids, label, x, len(hashes), prints), (bare.sum() + 0.01) / (len(bare) + 1))
    return _calibrated(model, x)


def _calibrated(model: ToxicityModel, vectors: Vectors) -> ToxicityModel:
    """Fits scale and shift to the examples' labels."""
    found, cosine = np.zeros((vectors.size, NEAREST), np.int64), np.zeros((vectors.size, NEAREST))
    for at in range(0, vectors.size, ROWS):
        a, b = np.searchsorted(vectors.rows, [at, at + ROWS])
        part = Vectors(min(ROWS, vectors.size - at), vectors.rows[a:b] - at, vectors.terms[a:b], vectors.weights[a:b])
        found[at : at + ROWS], cosine[at : at + ROWS] = model.examples.nearest(part, NEAREST, model.examples.prints[at : at + ROWS])
    x = np.stack([model.votes(found, cosine), np.ones(len(found))], axis=1)
    a, y = np.array([1.0, 0.0]), model.examples.toxic
    for _ in range(25):
        p = logistic(x @ a)
        a = a - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2), x.T @ (p - y) + (a - [1.0, 0.0]))
    model.scale, model.shift = float(a[0]), float(a[1])
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, the probability of a toxic label) and
    evidence, the doc_ids of the nearest labelled examples, nearest first.

    Needs the columns doc_id and text. Null and empty texts, and texts with none of the
    terms, get the share of toxic ones among such examples and no evidence. Repeated rows
    come back repeated. The scores are stored in the shared checkpoint folder at once, so that
    the model, which every executor holds, can go.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in portions(batches, most_rows=ROWS):
            score, found = model.scores(_lowered(part["text"]), part["print"].to_numpy())
            evidence = [model.examples.ids[f[f >= 0]].tolist() if f[0] >= 0 else [] for f in found]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("print"))
    scored = source.mapInArrow(each, "doc_id long, score double, evidence array<long>").checkpoint()
    shared.destroy()
    return scored
