"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece turns spaces into markers and puts one in front of the text. No piece of the
models served here has a marker after another character, so a text falls apart into marked
words (markers and what follows them) whose pieces do not depend on their neighbours. Each
distinct marked word is segmented once, and its ids are put back wherever it stands.
"""

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.token_table import TokenTable
from ledgerline.llm.words import Texts, portions, strings

MARK = "▁"
DECODED_IDS = 1 << 18
KEPT_WORDS = 500_000


def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _encoder(model: bytes) -> Callable[[list[str]], list[bytes]]:
    """Encodes marked words, given without their first marker."""
    sp = _processor(model)
    if any(MARK in piece.lstrip(MARK) for piece in map(sp.id_to_piece, range(sp.get_piece_size()))):
        raise ValueError("this model has pieces that cross the start of a word")
    lone = [sp.piece_to_id(MARK)]
    return lambda words: [array("I", ids or lone).tobytes() for ids in sp.encode(words, num_threads=1)]


def marked_words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """All marked words without their first marker, and each text's first one. An empty
    text has none."""
    space = texts.data == 0x20
    begins = space & ~np.concatenate([[False], space[:-1]])[: len(space)]
    opening = texts.edges[:-1][np.diff(texts.edges) > 0]
    dropped = begins.copy()
    dropped[opening] = False
    begins[opening] = True
    edges = np.flatnonzero(begins)
    kept = np.concatenate([[0], np.cumsum(~dropped)])
    words = strings(texts.data[~dropped], np.append(kept[edges], kept[-1]))
    return words, np.searchsorted(edges, texts.edges)


def encoded(docs: DataFrame, model: bytes, end_id: int = 2) -> DataFrame:
    """doc_id and ids (array of int) of every document: the ids that the library gives for
    the whole text, then `end_id`, which is all that null and empty texts have.

    model: the contents of a SentencePiece model file without text normalization.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with TokenTable.kept(("pieces", hash(shared.value)), lambda: _encoder(shared.value), KEPT_WORDS) as table:
            for part in portions(batches):
                texts = Texts.of(pc.replace_substring(part["text"], MARK, " "))
                words, first = marked_words(texts)
                ids, counts = table.ids(words)
                total = np.concatenate([[0], np.cumsum(counts)])[first]
                out = np.full(len(ids) + len(texts), end_id, dtype=np.int32)
                out[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), np.diff(total))] = ids
                edges = (total + np.arange(len(total))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(pa.array(edges), pa.array(out))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, ids array<int>")


def decoded(ids: DataFrame, model: bytes) -> DataFrame:
    """The same rows (doc_id, ids) with `text`, decoded from the ids; null ids give null."""
    shared = ids.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = _processor(shared.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < batch.num_rows:
                room = (sizes[at - 1] if at else 0) + DECODED_IDS
                to = max(int(np.searchsorted(sizes, room, "right")), at + 1)
                part = batch.slice(at, to - at)
                texts = [None if x is None else sp.decode(x) for x in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
                at = to

    return ids.select("doc_id", "ids").mapInArrow(each, "doc_id long, ids array<int>, text string")
