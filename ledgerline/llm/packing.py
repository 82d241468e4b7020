"""Packing of tokenized documents into training sequences of a fixed length.

Documents are dealt at random into groups of bounded size. Each group is packed by first
fit decreasing: pieces from the longest to the shortest go into the first sequence with
room, which a tournament tree over the room left in each sequence finds in a logarithmic
number of steps. Groups do not wait for each other, and only the last sequences of a group
have room to spare.
"""

import json
import os
import string
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.token_table import TokenTable
from ledgerline.llm.words import Texts, portions, strings

GROUP_PIECES = 8192
CHUNK = 5000
KEPT_WORDS = 1_200_000
#: Rules of tokenizers that ignore case and whose tokens hold letters, one digit or marks.
CASELESS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
UNITS = [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]
#: Words that are one unit under these rules, whatever their case.
LETTERS = r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}]+$"
SPACE, OTHER, LETTER, DIGIT, MARK = range(5)
KINDS = bytearray([OTHER] * 256)
for kind, members in [(SPACE, string.whitespace), (LETTER, string.ascii_letters), (DIGIT, string.digits), (MARK, set(string.punctuation) - {"'"})]:
    for member in members:
        KINDS[ord(member)] = kind


def in_units(model: str) -> bool:
    """Whether a tokenizer follows the rules above, so that words can be cut into units."""
    rules = json.loads(model)
    steps = (rules.get("normalizer") or {}).get("normalizers"), (rules.get("pre_tokenizer") or {}).get("pretokenizers")
    return steps == (CASELESS, UNITS) and rules["model"].get("type") == "BPE" and all("<|" in x["content"] for x in rules.get("added_tokens", []))


def word_parts(column: pa.Array, units: bool) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and how many come before each text and after the last. With
    `units`, words are cut where ASCII letters, digits and marks meet, and put in lower case:
    far fewer differ then. Texts that may hold special tokens, as in <|name|>, keep theirs."""
    texts = Texts.of(column)
    raw = texts.data.tobytes()
    units = units and b"<|" not in raw
    kind = np.frombuffer(raw.translate(KINDS), np.uint8)
    begins = np.zeros(len(raw), dtype=bool)
    begins[1:] = kind[:-1] == SPACE
    data = texts.data
    if units:
        begins[1:] |= (kind[:-1] != kind[1:]) & (np.minimum(kind[:-1], kind[1:]) > OTHER)
        # A letter and the combining mark after it may be one character in one case only.
        marked = np.flatnonzero(data[1:] == 0xCC)
        data = np.frombuffer(bytearray(raw.lower()), np.uint8)
        data[marked] = texts.data[marked]
    begins[texts.edges[:-1][np.diff(texts.edges) > 0]] = True
    inside = kind != SPACE
    begins &= inside
    edges = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside))
    return strings(data[inside], edges), np.searchsorted(np.flatnonzero(begins), texts.edges)


def _encoder(model: str) -> Callable[[list[str]], list[bytes]]:
    """Encodes many words in one call. Words of letters need no rules to be cut by, and go
    to the tokenizer's model at once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(model)
    merges, byte_level = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def by_rules(words: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def of_letters(words: list[str]) -> list[bytes]:
        spelled = byte_level.pre_tokenize_str(" ".join(words).lower())[0][0].split("\u0120")
        return [array("I", [token.id for token in merges.tokenize(word)]).tobytes() for word in spelled]

    def encode(words: list[str]) -> list[bytes]:
        letters = pc.match_substring_regex(pa.array(words, pa.string()), LETTERS).to_numpy(zero_copy_only=False)
        out = np.empty(len(words), dtype=object)
        for chosen, encoded in ((letters, of_letters), (~letters, by_rules)):
            at = np.flatnonzero(chosen)
            for some in np.split(at, range(CHUNK, len(at), CHUNK)) if len(at) else []:
                out[some] = encoded([words[i] for i in some])
        return out.tolist()

    return encode if in_units(model) else by_rules


def token_pieces(docs: DataFrame, model: str, end_id: int, most: int = 4096, others: Sequence[str] = ()) -> DataFrame:
    """The tokens of every document, cut into pieces of at most `most`: doc_id, start (the
    tokens before the piece), length, ids (little-endian unsigned 32-bit), doc_tokens and the
    document's columns named in `others`.

    model: a tokenizer file's text, for a tokenizer whose tokens never cross white space.
    Every document ends in `end_id`, which is all that null, empty and blank texts have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    units = in_units(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with TokenTable.kept(("words", hash(shared.value)), lambda: _encoder(shared.value), KEPT_WORDS) as table:
            for part in portions(batches):
                words, upto = word_parts(part["text"], units)
                ids, counts = table.ids(words)
                total = np.concatenate([[0], np.cumsum(counts)])[upto]
                tokens = np.diff(total) + 1
                out = np.full(len(ids) + len(tokens), end_id, dtype=np.uint32)
                out[np.arange(len(ids)) + np.repeat(np.arange(len(tokens)), np.diff(total))] = ids
                pieces = -(-tokens // most)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
                edges = np.append((np.cumsum(tokens) - tokens)[doc] + start, len(out))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(np.diff(edges)), strings(out.view(np.uint8), edges * 4, pa.large_binary()).cast(pa.binary()), pa.array(tokens[doc]), *[part[x].take(pa.array(doc)) for x in others]],
                    ["doc_id", "start", "length", "ids", "doc_tokens", *others],
                )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *others)
    made = StructType.fromDDL("doc_id long, start long, length long, ids binary, doc_tokens long")
    return source.mapInArrow(each, StructType([*made, *[source.schema[x] for x in others]]))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the number of its bin and the room taken there before it."""
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def packed(pieces: DataFrame, expected: int, capacity: int = 4096) -> DataFrame:
    """The same pieces with sequence_id and offset (the tokens before the piece in its
    sequence). Needs doc_id, start and length, at most `capacity`, and passes other columns
    on; it replaces columns of its own names. expected: about how many pieces there are,
    from which the number of groups follows. Repeated rows are packed as often as they
    come; an empty table gives an empty one.

    Rows are dealt by their place in the input, so that no doc_id, repeated or missing, can
    fill a group. A task that runs again must find its rows in the same order: give pieces
    cut from stored documents, or stored themselves, not the result of an exchange.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = int(expected) // GROUP_PIECES + 1
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        return table.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offsets))

    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("long")
    return pieces.groupBy(dealt).applyInArrow(pack, schema)


def expected_pieces(docs: DataFrame, most: int = 4096) -> int:
    """An upper estimate of the pieces of all documents, at one byte or more a token."""
    return int(docs.agg(F.sum(1 + F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) / most)).first()[0] or 0)
