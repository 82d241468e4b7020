"""The corpus operators run over a folder of tables: (spark, folder) gives a DataFrame.

The tokenizer files are read from the folder that the environment variable TOKENIZER_DIR
names, unless a call names another.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import best_fit, fill_in_middle, importance, language, manifest, near_duplicates, packing, pieces, quality, repeated_passages, sharding, toxicity, vector_links
from ledgerline.sources.tables import new_run_id, shared_root

SEQUENCE_TOKENS = 4096
END_ID = 2
TOXIC_FROM = 0.3
SHORT_SEQUENCE_TOKENS = 2048
SHORT_END_ID = 0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word SimHash fingerprints differ in four bits at most."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle=4, most_bits=4)


def held_out() -> Column:
    """A quarter of all documents, by a checksum of doc_id, that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    score = F.col("score")
    return toxicity.toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), score, (score >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label linked at a cosine of 0.98 or more."""
    return vector_links.linked_vectors(_table(spark, folder, "embeddings"), least=0.98)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the classifier's verdict on every document."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"))
    return quality.judged(docs, model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = _table(spark, folder, "documents")
    made = language.identified(docs, language.fit_languages(docs.where(~held_out())))
    return made.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of all documents drawn towards those labelled good."""
    return importance.resampled(_table(spark, folder, "documents"), _table(spark, folder, "labels").where("quality = 1"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 13-word windows that an earlier one has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.without_repeated_passages(docs, size=13).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 4,096."""
    docs = _table(spark, folder, "documents")
    cut = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json").decode(), END_ID, SEQUENCE_TOKENS)
    digests = cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.packed(digests, packing.expected_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def balanced_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty-four contiguous shards of nearly equal bytes."""
    made = sharding.balanced_shards(_table(spark, folder, "documents"), shards=24)
    return made.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    both = pieces.decoded(pieces.encoded(_table(spark, folder, "documents"), model, END_ID), model)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, and the text restored from that, as digests."""
    made = fill_in_middle.rearranged(_table(spark, folder, "documents"), plain_percent=10, suffix_first_percent=20)
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stores a manifest of all documents, then proves each of them against its root. In a
    third of them, by a checksum of doc_id, the text is put in lower case first: a drill that
    shows which changes the manifest finds."""
    others, text = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], F.col("text")
    digest = manifest.row_digest([*others, text])
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(changed, manifest.row_digest([*others, lowered]))
    rows = _table(spark, folder, "documents").select("lang", "doc_id", digest.alias("digest"), found.alias("found"))
    made = manifest.write_manifest(rows, shared_root(spark, "manifests", new_run_id()), "lang", ["doc_id"])
    proved = manifest.proofs(made, made.leaves().select("tree", "height", "place", "doc_id", "found"))
    root, folded = F.lit(made.root), manifest.folded_up(F.coalesce("found", "leaf"), F.col("path"))
    return proved.select("doc_id", "leaf", "subroot", root.alias("root"), manifest.path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == root)


def best_fit_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2,048; only longer documents are cut."""
    docs = _table(spark, folder, "documents")
    cut = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json").decode(), SHORT_END_ID, SHORT_SEQUENCE_TOKENS)
    piece = (F.col("start") / SHORT_SEQUENCE_TOKENS).cast("int").alias("piece")
    digests = cut.select("doc_id", piece, "start", "length", F.crc32("ids").alias("ids_crc32"))
    return best_fit.packed_as_they_come(digests, packing.expected_pieces(docs, SHORT_SEQUENCE_TOKENS), SHORT_SEQUENCE_TOKENS)
