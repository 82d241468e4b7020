"""From raw documents to packed training sequences.

Five stages, each over all that the one before has kept: drop texts in no language, drop
texts of poor quality, keep one document of each group of near duplicates, take repeated
passages out, and pack the tokens of what is left. A stage takes (spark, docs, folder of
tables) and returns a DataFrame. `run` writes each stage's result to the shared folder and
reads it again, so a lost executor never costs more than one stage.

The first stage gives every row a number of its own, `row_key`, and writes it with the row.
Later stages tell rows apart by it, so rows without a doc_id, or with one that others have
too, are judged like all others. "Earlier" and "first" mean the smaller row_key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import jobs, language, near_duplicates, packing, quality, repeated_passages
from ledgerline.sources.tables import new_run_id, shared_root


KEY = "row_key"
OTHERS = "others"


def _by_key(docs: DataFrame) -> DataFrame:
    """Keys and texts, for operators that name a row by its doc_id."""
    return docs.select(F.col(KEY).alias("doc_id"), "text")


def _others(docs: DataFrame) -> Column:
    """All columns but the text as one, so that their names clash with no operator's."""
    return F.struct(*[c for c in docs.columns if c not in ("text", KEY)]).alias(OTHERS)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drops the rows whose keys `rejected` has as doc_id. Only these keys are moved;
    documents stay where they are while these are few."""
    return docs.join(rejected.select(F.col("doc_id").alias(KEY)), KEY, "left_anti").select(docs.columns)


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without a letter and those that fit none of the learned languages. Where
    no language could be learned, all texts with a letter stay. Adds the row_key, in place of
    a given column of that name."""
    docs = docs.drop(KEY)
    model = language.fit_languages(docs.where(~jobs.held_out()))
    judged = language.identified(docs.select("doc_id", "text", _others(docs)), model, ["text", OTHERS])
    kept = judged.where(F.col("text").rlike(r"\p{L}") & ~F.col("foreign"))
    return kept.select("text", f"{OTHERS}.*", F.monotonically_increasing_id().alias(KEY)).select(*docs.columns, KEY)


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, quality.judged(_by_key(docs), model).where(~F.col("kept")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first row of every group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(_by_key(docs), shingle=4, most_bits=4)
    return _without(docs, groups.where("doc_id <> component_id"))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out passages of 13 words or more that an earlier document has."""
    keyed = docs.select(F.col(KEY).alias("doc_id"), "text", _others(docs))
    cleaned = repeated_passages.without_repeated_passages(keyed, size=13)
    whole = cleaned.select(F.col("doc_id").alias(KEY), "text", f"{OTHERS}.*")
    if "n_chars" in docs.columns:
        whole = whole.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.select(docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its row_key, token ids and place in a sequence."""
    pieces = packing.token_pieces(docs, jobs.tokenizer_file("word_bpe_49k.json").decode(), jobs.END_ID, jobs.SEQUENCE_TOKENS, [KEY])
    return packing.packed(pieces, packing.expected_pieces(docs, jobs.SEQUENCE_TOKENS), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language", in_a_language),
    ("quality", of_good_quality),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = shared_root(spark, "corpus_pipeline", new_run_id())
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
