"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.
All texts here are made up for the tests."""

import hashlib
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import importance, jobs, language, near_duplicates, packing, pieces, quality, repeated_passages, sharding, toxicity, vector_links
from ledgerline.llm.components import connected_components
from ledgerline.llm.recompression import window_names
from ledgerline.llm.samples import labelled_sample
from ledgerline.llm.token_table import TokenTable
from ledgerline.llm.words import Texts, mixed
from tests.conftest import data_dir

WORD = r"[^\x20\x09-\x0D]+"
SYLLABLES = "an be co du el fa gi ho ir ju ka lo mi no pu".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    passage, long = prose(rng, 30), prose(rng, 400)
    made = [None, "", " \t\n ", "one", "One\x0btwo  three ", "é ▁ ▁▁x\n\n  y ", "<|endoftext|> don't STOP, 12!", "a " * 40, prose(rng, 30000)]
    made += [long, long, long.replace(" ", "  ", 3), long + " end", long.upper(), passage, f"{prose(rng, 20)} {passage} {prose(rng, 20)}", f"{prose(rng, 5)}\n{passage}"]
    made += [prose(rng, int(n)) for n in rng.integers(1, 300, 60)]
    return dict(enumerate(made, start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "xx", None, "clash") for k, v in texts.items()], SCHEMA).repartition(3)


def roots(n, near):
    """Smallest index that each of n items reaches over pairs for which near(i, j)."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if root[j] < root[i] and near(i, j):
                    root[i], changed = root[j], True
    return root


def fingerprint(text, shingle):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, texts):
    ids = sorted(texts)
    prints = [fingerprint(texts[i], 4) for i in ids]
    root = roots(len(ids), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 4, 4).collect()}
    assert got == {k: (f"{prints[n]:016x}", ids[root[n]]) for n, k in enumerate(ids)}


@pytest.mark.parametrize("most", range(8))
def test_every_pair_within_reach_shares_a_variant(most):
    rng = np.random.default_rng(most)
    masks = near_duplicates.variant_masks(most)
    for _ in range(2000):
        change = sum(1 << int(bit) for bit in rng.choice(64, most, replace=False))
        assert any(change & mask == 0 for mask in masks)


def test_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(10, 200)]
    star = [(1000, i) for i in range(1001, 1400)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (11, 10)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 10 for i in range(10, 201)} | {i: 1000 for i in range(1000, 1400)}


def words_kept(texts):
    """For each text its number of words and those that stay once repeated passages are gone."""
    words = {k: re.findall(WORD, v or "") for k, v in texts.items()}
    first, kept = {}, {}
    for k in sorted(words):
        gone = set()
        for i in range(len(words[k]) - 12):
            if first.setdefault(tuple(words[k][i : i + 13]), k) < k:
                gone.update(range(i, i + 13))
        kept[k] = len(words[k]), [w for i, w in enumerate(words[k]) if i not in gone]
    return kept


def test_repeated_passages(docs, texts):
    expected = words_kept(texts)
    got = repeated_passages.without_repeated_passages(docs).collect()
    assert len(got) == len(texts) and sum(r.n_removed for r in got) > 800
    for r in got:
        n, kept = expected[r.doc_id]
        assert (r.text, r.n_words, r.n_removed) == (" ".join(kept), n, n - len(kept))
        assert (r.lang, r.source) == ("xx", None)


@pytest.mark.parametrize("kinds", [1, 2, 3, 50])
@pytest.mark.parametrize("size", [1, 2, 5, 13])
def test_names_of_windows_are_equal_just_when_their_words_are(kinds, size):
    rng = np.random.default_rng(kinds)
    texts = [rng.integers(0, kinds, n) for n in rng.integers(0, 90, 60)]
    texts += [np.concatenate([texts[-1 - i], t[5:60]]) for i, t in enumerate(texts[:30])]
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    words = np.concatenate(texts)
    windows = np.concatenate([a + np.arange(max(0, len(t) - size + 1)) for a, t in zip(first, texts)]).astype(np.int64)
    names = list(zip(*(x.tolist() for x in window_names(mixed(words.astype(np.uint64) + np.uint64(1)), first, windows, size))))
    spelled = [tuple(words[w : w + size]) for w in windows]
    assert len(set(names)) == len(set(spelled)) == len(set(zip(names, spelled)))


def test_quality_counts(docs, texts):
    from ledgerline.llm.ngrams import Linear

    keep_all = quality.QualityModel(Linear(np.zeros((quality.BUCKETS, 1), np.float32), np.zeros(1)), 1.0, 10.0)
    for r in quality.judged(docs, keep_all).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(WORD, text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) != r.kept


def test_packing_is_a_round_trip(docs, texts):
    model = jobs.tokenizer_file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(model)
    rows = packing.packed(packing.token_pieces(docs, model, 2, 512), 100, 512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        assert sum((ids for _, ids in sorted(by_doc[k])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    room = []
    for length in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, free in enumerate(room) if free >= length), None)
        if at is None:
            room.append(512 - length)
        else:
            room[at] -= length
    assert len(by_sequence) == len(room)


def test_words_with_marks_or_capitals_are_tokenized_once():
    seen = []
    encode = packing._encoder(jobs.tokenizer_file("word_bpe_49k.json").decode())
    table = TokenTable(lambda words: seen.extend(words) or encode(words), 1000)
    words, upto = packing.word_parts(pa.array(["The cat, (the CAT) cat7", None, " it's\tthe-cat. "]), units=True)
    table.ids(words)
    assert sorted(seen) == sorted(["the", "cat", ",", "(", ")", "7", "it's", "-", "."])
    assert upto.tolist() == [0, 9, 9, 14]


# Texts made up for the test: special tokens, combining marks and odd spaces in unusual places.
ODD_TEXTS = ["", None, "It's,'S 'RE-do 12a3 a|b", "x<|endoftext|>,Y <|ENDOFTEXT|> The", "H\u0331 T\u0308, a\u0301B <\u0338", "\u00c9T\u00c9\u00d7\u00df \u0130x", "a\u00a0,b\u3000C\x1cd \u4e2d\u6587,"]


@pytest.mark.parametrize("case_counts", [False, True])
def test_tokens_of_odd_texts_are_those_of_the_library(spark, case_counts):
    rules = json.loads(jobs.tokenizer_file("word_bpe_49k.json"))
    if case_counts:
        rules["normalizer"] = None
    model = json.dumps(rules)
    tokenizer = Tokenizer.from_str(model)
    made = packing.token_pieces(spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string"), model, 2)
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in made.collect()}
    assert found == {k: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for k, text in enumerate(ODD_TEXTS)}


@pytest.mark.parametrize("doc_id", ["id", "CAST(NULL AS LONG)", "7L"])
def test_packing_groups_are_even(spark, doc_id):
    made = spark.range(60000).selectExpr(f"{doc_id} AS doc_id", "0L AS start", "100L AS length")
    sizes = Counter(r.sequence_id >> 32 for r in packing.packed(made, 60000.0).collect())
    assert len(sizes) == 8 and max(sizes.values()) < 8000


def test_pieces_are_those_of_the_library(docs, texts):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in pieces.decoded(pieces.encoded(docs, model), model).collect():
        expected = sp.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.text) == (expected, sp.decode(expected))


def test_shards_are_contiguous_and_balanced(docs, texts):
    rows = sorted(sharding.balanced_shards(docs, 4).collect())
    sizes, longest = Counter(), max(r.size for r in rows)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.slot) == (len(raw) + 8, zlib.crc32(raw), sum(x.shard == r.shard and x.doc_id < r.doc_id for x in rows))
        sizes[r.shard] += r.size
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    assert all(abs(size - sum(sizes.values()) / 4) <= longest for size in sizes.values())


def test_vector_links(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    close = base[rng.integers(0, 6, 160)] + rng.normal(scale=0.06, size=(160, 8))
    vectors = [*np.concatenate([base, close, base[:5] * 3]).tolist(), None, [0.0] * 8, [float("nan")] * 8, [1.0, None, *[0.0] * 6], [float("inf")] * 8]
    labels = [None if i % 41 == 0 else i % 2 for i in range(len(vectors))]
    rows = list(zip(range(len(vectors)), vectors, labels))
    x = np.array([v if v and None not in v and np.isfinite(v).all() and any(v) else [0.0] * 8 for v in vectors])
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    near = (x @ x.T >= 0.98) & np.array([[a is not None and a == b for b in labels] for a in labels])
    np.fill_diagonal(near, False)
    root = roots(len(rows), lambda i, j: near[i, j])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.linked_vectors(frame).collect()}
    assert near.sum() > 500 and got == {i: (near[i].sum(), root[i], root[i] == i) for i in range(len(rows))}


def test_vectors_of_any_length_and_scale(spark):
    vectors = [[1.0, 2.0], [3e-200, 6e-200], [5e-324, 1e-323], [8e307, 1.6e308], [1.0, 2.0, 0.0], [2.0, 4.0, 0.0], [2.0, -1.0], [], [7.0]]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.linked_vectors(frame).collect()}
    assert got == {**dict.fromkeys(range(4), (3, 0)), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7), 8: (0, 8)}


def test_crowded_labels_with_many_copies(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "NODE_VECTORS", 16)
    monkeypatch.setattr(vector_links, "CENTRES", 8)
    rng = np.random.default_rng(9)
    x = np.repeat(rng.normal(size=(50, 24)), 8, axis=0) + rng.normal(scale=0.08, size=(400, 24))
    x = rng.permutation(np.concatenate([x, np.repeat(x[:1], 200, axis=0)]))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & ~np.eye(len(x), dtype=bool)
    root = roots(len(x), lambda i, j: near[i, j])
    frame = spark.createDataFrame([(i, v, "one") for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.linked_vectors(frame).collect()}
    assert got == {i: (near[i].sum(), root[i]) for i in range(len(x))}


def test_crowded_cells_are_dealt_by_distance(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "NODE_VECTORS", 16)
    monkeypatch.setattr(vector_links, "CENTRES", 8)
    rng = np.random.default_rng(10)
    x = np.repeat(rng.normal(size=(20, 24)), 40, axis=0) + rng.normal(scale=0.08, size=(800, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    held = spark.createDataFrame([(i, "one", v, 1) for i, v in enumerate(x.tolist())], "vec_id long, label string, vector array<double>, copies long")

    def compared(deals):
        monkeypatch.setattr(vector_links, "DEALS", deals)
        nodes = vector_links._nodes(held).select("centre", "reach", "ids").toPandas()
        centre, reach = np.stack(nodes["centre"]), nodes["reach"].to_numpy()
        assert sorted(np.frombuffer(b"".join(nodes["ids"]), np.int64)) == list(range(800))
        return (np.linalg.norm(centre[:, None] - centre[None], axis=2) <= reach[:, None] + reach + 0.2).mean()

    shares = [compared(deals) for deals in (0, 1, 3)]
    assert shares[2] < shares[1] / 2 < shares[0] / 2


def test_cover_trees_lose_no_pair():
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(size=(300, 16)), np.repeat(rng.normal(size=(5, 16)), 80, axis=0) + rng.normal(scale=0.05, size=(400, 16))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tree = vector_links.cover_tree(x, np.arange(len(x)))
    i, j = vector_links.close_pairs(x, x, tree, tree, 0.95)
    assert sorted(zip(i.tolist(), j.tolist())) == sorted(zip(*(k.tolist() for k in np.nonzero(x @ x.T >= 0.95))))


def test_blocks_of_examples_lose_no_neighbour():
    rng = np.random.default_rng(6)
    x = rng.random((400, 60)) * (rng.random((400, 60)) < np.repeat([0.1, 0.03], 30))
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    sparse = lambda x: toxicity.Vectors(len(x), *np.nonzero(x), x[np.nonzero(x)])
    examples = toxicity.Examples(np.arange(400), np.zeros(400), sparse(x), 60)
    found, cosine = examples.nearest(sparse(x[:50]), 10)
    assert np.allclose(cosine, np.where(found >= 0, (x[:50] @ x.T)[np.arange(50)[:, None], found], 0), atol=1e-6)
    assert np.allclose(cosine, -np.sort(-(x[:50] @ x.T), axis=1)[:, :10], atol=1e-6)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_held_out_languages(spark, folder):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in jobs.document_languages(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.97


def test_held_out_toxicity(spark):
    folder = data_dir("sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [(toxic[r.doc_id], r.predicted) for r in jobs.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in toxic]
    both = sum(a and b for a, b in rows)
    assert both / sum(b for _, b in rows) > 0.8 and both / sum(a for a, _ in rows) > 0.8


def test_quality_parts_good_from_bad(spark, folder):
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.document_quality(spark, folder).collect()
    kept = {q: np.mean([r.kept for r in rows if good.get(r.doc_id) == q]) for q in (0, 1)}
    assert kept[1] > 0.93 and kept[0] < 0.05


def test_resampling_keeps_its_share_and_ranks_good_over_bad(spark, folder):
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.quality_resampling(spark, folder).collect()
    assert sum(r.kept for r in rows) == round(0.85 * len(rows))
    assert min(r.sample_key for r in rows if r.kept) > max(r.sample_key for r in rows if not r.kept)
    weights = {q: np.array([r.log_weight for r in rows if good.get(r.doc_id) == q]) for q in (0, 1)}
    assert (weights[1][:, None] > weights[0]).mean() > 0.95


def test_odd_texts_get_defined_results(spark, docs):
    model = language.fit_languages(docs.where("lang is null"))
    assert {(r.lang_pred, r.score) for r in language.identified(docs, model).collect()} == {("und", 0.0)}
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert len({r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, none)).collect()}) == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == 0
    assert sharding.balanced_shards(none).count() == 0
    assert language.identified(none, language.fit_languages(none)).count() == 0
    assert quality.judged(none, quality.fit_quality(none, labels)).count() == 0
    assert toxicity.toxicity_scores(none, toxicity.fit_toxicity(none, labels)).count() == 0
    assert importance.resampled(none, none).count() == 0
    assert packing.packed(packing.token_pieces(none, jobs.tokenizer_file("word_bpe_49k.json").decode(), 2), packing.expected_pieces(none)).count() == 0
    assert vector_links.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pipeline_over_odd_tables(spark):
    import corpus_pipeline

    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()


def test_language_stage_drops_other_languages_only(spark, folder):
    import corpus_pipeline

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    finnish = "Nopea ruskea kettu hyppää laiskan koiran yli, ja kaikki katsovat sitä hämmästyneinä tänä hiljaisena iltana."
    more = spark.createDataFrame([(-1, finnish), (-2, "12 + 30 = 42")], "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.in_a_language(spark, docs.unionByName(more, allowMissingColumns=True), folder).select("doc_id").collect()}
    clean = {r.doc_id for r in docs.where(jobs.held_out() & (F.col("n_chars") > 100)).select("doc_id").collect()}
    assert not kept & {-1, -2} and len(clean - kept) <= 0.002 * len(clean)


def test_language_stage_judges_by_the_languages_learned(spark, folder):
    """With two languages learned, a third is foreign, and texts too short to judge stay."""
    import corpus_pipeline

    docs = spark.read.parquet(f"{folder}/documents.parquet").where("text is not null").select("doc_id", "text", "lang", *[F.lit(0).alias(c) for c in ("score", "loss", "ambiguous", "foreign", "row_key", "others")])
    known = docs.where("lang in ('en', 'de')")
    clean = known.where(jobs.held_out() & (F.length("text") > 100))
    short = clean.withColumn("text", F.substring("text", 1, 8)).withColumn("doc_id", -F.col("doc_id"))
    foreign = docs.where("lang in ('es', 'fr') and length(text) > 300").withColumn("lang", F.lit(None).cast("string"))
    rows = known.union(short.withColumn("lang", F.lit(None).cast("string"))).union(foreign)
    kept = corpus_pipeline.in_a_language(spark, rows, folder)
    assert kept.columns == [*[c for c in rows.columns if c != "row_key"], "row_key"]
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    share = lambda frame: np.mean([r.doc_id in ids for r in frame.collect()])
    assert share(clean) > 0.998 and share(short.where(r"text rlike '\\p{L}'")) == 1 and share(foreign) < 0.1


def test_repeated_ids_keep_samples_bounded(spark):
    rows = spark.range(300).selectExpr("7L AS doc_id", "concat('text ', id) AS text", "if(id % 2 = 0, 'aa', 'bb') AS lang", "id % 2 AS toxic")
    assert labelled_sample(rows, rows, "toxic", 50).count() == 50
    seen = []
    fitted = language.collected_features
    try:
        language.collected_features = lambda sample, *rest: seen.append(sample.count()) or fitted(sample, *rest)
        language.fit_languages(rows, most=100)
    finally:
        language.collected_features = fitted
    assert seen == [100]


def test_no_label_decides_its_own_score(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    clean = [r.doc_id for r in labels.where("toxic = 0").orderBy("doc_id").limit(3).collect()]
    flipped = labels.withColumn("toxic", F.when(F.col("doc_id") == clean[0], 1).otherwise(F.col("toxic")))
    before, after = ({r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, x)).where(F.col("doc_id").isin(clean)).collect()} for x in (labels, flipped))
    assert abs(before[clean[0]] - after[clean[0]]) < 0.05


def test_verdicts_do_not_depend_on_row_order(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    kept = []
    for stored in (docs, docs.repartition(5, "source").checkpoint()):
        kept.append({r.doc_id: (r.p_good, r.kept) for r in quality.judged(docs, quality.fit_quality(stored, labels)).collect()})
    assert kept[0] == kept[1]


def test_log_ratios(spark, docs, texts):
    """Shares of hashed words and word pairs, against counts of the words themselves."""
    target = sorted(texts)[8::3]
    ratios = importance.log_ratios(docs, spark.createDataFrame([(k,) for k in target * 2], "doc_id long"))
    place = lambda gram: int(importance.word_buckets(Texts.of(pa.array([gram])), len(gram.split()), importance.BUCKETS)[1][0])
    totals = []
    for ids in (target, texts):
        counts = Counter()
        for k in ids:
            words = re.findall(WORD, texts[k] or "")
            counts.update([*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))])
        buckets = np.zeros(importance.BUCKETS)
        for gram, n in counts.items():
            buckets[place(gram)] += n
        totals.append((buckets + 1) / (buckets.sum() + importance.BUCKETS))
    assert np.allclose(ratios, np.log(totals[0] / totals[1]))


def test_long_texts_are_fingerprinted_in_stretches():
    rng = np.random.default_rng(10)
    for text in ("", " x ", "a b  c d e f", prose(rng, 300) + "   " * 50, "w" * 100 + " b c " + "y" * 70):
        for size in (1, 7, 50):
            parts = list(near_duplicates.stretches(Texts.of(pa.array([text])), 4, size))
            totals, shingles = (sum(x) for x in zip(*(near_duplicates._bit_totals(part, 4) for part in parts)))
            assert sum(1 << bit for bit in range(64) if 2 * totals[0, bit] > shingles[0]) == fingerprint(text, 4)


def test_language_stage_without_languages_keeps_texts_with_letters(spark, docs, texts):
    import corpus_pipeline

    kept = corpus_pipeline.in_a_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {k for k, v in texts.items() if re.search("[A-Za-z]", v or "")}


def test_pipeline_judges_rows_without_or_with_repeated_ids(spark, tmp_path):
    import corpus_pipeline

    rng = np.random.default_rng(8)
    one, two, three, four = (prose(rng, 200) for _ in range(4))
    rows = [(None, one), (None, one), (None, two), (None, "too short"), (None, ""), (7, three), (7, three), (7, four)]
    docs = spark.createDataFrame([(k, v, None, None, len(v)) for k, v in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_str(jobs.tokenizer_file("word_bpe_49k.json").decode())
    got = sorted((r.doc_id or 0, tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist())) for r in packed)
    expected = [(k, tokenizer.decode(tokenizer.encode(v, add_special_tokens=False).ids)) for k, v in ((0, one), (0, two), (7, three), (7, four))]
    assert got == sorted(expected) and len({r.row_key for r in packed}) == 4


def test_toxicity_weighs_all_terms(spark):
    """An insult seen in two examples counts, and a long text around it makes it count less."""
    rng = np.random.default_rng(9)
    insults = [prose(rng, 1) + f"x{a}{b}" for a in "bcdfg" for b in "hjklm"]
    rows = [(f"{prose(rng, 12)} {insult}", 1) for insult in insults for _ in range(2)] + [(prose(rng, 12), 0) for _ in range(150)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)], "doc_id long, toxic int"))
    vectors = [model.terms.vectors(1, *model.terms.counts(toxicity._lowered(pa.array([t])))) for t in (rows[0][0], f"{rows[0][0]} {prose(rng, 300)}", rows[-1][0])]
    insult = model.terms.counts(toxicity._lowered(pa.array([insults[0]])))[1]
    short, long = (v.weights[np.isin(v.terms, insult)].max() for v in vectors[:2])
    assert len(vectors[2].terms) > 12 and short > long > 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ids_crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def stored(docs, tmp_path_factory):
    """A folder of tables that holds the documents, as the jobs read it."""
    folder = str(tmp_path_factory.mktemp("stored"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def by_id(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_digests_of_texts_without_repeated_passages(spark, stored, texts):
    expected = {k: (n, n - len(kept), sha(" ".join(kept))) for k, (n, kept) in words_kept(texts).items()}
    made = jobs.repeated_passage_removal(spark, stored)
    assert by_id(made.select("doc_id", "n_words", "n_removed", "kept_sha256")) == expected


def test_digests_of_pieces(spark, stored, texts):
    sp = sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_file("piece_bpe_32k.model"))
    ids = {k: sp.encode(v or "", add_eos=True) for k, v in texts.items()}
    expected = {k: (len(v), sha(" ".join(map(str, v))), sha(sp.decode(v))) for k, v in ids.items()}
    made = jobs.piece_round_trip(spark, stored)
    assert by_id(made.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")) == expected


def test_digests_of_packed_tokens(spark, stored, texts):
    tokenizer = Tokenizer.from_str(jobs.tokenizer_file("word_bpe_49k.json").decode())
    ids = {k: [*tokenizer.encode(v or "", add_special_tokens=False).ids, 2] for k, v in texts.items()}
    ends, places = dict.fromkeys(texts, 0), defaultdict(int)
    rows = jobs.packed_documents(spark, stored).collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.start, r.length, r.doc_tokens) == (ends[r.doc_id], len(piece), len(ids[r.doc_id]))
        assert r.ids_crc32 == ids_crc32(piece)
        ends[r.doc_id] += r.length
    assert ends == {k: len(v) for k, v in ids.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places[r.sequence_id]
        places[r.sequence_id] += r.length
    assert max(places.values()) <= 4096


def test_shards_of_stored_documents(spark, stored, texts):
    rows = sorted(jobs.balanced_document_shards(spark, stored).collect(), key=lambda r: (r.shard, r.slot))
    slots = Counter()
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "bytes", None)
        assert r.slot == slots[r.shard] and 0 <= r.shard < 24
        slots[r.shard] += 1
    assert sorted(r.doc_id for r in rows) == sorted(texts)


def test_groups_of_stored_documents(spark, stored, texts):
    ids = sorted(texts)
    prints = [fingerprint(texts[i], 4) for i in ids]
    root = roots(len(ids), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    made = jobs.near_duplicate_documents(spark, stored).select("doc_id", "fingerprint", "component_id")
    assert by_id(made) == {k: (f"{prints[n]:016x}", ids[root[n]]) for n, k in enumerate(ids)}


def test_links_of_stored_vectors(spark, tmp_path):
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(30, 16)), 5, axis=0) + rng.normal(scale=0.1, size=(150, 16))
    x = x.astype(np.float32)
    rows = [(i + 10, v, i % 3) for i, v in enumerate(x.tolist())]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(150)[:, None] % 3 == np.arange(150) % 3) & ~np.eye(150, dtype=bool)
    root = roots(150, lambda i, j: near[i, j])
    made = jobs.near_duplicate_vectors(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept")
    assert near.any() and by_id(made) == {i + 10: (near[i].sum(), root[i] + 10, root[i] == i) for i in range(150)}


def test_nearest_examples_are_exact_over_many_blocks():
    # Made-up vectors: terms that all examples share, then terms that mark out a few examples.
    for common in (40, 1):
        random = np.random.default_rng(common)
        x = random.random((4000, 60)) * (random.random((4000, 60)) < np.where(np.arange(60) < common, 0.9, 0.03))
        x[np.arange(4000), np.arange(4000) // 128 % 20 + 40] += 3
        x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
        sparse = lambda x: toxicity.Vectors(len(x), *np.nonzero(x), x[np.nonzero(x)])
        cosine = toxicity.Examples(np.arange(4000), np.zeros(4000), sparse(x), 60).nearest(sparse(x[:50]), 10)[1]
        assert np.allclose(cosine, -np.sort(-(x[:50] @ x.T), axis=1)[:, :10], atol=1e-5)
