"""Fill-in-the-middle examples, manifests and best-fit packing against brute-force versions.
All texts here are made up for the tests."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import best_fit, fill_in_middle, jobs, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, output string, place string, tree string, digest string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    letters = np.array(list("aBcDe é\n▁.ß"))
    texts = [None, "", "a", "<P>", "a <M> b", "<S", "é" * 3000, "word" * 2000, ("x" * 1023 + " ") * 5, "É.x" * 900, "A\x00b"]
    texts += ["".join(rng.choice(letters, int(n))) for n in rng.integers(1, 5000, 150)]
    made = [(k, v, [None, "de", "en", "zh", ""][k % 7 % 5], None if k % 5 else "sé", k) for k, v in enumerate(texts, start=-3)]
    return [*made, (None, "no id", "en", None, None), made[20], made[20], (made[30][0], "another text", *made[30][2:])]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    frame = spark.createDataFrame([(*r, "clash", "clash", "clash", "clash") for r in rows], SCHEMA)
    frame.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def rearranged(doc_id, text, *_):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    draws = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark, folder, rows):
    made = fill_in_middle.rearranged(spark.read.parquet(f"{folder}/documents.parquet"))
    expected = [rearranged(*r) for r in rows]
    assert in_order(made.collect()) == in_order(expected) and {e[2] for e in expected} == {"plain", "psm", "spm"}
    digests = [(*e[:5], sha(e[5]), sha(r[1] or "")) for e, r in zip(expected, rows)]
    assert in_order(jobs.fill_in_middle_examples(spark, folder).collect()) == in_order(digests)


def tree(nodes):
    """The last digest, and for each node the digests to its left and right, from below."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for j in run:
                for i in below[j]:
                    paths[i].append(("".join(nodes[run[0] : j]), "".join(nodes[j + 1 : run[-1] + 1])))
        below = [sum((below[j] for j in run), []) for run in runs]
        nodes = [sha("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], paths


def leaf(doc_id, text, lang, source, n_chars):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def test_manifest(spark, folder, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    got = jobs.manifest_audit(spark, folder).collect()
    # Rows of one doc_id keep the order of the table.
    stored = {(r.doc_id, r.text): i for i, r in enumerate(spark.read.parquet(f"{folder}/documents.parquet").collect())}
    ordered = [sorted(groups[x], key=lambda r: (r[0] is not None, r[0] or 0, stored[r[:2]])) for x in langs]
    trees = [tree([leaf(*r) for r in group]) for group in ordered]
    root, tops = tree([t[0] for t in trees])
    expected = []
    for group, (subroot, paths), top in zip(ordered, trees, tops):
        for r, path in zip(group, paths):
            path = path + top
            folded = leaf(*r)
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0:
                folded = leaf(r[0], r[1] and re.sub("[A-Z]", lambda m: m[0].lower(), r[1]), *r[2:])
            for left, right in path:
                folded = sha(left + folded + right)
            expected.append((r[0], leaf(*r), subroot, root, sha("".join(a + b for a, b in path)), folded, folded == root))
    assert in_order(got) == in_order(expected) and {r.verified for r in got} == {True, False}


def test_proofs_of_some_rows(spark, tmp_path):
    docs = spark.range(700).selectExpr("id", "id % 2 AS part", "sha2(cast(id AS string), 256) AS digest")
    made = manifest.write_manifest(docs, str(tmp_path / "made"), "part", ["id"])
    found = manifest.proofs(made, made.leaves().where("id in (0, 1, 9, 699)").select("tree", "height", "place", "id"))
    got = found.select("id", "leaf", manifest.folded_up(found["leaf"], found["path"]).alias("root")).collect()
    assert in_order(got) == in_order([(k, sha(str(k)), made.root) for k in (0, 1, 9, 699)])


def test_best_fit_sequences(spark, folder, rows):
    tokenizer = Tokenizer.from_str(jobs.tokenizer_file("word_bpe_49k.json").decode())
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4")
            expected.append((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    got = jobs.best_fit_sequences(spark, folder).collect()
    assert in_order(r[:5] for r in got) == in_order(expected)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    filled = []
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
        filled.append(ends[-1])
    assert len(filled) <= 1.05 * sum(filled) / 2048 + 1


def test_open_sequences_are_the_best_fitting_ones():
    rng = np.random.default_rng(12)
    sequences, room, closed = best_fit.OpenSequences(100, 5), {}, 0
    for length in rng.integers(1, 101, 5000).tolist():
        fits = {k: v for k, v in room.items() if v >= length}
        number, offset = sequences.place(length)
        if fits:
            assert room[number] == min(fits.values())
        else:
            assert offset == 0 and number not in room
            if len(room) == 5:
                least = min(room.values())
                # Of equally full ones any may close: the one that is no longer open there.
                gone = next(k for k, v in room.items() if v == least and k not in sequences.by_room[least])
                del room[gone]
                closed += 1
        assert offset == 100 - room.get(number, 100)
        room[number] = room.get(number, 100) - length
        if not room[number]:
            del room[number]
    assert closed > 100


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    none.write.parquet(str(tmp_path / "documents.parquet"))
    for job in (jobs.fill_in_middle_examples, jobs.manifest_audit, jobs.best_fit_sequences):
        assert job(spark, str(tmp_path)).count() == 0
