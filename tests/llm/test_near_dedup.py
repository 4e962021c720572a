"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from gardien.llm import near_dedup, shingles

BLANK = r"[^\x20\x09-\x0D]+"


def brute_force(rows, words, percent):
    """Component of each row by comparing the shingle sets of all pairs."""
    sets = {}
    for doc_id, text in rows:
        found = re.findall(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if doc_id is not None:
            sets[doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    pairs = [
        (x, y) for n, x in enumerate(ids) for y in ids[n + 1:]
        if sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y])
    ]
    changed = True
    while changed:
        changed = False
        for x, y in pairs:
            low = min(group[x], group[y])
            changed |= group[x] != low or group[y] != low
            group[x] = group[y] = low
    return {d: (len(sets[d]), group[d]) for d in sets}


def edited(rng, text, edits):
    found = text.split()
    for _ in range(edits):
        found[rng.randrange(len(found))] = str(rng.random())
    return " ".join(found)


def made_up_documents():
    """Families of copies with more and more words replaced, and odd texts, made up for the test."""
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(900)]
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A  B\tc d e", "é" * 9, "x " * 3000]
    for _ in range(25):
        base = " ".join(rng.choices(vocabulary, k=rng.randint(30, 400)))
        texts += [base, base.upper(), *(edited(rng, base, rng.randint(0, 8)) for _ in range(rng.randint(0, 12)))]
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(None, "one"), (3, texts[3])]


def check(spark, rows, words, percent=80):
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_shingles int").repartition(5)
    found = near_dedup.near_duplicate_groups(docs, words, percent).collect()
    assert len(found) == len(rows)
    want = brute_force(rows, words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)


def test_equals_brute_force(spark):
    check(spark, made_up_documents(), 4)


def test_large_groups_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    rng = random.Random(2)
    base = " ".join(f"t{i}" for i in range(120))
    check(spark, [(i, edited(rng, base, rng.randint(0, 5))) for i in range(120)], 5)


def test_folder(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = brute_force(rows, 4, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(spark, folder).collect()} == want


def test_dropping_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(4, text, "a"), (2, text + " end", "b"), (None, text, "c"), (5, None, "d")], "doc_id long, text string, component_id string")
    assert sorted(r.component_id for r in near_dedup.drop_near_duplicates(docs).collect()) == ["b", "c", "d"]
    assert near_dedup.near_duplicate_groups(docs.limit(0)).collect() == []


def test_keys_meet_within_the_radius():
    """Signatures that differ in up to 15 of 40 symbols always share a key."""
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 1 << 16, (2000, near_dedup.SYMBOLS)).astype(np.uint16)
    other = rows.copy()
    for row in other:
        row[rng.choice(near_dedup.SYMBOLS, 15, replace=False)] ^= 1
    assert (near_dedup.index_keys(rows) == near_dedup.index_keys(other)).any(axis=1).all()


def test_word_hashes_depend_on_the_word_alone():
    texts = ["ab cd", "x ab", "cd", None, "", "AB cd  ab"]
    words = shingles.Words(pa.array(texts))
    hashes = words.hashes()
    assert words.counts.tolist() == [2, 2, 1, 0, 0, 3]
    ab, cd = hashes[:2]
    assert hashes.tolist() == [ab, cd, hashes[2], ab, cd, ab, cd, ab]
