"""The hash tree against one built in plain Python."""

import hashlib
from collections import defaultdict

from gardien.llm import merkle_manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, place int, root string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(row, text):
    return H(*map(field, (row[0], row[1], row[2], row[3], text)))


def paths(nodes):
    """The top of a tree, and for each node its siblings as (before, after) pairs from below."""
    above, proofs, owners = list(nodes), [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(above) > 1:
        runs = [above[i:i + 8] for i in range(0, len(above), 8)]
        for at, members in enumerate(owners):
            run = runs[at // 8]
            for member in members:
                proofs[member].append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
        owners = [sum(owners[i:i + 8], []) for i in range(0, len(owners), 8)]
        above = [H(*run) for run in runs]
    return above[0], proofs


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    tops = {}
    for lang in langs:
        trees[lang].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row, row[4])))
        tops[lang] = paths([leaf(row, row[4]) for row in trees[lang]])
    root, outer = paths([tops[lang][0] for lang in langs])
    found = []
    for lang, above in zip(langs, outer, strict=True):
        for row, proof in zip(trees[lang], tops[lang][1], strict=True):
            folded = leaf(row, row[5])
            for before, after in proof + above:
                folded = H(before, folded, after)
            found.append((row[0], leaf(row, row[4]), tops[lang][0], root, "".join(b + a for b, a in proof + above), folded))
    return sorted(found, key=repr)


def check(spark, rows):
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], COLUMNS).repartition(5)
    got = [tuple(r) for r in merkle_manifest.prove_documents(docs, "received").collect()]
    assert sorted(got, key=repr) == expected(rows)


def test_equals_a_tree_built_in_python(spark):
    rows = []
    for lang, size in {"en": 4700, "fr": 513, None: 9, "": 1, "é": 8, "z": 512}.items():
        for i in range(size):
            text = f"Text {i}" if i % 11 else None
            rows.append((i * 7 % 5003 + size, "s", lang, i, text, text.lower() if text and i % 3 == 0 else text))
    check(spark, rows)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None), (None, "a", "x", 1, "", ""), (1, "a", "x", 1, "same", "same"), (1, "a", "x", 1, "same", "same")]
    rows += [(1, "a", "x", 2, "other", "Other"), (2**60 + 1, "a", "x", None, "y" * 300_000, None)]
    check(spark, rows)
    check(spark, rows[:1])


def test_many_languages(spark):
    check(spark, [(i, "s", f"l{i % 600}", i, "t", "t") for i in range(1300)])


def test_changed_texts_are_told_apart(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, "t", "t" if i else "T", 0, "") for i in range(3)], COLUMNS)
    assert {r.doc_id: r.verified for r in merkle_manifest.proof_digests(docs, "received").collect()} == {0: False, 1: True, 2: True}


def test_empty_table(spark):
    assert merkle_manifest.proof_digests(spark.createDataFrame([], COLUMNS)).collect() == []
