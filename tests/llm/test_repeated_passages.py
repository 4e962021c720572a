"""Repeated passages against a brute-force count of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from gardien.llm import repeated_passages as rp


def brute_force(texts, length):
    """Kept bytes and number of removed runs of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        result.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return result


def made_up_texts(rng):
    """Prose with shared passages, copies and periodic runs, made up for the test."""
    def prose(n):
        return "".join(rng.choices("abcdé \n", k=n))

    passages = [prose(rng.randint(30, 120)) for _ in range(6)]
    texts = [None, "", "x", "a" * 300, "ab" * 100 + "c" + "ab" * 90, prose(39), prose(40)]
    for _ in range(60):
        texts.append(prose(rng.randint(0, 60)) + rng.choice(passages)[rng.randint(0, 20):] + prose(rng.randint(0, 60)))
    return [*texts, texts[9], texts[9], texts[8]]


@pytest.mark.parametrize("many", [1000, 3])
def test_equals_brute_force(spark, many):
    texts = made_up_texts(random.Random(many))
    rows = [(i if i % 8 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(4)
    found = rp.remove_repeats(docs, length=40, window=12, group_fragments=many).collect()
    want = [(i if i % 8 else -1, *w) for i, w in enumerate(brute_force(texts, 40))]
    assert sorted((-1 if r[0] is None else r[0], *r[1:4], bytes(r.kept)) for r in found) == sorted(want)


def test_transform_finds_long_repeats():
    rng = np.random.default_rng(3)
    for _ in range(30):
        text = rng.integers(0, 3, rng.integers(12, 400))
        seen = Counter(tuple(text[i:i + 7]) for i in range(len(text) - 6))
        marks = rp.long_repeats(np.concatenate((text, [9])), 7)
        assert marks.tolist() == [i + 7 <= len(text) and seen[tuple(text[i:i + 7])] > 1 for i in range(len(text) + 1)]


def test_folder_and_empty_table(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = dict(zip(texts, brute_force(texts.values(), 400), strict=True))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in rp.without_repeats(spark, folder).collect()} == {i: w[:3] for i, w in want.items()}
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
