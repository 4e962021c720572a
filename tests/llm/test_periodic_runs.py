"""Periodic runs against a brute-force search over all stretches."""

import random

from gardien.llm import periodic_runs


def brute_force(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            stretch = words[start:stop]
            smallest = not any(all(stretch[i] == stretch[i - q] for i in range(q, len(stretch))) for q in range(1, period))
            if len(stretch) >= max(min_words, min_repeats * period) and smallest:
                found.append((start, len(stretch), period))
            start = max(start + 1, stop - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def check(spark, texts, min_words=6, min_repeats=4):
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, runs int").repartition(3)
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.text) for r in periodic_runs.find_runs(docs, min_words, min_repeats).collect()}
    for i, text in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        runs = brute_force(words, min_words, min_repeats)
        assert got[i] == (runs, collapsed(words, runs)), text
    return got


def test_random_texts_over_few_words(spark):
    random.seed(5)
    texts = [" ".join(random.choices("ab" if i % 2 else "abc", k=random.randint(0, 60))) for i in range(600)]
    for _ in range(400):
        parts = [" ".join(random.choices("abcd", k=random.randint(1, 9))) for _ in range(3)]
        texts.append(" ".join(" ".join([part] * random.randint(1, 7)) for part in parts))
    found = check(spark, texts)
    assert sum(len(runs) for runs, _ in found.values()) > 500
    check(spark, texts[::5], min_words=3, min_repeats=3)


def test_odd_texts(spark):
    texts = [None, "", "  \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é x é x é x é x é x é x", "a\tb\na b  a b a b a"]
    found = check(spark, [*texts, *texts])
    assert found[6] == ([(0, 8, 2)], "A a")


def test_long_texts_of_one_word_and_of_one_passage(spark):
    passage = " ".join(f"w{i % 613}" if i % 7 else "the" for i in range(5000))
    docs = spark.createDataFrame([(1, "a " * 300_000), (2, f"{passage} " * 20), (None, "x y " * 4)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert [tuple(run) for run in found[1].runs] == [(0, 300_000, 1)] and found[1].text == "a"
    assert (0, 100_000, 5000) in [tuple(run) for run in found[2].runs]
    assert found[None].text == "x y"


def test_digests_take_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b z c c c c c c c z d d d d d d d"), (2, None)], "doc_id long, text string")
    first, second = sorted(periodic_runs.run_digests(docs).collect())
    assert first[1:6] == (3, 9, 7, 1, 7000)
    assert second[1:6] == (0, None, None, None, None) and second.runs_sha256 == second.collapsed_sha256


def test_empty_table(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
