"""Quality measures against plain Python, and the verdicts on labelled documents."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from gardien.llm import quality_rules

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered),
    )


def test_measures_equal_plain_python(spark):
    random.seed(3)
    texts = [None, "", " \n\t ", "a", "é\x0bÜ ß", "\U0001f600 x", "a\r\na\r\n\r\na", "one # two ** <b>\n one # two ** <b>", "a " * 7, "a " * 8, "a " * 9]
    for _ in range(300):
        part = " ".join(random.choices(["a", "b", "c#", "d\n", "é"], k=random.randint(1, 30)))
        texts.append(" ".join([part] * random.randint(1, 3) + random.choices(["x", "y", "z\nz"], k=random.randint(0, 20))))
    texts.append(" ".join(f"w{i % 30_011}" for i in range(60_000)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string").repartition(5)
    got = {r.doc_id: tuple(r[name] for name in MEASURES) for r in quality_rules.measure(docs).collect()}
    assert got == {i: expected(text) for i, text in enumerate(texts)}


def test_each_rule_rejects_its_kind(spark):
    # Made-up prose and made-up junk.
    prose = " ".join(f"{word} reads like plain prose number {word[::-1]}" for word in ("alpha", "bravo", "carol", "delta", "early", "fable"))
    words = prose.split()
    junk = {
        "symbols instead of words": " ".join(f"{word}##" for word in words), "words too short or too long": " ".join(f"{i} x" for i in range(30)),
        "repeated lines": "\n".join(["short line"] * 3 + ["other line"] * 3 + [" ".join(words[:6])] + ["some more"] * 6),
        "capitals": prose.upper(), "few letters": " ".join(f"{i * i * 7919}a" for i in range(3, 40)),
        "stuttering": " ".join(f"{word} {word}" for word in words),
    }
    names = list(junk)
    docs = spark.createDataFrame([(i, junk[name]) for i, name in enumerate(names)] + [(99, prose)], "doc_id long, text string")
    measured = quality_rules.measure(docs)
    for i, name in enumerate(names):
        rejected = {r.doc_id for r in measured.where(quality_rules.RULES[name]).collect()}
        assert i in rejected and 99 not in rejected, name
    assert {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()} == {99}


def test_the_order_of_rules_does_not_change_verdicts(spark, data_root):
    measured = quality_rules.measure(spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")))
    rules = [F.expr(rule) for rule in quality_rules.RULES.values()]
    differ = measured.where(quality_rules.passes(rules) != quality_rules.passes(rules[::-1]))
    assert differ.count() == 0
    assert sorted(quality_rules.order_rules(measured, quality_rules.RULES)) == sorted(quality_rules.RULES)


def test_rules_that_reject_more_per_second_come_first(spark):
    docs = spark.createDataFrame([(i, f"{'word ' * 300}{i}") for i in range(400)], "doc_id long, text string")
    slow = "regexp_count(text, '(o|r|d)+ (?=.*9$)') >= 0"
    order = quality_rules.order_rules(quality_rules.measure(docs), {"never": "n_words < 0", "slow": slow, "fast": "n_words > 0"})
    assert order == ["fast", "slow", "never"]


def test_separates_labelled_documents(spark, data_root):
    base = data_root / "sf0.1"
    verdicts = quality_rules.quality_verdicts(spark, str(base)).join(spark.read.parquet(str(base / "labels.parquet")), "doc_id")
    kept = {(r.quality, r.kept): r["count"] for r in verdicts.where("n_words >= 20").groupBy("quality", "kept").count().collect()}
    assert kept[1, True] >= 0.99 * (kept[1, True] + kept.get((1, False), 0))
    assert kept[0, False] >= 0.99 * (kept[0, False] + kept.get((0, True), 0))


def test_empty_table(spark):
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string")).collect() == []
