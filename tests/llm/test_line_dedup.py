"""Recurring lines against a brute-force parse of the same tree."""

import random
import re
from collections import Counter, defaultdict

from gardien.llm import line_dedup

BLANK = r"[^\x20\x09-\x0D]+"


def brute_force(texts, min_texts):
    """Dropped line numbers of each text, by comparing the lines of every leaf."""
    placed, lines_with = [], Counter()
    for text in {text or "" for text in texts}:
        for at, line in enumerate(text.split("\n")):
            tokens = [re.sub("[A-Z]", lambda m: m[0].lower(), t) if not re.search("[0-9]", t) else "*" for t in re.findall(BLANK, line)]
            if tokens:
                rest = tokens[3:]
                count = min(8, len(rest))
                stretch = [[] for _ in range(count)]
                for i, token in enumerate(rest):
                    stretch[i * count // len(rest)].append(token)
                leaf, stretch = (len(tokens), *tokens[:3]), tuple(map(tuple, stretch))
                placed.append((text, at, leaf, stretch))
                lines_with.update((leaf, i, value) for i, value in enumerate(stretch))
    template = {}
    for _, _, leaf, line in placed:
        numbers = [lines_with[leaf, i, value] for i, value in enumerate(line)]
        constant = len(line) - len(line) * 2 // 5
        least = sorted(numbers, reverse=True)[constant - 1] if line else 0
        template[leaf, line] = (leaf, tuple(value if n >= least else None for n, value in zip(numbers, line, strict=True)))
    seen = defaultdict(set)
    for text, _, leaf, line in placed:
        seen[template[leaf, line]].add(text)
    dropped = defaultdict(set)
    for text, at, leaf, line in placed:
        if len(seen[template[leaf, line]]) >= min_texts:
            dropped[text].add(at)
    return dropped


def made_up_texts():
    """Prose with license lines, counters and named fields, made up for the test."""
    rng = random.Random(6)
    words = "river stone cloud winter letter garden window music paper silver".split()
    texts = [None, "", "\n\n", "one", "x " * 5000]
    for i in range(60):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(6)]
        lines.append(f"Released under license version {i}.0 of the project")
        lines.append(f"This page was last edited by {rng.choice(words)}{rng.choice(words)} on a quiet evening in town")
        lines += ["", "\tAll  rights reserved."]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    return texts


def test_equals_brute_force(spark):
    texts = made_up_texts()
    rows = [*enumerate(texts), (None, texts[9]), (8, texts[8])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, line string").repartition(4)
    for min_texts in (2, 10):
        want, got = brute_force(texts, min_texts), line_dedup.drop_recurring_lines(docs, min_texts).collect()
        expected = []
        for i, text in rows:
            lines = (text or "").split("\n")
            kept = "\n".join(line for at, line in enumerate(lines) if at not in want[text or ""])
            expected.append((i, len(lines), len(want[text or ""]), kept))
        assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert all("license" not in r.text and "edited" not in r.text for r in got)


def test_unrelated_line_leaves_a_template_whole(spark):
    """Fourteen texts made up for the test share a line with a name in it; another line begins alike."""
    names = "ada ben cleo dov eli fay gus hana ivo jun kai lea mo nia".split()
    texts = [f"{name} wrote this\nThis page was last edited by {name} on a quiet evening" for name in names]
    odd = "This page was never meant for readers from the other town"
    assert len(odd.split()) == len(texts[0].split("\n")[1].split())
    for more in ([], [odd], [odd, odd.replace("never meant for", "last edited by")]):
        docs = spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string")
        got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(docs).collect()}
        assert [got[i] for i in range(14)] == [f"{name} wrote this" for name in names]
        assert got.get(14) == (odd if more else None)


def test_long_passages_recur_in_fewer_texts(spark):
    """Texts made up for the test: unrelated ones that share a passage, and near copies."""
    rng = random.Random(8)

    def prose(count):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))

    passage, middle, short = prose(60), prose(25), prose(8)
    pages = [[prose(70), prose(90), prose(80)] for _ in range(5)]
    original = [prose(70), prose(60), prose(90), prose(80)]
    texts = ["\n".join([pages[i][0], passage, *pages[i][1:]]) for i in range(2)]
    texts += ["\n".join([*pages[i], middle, short]) for i in range(2, 5)]
    texts += ["\n".join([*original, prose(5)]) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_dedup.drop_recurring_lines(docs).collect()}
    assert [got[i].text for i in range(2)] == ["\n".join(pages[i]) for i in range(2)]
    assert [got[i].n_dropped for i in range(2, 9)] == [0] * 7
    more = spark.createDataFrame([(9, "\n".join([prose(90), middle]))], "doc_id long, text string")
    got = {r.doc_id: r.n_dropped for r in line_dedup.drop_recurring_lines(docs.union(more)).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0, 8: 0, 9: 1}


def test_folder_and_empty_table(spark, data_root):
    rows = line_dedup.without_boilerplate(spark, str(data_root / "sf0.01")).collect()
    assert len(rows) == 1000
    assert not any("Released under the MIT License." in r.text.split("\n") for r in rows)
    assert sum(r.n_dropped for r in rows) < 0.2 * sum(r.n_lines for r in rows)
    assert line_dedup.drop_recurring_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
