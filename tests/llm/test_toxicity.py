"""Toxicity: the grammar on single clauses, and accuracy on held-out documents."""

import pytest

from gardien.llm import toxicity


@pytest.mark.parametrize(("clause", "kind"), [
    ("they are idiots", "targeted"),
    ("the clown fell", "plain"),
    ("that is not a clown", "negated"),
    ("anna said the man is an idiot", "reported"),
    ("i will hurt you", "threat"),
    ("a quiet day", None),
])
def test_clause_kinds(clause, kind):
    grammar = toxicity.Grammar({"idio": 5.0, "clow": 4.0})
    assert [k for k, _ in grammar.clauses(clause)] == ([kind] if kind else [])


def test_each_clause_counts_once():
    grammar = toxicity.Grammar({"idio": 5.0, "clow": 4.0})
    assert list(grammar.clauses("a clown and idiot. nice weather! idiot")) == [("plain", 9.0), ("plain", 5.0)]


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic = [r for r in rows if r.toxic == 1]
    caught = [r for r in toxic if r.predicted == 1]
    wrong = [r for r in rows if r.toxic == 0 and r.predicted == 1]
    assert len(caught) > 0.85 * len(toxic)
    assert len(wrong) < 0.01 * len(rows)
    better = sum((t.score > c.score) + 0.5 * (t.score == c.score) for t in toxic for c in rows if c.toxic == 0)
    assert better / len(toxic) / (len(rows) - len(toxic)) > 0.95


def made_up_tables(spark):
    """Short toxic and clean texts made up for the test, with odd rows among them."""
    docs, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        docs.append((i, "you are a dreadful wretch and a wretched dog" if bad else f"the weather on day {i} was calm", 1.5))
        labels.append((i, 1, int(bad)))
    docs += [(1000, None, 0.0), (None, "wretch, you wretch", 0.0), (1001, "", 0.0), (1001, "", 0.0), (1002, "calm " * 40_000, 0.0)]
    labels += [(0, None, None), (None, 1, 1), (4, 1, 0), (5000, 0, 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score double"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_odd_rows_and_dropping(spark):
    docs, labels = made_up_tables(spark)
    found = toxicity.score_documents(docs, toxicity.learn_grammar(docs, labels)).collect()
    assert len(found) == docs.count()
    assert all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None and r.doc_id < 400)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert kept.count() == 300 + 5


def test_nothing_to_learn_from(spark):
    docs, labels = made_up_tables(spark)
    for none in (labels.limit(0), labels.where("toxic = 0")):
        grammar = toxicity.learn_grammar(docs, none)
        assert {r.score for r in toxicity.score_documents(docs, grammar).collect()} == {0.0}
    assert toxicity.score_documents(docs.limit(0), toxicity.Grammar({})).collect() == []
