"""Toxicity scores from a weighted finite-state grammar over clauses.

Four small transducers are composed. The first rewrites words as classes: insult (an
automaton of word stems learned from labelled documents), threat, target, negation and
reported speech. The others read the classes of a clause and decide what an insult in it
is: quoted from someone else, negated, aimed at a target, or plain. What a document's
matched clauses weigh is fitted on the same labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.llm.batches import text_slices

# Labelled rows that the grammar is learned from, taken in the order of a hash of their id.
LABELLED_ROWS = 20_000
HELD_OUT_FOLDS = 5
STEM_LETTERS = range(4, 10)
MIN_TOXIC_DOCUMENTS = 4
MIN_LOG_RATIO = 1.8

# Closed word classes in English, French, German and Spanish.
TARGETS = "you your you're he she they them tu toi te vous ton du dich dir ihr euch sie usted ustedes ti"
NEGATIONS = "not no never isn't aren't don't ne pas jamais nicht kein keine nie nunca tampoco"
REPORTS = "said says told called wrote quoted dit disait écrit sagte sagt schrieb dijo dice escribió"
THREATS = "kill hurt destroy murder tuer frapper töten schlagen matar golpear"

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")

# Patterns over the classes of a clause; the first that matches at an insult names it.
# x insult, h threat, t target, n negation, r reported speech, w any other word.
GRAMMAR = (
    ("reported", re.compile(r"(?<=r)[^r]*?x")),
    ("negated", re.compile(r"(?<=n)[wt]{0,2}x")),
    ("targeted", re.compile(r"t[wn]{0,3}x|x[wn]{0,3}t")),
    ("threat", re.compile(r"h[wn]{0,2}t")),
    ("plain", re.compile(r"x")),
)


def trie_pattern(words: list[str]) -> str:
    """A pattern that matches any of ``words`` letter by letter, without trying each of them."""
    tree: dict = {}
    for word in words:
        node = tree
        for letter in word:
            node = node.setdefault(letter, {})
        node[""] = {}

    def write(node: dict) -> str:
        if "" in node:  # a shorter stem ends here; longer ones add nothing
            return ""
        return "(?:" + "|".join(re.escape(letter) + write(below) for letter, below in sorted(node.items())) + ")"

    return write(tree)


@dataclass
class Grammar:
    """The learned stems and the weights of what they match."""

    stems: dict[str, float]
    weights: list[float] | None = None

    def __post_init__(self) -> None:
        self.insult = re.compile(r"\b" + trie_pattern(list(self.stems))) if self.stems else re.compile(r"(?!)")
        self.classes = {}
        for letter, words in (("h", THREATS), ("r", REPORTS), ("n", NEGATIONS), ("t", TARGETS)):
            self.classes |= dict.fromkeys(words.split(), letter)
        self.marks = re.compile(rf"{self.insult.pattern}|\b{trie_pattern(THREATS.split())}")

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Kind and stem weight of every matched clause of a lower-cased text."""
        done = 0
        for mark in self.marks.finditer(text):
            if mark.start() < done:
                continue
            start = max((text.rfind(c, done, mark.start()) for c in ".!?;\n"), default=-1) + 1
            end = _CLAUSE_END.search(text, mark.end())
            clause = text[max(start, done):end.start() if end else len(text)]
            done = end.end() if end else len(text)
            word_classes, weight = [], 0.0
            for word in _WORD.findall(clause):
                if word not in self.classes and (found := self.insult.match(word)):
                    word_classes.append("x")
                    weight += self.stems[found[0]]
                else:
                    word_classes.append(self.classes.get(word, "w"))
            line = "".join(word_classes)
            kind = next((name for name, pattern in GRAMMAR if pattern.search(line)), None)
            if kind:
                yield kind, weight

    def features(self, text: str) -> list[float]:
        """What the matched clauses of a text amount to, by themselves and for its length."""
        text = text.lower()
        kinds, total = Counter(), 0.0
        for kind, weight in self.clauses(text):
            kinds[kind] += 1
            total += weight
        size = text.count(" ") + text.count("\n") + 10
        matched = sum(kinds.values())
        return [
            1.0, 100 * matched / size, min(100 * matched / size, 1.5), math.log1p(matched), float(matched > 0),
            20 * total / size, math.log(size) / 5, *(10 * kinds[name] / size for name, _ in GRAMMAR),
        ]

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        if self.weights is None:
            return 0.0
        z = sum(w * x for w, x in zip(self.weights, self.features(text), strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def held_out(doc_id: Column) -> Column:
    """Rows that nothing is learned from: one in five, by a checksum of the id. Rows without id belong to them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS, F.lit(0)) == 0


def _stem_counts(sample: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """Documents with each word stem, and how often it occurs, over the rows of ``sample``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, hits = Counter(), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = Counter(_WORD.findall((text or "").lower()))
                stems = Counter()
                for word, times in words.items():
                    for size in STEM_LETTERS:
                        if len(word) >= size and (wanted is None or word[:size] in wanted):
                            stems[word[:size]] += times
                docs.update(stems.keys())
                hits.update(stems)
        columns = [pa.array(list(docs), pa.string()), pa.array(list(docs.values()), pa.int64()), pa.array([hits[s] for s in docs], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["stem", "docs", "hits"])

    return sample.select("text").mapInArrow(run, "stem string, docs long, hits long").groupBy("stem").agg(
        F.sum("docs").alias("docs"), F.sum("hits").alias("hits"),
    )


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word stems that mark toxic documents, with their log frequency ratio to other documents.

    A stem must be much more frequent in toxic documents, both by documents and by words.
    Of stems that continue each other only the shortest of similar strength stays.
    """
    size = F.size(F.split("text", r"\s+")).cast("long")
    totals = {r.toxic: r for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("docs"), F.sum(size).alias("words")).collect()}
    if set(totals) != {0, 1}:
        return {}
    bad, good = totals[1], totals[0]
    least = max(MIN_TOXIC_DOCUMENTS, bad.docs // 250)
    toxic = {r.stem: r for r in _stem_counts(sample.where("toxic = 1"), None).where(F.col("docs") >= least).collect()}
    clean = {r.stem: r for r in _stem_counts(sample.where("toxic = 0"), frozenset(toxic)).collect()}
    strong = {}
    for stem, row in toxic.items():
        docs, hits = (clean[stem].docs, clean[stem].hits) if stem in clean else (0, 0)
        by_document = math.log(row.docs / bad.docs * good.docs / (docs + 0.5))
        by_word = math.log(row.hits / bad.words * good.words / (hits + 0.5))
        if min(by_document, by_word) > MIN_LOG_RATIO:
            strong[stem] = by_word
    return {
        stem: ratio for stem, ratio in strong.items()
        if not any(strong.get(stem[:size], -math.inf) >= ratio - 0.7 for size in range(STEM_LETTERS[0], len(stem)))
    }


def _fit(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.05) -> list[float]:
    """Logistic regression by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + ridge * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights.tolist()


def learn_grammar(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Grammar:
    """Learn stems and weights from at most ``rows`` labelled documents that are not held out.

    A document labelled more than once counts as toxic if any label says so. Rows without
    id or label teach nothing; without toxic or without clean documents nothing is learned
    and every score is 0.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(rows)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").persist()
    grammar = Grammar(learn_stems(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [grammar.features(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "features"])

    seen = sample.select("toxic", "text").mapInArrow(run, "toxic int, features array<double>").collect() if grammar.stems else []
    sample.unpersist()
    if seen:
        grammar.weights = _fit(np.array([r.features for r in seen]), np.array([r.toxic for r in seen]))
    return grammar


def score_documents(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Score each whole text: ``doc_id``, ``score`` and ``n_clauses`` (matched clauses).

    A NULL text counts as empty and, like any text without a match, gets the low score of
    its length. Repeated rows are scored alike, other columns are ignored, and an empty
    table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("n_clauses", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                scores = [grammar.score(text) for text in texts]
                clauses = [sum(1 for _ in grammar.clauses(text.lower())) if s > 0.01 else 0 for text, s in zip(texts, scores, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64()), pa.array(clauses, pa.int64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, n_clauses long",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those scored ``threshold`` or more; all columns stay. Rows without id are kept."""
    toxic = score_documents(docs, learn_grammar(docs, labels)).where(F.col("score") >= threshold).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    grammar = learn_grammar(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(docs, grammar).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
