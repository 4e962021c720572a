"""Quality rules for documents, applied as a short-circuit cascade.

Rules are plain conditions, so their order does not change which documents fail, only how much
work it takes to find out. A bounded sample tells how long each rule takes and how many documents it rejects;
the rules that reject most per second come first, and a document that fails one is not
put to the others.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.session import ensure_checkpoint_dir

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# The sample that orders the rules: so many documents of at most so many characters. It decides on speed only.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 20_000
TIMED_RUNS = 3

_WORD = r"[^\x20\x09-\x0D]+"


# SQL conditions over the measures of a document and its text; each name says what is wrong with it.
RULES = {
    "symbols instead of words": "n_symbols * 10 > n_words",
    "words too short or too long": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "repeated lines": "n_dup_lines * 2 > n_lines",
    "capitals": r"char_length(regexp_replace(text, r'\P{Lu}++', '')) * 2 > word_chars",
    "few letters": r"char_length(regexp_replace(text, r'\P{L}++', '')) * 5 < word_chars * 2",
    "stuttering": r"regexp_count(text, r'(?<!\S)(\S++)(?=\s++\1(?!\S))') * 5 > n_words",
}


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` as ``doc_id`` and ``text`` with its measures.

    These are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words in windows of
    eight that the text has twice or more).
    """
    split = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "*", F.regexp_extract_all("text", F.lit(_WORD), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    counted = split.select(
        "doc_id", "text", F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.char_length(F.regexp_replace("text", "[^#*$%&|<>]++", "")).alias("n_symbols"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    window = F.transform(
        F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), F.col("n_words") - WINDOW)),
        lambda at: F.xxhash64(*(F.get("hashes", at + i) for i in range(WINDOW))),
    )
    keyed = counted.select("*", window.alias("windows")).drop("hashes")
    # Few documents repeat a window; only theirs are sorted to find which.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    sorted_ = keyed.select("*", F.when(repeats, placed).alias("placed")).drop("windows")
    repeated = F.filter(
        "placed", lambda x, i: (F.get("placed", i - 1)["key"] == x["key"]) | (F.get("placed", i + 1)["key"] == x["key"]),
    )
    # Windows overlap: each adds the words after the end of the one before.
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])), F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda done, at: F.struct((done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words"), at.alias("last")),
        lambda done: done["words"],
    )
    return sorted_.select("*", F.coalesce(covered, F.lit(0)).alias("n_repeat_words")).drop("placed")


def order_rules(measured: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """The names of ``rules``, those first that reject most documents per second on a bounded sample of ``measured``."""
    ensure_checkpoint_dir(measured.sparkSession)
    rows = measured.where(F.char_length("text") <= SAMPLE_CHARS).take(SAMPLE_ROWS)
    sample = measured.sparkSession.createDataFrame(rows, measured.schema).checkpoint(eager=True)

    def seconds_and_hits(condition: str) -> tuple[float, int]:
        counted, times = sample.agg(F.count_if(F.expr(condition))), []
        for _ in range(TIMED_RUNS):
            start = time.perf_counter()
            hits = counted.first()[0]
            times.append(time.perf_counter() - start)
        return min(times), hits

    idle, _ = seconds_and_hits("n_words < 0")
    gain = {}
    for name, condition in rules.items():
        seconds, hits = seconds_and_hits(condition)
        gain[name] = hits / max(seconds - idle, 1e-4)
    return sorted(rules, key=lambda name: -gain[name])


def passes(conditions: Sequence[Column]) -> Column:
    """True for rows that no condition rejects; each is only looked at if those before it let the row through."""
    verdict = F.lit(True)
    for condition in reversed(conditions):
        verdict = F.when(condition, False).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Measure every document and tell whether it is good enough to keep.

    Returns the columns of :func:`measure` with ``base_failed`` (fewer than 20 words, or more than 30 % of
    them in repeated windows) and ``kept``, one row per input row. Documents that pass the base are put to ``rules``. NULL and
    blank texts have no words and fail. Repeated rows and NULL ids are judged like any others;
    other columns are ignored, and an empty table gives an empty result.
    """
    measured = measure(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    order = order_rules(measured, rules)
    return measured.select("*", failed.alias("base_failed"), passes([failed, *(F.expr(rules[name]) for name in order)]).alias("kept"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document and whether it is kept."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(F.col(name).cast("long") for name in counts), "base_failed", "kept")
