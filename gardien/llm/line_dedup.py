"""Removal of recurring lines, found as templates in a fixed-depth log-parsing tree.

A line descends the tree by its number of tokens and its three leading tokens; tokens
with a digit are variable fields. Below that, the rest of the line is held as up to eight
stretches. A leaf can hold several templates: a line's constant part are the stretches it
shares with most lines of the leaf, at least three in five of them, and its other stretches
are fields. A line that shares too little is its own template and leaves the others as they
are. Templates that recur in many different texts are boilerplate, and their lines are dropped.

The longer the constant part of a template, the less likely it recurs by chance, and the
fewer texts are needed: down to two for long passages. Near copies of a text share all its
lines, so below the full number of texts only unrelated ones count. They are told apart by
sketches of their word triples.

Lines are counted by the value of each stretch, which combines in any order. Every count is
written before it is joined to the lines, so that Spark can split the rows of the most common one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.functions.graph import connected_components
from gardien.llm.batches import text_slices
from gardien.llm.shingles import Words, mix
from gardien.session import ensure_checkpoint_dir

LEADING = 3
STRETCHES = 8
# Share of a line's stretches that must be constant in its template.
MIN_CONSTANT = 0.6
MIN_TEXTS = 10
# Up to so many constant words a template needs the full number of texts; twice the words, half the texts.
SHORT_WORDS = 10
# Parts of a text's sketch, and the share of equal ones from which two texts are related.
SKETCH = 64
RELATED = 0.25

_FIELD = np.uint64(0x2A)
_STRETCH_COLUMNS = [f"s{i}" for i in range(STRETCHES)]


def parse_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Place every line with a word in the tree.

    ``row`` and ``line`` say where the line stands; ``leaf`` identifies its leaf and
    ``s0`` to ``s7`` the stretches below it, 0 beyond ``stretches``. ``plain`` packs how
    many words without digits each stretch has, up to 127, in seven bits each, and above
    them the number among the leading tokens.
    """
    words = Words(texts)
    tokens = words.hashes()
    digits = np.concatenate(([0], np.cumsum((words.data >= 48) & (words.data < 58))))
    variable = digits[words.stops] > digits[words.starts]
    tokens[variable] = _FIELD
    newlines = np.flatnonzero(words.data == 10)
    row = np.searchsorted(words.ends, words.starts, side="right")
    line = np.searchsorted(newlines, words.starts) - np.searchsorted(newlines, words.begins)[row]
    new = np.ones(len(tokens), bool)
    new[1:] = (row[1:] != row[:-1]) | (line[1:] != line[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.concatenate((first, [len(tokens)])))
    leaf = mix(size.astype(np.uint64))
    for at in range(LEADING):
        leading = tokens[np.minimum(first + at, max(len(tokens) - 1, 0))]
        leaf = mix(leaf ^ np.where(size > at, leading, np.uint64(0)))
    stretches = np.clip(size - LEADING, 0, STRETCHES)
    place = np.arange(len(tokens)) - np.repeat(first, size)
    below = place >= LEADING
    owner = np.repeat(np.arange(len(first)), size)[below]
    stretch = (place[below] - LEADING) * stretches[owner] // np.maximum(size[owner] - LEADING, 1)
    values = np.zeros(len(first) * STRETCHES, np.uint64)
    cell = owner * STRETCHES + stretch
    if len(cell):
        begin = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        values[cell[begin]] = np.add.reduceat(mix(tokens[below] ^ mix(place[below].astype(np.uint64))), begin)
    plain = np.bincount(cell[~variable[below]], minlength=len(values)).clip(max=127).reshape(-1, STRETCHES) << (7 * np.arange(STRETCHES))
    leading = np.bincount(np.repeat(np.arange(len(first)), size)[~below & ~variable], minlength=len(first))
    values = (values >> np.uint64(33)).astype(np.int32).reshape(-1, STRETCHES)
    found = {"row": row[first], "line": line[first].astype(np.int32), "leaf": leaf.view(np.int64), "stretches": stretches.astype(np.int32)}
    found["plain"] = plain.sum(axis=1) + (leading << (7 * STRETCHES))
    return found | {name: values[:, i] for i, name in enumerate(_STRETCH_COLUMNS)}


def sketches(texts: pa.Array) -> pa.Array:
    """For each text the smallest hash of its word triples in each of ``SKETCH`` parts of the hash range."""
    words = Words(texts)
    tokens = words.hashes()
    if len(tokens) > 2:
        tokens[:-2] = mix(tokens[:-2] + mix(tokens[1:-1] + mix(tokens[2:])))
    row = np.searchsorted(words.ends, words.starts, side="right")
    inside = np.arange(len(tokens)) < np.cumsum(words.counts)[row] - 2
    tokens, row = tokens[inside], row[inside]
    part = (tokens & np.uint64(SKETCH - 1)).astype(np.int64)
    least = np.full(len(texts) * SKETCH, 1 << 24, np.int64)
    np.minimum.at(least, row * SKETCH + part, (tokens >> np.uint64(40)).astype(np.int64))
    values = (least.reshape(-1, SKETCH) * SKETCH + np.arange(SKETCH)).astype(np.int64)
    full = least.reshape(-1, SKETCH) < 1 << 24
    offsets = np.concatenate(([0], np.cumsum(full.sum(axis=1)))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array((values[full] - (1 << 29)).astype(np.int32)))


def _text_key() -> list:
    """Two independent hashes that stand for a whole text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b")]


def _parsed(docs: DataFrame) -> DataFrame:
    """The lines of all texts, and for each text a row of line -1 with its ``sketch``."""
    numbers = ["line", "stretches", *_STRETCH_COLUMNS]
    kinds = ", ".join(f"{name} int" for name in numbers)
    names = ["a", "b", "leaf", "plain", *numbers, "sketch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = parse_lines(part.column("text"))
                row = pa.array(found["row"])
                columns = [part.column("a").take(row), part.column("b").take(row), pa.array(found["leaf"]), pa.array(found["plain"])]
                columns += [pa.array(found[name]) for name in numbers]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(row), pa.list_(pa.int32()))], names)
                size = part.num_rows
                none = [pa.array(np.zeros(size, np.int64))] * 2 + [pa.array(np.full(size, -1, np.int32))] + [pa.array(np.zeros(size, np.int32))] * (len(numbers) - 1)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), *none, sketches(part.column("text"))], names)

    return docs.select(F.col("text").cast("string"), *_text_key()).mapInArrow(run, f"a long, b long, leaf long, plain long, {kinds}, sketch array<int>")


def _needed(words: Column, min_texts: int) -> Column:
    """The number of texts in which a template with so many constant words is boilerplate."""
    return F.greatest(F.lit(2), F.least(F.lit(min_texts), F.ceil(F.lit(min_texts * SHORT_WORDS) / F.greatest(words, F.lit(1)))))


def _in_unrelated_texts(members: DataFrame, sketched: DataFrame) -> DataFrame:
    """The templates of ``members`` (``template``, ``needed``, ``a``) that enough unrelated texts share.

    Each template has few members, so all their pairs are compared.
    """
    one, other = members.select("template", F.col("a").alias("u")), members.select("template", F.col("a").alias("v"))
    pairs = one.join(other, "template").where("u > v").select("u", "v").distinct()
    for end in ("u", "v"):
        pairs = pairs.join(sketched.select(F.col("a").alias(end), F.col("sketch").alias(f"of_{end}")), end)
    equal, most = F.size(F.array_intersect("of_u", "of_v")), F.greatest(F.size("of_u"), F.size("of_v"))
    groups = connected_components(pairs.where(equal >= RELATED * most).select("u", "v"))
    grouped = members.join(groups.withColumnRenamed("node", "a"), "a", "left")
    unrelated = grouped.groupBy("template", "needed").agg(F.count_distinct(F.coalesce("component", "a")).alias("texts"))
    return unrelated.where("texts >= needed").select("template")


def _templates(lines: DataFrame) -> DataFrame:
    """The templates of lines that have fields: ``own`` stands for the line, ``words`` counts constant words.

    As many stretches as must be constant are found by how many lines have them; every other
    stretch that at least as many lines have is constant too.
    """
    extremes = [f(c).alias(f"{n}_{c}") for c in _STRETCH_COLUMNS for n, f in (("min", F.min), ("max", F.max))]
    differ = F.array(*[F.col(f"min_{c}") != F.col(f"max_{c}") for c in _STRETCH_COLUMNS])
    long_enough = lines.where(F.floor((1 - MIN_CONSTANT) * F.col("stretches")) > 0)
    leaves = long_enough.groupBy("leaf").agg(F.min("a").alias("low"), F.max("a").alias("high"), *extremes).where("low < high")
    varied = leaves.where(F.array_contains(differ, True)).select("leaf").checkpoint(eager=True)
    forms = long_enough.join(varied, "leaf", "left_semi").groupBy("own").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("leaf", "stretches", "plain", *_STRETCH_COLUMNS)],
    ).checkpoint(eager=True)
    cells = forms.select("own", "leaf", "stretches", "plain", "n", F.posexplode(F.array(*_STRETCH_COLUMNS)).alias("at", "value")).where("at < stretches")
    place = ["leaf", "at", "value"]
    shared = cells.groupBy(*place).agg(F.sum("n").alias("lines")).where("lines > 1").checkpoint(eager=True)
    found = cells.drop("n").join(shared, place).groupBy("own").agg(
        F.first("leaf").alias("leaf"), F.first("stretches").alias("stretches"), F.first("plain").alias("plain"),
        F.sort_array(F.collect_list(F.struct("lines", "at", "value")), asc=False).alias("shared"),
    )
    needed = (F.col("stretches") - F.floor((1 - MIN_CONSTANT) * F.col("stretches"))).cast("int")
    least = F.get("shared", needed - 1)["lines"]
    constant = F.array_sort(F.transform(F.filter("shared", lambda cell: cell["lines"] >= least), lambda cell: F.struct(cell["at"], cell["value"])))
    general = found.where(F.size("shared") >= needed).withColumn("constant", constant).where(F.size("constant") < F.col("stretches"))
    words = F.expr(f"aggregate(constant, shiftright(plain, {7 * STRETCHES}), (n, cell) -> n + (shiftright(plain, 7 * cell.at) & 127))")
    return general.select("own", F.xxhash64("leaf", "constant").alias("template"), words.alias("words")).checkpoint(eager=True)


def recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Lines of recurring templates: text key (``a``, ``b``) and ``lines``.

    A template recurs if ``min_texts`` different texts have it, or if fewer unrelated ones
    do and its constant part is long.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Copies of a text say nothing about its lines; each distinct text counts once.
    parsed = _parsed(docs).dropDuplicates(["a", "b", "line"]).checkpoint(eager=True)
    lines, sketched = parsed.where("line >= 0").drop("sketch"), parsed.where("line < 0").select("a", "sketch")
    plain = [F.shiftright("plain", 7 * i).bitwiseAND(127) for i in range(STRETCHES)]
    whole = sum(plain, F.shiftright("plain", 7 * STRETCHES))
    lines = lines.withColumn("own", F.xxhash64("leaf", *_STRETCH_COLUMNS))
    named = lines.select("a", "b", "line", "own", whole.alias("all_words")).join(_templates(lines), "own", "left").select(
        "a", "b", "line", F.coalesce("template", "own").alias("template"), F.coalesce("words", "all_words").alias("words"),
    )
    counted = named.groupBy("template", "a", "b").agg(F.first("words").alias("words")).groupBy("template").agg(
        F.count(F.lit(1)).alias("texts"), _needed(F.first("words"), min_texts).alias("needed"),
    ).where("texts >= needed").checkpoint(eager=True)
    few = counted.where(F.col("texts") < min_texts).select("template", "needed")
    members = named.join(few, "template").select("template", "needed", "a").distinct().checkpoint(eager=True)
    often = counted.where(F.col("texts") >= min_texts).select("template").unionByName(_in_unrelated_texts(members, sketched))
    return named.join(often, "template", "left_semi").groupBy("a", "b").agg(F.collect_set("line").alias("lines")).checkpoint(eager=True)


def drop_recurring_lines(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Remove boilerplate lines: ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text``.

    One row per input row. Lines end at a newline; blank lines are never dropped. A NULL
    text counts as one empty line. Copies of a text count once and are treated alike, as are
    repeated rows; other columns are ignored and an empty table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, dropped, texts = [], [], []
                for text, lines in zip(part.column("text").to_pylist(), part.column("lines").to_pylist(), strict=True):
                    split, gone = text.split("\n"), set(lines or ())
                    sizes.append(len(split))
                    dropped.append(len(gone))
                    texts.append("\n".join(line for at, line in enumerate(split) if at not in gone) if gone else text)
                columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *_text_key())
    found = rows.join(recurring_lines(docs, min_texts), ["a", "b"], "left").select("doc_id", "text", "lines")
    return found.mapInArrow(run, "doc_id long, n_lines long, n_dropped long, text string")


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its boilerplate lines, and how many it lost."""
    return drop_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet"))
