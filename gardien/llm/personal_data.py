"""Personal data: direct identifiers by pattern, and terms that give them away.

Email addresses, IP addresses, card and phone numbers are found by pattern. A name or a
rare word beside them can identify the same person after the number is gone. How much a
term reveals of an identifier is measured over the corpus: their pointwise mutual
information, as a share of the identifier's own information content. It is 1 when the term
only ever occurs where the identifier does. A rare word beside an identifier may stand there
by chance, so every text with both halves the doubt; a name that is also part of the address
leaves none. Terms above a threshold are protected as well. Everything runs as Spark SQL
expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.functions.plan import broadcast_bounded
from gardien.session import ensure_checkpoint_dir

# Kinds in the order in which spans of equal start are listed. The patterns find what
# the plain ones beside them find, but never try a run of characters twice.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), each part at most 255
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+, 14 to 19 digits with a valid check digit
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9], 10 to 15 digits
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a pattern to be worth trying.
_NEEDED = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
TERM = r"\p{L}++"
KINDS = [*PATTERNS, "term"]

KEY = ["a", "b"]
# Characters on either side of an identifier in which a word counts as beside it: an address block or a signature.
WINDOW = 200
MIN_DISCLOSURE = 0.9
# Characters of a text that are cut out together when many windows are taken from it.
CHUNK = 1000
# Matches whose places are worked out together; a long list is never copied for each of them.
BLOCK = 64
# Most terms that are shipped whole to every task; more are joined by a shuffle.
BROADCAST_TERMS = 500_000
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _matches(text: Column, pattern: Column, kind: int) -> Column:
    """Every match of ``pattern`` with its place in characters.

    The places follow from the lengths of the matches and of the stretches between them,
    summed up for blocks of matches first and then inside each block.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match")), lambda pair: pair["match"].isNotNull())
    sums_type = "array<int>"

    def ends(lengths: Column) -> Column:
        """Running sums, from 0 on."""
        return F.aggregate(lengths, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)).cast(sums_type))

    def spans(block: Column, offset: Column) -> Column:
        def span(pair: Column, at: Column, before: Column) -> Column:
            start = offset + F.get(before, at) + F.length(pair["gap"])
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(pair["match"])).alias("end"), pair["match"].alias("value"))

        sizes = F.transform(block, lambda pair: F.length(pair["gap"]) + F.length(pair["match"]))
        return _let(ends(sizes), lambda before: F.transform(block, lambda pair, at: span(pair, at, before)))

    def blocks(all_pairs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_pairs), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(all_pairs, start, F.lit(BLOCK)))

    def placed(parts: Column) -> Column:
        total = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["match"])))
        return _let(ends(total), lambda offsets: F.flatten(F.transform(parts, lambda part, at: spans(part, F.get(offsets, at)))))

    return _let(pairs, lambda p: F.when(F.size(p) > 0, _let(blocks(p), placed)).otherwise(F.array().cast(_SPANS))).cast(_SPANS)


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    def worth(digit: Column, at: Column) -> Column:
        value = (F.ascii(digit) - 48) * (1 + at % 2)
        return value - F.when(value > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    if kind == "card":
        return F.length(digits).between(14, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Direct identifiers of a text by start, then kind: ``start``, ``kind``, ``end`` (exclusive) and ``value``."""
    found = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(_matches(text, F.lit(pattern), number), partial(_valid, kind))
        found.append(F.when(text.rlike(_NEEDED[kind]), spans).otherwise(F.array().cast(_SPANS)))
    return F.array_sort(F.concat(*found))


def _blanked(text: Column) -> Column:
    """The text with blanks in place of email addresses, so that their parts are no terms; places stay.

    Other identifiers have no letters.
    """
    email = F.lit(PATTERNS["email"])
    pieces = F.arrays_zip(F.split(text, email, -1).alias("gap"), F.regexp_extract_all(text, email, F.lit(0)).alias("match"))
    blank = F.transform(pieces, lambda p: F.concat(p["gap"], F.repeat(F.lit(" "), F.coalesce(F.length(p["match"]), F.lit(0)))))
    return F.when(text.contains("@"), F.array_join(blank, "")).otherwise(text)


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _disclosure(texts: DataFrame, min_disclosure: float) -> tuple[DataFrame, DataFrame]:
    """Terms with the share of an identifier's information they reveal, and the texts that hold them."""
    total = F.lit(texts.select(*KEY).distinct().count() + 1)
    # A term that is part of the address belongs to it; any other meets it by chance half the time.
    certainty = F.when(F.col("named"), F.lit(1.0)).otherwise(1 - F.pow(F.lit(2.0), -F.col("both")))

    def disclosure(with_term: str) -> Column:
        shared = F.log2(total * F.col("both") / (F.col("with_identifier") * F.col(with_term)))
        return certainty * shared / F.log2(total / F.col("with_identifier"))

    def around(span: Column) -> Column:
        """Terms beside the identifier, on its line or another; words cut by the window's edges do not count."""
        start = F.greatest(span["start"] + 1 - WINDOW, F.lit(0))
        first, last = F.floor(start / CHUNK), F.floor((span["end"] + WINDOW) / CHUNK)
        near = F.array_join(F.slice("chunks", (first + 1).cast("int"), (last - first + 1).cast("int")), "")
        window = F.substring(near, (start - first * CHUNK + 1).cast("int"), span["end"] + 1 + WINDOW - start)
        return F.struct(span["value"].alias("identifier"), _terms(F.regexp_replace(window, r"^\p{L}++|(?<!\p{L})\p{L}++$", "")).alias("terms"))

    spans, padded = base_spans(F.col("text")), F.concat(F.lit(" "), _blanked(F.col("text")), F.lit(" "))
    chunks = F.regexp_extract_all(padded, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    identified = texts.select(*KEY, "text", spans.alias("spans")).where(F.size("spans") > 0).select(*KEY, "spans", chunks.alias("chunks")).dropDuplicates(KEY)
    beside = identified.select(*KEY, F.explode(F.transform("spans", around)).alias("found")).select(*KEY, "found.*").checkpoint(eager=True)
    together = beside.select(*KEY, "identifier", F.explode("terms").alias("term")).distinct()
    name = F.regexp_extract_all(F.lower(F.substring_index("identifier", "@", 1)), F.lit(TERM), F.lit(0))
    named = F.col("identifier").contains("@") & F.array_contains(name, F.col("term"))
    pairs = together.groupBy("identifier", "term").agg(F.count(F.lit(1)).alias("both")).withColumn("named", named).where(certainty >= min_disclosure)
    identifiers = beside.select(*KEY, "identifier").distinct().groupBy("identifier").agg(F.count(F.lit(1)).alias("with_identifier"))
    # A term beside many identifiers reveals none of them; it need not be looked up in all texts.
    bound = together.select(*KEY, "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("at_least"))
    pairs = pairs.join(identifiers, "identifier").join(bound, "term").where(disclosure("at_least") >= min_disclosure).checkpoint(eager=True)
    # Texts fall into 64 parts; a term is in at least as many texts as parts. This is counted before anything is shuffled.
    part = F.expr("shiftleft(1L, cast(pmod(a, 64) AS int))").alias("part")
    words = texts.select(*KEY, part, F.explode(_terms(_blanked(F.col("text")))).alias("term"))
    asked = words.join(broadcast_bounded(pairs.select("term").distinct(), BROADCAST_TERMS), "term")
    parts = asked.groupBy("term").agg(F.bit_count(F.bit_or("part")).alias("parts"))
    pairs = pairs.join(parts, "term").where(disclosure("parts") >= min_disclosure).checkpoint(eager=True)
    holders = words.drop("part").join(broadcast_bounded(pairs.select("term").distinct(), BROADCAST_TERMS), "term").distinct().checkpoint(eager=True)
    seen = holders.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    terms = pairs.join(seen, "term").groupBy("term").agg(F.max(disclosure("with_term")).alias("disclosure"), F.max("both").alias("documents"))
    return terms.where(F.col("disclosure") >= min_disclosure), holders


def disclosing_terms(docs: DataFrame, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """Terms that reveal an identifier: ``term``, ``disclosure`` and the number of ``documents`` with both.

    A term counts if it stands beside the identifier, on any line. One that is no part of an
    address must meet the identifier in several different texts: four at a threshold of 0.9.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return _disclosure(_keyed(docs), min_disclosure)[0]


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with two hashes that stand for them."""
    return docs.select(F.col("doc_id").cast("long"), _text().alias("text")).withColumns(
        {"a": F.xxhash64("text"), "b": F.xxhash64("text", F.lit(1))},
    )


def find_personal_data(docs: DataFrame, min_disclosure: float = MIN_DISCLOSURE) -> DataFrame:
    """All spans of personal data of each row: ``doc_id``, the text's key ``a`` and ``b``, ``base`` and ``spans``.

    Spans are sorted by start, then kind; ``spans`` adds the disclosing terms to ``base``.
    Positions count characters. A NULL text counts as empty and has no spans; repeated rows
    and rows without id are treated like others, copies of a text count once in the corpus
    statistics, other columns are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _keyed(docs)
    terms, holders = _disclosure(texts, min_disclosure)
    telling = holders.join(terms.select("term"), "term", "left_semi")
    held = telling.groupBy(*KEY).agg(F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.collect_set("term"), "|"), F.lit(r")(?!\p{L})")).alias("pattern"))
    marked = texts.join(held, KEY).dropDuplicates(KEY).select(*KEY, _matches(_blanked(F.col("text")), F.col("pattern"), len(PATTERNS)).alias("more"))
    # Written first, so that Spark can split the rows of a text with very many copies.
    marked = marked.checkpoint(eager=True)
    rows = texts.select("doc_id", *KEY, base_spans(F.col("text")).alias("base"))
    return rows.join(marked, KEY, "left").select(
        "doc_id", *KEY, "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more"))).alias("spans"),
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data generalised to its kind, such as ``[EMAIL]``; all columns stay.

    Of overlapping spans the first gives the name. NULL texts stay NULL.
    """
    spans = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(KEY).select(*(F.col(k).alias(f"_{k}") for k in KEY), F.col("spans").alias("_spans"))
    text, kinds = F.col("text").cast("string"), F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(span["start"] < state["at"], state["text"]).otherwise(F.concat(state["text"], before, F.get(kinds, span["kind"]))).alias("text"),
            F.greatest(state["at"], span["end"]).alias("at"),
        )

    clean = F.aggregate("_spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    key = (F.xxhash64(text) == F.col("_a")) & (F.xxhash64(text, F.lit(1)) == F.col("_b"))
    return docs.join(spans, key, "left").withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(clean)).select(docs.columns)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number of direct identifiers of each document by kind, their digest, and all spans to protect."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}") for number, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
