"""Stretches of text that repeat with a fixed period, found by following diagonals of word matches.

A word that equals the word ``lag`` places earlier lies on the diagonal of that lag. The words
are read in order; each earlier occurrence lengthens the match on its diagonal, and a
diagonal that breaks off after enough matches is a run.

A frequent word has very many earlier occurrences, of which few matter. A run whose smallest
period is ``lag`` repeats any ``lag`` words in a row for the first time exactly ``lag`` places
later. So for lags up to 1, 2, 4, 8 ... only the nearest earlier occurrence in which as many
following words agree is looked at. The work grows with n log n, whatever the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gardien.llm.batches import text_slices

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def earlier_occurrences(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that an earlier one repeats, in order, and the lags.

    ``words`` numbers the words of several texts in a row, ``ends`` tells for each word where
    its text ends. Every pair lies in one text.
    """
    name = words + ends * (int(words.max(initial=0)) + 1)
    places, lags, reach, at = [], [], 1, np.arange(len(words))
    while len(at):
        order = np.argsort(name, kind="stable")
        at, name = at[order], name[order]
        equal = name[1:] == name[:-1]
        lag = (at[1:] - at[:-1])[equal]
        near = (lag <= reach) & (2 * lag > reach)
        places.append(at[1:][equal][near])
        lags.append(lag[near])
        # What occurs once cannot recur with more words behind it.
        often = np.append(equal, False) | np.insert(equal, 0, False)
        known = np.full(len(words), -1)
        known[at[often]] = np.cumsum(np.append(True, ~equal))[often] - 1
        at = np.flatnonzero(known >= 0)
        at = at[at + 2 * reach <= ends[at]]
        at = at[known[at + reach] >= 0]
        name = known[at] * len(words) + known[at + reach]
        reach *= 2
    place, lag = np.concatenate(places or [at]), np.concatenate(lags or [at])
    order = np.argsort(place, kind="stable")
    return place[order], lag[order]


def follow_diagonals(places: np.ndarray, lags: np.ndarray, min_words: int, min_repeats: int) -> Iterator[tuple[int, int, int]]:
    """Runs (start, length, period) of the matches found by :func:`earlier_occurrences`."""
    active: dict[int, tuple[int, int]] = {}

    def ended(lag: int) -> Iterator[tuple[int, int, int]]:
        first, last = active[lag]
        # The last match agrees in as many words as were compared at once for this lag.
        length = last - first + lag + (1 << (lag - 1).bit_length())
        if length >= max(min_words, min_repeats * lag):
            yield first - lag, length, lag

    for place, lag in zip(places.tolist(), lags.tolist(), strict=True):
        first, last = active.get(lag, (place, place - 1))
        if last != place - 1:
            yield from ended(lag)
            first = place
        active[lag] = first, place
    for lag in active:
        yield from ended(lag)


def _collapse(texts: list[str], min_words: int, min_repeats: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """For each text its runs by start and period, and the text with one period left of each."""
    split = [text.encode().split() for text in texts]
    stops = np.cumsum([len(words) for words in split], dtype=np.int64)
    numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices
    ends = np.repeat(stops, np.diff(stops, prepend=0))
    places, lags = earlier_occurrences(numbers.to_numpy(zero_copy_only=False).astype(np.int64), ends)
    cuts = np.searchsorted(places, stops)
    begin = 0
    for words, stop, cut in zip(split, stops.tolist(), cuts.tolist(), strict=True):
        offset = stop - len(words)
        runs = sorted(
            ((start - offset, length, period) for start, length, period in follow_diagonals(places[begin:cut], lags[begin:cut], min_words, min_repeats)),
            key=lambda run: (run[0], run[2]),
        )
        begin = cut
        if runs:
            keep = np.ones(len(words), bool)
            for start, length, period in runs:
                keep[start + period:start + length] = False
            words = [word for word, kept in zip(words, keep.tolist(), strict=True) if kept]
        yield runs, b" ".join(words).decode()


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Find periodic runs of words: ``doc_id``, ``runs`` and the collapsed ``text``, one row per input row.

    A run is a longest stretch of at least ``min_words`` words that repeats its first
    ``period`` words, the fewest possible, ``min_repeats`` times or more; the last time may be
    cut short. ``runs`` holds ``start`` (counted from 0), ``length`` and ``period``, by start
    and period. ``text`` has its words joined by single spaces, without those after the first
    period of a run. ``min_repeats`` must be 3 or more: fewer repeats can be too short to be
    told by the words compared at once. Words are separated by ASCII white space and compared exactly. NULL and
    blank texts have no runs and an empty text. Repeated rows and NULL ids are rows like any
    others; other columns are ignored and an empty table gives an empty result.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = list(_collapse(part.column("text").to_pylist(), min_words, min_repeats))
                offsets = np.cumsum([0] + [len(runs) for runs, _ in found]).astype(np.int32)
                flat = np.array([one for runs, _ in found for one in runs], np.int64).reshape(-1, 3)
                values = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(_RUN))
                columns = [part.column("doc_id"), pa.ListArray.from_arrays(offsets, values), pa.array([text for _, text in found], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def _strongest(runs: Column) -> Column:
    """The run that repeats most often, of equal ones the first and then the one of smallest period."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"], r["period"], r["length"]))
    return F.array_min(ranked)


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest run of every document, with digests of all its runs and of its collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = find_runs(docs).withColumn("top", _strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
