"""Chat formatting: repair the roles of conversations at minimum cost and render them.

A legal conversation is a walk through a small automaton: an optional system message,
then user and assistant in turn. Every message may keep its role, take another one, merge
into the message before it, or be preceded by an empty message, each at a cost. Dynamic
programming over the automaton's states finds the cheapest legal sequence.

The messages are sorted over all partitions, so a conversation may be cut by a partition's
end. What a piece of a conversation costs from each state to each other state is a small
matrix, and the matrices of neighbouring pieces are chained, so even one conversation that
fills many partitions is repaired exactly, each piece in its own task.
"""

from __future__ import annotations

import functools
import itertools
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gardien.session import ensure_checkpoint_dir

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: name for name, state in ROLES.items()}
NEXT = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

MERGE, RELABEL, INSERT = 1, 2, 3
NEVER = 1 << 60

OPEN, CLOSE, JOINT = "<|im_start|>{role}\n", "<|im_end|>\n", "\n"
PART_CHARACTERS = 1 << 20


def _moves() -> dict[int | None, list[list[tuple[int, int, int | None, bool]]]]:
    """By role and state: cost, next state, inserted role and whether the message merges."""
    moves = {}
    for role in (None, SYSTEM, USER, ASSISTANT):
        moves[role] = [[] for _ in range(4)]
        for state, out in itertools.product(range(4), (SYSTEM, USER, ASSISTANT)):
            change = RELABEL * (out != role)
            if (state, out) in NEXT:
                moves[role][state].append((change, out, None, False))
            elif state == out:
                moves[role][state].append((change + MERGE, out, None, True))
            else:
                between = [m for m in NAMES if (state, m) in NEXT and (m, out) in NEXT]
                moves[role][state] += [(change + INSERT, out, m, False) for m in between[:1]]
    return moves


MOVES = _moves()


def _role(name: str | None) -> int | None:
    return ROLES.get((name or "").strip().lower())


def _step(costs: list[int], role: int | None) -> tuple[list[int], list[tuple | None]]:
    """Cheapest way into each state after one more message, and the move that leads there."""
    best, how = [NEVER] * 4, [None] * 4
    for state, cost in enumerate(costs):
        if cost < NEVER:
            for more, out, inserted, merged in MOVES[role][state]:
                if cost + more < best[out]:
                    best[out], how[out] = cost + more, (state, inserted, merged)
    return best, how


def repair(roles: Sequence[str | None], start: int = START, end: int | None = None) -> tuple[int, list[tuple[int, int | None, bool]]]:
    """Cheapest repair: its cost, and for each message its role, a role inserted before it, and whether it merges.

    The walk begins in state ``start``; it may end anywhere, or must end in ``end``.
    """
    costs = [0 if state == start else NEVER for state in range(4)]
    trail = []
    for role in roles:
        costs, how = _step(costs, _role(role))
        trail.append(how)
    state = end if end is not None else min(range(4), key=costs.__getitem__)
    total, plan = costs[state], []
    for how in reversed(trail):
        before, inserted, merged = how[state]
        plan.append((state, inserted, merged))
        state = before
    return total, plan[::-1]


# Most conversations share a few short sequences of roles.
_known_repair = functools.lru_cache(maxsize=1 << 14)(repair)
KNOWN_MESSAGES = 64


def _repair_once(roles: tuple[str | None, ...], start: int, end: int | None) -> tuple[int, list[tuple[int, int | None, bool]]]:
    return (_known_repair if len(roles) <= KNOWN_MESSAGES else repair)(roles, start, end)


def render(plan: list[tuple[int, int | None, bool]], texts: list[str | None], start: int, last: bool) -> Iterator[str]:
    """The repaired messages as text. A message is closed by the next one, or at the end of the conversation.

    Markers inside a text are broken up, so that no message can pretend to be another.
    """
    opened = start != START
    for (role, inserted, merged), text in zip(plan, texts, strict=True):
        clean = (text or "").replace("<|", "< |")
        if merged:
            yield JOINT + clean
            continue
        head = CLOSE if opened else ""
        if inserted is not None:
            head += OPEN.format(role=NAMES[inserted]) + CLOSE
        yield head + OPEN.format(role=NAMES[role]) + clean
        opened = True
    if last:
        yield CLOSE


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[tuple]]]:
    """Partition number, conversation and its distinct (turn, role, text) rows, in order."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("piece", "conv_id", "turn", "role", "text")), strict=True)

    for (piece, conversation), found in itertools.groupby(rows(), key=lambda row: row[:2]):
        yield piece, conversation, [row for row, _ in itertools.groupby(row[2:] for row in found)]


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost from each state to each other for every piece of a conversation."""
    found = []
    for piece, conversation, messages in _pieces(batches):
        matrix = []
        for start in range(4):
            costs = [0 if state == start else NEVER for state in range(4)]
            for _, role, _ in messages:
                costs, _ = _step(costs, _role(role))
            matrix += costs
        found.append((piece, conversation, matrix))
    columns = [pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.list_(pa.int64()))]
    yield pa.RecordBatch.from_arrays(columns, ["piece", "conv_id", "costs"])


def _cut(placed: DataFrame) -> DataFrame | None:
    """The messages of conversations that lie in several partitions, or None if there are none.

    Such a conversation is the last of one partition and the first of the next, so two small rows per partition tell them.
    """
    key = F.struct(F.col("conv_id").isNotNull(), "conv_id")
    ends = placed.groupBy("piece").agg(F.min(key).alias("first"), F.max(key).alias("last")).collect()
    held = Counter(conversation for row in ends for conversation in {row["first"].conv_id, row["last"].conv_id})
    cut = [conversation for conversation, pieces in held.items() if pieces > 1]
    if not cut:
        return None
    known = F.col("conv_id").isin([c for c in cut if c is not None])
    return placed.where(known | F.col("conv_id").isNull() if None in cut else known)


def _chain(edges: list) -> dict[tuple[int, int | None], tuple[int, int | None, int, bool]]:
    """For each piece of a cut conversation: state before and after, number of the piece, whether it is the last."""
    chained = {}
    for _, group in itertools.groupby(sorted(edges, key=lambda r: (r.conv_id is not None, r.conv_id or 0, r.piece)), key=lambda r: r.conv_id):
        pieces = list(group)
        if len(pieces) < 2:
            continue
        costs, trail = [0, NEVER, NEVER, NEVER], []
        for piece in pieces:
            ways = [[costs[s] + piece.costs[4 * s + t] for s in range(4)] for t in range(4)]
            trail.append([min(range(4), key=way.__getitem__) for way in ways])
            costs = [min(NEVER, *way) for way in ways]
        state = min(range(4), key=costs.__getitem__)
        for number in range(len(pieces) - 1, -1, -1):
            before = trail[number][state]
            chained[pieces[number].piece, pieces[number].conv_id] = (before, state, number, number == len(pieces) - 1)
            state = before
    return chained


def format_conversations(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Render every conversation with legal roles: ``conv_id``, ``part``, ``n_messages``, ``cost`` and ``text``.

    Messages are ordered by turn, ties by role and text; rows repeated in full are one
    message. NULL or unknown roles take whichever role is cheapest, NULL texts are empty
    messages, and rows without ``conv_id`` form one conversation. A conversation is one row
    with part 0, unless it is very long: then its parts, joined in ascending order, are its
    text, and ``cost`` and ``n_messages`` stand with the parts they belong to. Other columns
    are ignored; an empty table gives an empty result. Spark chooses the number of
    ``partitions`` unless it is given.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    spread = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    placed = spread.sortWithinPartitions(*order).withColumn("piece", F.spark_partition_id()).checkpoint(eager=True)
    cut = _cut(placed)
    # One small row per piece of a cut conversation, at most two per partition.
    chained = _chain(cut.mapInArrow(_edges, "piece int, conv_id long, costs array<long>").collect()) if cut is not None else {}
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("n_messages", pa.int64()), ("cost", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for piece, conversation, found in _pieces(batches):
            start, end, number, last = chained.get((piece, conversation), (START, None, 0, True))
            cost, plan = _repair_once(tuple(role for _, role, _ in found), start, end)
            parts, size = [[]], 0
            for chunk in render(plan, [text for *_, text in found], start, last):
                if size > PART_CHARACTERS:
                    parts.append([])
                    size = 0
                parts[-1].append(chunk)
                size += len(chunk)
                held += len(chunk)
            for at, part in enumerate(parts):
                out.append((conversation, (number << 32) + at, 0 if at else len(found), 0 if at else cost, "".join(part)))
            if held > PART_CHARACTERS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    return placed.mapInArrow(run, "conv_id long, part long, n_messages long, cost long, text string")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with repaired roles, rendered for training."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
