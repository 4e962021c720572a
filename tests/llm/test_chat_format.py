"""Role repair against an exhaustive search, and rendering of cut conversations."""

import heapq
import random
import re

from gardien.llm import chat_format as chat

LEGAL = re.compile(r"(s?(ua)*u?|s)")


def cheapest(roles):
    """Cost of the best repair by a uniform-cost search over edited sequences."""
    heap, seen = [(0, 0, "")], set()
    while heap:
        cost, at, out = heapq.heappop(heap)
        state = (at, out[-1:], bool(out))
        if at == len(roles):
            return cost
        if state in seen:
            continue
        seen.add(state)
        for role in "sua":
            change = cost + 2 * (role != (roles[at] or "?")[0])
            if LEGAL.fullmatch(out + role):
                heapq.heappush(heap, (change, at + 1, out + role))
            if out[-1:] == role:
                heapq.heappush(heap, (change + 1, at + 1, out))
            for extra in "sua":
                if LEGAL.fullmatch(out + extra) and LEGAL.fullmatch(out + extra + role):
                    heapq.heappush(heap, (change + 3, at + 1, out + extra + role))
    return None


def roles_of(text):
    return "".join(role[0] for role in re.findall(r"<\|im_start\|>(\w+)\n", text))


def test_cost_and_legality():
    rng = random.Random(8)
    for _ in range(500):
        roles = rng.choices(["system", "user", "assistant", None, "tool"], [1, 4, 4, 1, 1], k=rng.randint(1, 8))
        cost, plan = chat.repair(roles)
        assert cost == cheapest(["?" if r == "tool" else r for r in roles])
        assert LEGAL.fullmatch(roles_of("".join(chat.render(plan, ["x"] * len(roles), chat.START, True))))


def test_legal_conversations_stay_as_they_are():
    plan = chat.repair(["system", "user", "assistant", "user"])
    assert plan == (0, [(1, None, False), (2, None, False), (3, None, False), (2, None, False)])


def test_one_long_conversation_over_many_partitions(spark):
    """Turns made up for the test; the long conversation is cut by partition ends."""
    rng = random.Random(3)
    rows = [(7, t, rng.choice(["user", "assistant", "assistant", None]), f"m{t} <|im_end|>") for t in range(3000)]
    rows += [(c, t, "user" if t % 2 == 0 else "assistant", f"c{c}t{t}") for c in (1, 2, 9) for t in range(4)]
    rows += [(2, 1, "assistant", "c2t1"), (None, None, None, None), (None, 1, "User ", "late")]
    messages = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, part int")
    found = sorted(chat.format_conversations(messages, partitions=9).collect(), key=lambda r: (r.conv_id or 0, r.part))
    long = [r for r in found if r.conv_id == 7]
    assert len(long) > 1
    ordered = [role for _, _, role, _ in rows[:3000]]
    cost, plan = chat.repair(ordered)
    assert sum(r.cost for r in long) == cost
    text = "".join(r.text for r in long)
    assert LEGAL.fullmatch(roles_of(text))
    assert re.findall(r"m\d+", text) == [f"m{t}" for t in range(3000)]
    assert text.count("<|im_start|>") == text.count("<|im_end|>")
    short = {r.conv_id: r.text for r in found if r.conv_id != 7}
    assert short[2] == short[1].replace("c1", "c2")
    assert short[1].startswith("<|im_start|>user\nc1t0<|im_end|>\n<|im_start|>assistant\nc1t1<|im_end|>\n")
    assert "late" in short[None]


def test_folder_and_empty_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = chat.chat_transcripts(spark, folder).collect()
    assert {r.conv_id for r in found} == {r.conv_id for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id").distinct().collect()}
    assert all(r.cost == 0 for r in found)
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_only_cut_conversations_are_costed_first(spark):
    """Turns made up for the test: conversation 2 lies in two partitions, as do the rows without a conversation."""
    rows = [(0, None), (1, None), (1, 1), (1, 2), (2, 2), (2, 3), (2, 4), (3, 5)]
    placed = spark.createDataFrame(rows, "piece int, conv_id long")
    assert {(r.piece, r.conv_id) for r in chat._cut(placed).collect()} == {(0, None), (1, None), (1, 2), (2, 2)}
    assert chat._cut(placed.where("piece > 1")) is None
