"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from clicksight.llm import conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, place string, part int"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(turns):
    """Cheapest edits of (role's initial, must go, cut off) turns, by uniform-cost search."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        for new in set(NEXT[last]) - {"s"}:
            heapq.heappush(heap, (cost + 5, edits + "I", at, new))
        if at < len(turns):
            role, gone, cut = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
            if not gone:
                for new in NEXT[last]:
                    if new == role:
                        heapq.heappush(heap, (cost + 5 * cut, edits + "K", at + 1, new))
                    if new != "s":
                        heapq.heappush(heap, (cost + 1 + 5 * cut, edits + "R", at + 1, new))


def test_cells_match_a_search_over_all_edits():
    rng = random.Random(2)
    for _ in range(400):
        letters = "".join(rng.choice("suauauaUA-x") for _ in range(rng.randint(1, 40)))
        cell = conversations.span_cell(letters)
        got = min(cell[symbol] for symbol in conversations.SOUND if symbol in cell)
        assert got == search([(x.lower(), x == "-", x.isupper()) for x in letters]), letters


def described(conv_id, rows):
    """Faults and repair of one conversation, row by row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    blank = duplicate = truncated = illegal = 0
    turns, seen = [], set()
    for i, (_, role, text) in enumerate(rows):
        empty, again = not text.split(), (role, text) in seen
        cut = not empty and not again and text.split()[-1][-1] not in ".!?"
        blank, duplicate, truncated = blank + empty, duplicate + (again and not empty), truncated + cut
        illegal += i > 0 and rows[i - 1][1][:1] + role[:1] not in ("su", "ua", "au")
        seen.add((role, text))
        turns.append((role[:1], empty or again, cut))
    cost, edits = search(turns)
    left, kept, before = iter(rows), [], ""
    for letter in edits:
        role, text = next(left)[1:] if letter != "I" else ("", "")
        if letter != "D":
            role = role if letter == "K" else "assistant" if before == "u" else "user"
            kept.append(f"{role}:{text}")
            before = role[0]
    known = {r[0] for r in rows if r[0] is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Many short conversations and one that holds most turns; missing values, repeated rows and tied turns."""
    rng = random.Random(6)
    texts = ["Yes.", "No!", "Why?\n", "", " \t", "cut off", None, "ok.", "Fine", "é.", "Go on?", "So."]
    sizes = [*(rng.randint(1, 9) for _ in range(60)), 900]
    found = [
        (None if conv == 7 else conv, None if rng.random() < 0.05 else turn // (1 + (conv % 5 == 0)) + 3 * (turn > 4), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts) if conv < 60 or turn % 3 else f"Turn {turn}.", "x", 9)
        for conv, size in enumerate(sizes)
        for turn in range(size)
    ]
    return found + found[:20]


def test_report_matches_row_by_row_repair(spark, rows):
    own = {}
    for conv_id, turn, role, text, *_ in rows:
        own.setdefault(conv_id, []).append((turn, role if role is not None else " ", text if text is not None else " "))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in conversations.repair_report(turns).collect()]
    assert sorted(got, key=repr) == sorted((described(c, r) for c, r in own.items()), key=repr)


def test_sound_conversations_stay(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (2, 0, "user", "Hi!"), (2, 1, "assistant", "Hello.")]
    docs = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    found = conversations.repairs(docs)
    assert {(r.conv_id, r.cost, r.audit) for r in found.collect()} == {("1", 0, "KKK"), ("2", 0, "KK")}
    assert sorted(map(tuple, conversations.repaired(docs, found).collect())) == [(str(c), t, r, x) for c, t, r, x in turns]


def test_no_turns(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
