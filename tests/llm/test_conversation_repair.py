"""Conversation repair against trying every sequence of edits, on made-up chat turns."""

import hashlib
import heapq
import random
import re

import pytest

from bloomline.llm import conversation_repair
from bloomline.llm.conversation_repair import repair_conversations, repair_report

FINAL = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Cheapest repair by search over partial repairs in order of cost, then letters; rows are (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if i == len(rows) and FINAL.fullmatch(roles):
            return cost, audit, "\n".join(out)
        key = i, roles[-1:], len(roles) == 0
        if (key, audit) in seen or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        seen.add((key, audit))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, roles + new[0], (*out, new + ":")))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + (role[:1] or "-"), (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 2, audit + "R", i + 1, roles + new[0], (*out, f"{new}:{text}")))


def expected(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of one conversation."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    count = lambda f: sum(r[2] == f for r in rows)
    known = [t[0] for t in turns if t[0] is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, text = cheapest(rows)
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("stretch", [4096, 3])
def test_matches_trying_all_edits(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "SHORTEST_STRETCH", stretch)
    monkeypatch.setattr(conversation_repair.math, "isqrt", lambda n: max(1, int(n**0.5)) if n < 50 else 1)
    rnd, rows = random.Random(stretch), []
    for conv in range(160):
        for turn in range(rnd.randrange(1, 10)):
            rows.append((conv, rnd.choice([turn, turn, turn + 1, None]), rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                         rnd.choice([f"Yes {turn}.", f"No {turn}", "Well!", " \n", None, f"Why {turn}?\n"])))
    rows += [(None, 1, "user", "Hm."), (None, 2, "assistant", "Ah.")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, pos int").repartition(4)
    by_id = {}
    for conv, *turn in rows:
        by_id.setdefault(conv, []).append(turn)
    got = {r[0]: tuple(r)[1:] for r in repair_report(df).collect()}
    assert got == {conv: expected(turns) for conv, turns in by_id.items()}


def test_edits_and_missing_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello"), (1, 5, "user", "Bye.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [(r.edit, r.cost, r.role, r.text, r.fault) for r in repair_conversations(df).orderBy("place").collect()]
    assert got == [("K", 0, "user", "Hi.", None), ("D", 3, "user", "Hi.", "duplicate"), ("K", 1, "assistant", "Hello", "truncated"),
                   ("K", 0, "user", "Bye.", None), ("I", 2, "assistant", "", None)]
    more = spark.createDataFrame([(1,), (7,), (7,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(df, more).collect()}
    assert got[1].audit == "KDKKI" and got[1].gaps == 2 and set(got) == {1, 7, None}
    assert tuple(got[7])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_report(df.limit(0)).count() == 0
