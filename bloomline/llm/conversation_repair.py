"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by user and
assistant turns in alternation, ending with the assistant. The least cost
of finishing a conversation from each turn on is worked out backwards, for
the four states a reader of roles can be in. These cost vectors are kept
only at checkpoints, one for each stretch of rows about as long as the
square root of their number; every stretch is then walked forwards on its
own, recomputing the vectors between its checkpoints, and emits the edits.
A very long conversation is spread over many tasks in this way, since a
stretch only needs to know the vector behind it and the state before it.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import global_positions
from .exchange import saved

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# States by the last role kept: nothing yet, system, user, assistant.
NEXT = (2, 2, 3, 2)  # state after the user or assistant turn that may follow
SPEAKER = ("u", "u", "a", "u")  # that turn's role
END = (0, 4, 2, 0)  # cost of finishing after the last row: the inserts still due
NEVER = math.inf
SHORTEST_STRETCH = 4096

Costs = tuple[float, ...]


def moves(code: str, state: int) -> list[tuple[str, int, float]]:
    """What may be done with a row in a state: (edit, next state, cost).

    ``code`` is the row's role initial and fault: b(lank), d(uplicate), t(runcated) or -.
    """
    role, fault = code
    out = [("D", state, DELETE)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if role == SPEAKER[state]:
            out.append(("K", NEXT[state], extra))
        elif role == "s" and state == 0:
            out.append(("K", 1, extra))
        out.append(("R" + SPEAKER[state], NEXT[state], REROLE + extra))
    return out


def costs_at(code: str, after: Costs) -> Costs:
    """Least cost of finishing from each state before a row, given those after it."""
    own = [min(cost + after[new] for _, new, cost in moves(code, s)) for s in range(4)]
    for _ in range(2):  # more than two inserts in a row never pay
        own = [min(own[s], INSERT + own[NEXT[s]]) for s in range(4)]
    return tuple(own)


@lru_cache(1 << 16)
def step_back(code: str, after: Costs) -> tuple[Costs, float]:
    """``costs_at`` less their least, of which there are few, and that least."""
    own = costs_at(code, after)
    least = min(own)
    return tuple(x - least for x in own), least


@lru_cache(1 << 16)
def choose(code: str, after: Costs, state: int) -> tuple[str, int]:
    """The edits up to and with this row that keep the least cost, first in the alphabet; the state after them."""
    costs, edits = costs_at(code, after), ""
    while True:
        tight = [(edit, new) for edit, new, cost in moves(code, state) if cost + after[new] == costs[state]]
        if INSERT + costs[NEXT[state]] == costs[state]:
            tight.append(("I" + SPEAKER[state], -1))
        edit, new = min(tight)
        edits += edit
        if new >= 0:
            return edits, new
        state = NEXT[state]


def walk(codes: list[str], after: Costs, state: int, last: bool) -> tuple[list[str], int]:
    """The cheapest edits at each row, least in letters among equals, and the state they lead to.

    Edits are D(elete), I(nsert), K(eep) and R(erole), I and R with the new
    role's initial. ``after`` has the costs behind the last row; ``last``
    adds the inserts still due there. Cost vectors are kept at every root of
    the length and recomputed in between.
    """
    block, marks = max(1, math.isqrt(len(codes))), []
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % block == 0 or i == len(codes) - 1:
            marks.append(after)
        after = step_back(codes[i], after)[0]
    out = []
    for a in range(0, len(codes), block):
        own, costs = codes[a : a + block], [marks.pop()]
        for code in own[:0:-1]:
            costs.append(step_back(code, costs[-1])[0])
        for code in own:
            edits, state = choose(code, costs.pop(), state)
            out.append(edits)
    while last and END[state]:
        out[-1] += "I" + SPEAKER[state]
        state = NEXT[state]
    return out, state


def _stretch_costs(batches):
    """For each stretch, the costs before it if only one state after it were allowed."""
    for batch in batches:
        out = []
        for codes in batch.column(2).to_pylist():
            costs = []
            for end in range(4):
                after, total = tuple(0.0 if s == end else NEVER for s in range(4)), 0.0
                for code in reversed(codes):
                    after, least = step_back(code, after)
                    total += least
                costs += [x + total for x in after]
            out.append(costs)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.list_(pa.float64()))], ["conv_id", "at", "costs"])


def _vectors(batches):
    """For each stretch of a conversation, the costs behind it, and whether it is the first or last."""
    for batch in batches:
        out = []
        for own in batch.column(0).to_pylist():
            after = tuple(map(float, END))
            for i in range(len(own) - 1, -1, -1):
                least = min(after)
                after = tuple(x - least for x in after)
                out.append((own[i]["at"], after, i == 0, i == len(own) - 1))
                costs = own[i]["costs"]
                after = tuple(min(costs[4 * e + s] + after[e] for e in range(4)) for s in range(4))
        at, after, first, last = zip(*out) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(after, pa.list_(pa.float64())), pa.array(first, pa.bool_()),
                                          pa.array(last, pa.bool_())], ["at", "after", "first", "last"])


def _walks(batches):
    """For each stretch and state before it, the edits and the state they lead to."""
    for batch in batches:
        ends, edits = [], []
        for codes, after, first, last in zip(*(batch.column(c).to_pylist() for c in ("codes", "after", "first", "last"))):
            found = [walk(codes, tuple(after), s, last) for s in range(1 if first else 4)]
            edits.append([f[0] for f in found])
            ends.append([f[1] for f in found])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("at"), pa.array(ends, pa.list_(pa.int32())),
                                          pa.array(edits, pa.list_(pa.list_(pa.string())))], ["conv_id", "at", "ends", "edits"])


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The edits that give every conversation in ``messages`` (conv_id, turn, role, text) a sound turn structure.

    Rows are taken by turn (nulls first), role and text. A row's fault is the
    first that applies: blank (no text but white space), duplicate (role and
    text as in an earlier row of the conversation), truncated (last visible
    character is none of ``.!?``). Keeping a row costs 0, a new role (user or
    assistant) 2, deleting 3, inserting an empty user or assistant turn 2,
    and a truncated row that stays 1 more; blank rows and duplicates must go.
    Of the cheapest repairs, the one whose edit initials come first in ASCII
    order is taken.

    One row per edit: conv_id, place (ascending along the conversation),
    edit (D, I, K, R), cost, turn, old_role, role, text, fault. Rows with
    edit other than D make up the repaired conversation. Inserted turns have
    no turn, old_role or fault. A null role or text counts as empty; rows
    without conv_id form a conversation; other columns are ignored.
    """
    kind = dict(messages.dtypes)["conv_id"]
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = global_positions(rows, [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")])
    earliest = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("pos").alias("pos"))
                .select("pos", F.lit(True).alias("new")))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    rows = saved(rows.join(earliest, "pos", "left").withColumn("fault", fault).drop("new"), "faults")
    length = max(SHORTEST_STRETCH, math.isqrt(rows.count()))
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), F.coalesce(F.substring("fault", 1, 1), F.lit("-")))
    stretches = saved(rows.groupBy("conv_id", F.expr(f"pos div {length}"))
                      .agg(F.min("pos").alias("at"), F.array_sort(F.collect_list(F.struct("pos", code.alias("code"))))["code"].alias("codes"))
                      .select("conv_id", "at", "codes"), "stretches")
    vectors = (stretches.mapInArrow(_stretch_costs, f"conv_id {kind}, at long, costs array<double>").groupBy("conv_id")
               .agg(F.array_sort(F.collect_list(F.struct("at", "costs"))).alias("own")).select("own")
               .mapInArrow(_vectors, "at long, after array<double>, first boolean, last boolean"))
    walks = saved(stretches.join(vectors, "at").mapInArrow(
        _walks, f"conv_id {kind}, at long, ends array<int>, edits array<array<string>>"), "walks")
    begin = F.struct(F.lit(0).alias("state"), F.array().cast("array<struct<at:long,state:int>>").alias("seen"))
    follow = lambda done, own: F.struct(own["ends"][done["state"]].alias("state"), F.concat(
        done["seen"], F.array(F.struct(own["at"].alias("at"), done["state"].alias("state")))).alias("seen"))
    states = (walks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "ends"))).alias("own"))
              .select(F.inline(F.aggregate("own", begin, follow)["seen"])))
    edits = (walks.join(states, "at").select("at", F.posexplode(F.col("edits")[F.col("state")]).alias("i", "edits"))
             .select((F.col("at") + F.col("i")).alias("pos"), "edits"))
    each = rows.join(edits, "pos").select("*", F.posexplode(F.regexp_extract_all("edits", F.lit("[DIKR][ua]?"), F.lit(0))).alias("i", "own"))
    edit, added = F.substring("own", 1, 1), F.col("own").startswith("I")
    role = F.when(F.col("own").endswith("u"), "user").when(F.col("own").endswith("a"), "assistant").otherwise(F.col("role"))
    cost = (F.when(edit == "D", DELETE).when(edit == "I", INSERT).when(edit == "R", REROLE).otherwise(0)
            + F.when(edit.isin("K", "R") & F.col("fault").eqNullSafe("truncated"), TRUNCATED).otherwise(0))
    return each.select("conv_id", (F.col("pos") * 8 + F.col("i")).alias("place"), edit.alias("edit"), cost.alias("cost"),
                       *[F.when(~added, F.col(c)).alias(new) for c, new in (("turn", "turn"), ("role", "old_role"))], role.alias("role"),
                       F.when(added, "").otherwise(F.col("text")).alias("text"), F.when(~added, F.col("fault")).alias("fault"))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SOUND = {"su", "ua", "au"}


def _reports(batches):
    """One row per conversation from its edits in order, a row at a time, so that its texts are never held together."""
    key, open_, done = None, None, []

    def close():
        turns = open_.pop("turns")
        open_["gaps"] = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        open_["audit"], open_["sha"] = "".join(open_["audit"]), open_["sha"].hexdigest()
        del open_["role"]
        done.append(open_ | {"conv_id": key})

    def flush():
        names = ["conv_id", *COUNTS, "audit", "sha"]
        out = pa.RecordBatch.from_pydict({n: [d[n] for d in done] for n in names}, schema)
        done.clear()
        return out

    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("sha", pa.string())])
        for conv, edit, cost, turn, old, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if open_ is None or conv != key:
                if open_:
                    close()
                key, open_ = conv, dict.fromkeys(COUNTS, 0) | {"audit": [], "sha": hashlib.sha256(), "turns": None, "role": None, "kept": False}
            open_["audit"].append(edit)
            open_["cost"] += cost
            if edit != "I":
                if fault:
                    open_[fault] += 1
                if open_["role"] is not None and open_["role"] + old[:1] not in SOUND:
                    open_["illegal"] += 1
                open_["role"] = old[:1]
                if turn is not None:
                    low, high, n = open_["turns"] or (turn, turn, 1)
                    open_["turns"] = (low, turn, n + (turn != high))
            if edit != "D":
                open_["sha"].update(f"{chr(10) if open_['kept'] else ''}{role}:{text}".encode())
                open_["kept"] = True
        if len(done) > 10_000:
            yield flush()
    if open_:
        close()
        yield flush()


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cost and initials of its repair, and a digest of the repaired turns.

    gaps counts the turn numbers missing between the first and the last,
    illegal the neighbouring turns whose roles cannot follow each other.
    The digest covers ``role:text`` of each turn, joined by newlines.
    ``conversations`` may name further conv_ids, which get zeros, an empty
    audit and the digest of an empty text. The digest of a conversation is
    worked out in one task, but row by row.
    """
    kind = dict(messages.dtypes)["conv_id"]
    edits = repair_conversations(messages).repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    out = edits.mapInArrow(_reports, f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
    if conversations is None:
        return out
    ids = conversations.select(F.col("conv_id").alias("__id")).distinct()
    return ids.join(out, F.col("__id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("__id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
