"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and assistant turns in
pairs. Turns may be kept, given another role, deleted, or inserted with an empty text.

Spark finds the faults of all turns and sorts them. Then each turn is one symbol (its role and
fault), equal symbols in a row are one run, and a run of n turns changes the costs of going on by
the n-th power of a small min-plus matrix. Powers of two are computed once per symbol. A conversation
may be of any length: its symbols are collected by stretches and take up less than its edits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.staging import staged

#: Costs of the edits: delete, insert, keep and change the role. Keeping or changing a truncated turn costs 1 more.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED = 1
ROLES = {"u": "user", "a": "assistant"}
#: Pairs of neighbouring role initials that a sound conversation may have.
LEGAL = ("su", "ua", "au")

#: What a repaired conversation ends with so far: nothing, the system turn, a user or an assistant turn.
STATES = "-sua"
NEVER = 1 << 60
#: An initial may follow these states.
_AFTER = {"s": "-", "u": "-sa", "a": "u"}
#: Turns that have to go, as blank ones and repeats.
FAULTY = "x"

Vector = tuple[int, ...]


def _next_turn(state: int) -> int:
    """The state after a user or assistant turn, whichever fits."""
    return STATES.index("a" if STATES[state] == "u" else "u")


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn as ``(letter, cost, next state)``; upper-case symbols are truncated turns."""
    yield "D", COSTS["D"], state
    if symbol != FAULTY:
        more, role = TRUNCATED * symbol.isupper(), symbol.lower()
        if STATES[state] in _AFTER.get(role, ""):
            yield "K", COSTS["K"] + more, STATES.index(role)
        yield "R", COSTS["R"] + more, _next_turn(state)


def _with_inserts(costs: list[int]) -> Vector:
    """Costs to go where turns may be inserted first."""
    for _ in STATES:
        costs = [min(cost, COSTS["I"] + costs[_next_turn(state)]) for state, cost in enumerate(costs)]
    return tuple(costs)


#: Costs to go after the last turn: a conversation may end empty or with an assistant turn.
AT_END = _with_inserts([0, NEVER, NEVER, 0])


@cache
def _power(symbol: str, k: int) -> tuple[Vector, ...]:
    """Costs from each state to each other over 2**k turns of one symbol."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(a + b[end] for a, b in zip(row, half)) for end in range(len(STATES))) for row in half)
    to = [[NEVER] * len(STATES) for _ in STATES]
    for state, row in enumerate(to):
        for _, cost, end in _edits(symbol, state):
            row[end] = min(row[end], cost)
    by_end = [_with_inserts([row[end] for row in to]) for end in range(len(STATES))]
    return tuple(zip(*by_end))


def _before(symbol: str, count: int, after: Vector) -> Vector:
    """Costs to go before ``count`` turns of one symbol, from those after them."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            after = tuple(min(cost + rest for cost, rest in zip(row, after)) for row in _power(symbol, k))
    return after


@lru_cache(maxsize=1 << 16)
def _choices(symbol: str, count: int, state: int, after: Vector) -> tuple[str, int]:
    """The least letters of the cheapest edits over a run, and the state that they lead to."""
    if count > 1:
        first = count // 2
        one, state = _run_choices(symbol, first, state, _before(symbol, count - first, after))
        two, state = _run_choices(symbol, count - first, state, after)
        return one + two, state
    letters, costs = "", _before(symbol, 1, after)
    while True:
        options = [(letter, end) for letter, cost, end in _edits(symbol, state) if cost + after[end] == costs[state]]
        inserted = _next_turn(state)
        if costs[state] == COSTS["I"] + costs[inserted]:
            options.append(("I", inserted))
        letter, state = min(options)
        letters += letter
        if letter != "I":
            return letters, state


def _run_choices(symbol: str, count: int, state: int, after: Vector) -> tuple[str, int]:
    least = min(after)  # only differences matter, so that few cases need working out
    return _choices(symbol, count, state, tuple(min(cost - least, NEVER) for cost in after))


def cheapest_edits(runs: list[tuple[int, str]]) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits, least in ASCII order, for ``(count, symbol)`` runs."""
    after = [AT_END]
    for count, symbol in reversed(runs):
        after.append(_before(symbol, count, after[-1]))
    cost, state, letters = after.pop()[0], 0, []
    for count, symbol in runs:
        chosen, state = _run_choices(symbol, count, state, after.pop())
        letters.append(chosen)
    while AT_END[state]:
        letters.append("I")
        state = _next_turn(state)
    return cost, "".join(letters)


def _plain_turns(turns: DataFrame) -> DataFrame:
    blank = F.lit(" ")
    texts = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    return texts.withColumn("digest", F.md5("text"))


#: The order of a conversation's turns; those of one number follow role, then a digest of the text.
ORDER = ("turn", "role", "digest")


def _marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies, and the number of copies that repeat an earlier turn."""
    white = r"[\x20\x09-\x0D]*\z"
    copies = _plain_turns(turns).groupBy("conv_id", *ORDER).agg(
        F.count("*").alias("copies"), F.first(F.col("text").rlike(r"\A" + white)).alias("blank"), F.first(~F.col("text").rlike("[.!?]" + white)).alias("truncated"))
    copies = staged(copies, "distinct-turns")
    # one row per text that returns in a later turn; Spark splits the join where one text is very common
    returning = copies.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = copies.join(staged(returning, "returning-turns"), ["conv_id", "role", "digest"], "left")
    return joined.withColumn("repeats", F.col("copies") - F.coalesce(F.struct("turn") == F.col("first"), F.lit(True)).cast("long")).drop("first")


STRETCH = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("runs", pa.string()), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("turns", pa.int64()),
    ("first_initial", pa.string()), ("last_initial", pa.string()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64())])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the sorted turns of each conversation in this partition."""
    part, held = TaskContext.get().partitionId(), None

    def finished(stretch: dict) -> dict:
        return stretch | {"runs": "".join(f"{count}{symbol}" for count, symbol in stretch["runs"])}

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            initial = row["role"][:1]
            if not held or held["conv_id"] != row["conv_id"]:
                if held:
                    rows.append(finished(held))
                held = dict.fromkeys(STRETCH.names, 0) | {"conv_id": row["conv_id"], "part": part, "runs": [], "first_turn": None, "last_turn": None,
                                                          "first_initial": initial, "last_initial": None}
            if row["turn"] is not None and row["turn"] != held["last_turn"]:
                held["first_turn"] = row["turn"] if held["first_turn"] is None else held["first_turn"]
                held["last_turn"] = row["turn"]
                held["turns"] += 1
            held["illegal"] += held["last_initial"] is not None and held["last_initial"] + initial not in LEGAL
            held["illegal"] += (row["copies"] - 1) * (2 * initial not in LEGAL)
            held["last_initial"] = initial
            sound = 0 if row["blank"] else row["copies"] - row["repeats"]
            role = initial if initial in ("s", "u", "a") else "o"
            for count, symbol in ((sound, role.upper() if row["truncated"] else role), (row["copies"] - sound, FAULTY)):
                if count and held["runs"] and held["runs"][-1][1] == symbol:
                    held["runs"][-1] = (held["runs"][-1][0] + count, symbol)
                elif count:
                    held["runs"].append((count, symbol))
            held["blank"] += row["copies"] * row["blank"]
            held["duplicate"] += row["repeats"] * (not row["blank"])
            held["truncated"] += sound * row["truncated"]
        yield pa.RecordBatch.from_pylist(rows, STRETCH)
    if held:
        yield pa.RecordBatch.from_pylist([finished(held)], STRETCH)


REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation in batch.to_pylist():
            parts = conversation["parts"]
            row = {name: sum(part[name] for part in parts) for name in ("blank", "duplicate", "truncated", "illegal")}
            row["illegal"] += sum(a["last_initial"] + b["first_initial"] not in LEGAL for a, b in zip(parts, parts[1:]))
            numbered = [part for part in parts if part["turns"]]
            distinct = sum(part["turns"] for part in numbered) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
            row["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - distinct if numbered else 0
            runs = [(int(count), symbol) for part in parts for count, symbol in re.findall(r"(\d+)(\D)", part["runs"])]
            row["cost"], row["audit"] = cheapest_edits(runs)
            rows.append(row | {"conv_id": conversation["conv_id"]})
        yield pa.RecordBatch.from_pylist(rows, REPORT)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``(conv_id, turn, role, text)`` rows.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that don't fit. Of a turn's
    faults the first counts: ``blank`` (no visible character), ``duplicate`` (role and text of an
    earlier turn), ``truncated`` (no sign ``.!?`` at the end). ``audit`` has one letter per edit: D
    (delete), I (insert), K (keep), R (change the role). Turns are taken by number, nulls first; null
    roles and texts count as one space. Other columns are left out.
    """
    order = ["conv_id", *ORDER]
    types = "conv_id long, part long, runs string, first_turn long, last_turn long, turns long, first_initial string, last_initial string, " \
            "blank long, duplicate long, truncated long, illegal long"
    stretches = staged(_marked_turns(turns), "marked-turns").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_stretches, types)
    parts = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*STRETCH.names[1:]))).alias("parts"))
    return parts.mapInArrow(_audit, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, str | None]]:
    """``(conv_id, role, text)`` of repaired turns, from sorted turns that follow their audit.

    Each conversation begins with a row without role and text.
    """
    conv_id, audit, at, last = None, "", 0, ""

    def new_turn() -> tuple[int, str, str]:
        nonlocal last
        last = "a" if last == "u" else "u"
        return conv_id, ROLES[last], ""

    def inserted() -> Iterator[tuple[int, str, str]]:
        nonlocal at
        while at < len(audit) and audit[at] == "I":
            at += 1
            yield new_turn()

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                yield from inserted()
                conv_id, audit, at, last = row["conv_id"], row["audit"], 0, ""
                yield conv_id, None, None
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit == "K":
                last = row["role"][0]
                yield conv_id, row["role"], row["text"]
            elif edit == "R":
                yield *new_turn()[:2], row["text"]
    yield from inserted()


def _audited_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Turns in order, each conversation's after its audit; a conversation streams through one task."""
    rows = _plain_turns(turns).select("conv_id", *ORDER, "text", F.lit(None).cast("string").alias("audit"))
    rows = rows.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER).select("conv_id", "role", "text", "audit")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns as ``(conv_id, turn, role, text)``, numbered from 0, by the letters in ``audits``."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, number = [], 0
        for conv_id, role, text in _repaired(batches):
            if role is None:
                number = 0
                continue
            rows.append((conv_id, number, role, text))
            number += 1
            if len(rows) == 1000:
                yield pa.record_batch([pa.array(column) for column in zip(*rows)], names=["conv_id", "turn", "role", "text"])
                rows = []
        if rows:
            yield pa.record_batch([pa.array(column) for column in zip(*rows)], names=["conv_id", "turn", "role", "text"])

    return _audited_turns(turns, audits).mapInArrow(repair, "conv_id long, turn long, role string, text string")


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: the digest of each repaired conversation's ``role:text`` lines.

    The digest takes one turn after the other, so no conversation is held whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, empty = [], [], True
        for conv_id, role, text in _repaired(batches):
            if role is None:
                ids.append(conv_id)
                digests.append(hashlib.sha256())
                empty = True
                continue
            digests[-1].update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([d.hexdigest() for d in digests], pa.string())], names=["conv_id", "repaired_sha256"])

    return _audited_turns(turns, audits).mapInArrow(digest, "conv_id long, repaired_sha256 string")


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit and the repaired digest of every ``conv_id`` in ``conversations``.

    A conversation without turns has no faults, costs nothing and is empty after repair, too.
    """
    audits = staged(audit_conversations(turns), "conversation-audits")
    found = audits.join(repaired_digests(turns, audits), "conv_id")
    report = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    return report.fillna(0, REPORT.names[1:-1]).fillna("", ["audit"]).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
