"""Cheapest repair of conversation structure, by a rank-convergence parallel Viterbi.

A sound conversation has turns of the roles user and assistant in alternation, ends with the
assistant and may open with one system turn.  Every turn is kept, given another role or deleted,
and missing turns are inserted.  The cheapest edits follow from backward costs: for each turn and
each state of the conversation before it, the least cost of mending the rest.

Conversations are read in pieces of bounded size, so a very long one is dealt over many tasks.
All pieces run at once: each starts at its end from a guessed cost vector.  A fix-up pass then
hands each piece the costs that the next piece really begins with.  The piece is run again only
until its costs differ from the earlier ones by no more than a constant, which mostly happens
within a few turns; passes end when no piece changes.  With the costs stitched together, the edits
are traced forward.  Of equally cheap repairs the alphabetically least is chosen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import md5, sha256
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainkit.llm.common import map_batches, stored

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of the role that has to come next.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Costs behind the last turn: an open question needs an answer, a system turn both.
END = (0, 2 * INSERT, INSERT, 0)
END_EDITS = (None, ("I", INSERT, USER), ("I", INSERT, ASSISTANT), None)
SPACE = " \t\n\v\f\r"
SOUND_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

PIECE = "id struct<conv_id:{id}>, place bigint, turns array<struct<role:string,text:string>>"
REPAIRED = (
    "id struct<conv_id:{id}>, place bigint, roles array<string>, blank bigint, duplicate bigint, truncated bigint, "
    "cost bigint, audit string, repaired array<struct<role:string,text:string>>"
)
REPORT = "id struct<conv_id:{id}>, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


@lru_cache(maxsize=100_000)
def settle(step: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple]:
    """Costs before a turn, less their minimum, and the edit to make in each state.

    ``step`` is the role's initial (o for other roles), in capitals if the text is cut off, or x
    for a turn that must go.  An edit is its letter, its cost and the state it leads to.
    """
    extra, role = CUT_OFF * step.isupper(), step.lower()
    choices: list[list[tuple[int, str, int, int]]] = []
    for state in range(4):
        own = [(DELETE + after[state], "D", DELETE, state)]
        if step != "x":
            kept = SYSTEM if role == "s" and state == START else NEXT[state] if role == ROLE[NEXT[state]][0] else None
            if kept is not None:
                own.append((extra + after[kept], "K", extra, kept))
            own.append((RELABEL + extra + after[NEXT[state]], "R", RELABEL + extra, NEXT[state]))
        choices.append(own)
    costs = [min(own)[0] for own in choices]
    for _ in range(3):  # three insertions lead through all states
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    edits = []
    for state, own in enumerate(choices):
        own.append((INSERT + costs[NEXT[state]], "I", INSERT, NEXT[state]))
        edits.append(min((x for x in own if x[0] == costs[state]), key=lambda x: x[1])[1:])
    least = min(costs)
    return tuple(cost - least for cost in costs), tuple(edits)


def costs_before(steps: str, after: tuple[int, ...]) -> tuple[int, ...]:
    for step in reversed(steps):
        after = settle(step, after)[0]
    return after


def fixed_up(steps: str, old_after: tuple[int, ...], old_before: tuple[int, ...], after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before the steps for a new vector behind them, from those for an old one."""
    for step in reversed(steps):
        old_after, after = settle(step, old_after)[0], settle(step, after)[0]
        if after == old_after:
            return old_before
    return after


def trace(steps: str, state: int, after: tuple[int, ...], last: bool) -> tuple[list[tuple[int, str, int, int]], int]:
    """The edits from ``state`` on, each with the number of its turn, and the state they end in."""
    plan = []
    for step in reversed(steps):
        after, edits = settle(step, after)
        plan.append(edits)
    plan.reverse()
    made = []
    for turn, edits in enumerate(plan):
        edit = "I"
        while edit == "I":
            edit, cost, state = edits[state]
            made.append((turn, edit, cost, state))
    while last and END_EDITS[state]:
        edit, cost, state = END_EDITS[state]
        made.append((len(steps), edit, cost, state))
    return made, state


def read_steps(turns: list[dict], known: set[str] | None = None) -> tuple[str, list[int]]:
    """One step per turn, and how many turns are blank, duplicate and truncated.

    ``known`` has the digests of turns that an earlier piece holds too.
    """
    steps, faults, seen = [], [0, 0, 0], set()
    for turn in turns:
        role, text = turn["role"], turn["text"]
        rest = text.rstrip(SPACE)
        step = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if not rest:
            step, fault = "x", 0
        elif (role, text) in seen or known and turn_key(role, text) in known:
            step, fault = "x", 1
        elif rest[-1] not in ".!?":
            step, fault = step.upper(), 2
        else:
            fault = None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        steps.append(step)
    return "".join(steps), faults


def turn_key(role: str, text: str) -> str:
    return md5(f"{role}:{text}".encode("utf-8", "surrogatepass")).hexdigest()


def piece_cutter(rows: int, characters: int):
    """Gathers sorted turns into pieces of one conversation, bounded in rows and characters."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, size, conversation, turns, out = TaskContext.get().partitionId() << 33, 0, None, [], []
        for batch in batches:
            for id_, role, text in zip(*(batch[c].to_pylist() for c in ("id", "role", "text"))):
                if turns and (id_ != conversation or len(turns) >= rows or size >= characters):
                    out.append((conversation, place, turns))
                    place, size, turns = place + 1, 0, []
                conversation = id_
                turns.append({"role": role, "text": text})
                size += len(text)
            if out:
                yield _batch(out, batch.schema.field("id").type)
                out = []
        if turns:
            yield _batch([(conversation, place, turns)], batch.schema.field("id").type)

    def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, places, turns = zip(*rows)
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.record_batch([pa.array(ids, id_type), pa.array(places, pa.int64()), pa.array(turns, kind)], ["id", "place", "turns"])

    return cut


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs pieces; those without an after vector are whole conversations."""
    for batch in batches:
        out = []
        columns = ("turns", "known", "after", "state", "last") if "after" in batch.schema.names else ("turns",)
        for turns, *context in zip(*(batch[c].to_pylist() for c in columns)):
            known, after, state, last = context or (None, END, START, True)
            steps, faults = read_steps(turns, set(known or ()))
            made, _ = trace(steps, state, tuple(after), last)
            repaired = [
                {"role": turns[i]["role"] if edit == "K" else ROLE[to], "text": "" if edit == "I" else turns[i]["text"]}
                for i, edit, _, to in made
                if edit != "D"
            ]
            out.append(([t["role"][:1] for t in turns], *faults, sum(cost for _, _, cost, _ in made), "".join(edit for _, edit, _, _ in made), repaired))
        if out:
            kind = batch.schema.field("turns").type
            columns = [pa.array(values, t) for values, t in zip(zip(*out), (pa.list_(pa.string()), *[pa.int64()] * 4, pa.string(), kind))]
            yield pa.record_batch([batch["id"], batch["place"], *columns], ["id", "place", "roles", "blank", "duplicate", "truncated", "cost", "audit", "repaired"])


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its repaired pieces, which come in order.

    Texts are hashed as they stream by.
    """
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    conversation, total, audit, digest, before, empty, id_type = None, None, [], None, None, True, None
    for batch in batches:
        id_type, out = batch.schema.field("id").type, []
        for id_, roles, *counts, edits, repaired in zip(*(batch[c].to_pylist() for c in ("id", "roles", "blank", "duplicate", "truncated", "cost", "audit", "repaired"))):
            if total is None or id_ != conversation:
                if total is not None:
                    out.append((conversation, *total, "".join(audit), digest.hexdigest()))
                conversation, total, audit, digest, before, empty = id_, [0] * 5, [], sha256(), [], True
            illegal = sum(pair not in SOUND_PAIRS for pair in pairwise([*before, *roles]))
            total = [a + b for a, b in zip(total, (*counts[:3], illegal, counts[3]))]
            audit.append(edits)
            before = roles[-1:]
            if repaired:
                lines = "\n".join(f"{t['role']}:{t['text']}" for t in repaired)
                digest.update(("" if empty else "\n").encode() + lines.encode("utf-8", "surrogatepass"))
                empty = False
        if out:
            yield _rows(out, id_type, names)
    if total is not None:
        yield _rows([(conversation, *total, "".join(audit), digest.hexdigest())], id_type, names)


def _rows(rows: list[tuple], id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    ids, *values = zip(*rows)
    return pa.record_batch([pa.array(ids, id_type), *map(pa.array, values)], ["id", *names])


def _piece_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First run of each piece, from the guess that the conversation ends behind it."""
    for batch in batches:
        steps = [read_steps(turns, set(known or ()))[0] for turns, known in zip(batch["turns"].to_pylist(), batch["known"].to_pylist())]
        vector = pa.list_(pa.int32())
        before = pa.array([costs_before(x, END) for x in steps], vector)
        yield pa.record_batch([batch["id"], batch["place"], pa.array(steps, pa.string()), pa.array([END] * len(steps), vector), before], ["id", "place", "steps", "after", "before"])


def _fix_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [[tuple(x) for x in batch[c].to_pylist()] for c in ("after", "before", "true_after")]
        before = [old if after == new else fixed_up(steps, after, old, new) for steps, after, old, new in zip(batch["steps"].to_pylist(), *vectors)]
        yield pa.record_batch([batch["id"], batch["place"], batch["steps"], batch["true_after"], pa.array(before, pa.list_(pa.int32()))], ["id", "place", "steps", "after", "before"])


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each piece ends, for each state in which it may begin."""
    for batch in batches:
        exits = [[trace(steps, state, tuple(after), False)[1] for state in range(4)] for steps, after in zip(batch["steps"].to_pylist(), batch["after"].to_pylist())]
        yield pa.record_batch([batch["id"], batch["place"], batch["after"], pa.array(exits, pa.list_(pa.int32()))], ["id", "place", "after", "exits"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each piece begins; pieces come in order."""
    conversation, state = None, START
    for batch in batches:
        states = []
        for id_, exits in zip(batch["id"].to_pylist(), batch["exits"].to_pylist()):
            if id_ != conversation:
                conversation, state = id_, START
            states.append(state)
            state = exits[state]
        yield pa.record_batch([batch["id"], batch["place"], batch["after"], pa.array(states, pa.int32())], ["id", "place", "after", "state"])


def _with_context(pieces: DataFrame, id_type: str) -> DataFrame:
    """Pieces of conversations that have several, with all they need to know of the others."""
    turn = pieces.select("id", "place", F.explode("turns").alias("turn"))
    keys = turn.select("id", "place", F.md5(F.concat("turn.role", F.lit(":"), "turn.text")).alias("key")).distinct()
    repeated = keys.groupBy("id", "key").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    # A piece has a bounded number of turns, so its list of known ones is bounded too.
    known = keys.join(repeated, ["id", "key"]).filter("place > first").groupBy("id", "place").agg(F.collect_list("key").alias("known"))
    pieces = stored(pieces.join(known, ["id", "place"], "left"))
    columns = f"id struct<conv_id:{id_type}>, place bigint, steps string, after array<int>, before array<int>"
    parts = stored(map_batches(pieces, _piece_costs, columns))
    order = Window.partitionBy("id").orderBy("place")
    while True:
        end = F.array(*(F.lit(x) for x in END))
        parts = stored(parts.withColumn("true_after", F.coalesce(F.lead("before").over(order), end)))
        if parts.filter("after != true_after").isEmpty():
            break
        parts = map_batches(parts, _fix_up, columns)
    exits = map_batches(parts, _exits, f"id struct<conv_id:{id_type}>, place bigint, after array<int>, exits array<int>")
    entries = map_batches(exits.repartition("id").sortWithinPartitions("id", "place"), _entries, f"id struct<conv_id:{id_type}>, place bigint, after array<int>, state int")
    last = F.lead("place").over(order).isNull()
    return pieces.join(entries.withColumn("last", last), ["id", "place"])


def repaired_pieces(turns: DataFrame, piece_rows: int = 5_000, piece_characters: int = 4_000_000) -> tuple[DataFrame, DataFrame]:
    """Repaired conversations that fit in one piece, and the repaired pieces of all others.

    Rows have id.conv_id, place (the order of pieces), roles (initials as they were), the numbers
    of faults, cost, audit and the ``repaired`` turns.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    missing = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select(F.struct("conv_id").alias("id"), "turn", missing("role"), missing("text"))
    # Turns with one number are ordered by role and text; the row number spreads very many equal ones.
    order = ["id", "turn", "role", F.left("text", F.lit(40)), F.xxhash64("text")]
    dealt = rows.withColumn("row_", F.monotonically_increasing_id()).repartitionByRange(*order, "row_").sortWithinPartitions(*order)
    pieces = stored(map_batches(dealt.select("id", "role", "text"), piece_cutter(piece_rows, piece_characters), PIECE.format(id=id_type)))
    long = stored(pieces.groupBy("id").count().filter("count > 1").select("id"))
    whole = map_batches(pieces.join(long, "id", "left_anti"), _repair, REPAIRED.format(id=id_type))
    if long.isEmpty():
        return whole, whole.limit(0)
    return whole, map_batches(_with_context(pieces.join(long, "id", "left_semi"), id_type), _repair, REPAIRED.format(id=id_type))


def repaired_turns(turns: DataFrame, **limits: int) -> DataFrame:
    """conv_id, place, position, role and text of all turns after repair.

    Turns sort by place and position.  Inserted turns have an empty text.
    """
    whole, parts = repaired_pieces(turns, **limits)
    return whole.unionByName(parts).select("id.conv_id", "place", F.posexplode("repaired").alias("position", "turn")).select("conv_id", "place", "position", "turn.*")


def repair_report(turns: DataFrame, **limits: int) -> DataFrame:
    """One row per conversation: what was wrong with it and what its cheapest repair is.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.  A missing role or
    text counts as one space; turns without a number come first, rows without a conv_id are one
    conversation.  ``gaps`` counts missing turn numbers.  A turn counts once, as ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no end of sentence).  ``illegal``
    counts neighbouring roles that must not follow each other.  ``audit`` lists the edits: Keep,
    Relabel, Delete, Insert.  ``repaired_sha256`` is the digest of the repaired lines "role:text".
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    whole, parts = repaired_pieces(turns, **limits)
    in_order = parts.repartition("id").sortWithinPartitions("id", "place")
    report = map_batches(whole, _report, REPORT.format(id=id_type)).unionByName(map_batches(in_order, _report, REPORT.format(id=id_type)))
    numbers = turns.groupBy(F.struct("conv_id").alias("id"), "turn").agg(F.lit(1).alias("one"))
    gaps = numbers.groupBy("id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    return report.join(gaps, "id").select("id.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
