"""Conversation repair against brute force.  All turns here are made up for the tests."""

import random
from functools import cache
from hashlib import sha256

import pytest

from retainkit.llm.turn_repair import repair_report, repaired_turns

SCHEMA = "conv_id int, turn int, role string, text string, place int, audit string"
FOLLOW = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        if not text.strip(" \t\n\v\f\r"):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows, fault):
    """Least cost, its least list of edits and the repaired lines."""

    @cache
    def best(i, last, inserted):
        options = []
        if i == len(rows):
            options.append((0, "", ())) if last in ("", "a") else None
        else:
            role, text = rows[i]
            ways = [("D", 4, last, ())]
            if fault[i] in ("", "truncated"):
                extra = 3 * (fault[i] == "truncated")
                if role[:1] == FOLLOW[last] or role[:1] == "s" and last == "":
                    ways.append(("K", extra, role[:1], (f"{role}:{text}",)))
                ways += [("R", 3 + extra, x[0], (f"{x}:{text}",)) for x in ("user", "assistant") if x[0] == FOLLOW[last]]
            for edit, cost, state, line in ways:
                rest = best(i + 1, state, 0)
                options.append((cost + rest[0], edit + rest[1], line + rest[2]))
        if inserted < 3:
            new = "user" if FOLLOW[last] == "u" else "assistant"
            rest = best(i, new[0], inserted + 1)
            options.append((3 + rest[0], "I" + rest[1], (f"{new}:", *rest[2])))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0)


def expected(rows):
    by_id = {}
    for conv_id, turn, role, text, *_ in rows:
        by_id.setdefault(conv_id, []).append((turn is not None, turn or 0, role or " ", text or ("" if text == "" else " ")))
    for conv_id, turns in by_id.items():
        turns.sort()
        pairs = [x[2:] for x in turns]
        fault = faults(pairs)
        cost, audit, lines = cheapest(tuple(pairs), tuple(fault))
        numbers = {x[1] for x in turns if x[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
        yield (conv_id, gaps, *map(fault.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def rows():
    pick, rows = random.Random(8), []
    for conv_id in range(300):
        n = 120 if conv_id % 100 == 7 else pick.randrange(1, 9)
        for turn in range(n):
            role = pick.choice(["user", "assistant", "system", "tool", None]) if pick.random() < 0.3 else ("user", "assistant")[turn % 2]
            text = pick.choice([None, "", " \n", "Yes.", "No.", "cut"]) if pick.random() < 0.3 else f"Turn {turn}?\t"
            rows.append((conv_id, pick.choice([turn, turn, turn + 1, None]), role, text, 1, "x"))
    return [*rows, (None, 1, "user", "Lost.", 1, "x"), rows[4], rows[4]]


@pytest.mark.parametrize("piece_rows", [5_000, 4])
def test_repairs_match_brute_force(spark, rows, piece_rows):
    """With short pieces, most conversations are stitched together from several."""
    got = repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3), piece_rows=piece_rows).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)


def test_repaired_turns_are_sound(spark, rows):
    turns = repaired_turns(spark.createDataFrame(rows, SCHEMA), piece_rows=6).collect()
    by_id = {}
    for r in sorted(turns, key=lambda r: (r.place, r.position)):
        by_id.setdefault(r.conv_id, []).append(r.role[0])
    for roles in by_id.values():
        rest = roles[roles[0] == "s" :]
        assert len(rest) % 2 == 0 and rest == ["u", "a"] * (len(rest) // 2) and rest


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
