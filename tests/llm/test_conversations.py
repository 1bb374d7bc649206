"""Least-cost repair of conversations, against trying all edits."""

import hashlib
import random
import re

import pytest

from snaplake.llm import conversations

BLANK = re.compile(r"[\x20\x09-\x0D]*")


def plain(turns):
    """The report of one conversation, keeping for each sequence of roles the cheapest edits (then the least text)."""
    turns = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if BLANK.fullmatch(text) else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    # What may follow depends on the last role only, and on whether anything but a system turn stands before.
    ways = {"": (0, "", ())}

    def follow(ways, role, cost, edit, line):
        return [(roles + role, (c + cost, audit + edit, (*lines, line))) for roles, (c, audit, lines) in ways.items()]

    def best(found):
        out = {}
        for roles, way in found:
            if re.fullmatch(r"s?(ua)*u?", roles):
                key = roles if roles in ("", "s") else "u" if roles.endswith("u") else "ua"
                out[key] = min(out.get(key, way), way)
        return out

    def inserts(ways):
        for _ in range(3):
            found = list(ways.items())
            for role, name in (("u", "user"), ("a", "assistant")):
                found += follow(ways, role, 5, "I", f"{name}:")
            ways = best(found)
        return ways

    for (_, role, text), fault in zip(turns, faults):
        ways = inserts(ways)
        found = follow(ways, "", 2, "D", None)
        if fault not in ("blank", "duplicate"):
            short = 5 * (fault == "truncated")
            found += follow(ways, role[:1] if role[:1] in "sua" else "?", short, "K", f"{role}:{text}")
            for new, name in (("u", "user"), ("a", "assistant")):
                found += follow(ways, new, 1 + short, "R", f"{name}:{text}")
        ways = best(found)
    ways = inserts(ways)
    cost, audit, lines = min(way for roles, way in ways.items() if re.fullmatch(r"(s?(ua)+)?", roles))
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(x for x in lines if x is not None).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def made_up_conversations(seed, count=150):
    """Made-up turns with every fault, unknown roles, repeated numbers and one long conversation."""
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", None, "Well.\n", "So ", "word. \x1f"]
    out = {}
    for conv_id in range(count):
        size = 400 if conv_id == 7 else rng.randint(1, 9)
        out[conv_id] = [
            (rng.choice([None, at, at, at, at + 2]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts) if rng.random() < 0.5 else f"Turn {rng.random()}.")
            for at in range(size)
        ]
    return out


@pytest.mark.parametrize("block", [12, 3])
def test_equals_trying_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    made_up = made_up_conversations(block)
    rows = [(c, *turn) for c, turns in made_up.items() for turn in turns]
    plan = conversations.plan_repairs(spark.createDataFrame([*rows, (None, 1, "user", "Hi.")], "conv_id long, turn long, role string, text string"))
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(plan).collect()}
    assert got == {c: plain(turns) for c, turns in made_up.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 3, "user", "Bye.")]
    plan = conversations.plan_repairs(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = conversations.repaired_turns(plan).orderBy("conv_id", "place", "line").collect()
    assert [(t.role, t.text) for t in turns] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Bye.")]
    assert "".join(r.edits for r in plan.orderBy("place").collect()) == "KRDR"


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(conversations.plan_repairs(empty)).collect() == []
