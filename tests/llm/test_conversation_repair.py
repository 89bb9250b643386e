"""Conversation repair against a plain shortest-path search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from widetab.llm.conversation_repair import conversation_digests, repair_conversations

#: Where each role initial leads in the pattern (s?(ua)+)?
PATTERN = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_report(turns):
    """The report row and repaired turns of one conversation, given as (turn, role, text)."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}

    def options(i, place, inserts):
        """(cost, edit, role, next turn, next place, inserts left)"""
        if inserts:
            for r in "ua":
                if (place, r) in PATTERN:
                    yield 3, "I", r, i, PATTERN[place, r], inserts - 1
        if i < len(turns):
            yield 4, "D", None, i + 1, place, 3
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                for r in "ua":
                    if (place, r) in PATTERN:
                        yield 3 + extra, "R", r, i + 1, PATTERN[place, r], 3
                if (place, turns[i][1][:1]) in PATTERN:
                    yield extra, "K", turns[i][1], i + 1, PATTERN[place, turns[i][1][:1]], 3

    @cache
    def best(i, place, inserts):
        found = [(0, "", ())] if i == len(turns) and place in ("", "a") else []
        for cost, edit, role, *rest in options(i, place, inserts):
            after = best(*rest)
            if after:
                line = () if edit == "D" else ((role if edit == "K" else {"u": "user", "a": "assistant"}[role]) + ":" + ("" if edit == "I" else turns[i][2]),)
                found.append((cost + after[0], edit + after[1], line + after[2]))
        return min(found, default=None)

    for i in range(len(turns), 0, -1):  # from the end, so that no call goes deep
        for place in ("", "s", "u", "a"):
            best(i, place, 3)
    cost, audit, lines = best(0, "", 3)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def found_reports(turns):
    report, repaired = repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.collect()}


def test_repairs_are_the_cheapest(spark):
    draw, rows = random.Random(3), []
    for conv in [None, *range(250)]:
        for turn in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "tool", "u", None])
            rows.append((conv, draw.choice([turn] * 9 + [None]), role, draw.choice(["Yes.", "No. \n", "So", " ", "", None, "é?", f"{turn}!", f"{turn}!"]), "extra", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string, cost int")
    found = found_reports(turns)
    assert found == {c: plain_report([r[1:4] for r in rows if r[0] == c]) for c in [None, *range(250)]}
    report, repaired = repair_conversations(turns.limit(0))
    assert report.count() == repaired.count() == 0


def test_long_conversations_are_split(spark):
    draw = random.Random(5)
    rows = [(c, i, draw.choice(["user", "assistant"]) if draw.random() < 0.1 else ["user", "assistant"][i % 2], f"{draw.randint(0, 9 * n)}{draw.choice('....,')}")
            for c, n in ((1, 2000), (2, 700), (3, 4)) for i in range(n)]
    want = {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in (1, 2, 3)}
    assert found_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")) == want


def test_repaired_roles_alternate(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 3, "user", "Bye")]
    _, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    roles = "".join(r.role[0] for r in repaired.orderBy("position").collect())
    assert re.fullmatch("(s?(ua)+)?", roles)
