"""The filter audit against applying every order of filters to every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from widetab.llm.filter_audit import FILTERS, audit_filters, failed_filters, removal_ranges


def plain_failures(rows):
    """The letters of the filters that each (id, text) fails."""
    first = {}
    for i, text in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  re.search("[#$%&*|]", text) is not None, first[text] < i)
        out.append("".join(c for c, f in zip("ABCDE", failed, strict=True) if f))
    return out


def plain_audit(documents):
    """Result rows from (part, failed letters, good, toxic) of each document."""
    found = {}
    for part in {p for p, *_ in documents}:
        own, total = [d[1:] for d in documents if d[0] == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                earlier = sum(f in d[0] for d in own) - len(gone)
                left = [d for d in left if f not in d[0]]
                found[part, order, step] = [len(left), len(gone), earlier, sum(d[0] == f for d in own), sum(d[1] is True for d in gone), sum(d[2] is True for d in gone)]
                total[f] += len(gone)
        for order in map("".join, permutations("ABCDE")):
            for step, f in enumerate(order, 1):
                found[part, order, step].append(total[f])
    return found


def test_ranges_cover_each_permutation_once():
    ranks = list(permutations(range(4)))
    for mask in range(1, 16):
        failed = frozenset(i for i in range(4) if mask >> i & 1)
        steps = Counter((r, step) for step, a, b in removal_ranges(failed, 4) for r in range(a, b))
        assert steps == Counter((r, next(k for k, f in enumerate(p, 1) if f in failed)) for r, p in enumerate(ranks))


def test_every_order_of_filters(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "b", "", "only clean"]), "" if i % 4 == 3 else "".join(f for f in FILTERS if draw.random() < 0.3), draw.choice([True, False, None]), draw.choice([True, None])) for i in range(400)]
    rows = [(i, p, "" if p == "only clean" else f, g, t) for i, p, f, g, t in rows]
    table = spark.createDataFrame([(p, sum(1 << FILTERS.index(c) for c in f), g, t, 0) for _, p, f, g, t in rows], "part string, mask int, good boolean, toxic boolean, removed int")
    found = {tuple(r[:3]): list(r[3:]) for r in audit_filters(table, FILTERS).collect()}
    assert found == plain_audit([r[1:] for r in rows])
    assert audit_filters(table.limit(0), FILTERS).count() == 0


def test_failed_filters(spark):
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [plain, None, "", plain + " |", "w " * 99, plain.upper(), plain, "\x0b" + plain, plain, "É" * 40 + "A B", "x\n" * 200_000]
    rows = [(i, t, None if i % 2 else "s", 1) for i, t in enumerate(texts)]
    rows.append(rows[-1])
    found = failed_filters(spark.createDataFrame(rows, "doc_id long, text string, source string, mask int")).collect()
    letters = plain_failures([r[:2] for r in rows])
    assert sorted((r.id, r.part, r.mask) for r in found) == sorted((r[0], r[2] or "", sum(1 << FILTERS.index(c) for c in f)) for r, f in zip(rows, letters, strict=True))
