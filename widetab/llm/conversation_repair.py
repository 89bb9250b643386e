"""Repair conversations at the least cost: an optional system turn, then user and assistant in turns.

The repair is the lightest derivation of a weighted deduction system (Knuth 1977). An item says that a stretch of turns
leads from one place in the role pattern to another; its weight is the cost of the edits and their initials. Two
neighbouring stretches that meet in the same place make a longer one. Joining never makes an item lighter and
keeps the order of weights, so the agenda pops each item at its final weight and can stop at the goal.

Long conversations are split: each task derives the items of short stretches, and those become the turns of a second
derivation over the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widetab.llm.tables import SMALL_BATCHES, settings
from widetab.storage import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Places in the role pattern: before everything, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The one role that a rewritten or inserted turn can have at each place, and the place after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COMPLETE = (START, ASSISTANT)
#: Turns are written as one letter for the initial of the role (``x``: another), in upper case for truncated ones; ``-`` must go.
STRETCH_BITS = 9

Items = dict[tuple[int, int], tuple[int, str]]


def place_after(place: int, initial: str) -> int | None:
    """Where an unchanged turn leads, if it may stand at ``place``."""
    if initial == "s":
        return SYSTEM if place == START else None
    role, after = NEXT[place]
    return after if role[0] == initial else None


@lru_cache
def turn_items(code: str) -> Items:
    """The items of a single turn: keep, rewrite its role, or delete."""
    items: Items = {(p, p): (DELETE, "D") for p in NEXT}
    if code != "-":
        extra = TRUNCATED if code.isupper() else 0
        for place, (_, after) in NEXT.items():
            items[place, after] = (REROLE + extra, "R")
        for place in NEXT:
            after = place_after(place, code.lower())
            if after is not None:
                items[place, after] = (extra, "K")
    return items


@lru_cache
def gap_items() -> Items:
    """The items between two turns: nothing, or as many inserted turns as lead elsewhere."""
    items: Items = {}
    for start in NEXT:
        place, inserted = start, 0
        while (start, place) not in items:
            items[start, place] = (INSERT * inserted, "I" * inserted)
            place, inserted = NEXT[place][1], inserted + 1
    return items


def lightest(leaves: list[Items], goal: tuple[int, tuple[int, ...]] | None = None) -> Items:
    """The final items of all ``leaves`` together, or only the first that leads from ``goal[0]`` to one of ``goal[1]``.

    Neighbours are joined in pairs, pairs of pairs and so on. The agenda orders items by cost, number of leaves and edit
    initials. Two items of one stretch with equal costs have equally many edits of each kind that count, so neither's
    initials begin the other's, and longer stretches keep their order.
    """
    final: list[Items] = [{} for _ in leaves]
    size, parent, sibling, is_left = [1] * len(leaves), [-1] * len(leaves), [-1] * len(leaves), [True] * len(leaves)
    level = list(range(len(leaves)))
    while len(level) > 1:
        above = []
        for left, right in zip(level[::2], level[1::2], strict=False):
            node = len(final)
            final.append({})
            size.append(size[left] + size[right])
            parent[left] = parent[right] = node
            sibling[left], sibling[right], is_left[right] = right, left, False
            parent.append(-1), sibling.append(-1), is_left.append(True)
            above.append(node)
        level = above + level[len(above) * 2 :]
    root = level[0]
    agenda = [(cost, size[leaf], audit, leaf, a, b) for leaf, items in enumerate(leaves) for (a, b), (cost, audit) in items.items()]
    heapify(agenda)
    while agenda:
        cost, _, audit, node, a, b = heappop(agenda)
        if (a, b) in final[node]:
            continue
        final[node][a, b] = cost, audit
        if node == root:
            if goal and a == goal[0] and b in goal[1]:
                return {(a, b): (cost, audit)}
            continue
        up = parent[node]
        for (c, d), (other_cost, other_audit) in final[sibling[node]].items():
            if is_left[node] and b == c and (a, d) not in final[up]:
                heappush(agenda, (cost + other_cost, size[up], audit + other_audit, up, a, d))
            elif not is_left[node] and d == a and (c, b) not in final[up]:
                heappush(agenda, (cost + other_cost, size[up], other_audit + audit, up, c, b))
    return final[root]


@lru_cache(maxsize=1 << 16)
def stretch_items(codes: str) -> Items:
    """The items of a stretch of turns; what is inserted after its last turn belongs to the next stretch."""
    return lightest([items for code in codes for items in (gap_items(), turn_items(code))])


def edited_turns(codes: str, audit: str) -> Iterator[tuple[str, int | None, str | None]]:
    """Each edit's initial, the turn it changes (from 0; None for an inserted one) and the new role, if any."""
    place, turn = START, 0
    for edit in audit:
        role = None
        if edit in "IR":
            role, place = NEXT[place]
        elif edit == "K":
            place = place_after(place, codes[turn].lower())
        yield edit, None if edit == "I" else turn, role
        turn += edit != "I"


def illegal_pairs(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


def missing_numbers(stretches: list[tuple[int, int, int]]) -> int:
    """Numbers between the first and the last that no turn has, from each stretch's lowest, highest and count of different ones."""
    if not stretches:
        return 0
    shared = sum(a[1] == b[0] for a, b in zip(stretches, stretches[1:], strict=False))
    return stretches[-1][1] - stretches[0][0] + 1 - (sum(n for *_, n in stretches) - shared)


def _derive_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = [[{"a": a, "b": b, "cost": c, "audit": s} for (a, b), (c, s) in stretch_items(codes).items()] for codes in batch["codes"].to_pylist()]
        yield batch.append_column("items", pa.array(items, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))))


def _derive_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cost, audit, illegal, gaps = [], [], [], []
        for stretches in batch["stretches"].to_pylist():
            leaves = [{(i["a"], i["b"]): (i["cost"], i["audit"]) for i in s["items"]} for s in stretches]
            ((best, edits),) = lightest([*leaves, gap_items()], (START, COMPLETE)).values()
            cost.append(best)
            audit.append(edits)
            illegal.append(illegal_pairs("".join(s["initials"] for s in stretches)))
            gaps.append(missing_numbers([(s["low"], s["high"], s["numbers"]) for s in stretches if s["numbers"]]))
        for name, values, kind in (("gaps", gaps, pa.int64()), ("illegal", illegal, pa.int64()), ("cost", cost, pa.int64()), ("audit", audit, pa.string())):
            batch = batch.append_column(name, pa.array(values, kind))
        yield batch.drop_columns(["stretches"])


def _list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "position", "at", "edit", "new_role"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        for row in range(batch.num_rows):
            starts, codes, audit = (batch[c][row].as_py() for c in ("starts", "codes", "audit"))
            places = (first + i for first, stretch in zip(starts, codes, strict=True) for i in range(len(stretch)))
            edits = ((k, None if turn is None else next(places), edit, role) for k, (edit, turn, role) in enumerate(edited_turns("".join(codes), audit)))
            while chunk := list(islice(edits, 10_000)):
                same = pa.repeat(batch["conv_id"][row], len(chunk))
                yield pa.RecordBatch.from_arrays([same, *(pa.array(c, k) for c, k in zip(zip(*chunk, strict=True), kinds, strict=True))], names)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired conversations.

    Turns are read by number, NULL first, then by role and text. NULL roles and texts count as empty. The report has
    ``conv_id``, ``gaps`` (numbers missing between the smallest and the largest), turns by their first fault: ``blank``,
    ``duplicate`` (same role and text as an earlier one) and ``truncated`` (no end mark), ``illegal`` (neighbours that do
    not alternate), the ``cost`` of the cheapest repair and its edits in ``audit``: K keep, R new role, D delete, I insert;
    of equally cheap repairs the one whose initials come first. The repaired turns have ``conv_id``, ``position`` (in
    ``audit``), ``edit``, ``role`` and ``text``. An empty table gives two empty results.
    """
    spark = turns.sparkSession
    ordered = materialize(
        turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
        .orderBy("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()), spark, "conversations")
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    initial, end = F.substring("role", 1, 1), F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    lines = ordered.select("conv_id", "at", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), end.alias("end")).join(first, "at", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    faults = ("blank", "duplicate", "truncated")
    stretches = (lines.withColumn("fault", fault).groupBy("conv_id", F.shiftright("at", STRETCH_BITS).alias("stretch"))
                 .agg(F.sort_array(F.collect_list(F.struct("at", "initial", code.alias("code"), F.col("turn").cast("long").alias("turn")))).alias("turns"), *(F.count_if(F.col("fault") == f).alias(f) for f in faults))
                 .withColumn("numbers", F.array_distinct(F.array_compact("turns.turn")))
                 .select("conv_id", F.col("turns")[0]["at"].alias("start"), F.array_min("numbers").alias("low"), F.array_max("numbers").alias("high"), F.size("numbers").cast("long").alias("numbers"), F.array_join("turns.initial", "").alias("initials"), F.array_join("turns.code", "").alias("codes"), *faults))
    derived = stretches.mapInArrow(_derive_stretches, stretches.withColumn("items", F.expr("cast(array() as array<struct<a:int,b:int,cost:long,audit:string>>)")).schema)
    whole = (derived.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "initials", "codes", "low", "high", "numbers", "items"))).alias("stretches"), *(F.sum(f).alias(f) for f in faults))
             .withColumns({"starts": F.col("stretches.start"), "codes": F.col("stretches.codes")}))
    result = whole.drop("stretches").withColumns({"gaps": F.lit(0).cast("long"), "illegal": F.lit(0).cast("long"), "cost": F.lit(0).cast("long"), "audit": F.lit("")})
    repaired = materialize(whole.select("stretches", *result.columns[:-4]).mapInArrow(_derive_conversations, result.schema), spark, "conversations")
    report = repaired.select("conv_id", "gaps", *faults, "illegal", "cost", "audit")
    key = ordered.schema["conv_id"].dataType.simpleString()
    edits = repaired.select("conv_id", "starts", "codes", "audit").mapInArrow(_list_edits, f"conv_id {key}, position long, at long, edit string, new_role string")
    text = ordered.select("at", "role", "text")
    return report, (edits.filter("edit != 'D'").join(text, "at", "left")
                    .select("conv_id", "position", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its turns as ``role:text``, joined by line breaks, in order of ``position``.

    A task reads its conversations turn by turn, so a long one takes time but no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), (kind, pa.string()), strict=True)], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    with settings(turns.sparkSession, SMALL_BATCHES):
        ordered = turns.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position")
        key = turns.schema["conv_id"].dataType.simpleString()
        return materialize(ordered.mapInArrow(run, f"conv_id {key}, sha256 string"), turns.sparkSession, "conversations")
