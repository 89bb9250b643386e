"""Find credentials in texts with one automaton for all rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.llm import automaton as au
from widetab.llm.spans import summary
from widetab.llm.tables import read
from widetab.llm.textbytes import slices, utf8

BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """``head`` starts every match that can count and goes into the automaton; ``match`` gives the extent.

    A match counts if its ``group`` has ``least`` characters or more; one that doesn't still uses up its text.
    """

    kind: str
    head: str
    match: str
    least: int = 1
    group: int = 0


_ASSIGN = (r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
           r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?")
_KEY = "-----BEGIN [A-Z ]*PRIVATE KEY-----"
_BREAK = r"[\x20\t]*+(?:\r?\n|\\r\\n|\\n)[\x20\t]*+"  # also as written in quoted strings
#: Up to the END line; if another line of dashes or the end of the text comes first, up to the last line of key characters.
_KEY_LINES = (r"(?:(?:[^-]++|-(?!----))*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
              rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_BREAK}(?={_BREAK}))?"
              rf"(?:{_BREAK}[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|\Z)))*+)")
BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]", _ASSIGN + "([A-Za-z0-9+/_.=-]+)", 12, 2),
    Rule("access", "AKIA[A-Z0-9]", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16}", "[0-9a-f]+", 16),
    # key formats with a fixed prefix
    Rule("github", "gh[opsur]_[A-Za-z0-9]", "gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", "AIza[A-Za-z0-9_-]", "AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", _KEY, _KEY + _KEY_LINES),
)

SPANS = "array<struct<kind:string,start:long,end:long>>"


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]):
    return au.compile_rules([r.head for r in rules]), [re.compile(r.match.encode()) for r in rules]


def _matches(text: bytes, at: np.ndarray, bits: np.ndarray, rules, patterns) -> Iterator[tuple[int, int, int]]:
    """Leftmost non-overlapping matches of each rule, as (start, rule, end) in bytes."""
    for i, (rule, pattern) in enumerate(zip(rules, patterns, strict=True)):
        end = 0
        for start in at[(bits >> i) & 1 == 1].tolist():
            if start >= end and (m := pattern.match(text, start)):
                end = m.end()
                if len(m[rule.group]) >= rule.least:
                    yield start, i, end


def _spans(text: bytes, at, bits, rules, patterns) -> list[dict]:
    """Matches in the order of their start, then of the rules, in code points."""
    found = sorted(_matches(text, at, bits, rules, patterns))
    starts = np.array([x[0] for x in found] + [x[2] for x in found], np.int64)
    if not text.isascii():
        inside = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)  # bytes that continue a character
        starts = starts - np.where(starts > 0, inside[starts - 1], 0)
    points = starts.tolist()
    return [{"kind": rules[i].kind, "start": s, "end": e} for (_, i, _), s, e in zip(found, points, points[len(found):])]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id and ``secrets``, every span of every rule (kind, start, end).

    Offsets are code points, ends exclusive; spans are ordered by start, then as the rules are listed. A NULL or
    empty text has no spans, repeated rows are answered one by one, and other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, patterns = _compiled(rules)
        out_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for a, b in slices(offsets, BUFFER_BYTES):
                ends = offsets[a + 1 : b + 1] - offsets[a]
                at, bits = au.match_starts(machine, np.insert(data[offsets[a] : offsets[b]], ends, au.END))
                begin = offsets[a:b] - offsets[a] + np.arange(b - a)  # each earlier text has its end byte
                row = np.searchsorted(begin, at, side="right") - 1
                for r in np.unique(row).tolist():
                    own = row == r
                    text = data[offsets[a + r] : offsets[a + r + 1]].tobytes()
                    rows[a + r] = _spans(text, at[own] - begin[r], bits[own], rules, patterns)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, out_type)], ["id", "secrets"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return narrow.mapInArrow(scan, f"id {id_type}, secrets {SPANS}").withColumnRenamed("id", id_col)


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the three general kinds, a digest of their spans, and all spans."""
    found = find_secrets(read(spark, folder, "documents"))
    return found.select("doc_id", *summary(F.col("secrets"), BASE_KINDS))
