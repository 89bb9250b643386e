"""Token counts that follow edits: only the part of a text that an edit touches is encoded again."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text splits into pieces before byte pairs are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between other characters always begins a piece, whatever stands further off.
CUT = re.compile(r"(?<=\S) (?=\S)")
SEGMENT_CHARS = 256


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file: lines of a token in base 64 and its rank."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=merges, special_tokens={})


class SegmentTree:
    """Segments of a text with their characters and tokens, and the sums of both over every subtree.

    Row 1 is the root, row ``i`` has the children ``2i`` and ``2i + 1``, and the second half are the segments.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = len(sums) // 2

    @classmethod
    def build(cls, text: str, tokenizer: tiktoken.Encoding) -> SegmentTree:
        cuts = [0]
        while len(text) - cuts[-1] > SEGMENT_CHARS and (cut := CUT.search(text, cuts[-1] + SEGMENT_CHARS)):
            cuts.append(cut.start())
        parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        leaves = 1 << (len(parts) - 1).bit_length()
        sums = np.zeros((2 * leaves, 2), np.int32)
        sums[leaves : leaves + len(parts)] = [(len(p), len(tokenizer.encode_ordinary(p))) for p in parts]
        while leaves > 1:
            sums[leaves // 2 : leaves] = sums[leaves : 2 * leaves].reshape(-1, 2, 2).sum(1)
            leaves //= 2
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds the character ``at`` and where it begins."""
        node, begin = 1, 0
        while node < self.leaves:
            node *= 2
            if at - begin >= self.sums[node, 0] and self.sums[node + 1, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node, begin

    def edit(self, text: str, start: int, end: int, new: str, tokenizer: tiktoken.Encoding) -> tuple[str, int]:
        """``text`` with ``new`` in place of ``start:end``, and how many characters were encoded.

        A border between segments depends on one character before and two from it on. Segments are encoded again from
        the last border that the edit leaves alone to the next one; the first of them takes the result.
        """
        first, begin = self.find(max(start - 2, 0))
        last, at = self.find(min(end + 1, max(len(text) - 1, 0)))
        stop = at + int(self.sums[last, 0])
        text = text[:start] + new + text[end:]
        part = text[begin : stop + len(new) - (end - start)]
        self.sums[first : last + 1] = 0
        self.sums[first] = len(part), len(tokenizer.encode_ordinary(part))
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
            low, high = low // 2, high // 2
        return text, len(part)


def index_tokens(docs: DataFrame, ranks: bytes, text_col: str = "text", tree_col: str = "token_tree") -> DataFrame:
    """``docs`` with the segment tree of each text in ``tree_col``: characters and tokens of node 0 (unused), 1 (the root) and so on.

    ``ranks`` is the content of a tokenizer's rank file. A NULL text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(shared.value)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            trees = [SegmentTree.build(t.as_py() or "", tokenizer).sums.ravel() for t in texts]
            yield batch.append_column(tree_col, pa.array(trees, pa.list_(pa.int32())))

    return docs.mapInArrow(build, docs.withColumn(tree_col, F.array().cast("array<int>")).schema)


def apply_edits(indexed: DataFrame, ranks: bytes, text_col: str = "text", edits_col: str = "edits", tree_col: str = "token_tree") -> DataFrame:
    """``indexed`` after its edits: new texts and trees, and ``tokens_before``, ``tokens``, ``encoded_chars``.

    ``edits_col`` has an array of (start, end, text) in code points; each edit applies to the text that the ones before
    it left. Places outside the text mean its ends; NULL edits and NULL replacements change nothing and delete.
    """
    shared = indexed.sparkSession.sparkContext.broadcast(ranks)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(shared.value)
        for batch in batches:
            place = {name: batch.schema.get_field_index(name) for name in (text_col, edits_col, tree_col)}
            texts, trees, before, after, encoded = [], [], [], [], []
            for text, edits, sums in zip(*(batch.column(place[c]) for c in (text_col, edits_col, tree_col)), strict=True):
                text, tree, chars = text.as_py() or "", SegmentTree(np.array(sums.values, np.int32).reshape(-1, 2)), 0
                before.append(tree.tokens)
                for e in edits.as_py() or []:
                    if e is not None:
                        start = min(max(e["start"] or 0, 0), len(text))
                        end = min(max(e["end"] or 0, start), len(text))
                        text, n = tree.edit(text, start, end, e["text"] or "", tokenizer)
                        chars += n
                texts.append(text)
                trees.append(tree.sums.ravel())
                after.append(tree.tokens)
                encoded.append(chars)
            batch = batch.set_column(place[text_col], text_col, pa.array(texts, pa.string()))
            batch = batch.set_column(place[tree_col], tree_col, pa.array(trees, pa.list_(pa.int32())))
            for name, values in (("tokens_before", before), ("tokens", after), ("encoded_chars", encoded)):
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch

    counts = {c: F.lit(0).cast("long") for c in ("tokens_before", "tokens", "encoded_chars")}
    return indexed.mapInArrow(follow, indexed.withColumns(counts).schema)
