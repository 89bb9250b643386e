"""Which language a text is in, by how likely each language is to spell its words from the pieces of a fixed vocabulary.

A language is a probability for each piece. A word can be cut into pieces in many ways; its probability is the sum over
all of them, which a forward pass over the word's characters gives without listing any. The piece probabilities are
learnt by expectation maximisation: each pass shares every word's count out over its segmentations.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.llm.tables import read

PASSES = 2
#: Share of each language's probabilities that all languages have in common, and share of these that is spread evenly.
SHARED, EVEN = 0.02, 0.02
#: Words are runs of letters in lower case; a longer run is read in stretches of this many, whose probability a double can hold.
WORD = re.compile(r"[^\W\d_]{1,32}")
#: Words are spelt in lots of so many characters, and a task remembers the scores of so many words.
LOT, REMEMBERED = 50_000, 200_000
WORD_START = "▁"
CHARACTER_BITS = 21
LONGEST_PIECE = 1 << 10


def vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece model that can occur in words: letters in lower case, at most with a word start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    return sorted({p for p in pieces if p == p.lower() and (p.removeprefix(WORD_START).isalpha() or p == WORD_START)})


@dataclass(frozen=True)
class PieceTree:
    """The pieces by their characters: a step leads from a node (0: nothing read) and a character to the next node."""

    steps: np.ndarray
    nodes: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: list[str]) -> PieceTree:
        number, steps = {"": 0}, []
        for start in sorted({p[:k] for p in pieces for k in range(1, len(p) + 1)}):
            number[start] = len(number)
            steps.append((number[start[:-1]] << CHARACTER_BITS | ord(start[-1]), number[start]))
        steps.sort()
        piece = np.full(len(number), -1)
        piece[[number[p] for p in pieces]] = np.arange(len(pieces))
        return cls(np.array([k for k, _ in steps], np.int64), np.array([n for _, n in steps], np.int64), piece)

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For lengths from 1 on: all places in ``text`` where a piece so long begins, and which."""
        at, node, length = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        while len(at) and len(self.steps):
            key = node << CHARACTER_BITS | text[at + length]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = self.steps[step] == key
            at, node, length = at[on], self.nodes[step[on]], length + 1
            whole = self.piece[node] >= 0
            yield at[whole], self.piece[node[whole]]
            inside = at + length < len(text)
            at, node = at[inside], node[inside]


@dataclass(frozen=True)
class Cuts:
    """Every way to cut some words into pieces: edges between the places in their joined text.

    ``groups`` are ranges of edges with the same length and the same end within their words, ends ascending. No two edges
    of a group share a place, so a pass over all words takes one group at once.
    """

    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    groups: list[tuple[int, int]]


@dataclass(frozen=True)
class Speller:
    """Probabilities of pieces (rows; the last is any character that no piece has) by language (columns)."""

    tree: PieceTree
    p: np.ndarray

    def cuts(self, words: list[str]) -> Cuts:
        letters = (w if w.isalpha() else "".join(c for c in w if c.isalpha()) for w in words)
        text = np.frombuffer("".join(f"{WORD_START}{w}\0" for w in letters).encode("utf-32-le"), np.uint32).astype(np.int64)
        last = np.flatnonzero(text == 0)
        first = np.append(0, last[:-1] + 1)
        word = np.repeat(np.arange(len(words)), last - first + 1)
        lone = text != 0
        start, piece, length = [], [], []
        for size, (at, found) in enumerate(self.tree.find(text), 1):
            start.append(at)
            piece.append(found)
            length.append(np.full(len(at), size))
            if size == 1:
                lone[at] = False
        rest = np.flatnonzero(lone)
        start, length = np.concatenate([*start, rest]), np.concatenate([*length, np.ones(len(rest), np.int64)])
        piece = np.concatenate([*piece, np.full(len(rest), len(self.p) - 1)])
        key = (start + length - first[word[start]]) * LONGEST_PIECE + length
        order = np.argsort(key, kind="stable")
        edges = np.append(0, np.flatnonzero(np.diff(key[order])) + 1).tolist()
        start, length, piece = start[order], length[order], piece[order]
        return Cuts(first, last, start, start + length, piece, word[start], list(zip(edges, [*edges[1:], len(order)], strict=True)))

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        cuts = self.cuts(words)
        return np.log(forward(cuts, self.p[cuts.piece])[cuts.last])

    def expected(self, words: list[str], language: np.ndarray, count: np.ndarray) -> np.ndarray:
        """How often each language uses each piece, if it has each word so many times."""
        cuts = self.cuts(words)
        spoken = language[cuts.word]
        chance = self.p[cuts.piece, spoken]
        before = forward(cuts, chance)
        after = np.zeros_like(before)
        after[cuts.last] = count / before[cuts.last]
        for a, b in reversed(cuts.groups):
            after[cuts.start[a:b]] += after[cuts.end[a:b]] * chance[a:b]
        used = np.bincount(cuts.piece * self.p.shape[1] + spoken, before[cuts.start] * chance * after[cuts.end], self.p.size)
        return used.reshape(self.p.shape)


def forward(cuts: Cuts, chance: np.ndarray) -> np.ndarray:
    """Probability of everything before each place, summed over all ways to cut it, given that of each edge."""
    total = np.zeros((cuts.last[-1] + 1, *chance.shape[1:]))
    total[cuts.first] = 1
    for a, b in cuts.groups:
        total[cuts.end[a:b]] += total[cuts.start[a:b]] * chance[a:b]
    return total


def lots(words: list[str]) -> Iterator[slice]:
    """Ranges of ``words`` of about ``LOT`` characters."""
    ends = np.cumsum([len(w) for w in words]) // LOT
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(words)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if a < b)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    speller: Speller


def learn_languages(docs: DataFrame, pieces: list[str], text_col: str = "text", lang_col: str = "lang", passes: int = PASSES) -> LanguageModel:
    """A model of every language in ``lang_col``, from all texts that have one.

    Each pass reads all texts. Tasks send one number per language and piece, so neither the shuffle nor what the driver
    gets grows with the texts; both are as large as the vocabulary times the number of languages. NULL languages and
    texts teach nothing. Without any language the model has none.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null")
    sizes = sorted((r.lang, r["count"]) for r in known.groupBy("lang").count().collect())
    languages, k = [lang for lang, _ in sizes], len(sizes)
    tree = PieceTree.of(pieces)
    speller = Speller(tree, np.full((len(pieces) + 1, k), 1 / (len(pieces) + 1)))
    for _ in range(passes if k else 0):
        shared = docs.sparkSession.sparkContext.broadcast((speller, {lang: i for i, lang in enumerate(languages)}))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            speller, place = shared.value
            used, seen = np.zeros_like(speller.p), [Counter() for _ in place]

            def spell() -> None:
                for lang, counts in enumerate(seen):
                    words, count = list(counts), np.fromiter(counts.values(), float)
                    for lot in lots(words):
                        used[:] += speller.expected(words[lot], np.full(lot.stop - lot.start, lang), count[lot])
                    counts.clear()

            for batch in batches:
                for text, lang in zip(batch["text"], batch["lang"], strict=True):
                    seen[place[lang.as_py()]].update(WORD.findall((text.as_py() or "").lower()))
                if sum(map(len, seen)) > REMEMBERED:
                    spell()
            spell()
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(used[piece, lang])], ["piece", "lang", "used"])

        found = known.mapInArrow(run, "piece long, lang long, used double").groupBy("piece", "lang").agg(F.sum("used").alias("used")).toPandas()
        used = np.zeros_like(speller.p)
        used[found.piece, found.lang] = found.used
        own, common = used / np.maximum(used.sum(0), 1), used.sum(1, keepdims=True) / max(used.sum(), 1)
        common = (1 - EVEN) * common + EVEN / len(used)
        speller = Speller(tree, (1 - SHARED) * own + SHARED * common)
    return LanguageModel(languages, np.log([n for _, n in sizes]), speller)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``lang_pred`` and ``score``, the probability of that language among those of the model.

    A text without letters, a NULL text, and any text under a model without languages is ``und`` with score 0. Equally
    likely languages: the first by code point. Repeated rows are judged alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        place: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            names, sure = [], []
            texts = [WORD.findall((t.as_py() or "").lower()) for t in batch["text"]]
            if len(place) > REMEMBERED:
                place, scores = {}, scores[:0]
            new = sorted(set().union(*texts) - place.keys()) if model.languages else []
            scores = np.vstack([scores, *(model.speller.score(new[lot]) for lot in lots(new))]) if new else scores
            place.update(zip(new, range(len(place), len(place) + len(new)), strict=True))
            for words in texts:
                if not model.languages or not any(c.isalpha() for w in words for c in w):
                    names.append("und")
                    sure.append(0.0)
                    continue
                total = model.prior + scores[[place[w] for w in words]].sum(0)
                best = int(np.argmax(total))
                names.append(model.languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(sure, pa.float64())], [id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def language_of_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """The language of every document, learnt from the two thirds of them that are not held out.

    ``vocabulary_path`` names a sentencepiece model; by default one in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    pieces = vocabulary(vocabulary_path or str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    model = learn_languages(docs.filter(~held_out), pieces)
    return predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
