"""The main text of web pages: a linear-chain conditional random field over the blocks of a page."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widetab.llm.page_layouts import BEGIN, END, labelled_pages
from widetab.llm.tables import read

TRAINING_PAGES = 400
EPOCHS = 12

#: Comments, elements without readable text, other declarations, and tags; repeats are possessive, for linear time.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|select|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)/?>", re.DOTALL | re.IGNORECASE)
#: Elements that stand in a line of text and don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag closes an open element of these kinds first.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}, "dd": {"dd", "dt", "p"},
          "dt": {"dd", "dt", "p"}, "option": {"option"}, **{x: {"p"} for x in "div ul ol table h1 h2 h3 h4 h5 h6 section article aside nav footer header form blockquote pre main".split()}}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass
class Block:
    """A stretch of text between block elements, with the tags and names of the elements around it."""

    text: str
    around: tuple[str, ...]
    linked: float
    names: list[str] = field(default_factory=list)


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order: references decoded, each run of white space one space, empty ones left out."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    link_chars, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal link_chars
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, tuple(x for tag, names in stack for x in (tag, *names)), link_chars / max(1, sum(map(len, parts)))))
        parts.clear()
        link_chars = 0

    for m in MARKUP.finditer(page):
        piece = page[at : m.start()]
        parts.append(piece)
        link_chars += len(piece) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        if tag == "br":
            parts.append(" ")
        if not tag or tag in INLINE:
            continue
        close()
        in_link = False
        if m[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            while stack and stack[-1][0] in CLOSES.get(tag, ()):
                stack.pop()
            if tag not in EMPTY:
                names = " ".join(filter(None, (x for found in NAMES.findall(m[4]) for x in found))).lower()
                stack.append((tag, tuple("." + x for x in re.findall(r"[a-z]+", names))))
    parts.append(page[at:])
    close()
    return out


def features(page: list[Block]) -> list[list[str]]:
    """For each block: elements and names around it, length, links, sentence marks, and what precedes it."""
    out = []
    for i, b in enumerate(page):
        words = b.text.count(" ") + 1
        out.append([*set(b.around), f"in {b.around[-1] if b.around else ''}", f"words {min(words.bit_length(), 7)}", f"links {int(b.linked * 3.99)}",
                    f"ends {b.text[-1] in '.!?:'}", f"copyright {'©' in b.text}", f"first {i == 0}", f"last {i == len(page) - 1}", "all"])
    return out


@dataclass(frozen=True)
class Model:
    """Weights of each feature for the labels 0 (other) and 1 (main text), and of each pair of neighbouring labels."""

    place: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, page: list[list[str]]) -> np.ndarray:
        rows = np.empty((len(page), 2))
        for i, names in enumerate(page):
            rows[i] = self.weights[[self.place[x] for x in names if x in self.place]].sum(0)
        return rows

    def decode(self, page: list[Block]) -> list[int]:
        """The most likely labels of all blocks together (Viterbi)."""
        if not page:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        rows = self.scores(features(page)).tolist()
        (low, high), back = rows[0], []
        for a, b in rows[1:]:
            back.append((int(high + s10 > low + s00), int(high + s11 > low + s01)))
            low, high = max(low + s00, high + s10) + a, max(low + s01, high + s11) + b
        labels = [int(high > low)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis))


def train(pages: list[str], epochs: int = EPOCHS, rate: float = 0.1, penalty: float = 1e-4) -> Model:
    """Fit the field to pages whose main text stands between ``BEGIN`` and ``END`` marks.

    Each step follows the gradient of one page's log-likelihood: what the page shows minus what the model expects,
    by the forward-backward recursion; steps adapt to each weight's past gradients.
    """
    examples, place = [], {}
    for page in pages:
        found = blocks(page)
        labels = np.array([BEGIN in b.text for b in found], int)
        for b in found:
            b.text = b.text.replace(BEGIN, "").replace(END, "")
        rows = [[place.setdefault(x, len(place)) for x in names] for names in features(found)]
        if rows:
            examples.append((np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows]), labels))
    weights, steps = np.zeros((len(place), 2)), np.zeros((2, 2))
    past, past_steps = np.full(weights.shape, 1e-2), np.full((2, 2), 1e-2)
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for e in order.permutation(len(examples)):
            names, row, labels = examples[e]
            n = len(labels)
            score = np.zeros((n, 2))
            np.add.at(score, row, weights[names])
            forward, backward = score.copy(), np.zeros((n, 2))
            for i in range(1, n):
                forward[i] += _log_sum(forward[i - 1][:, None] + steps, 0)
            for i in range(n - 2, -1, -1):
                backward[i] = _log_sum(steps + score[i + 1] + backward[i + 1], 1)
            total = _log_sum(forward[-1], 0)
            wrong = np.eye(2)[labels] - np.exp(forward + backward - total)
            slope = -penalty * weights
            np.add.at(slope, names, wrong[row])
            pairs = np.exp(forward[:-1, :, None] + steps + (score[1:] + backward[1:])[:, None, :] - total).sum(0)
            slope_steps = np.bincount(labels[:-1] * 2 + labels[1:], minlength=4).reshape(2, 2) - pairs
            past += slope**2
            past_steps += slope_steps**2
            weights += rate * slope / np.sqrt(past)
            steps += rate * slope_steps / np.sqrt(past_steps)
    return Model(place, weights, steps)


def main_text(page: str, model: Model) -> str:
    found = blocks(page)
    return "\n".join(b.text for b, label in zip(found, model.decode(found), strict=True) if label)


def extract_main_text(pages: DataFrame, model: Model, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``, in place of its html.

    Blocks follow in page order, one a line. A NULL or empty page, and one without main text, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py() or "", shared.value) for p in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], [*kept, text_col])

    rows = pages.select(*kept, html_col)
    return rows.mapInArrow(extract, pages.select(*kept, F.lit("").alias(text_col)).schema)


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_main_text(read(spark, folder, "pages"), train(labelled_pages(TRAINING_PAGES)))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
