"""The main text of web pages, without what surrounds it.

A page is cut into leaf blocks, the runs of text between block-level tags. A
linear-chain conditional random field labels each block as main text or not,
from its ancestors' tags and class names and from the text itself, and takes
into account that neighbours tend to be alike. It is trained on labelled pages
and decoded by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.labelled_pages import labelled_pages

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = set("head script style noscript template svg iframe object canvas audio video select textarea button annotation annotation-xml".split())
#: Other forms of a formula, beside the one that is shown.
_ANNOTATIONS = {"annotation", "annotation-xml"}
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img "
    "math semantics annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr mlabeledtr munder munderover none".split()
)
#: What a tag closes when it starts, up to the nearest of the tags after it.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_NAMES = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Block:
    text: str
    ancestors: frozenset[str]
    linked: float


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links = self.hidden = 0
        self.linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.open[-1][1] if self.open else frozenset(), self.linked / len(text)))
        self.parts, self.linked = [], 0

    def _cut(self, depth: int) -> None:
        """Close all open tags from ``depth`` on."""
        if any(tag not in _INLINE for tag, _ in self.open[depth:]):
            self._end_block()
        for tag, _ in self.open[depth:]:
            self.links -= tag == "a"
            self.hidden -= tag in _HIDDEN
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1][0] in _ANNOTATIONS:
            return
        if tag in _VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag not in _INLINE:
            self._end_block()
            closes, within = _CLOSES.get(tag, ({"p"}, {"table", "td", "button", "object"}))
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in closes:
                    self._cut(depth)
                    break
                if self.open[depth][0] in within:
                    break
        names = [f"in {tag}"]
        if tag not in _INLINE:
            for key, value in attrs:
                if key in ("class", "id", "role") and value:
                    names += [f"named {n.removesuffix('s')}" for n in _NAMES.findall(value.lower())]
        around = self.open[-1][1] if self.open else frozenset()
        self.open.append((tag, around if tag in _INLINE else around.union(names)))
        self.links += tag == "a"
        self.hidden += tag in _HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if self.open and self.open[-1][0] in _ANNOTATIONS and tag not in (self.open[-1][0], "semantics", "math"):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._cut(depth)
                return
            if tag in _INLINE and self.open[depth][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order: character references decoded, white
    space within a block turned into one space. Missing end tags are implied
    as browsers do; a tag cut off at the end of the page is dropped."""
    html = html or ""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and re.match(r"<[a-zA-Z/!?]", html[last : last + 2]):
        html = html[:last]
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.blocks


def _text_features(block: Block) -> list[str]:
    found = [f"links {min(3, int(4 * min(1.0, block.linked)))}", f"length {min(4, len(block.text) // 40)}"]
    if block.text[-1] in ".!?\"'”»":
        found.append("ends a sentence")
    if "©" in block.text or "\N{COPYRIGHT SIGN}" in block.text:
        found.append("copyright")
    return found


@dataclass(frozen=True)
class BlockModel:
    """``weights`` speak for main text; ``moves[a][b]`` for label b after a."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def scores(self, page: list[Block], known: dict[frozenset[str], float]) -> list[float]:
        weight = self.weights.get
        for block in page:
            if block.ancestors not in known:
                known[block.ancestors] = sum(weight(a, 0.0) for a in block.ancestors) + self.weights.get("always", 0.0)
        return [known[b.ancestors] + sum(weight(x, 0.0) for x in _text_features(b)) for b in page]

    def labels(self, page: list[Block], known: dict[frozenset[str], float] | None = None) -> list[bool]:
        """The most likely labels of a page's blocks."""
        (oo, om), (mo, mm) = self.moves
        other = main = 0.0
        back: list[tuple[bool, bool]] = []
        for i, score in enumerate(self.scores(page, {} if known is None else known)):
            if i:
                back.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += score
        label, found = main > other, []
        for from_other, from_main in reversed(back):
            found.append(label)
            label = from_main if label else from_other
        return [*([label] if page else []), *reversed(found)]


def fit_block_model(pages: list[tuple[str, set[str]]], steps: int = 200, rate: float = 0.3, shrink: float = 0.002) -> BlockModel:
    """Train on pages given with the set of their main blocks' texts, by
    gradient ascent on the labels' conditional likelihood."""
    read = [(blocks(html), main) for html, main in pages]
    names = {"always": 0}
    rows = []
    for page, main in read:
        features = [[names.setdefault(n, len(names)) for n in ("always", *b.ancestors, *_text_features(b))] for b in page]
        rows.append((features, np.array([b.text in main for b in page], int)))
    longest = max(len(y) for _, y in rows)
    design = np.zeros((len(rows), longest, len(names)))
    truth, there = np.zeros((len(rows), longest), int), np.zeros((len(rows), longest), bool)
    for i, (features, y) in enumerate(rows):
        for t, found in enumerate(features):
            design[i, t, found] = 1
        truth[i, : len(y)], there[i, : len(y)] = y, True
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    seen, seen_moves = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    pair_there = there[:, 1:]
    true_moves = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & pair_there).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        local = np.stack((np.zeros(there.shape), design @ weights), axis=-1)
        # Sums over all labellings up to and from each block, for all pages at once.
        ahead, behind = [local[:, 0]], [np.zeros((len(rows), 2))]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[-1][:, :, None] + moves[None], axis=1) + local[:, t]
            ahead.append(np.where(there[:, t, None], step, ahead[-1]))
        for t in range(longest - 1, 0, -1):
            step = np.logaddexp.reduce(moves[None] + (local[:, t] + behind[-1])[:, None, :], axis=2)
            behind.append(np.where(there[:, t, None], step, behind[-1]))
        behind.reverse()
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        likely = np.stack([np.exp(a[:, 1] + b[:, 1] - total) for a, b in zip(ahead, behind)], axis=1)
        expected = np.zeros((2, 2))
        for t in range(1, longest):
            joint = ahead[t - 1][:, :, None] + moves[None] + (local[:, t] + behind[t])[:, None, :] - total[:, None, None]
            expected += (np.exp(joint) * there[:, t, None, None]).sum(axis=0)
        slope = np.einsum("pt,ptf->f", (truth - likely) * there, design) / len(rows) - shrink * weights
        slope_moves = (true_moves - expected) / len(rows) - shrink * moves
        seen, seen_moves = seen + slope**2, seen_moves + slope_moves**2
        weights, moves = weights + rate * slope / np.sqrt(seen), moves + rate * slope_moves / np.sqrt(seen_moves)
    return BlockModel(dict(zip(names, weights.tolist())), tuple(map(tuple, moves.tolist())))


def main_text(html: Column, model: BlockModel) -> Column:
    """The main blocks of a page, joined by line breaks; empty if there are
    none or the page is missing."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        known: dict[frozenset[str], float] = {}
        texts = []
        for html in pages:
            page = blocks(html)
            texts.append("\n".join(b.text for b, main in zip(page, model.labels(page, known)) if main))
        return pd.Series(texts, dtype=object)

    return extract.asNondeterministic()(html)


def page_texts(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every
    page, by ``model`` or one trained on the labelled pages of this package."""
    model = model or fit_block_model(labelled_pages())
    return pages.select("page_id", "url", main_text(F.col("html"), model).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
