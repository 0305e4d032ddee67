"""Token counts of texts under a unigram piece vocabulary, without producing
the tokens.

An Aho-Corasick automaton over the pieces lists every match in a text; dynamic
programming over positions carries the best score so far and the number of
pieces that reach it. Ties follow the tokenizer: pieces are tried by ascending
start, and only a strictly better score replaces an earlier one. A character
that no piece covers counts as its UTF-8 bytes.

No piece spans the border between a word and the space before the next one, so
each word (with the spaces before it) is counted once per task and looked up
afterwards.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.bpe import blocks

SPACE = "▁"
WORDS_KEPT = 1_000_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCounter:
    """Counts pieces for one vocabulary file (its bytes)."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, self.matches = self.processor, ahocorasick.Automaton()
        for i in range(p.get_piece_size()):
            if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i)):
                piece = p.id_to_piece(i)
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} spans two words")
                self.matches.add_word(piece, (len(piece), p.get_score(i)))
        self.matches.make_automaton()
        self.counted: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation. A character without a piece of its
        own is a border, as only it can cover its place."""
        n = len(word)
        none = float("-inf")
        score, pieces, single = [0.0] + [none] * n, [0] * (n + 1), [False] * (n + 1)
        reached = 0

        def uncovered(upto: int) -> None:
            # Characters before ``upto`` that no piece has reached.
            nonlocal reached
            while reached < upto:
                reached += 1
                if not single[reached] and score[reached] == none:
                    score[reached] = 0.0
                    pieces[reached] = pieces[reached - 1] + len(word[reached - 1].encode("utf-8"))

        # Matches come by end; of those, the longest (earliest start) first.
        for last, (length, value) in self.matches.iter(word):
            end = last + 1
            uncovered(last)
            start = end - length
            if length == 1:
                single[end] = True
            if score[start] + value > score[end]:
                score[end], pieces[end] = score[start] + value, pieces[start] + 1
        uncovered(n)
        return pieces[n]

    def count(self, texts: list[str]) -> list[int]:
        words = [_WORD.findall(t) for t in self.processor.normalize(texts)]
        if len(self.counted) > WORDS_KEPT:
            self.counted = {}
        for word in set(chain.from_iterable(words)):
            if word not in self.counted:
                self.counted[word] = self.count_word(word)
        return [sum(map(self.counted.__getitem__, w)) for w in words]


_LOADED: dict[int, PieceCounter] = {}


def _counter(model) -> PieceCounter:
    key = hash(model.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = PieceCounter(model.value)
    return _LOADED[key]


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The vocabulary file's bytes, from ``folder`` or else ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_count(spark: SparkSession, model: bytes, text: Column) -> Column:
    """The number of pieces of a text; 0 for a missing or empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(shared)
        return pd.Series([n for block in blocks(texts.fillna("").tolist()) for n in counter.count(block)], dtype="int64")

    return count(text)


def count_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document."""
    return documents.select("doc_id", piece_count(documents.sparkSession, model, F.col("text")).alias("n_tokens"))
