"""Byte-pair encoding and decoding with a vocabulary that marks word ends.

A text is normalised, cut into words by the vocabulary's own split pattern,
and each distinct word is encoded once per task. The distinct words form a
trie; it is walked depth-first (in sorted order, the path kept on a stack), and
each node holds one state: the last token of the encoding of the prefix that
ends there. The encoding of a prefix is the encoding of what precedes its last
token plus that token, so shared prefixes are encoded once and a word's
encoding is read off by following last tokens back to the root.

A token can be last only if it and the token before it are what the merge
rules make of the two tokens' joined characters; exactly one token of the
vocabulary passes this test at each node.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORDS_KEPT = 250_000
"""Encoded words, and tested pairs of tokens, that a worker keeps; beyond it
the store starts afresh."""

_BLOCK_CHARS = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level
    vocabularies: printable Latin-1 bytes stand for themselves, the others
    take the letters from U+0100 on, in order."""
    kept = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(kept)]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe:
    """Encoder and decoder for one tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.longest = max(map(len, self.ids))
        split = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = _byte_letters()  # of Latin-1 characters, each a byte
        names = {i: t for t, i in self.ids.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.spines: dict[str, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.encoded: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end) and len(token) > len(self.end):
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def _edges(self, token: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The parts that stand at the token's first and last place while its
        own merges run, each with the rank of the merge that ends it. Empty if
        merging the token's characters does not lead to the token."""
        known = self.spines.get(token)
        if known is None:
            parts = self._symbols(token)
            first, last = [parts[0]], [parts[-1]]
            first_ends, last_ends = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, len(self.ranks)), at) for at, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.ranks):
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    first.append(parts[0])
                    first_ends.append(rank)
                if at == len(parts) - 1:
                    last.append(parts[-1])
                    last_ends.append(rank)
            never = float("inf")
            whole = parts == [token]
            known = self.spines[token] = (
                (list(zip(first, [*first_ends, never])), list(zip(last, [*last_ends, never]))) if whole else ([], [])
            )
        return known

    def _fits(self, before: str, token: str) -> bool:
        """Whether merging the joined characters of both tokens gives back the
        two tokens (``before`` is empty at the start of a word): no merge
        across the seam comes before the merges within them. Of equal merges
        the left one comes first."""
        pair = (before, token)
        known = self.fitting.get(pair)
        if known is None:
            right = self._edges(token)[0]
            known = bool(right)
            if before and known:
                left = self._edges(before)[1]
                i = j = 0
                while True:
                    (a, a_ends), (b, b_ends) = left[i], right[j]
                    seam = self.ranks.get((a, b))
                    if seam is not None and seam < a_ends and seam <= b_ends:
                        known = False
                        break
                    if a_ends == b_ends == float("inf"):
                        break
                    if a_ends <= b_ends:
                        i += 1
                    else:
                        j += 1
            self.fitting[pair] = known
        return known

    def _spelled(self, word: str) -> str:
        if word.isascii() and word.isprintable() and " " not in word:
            return word
        return word.encode("utf-8").decode("latin-1").translate(self.letters)

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of distinct words. Sorted order visits the words' trie
        depth-first: ``last`` holds the states of the current path."""
        ids, fitting, longest, end_mark = self.ids, self.fitting, self.longest, self.end
        found: dict[str, list[int]] = {}
        previous, last = "", []
        for word, source in sorted((self._spelled(w), w) for w in words):
            length = len(word)
            shared, most = 0, min(len(last), length - 1)
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, length + 1):
                mark = end_mark if end == length else ""
                for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                    token = word[start:end] + mark
                    if token in ids:
                        before = last[start - 1] if start else ""
                        fits = fitting.get((before, token))
                        if fits or fits is None and self._fits(before, token):
                            last.append(token)
                            break
                else:
                    raise ValueError(f"the vocabulary cannot encode {word!r}")
            token = last.pop()
            made, at = [ids[token]], length - len(token) + len(end_mark)
            while at:
                token = last[at - 1]
                made.append(ids[token])
                at -= len(token)
            made.reverse()
            found[source] = made
            previous = word
        return found

    def _pieces(self, text: str) -> list[str]:
        """Stretches of the text that are encoded on their own: those between
        white space, and special tokens."""
        if any(name in text for name in self.special):
            parts = self.special_split.split(text)
            return list(chain.from_iterable([p] if p in self.special else self._pieces(p) for p in parts))
        # Lower-casing treats each character by itself, so a capital sigma
        # never becomes the final form.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split also cuts at these, which are no white space here.
        return self.words.findall(plain) if any(c in plain for c in "\x1c\x1d\x1e\x1f") else plain.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Words of special tokens get their ids."""
        pieces = [self._pieces(t) for t in texts]
        if len(self.chunks) > WORDS_KEPT:
            self.encoded, self.chunks = {}, {}
        if len(self.fitting) > 2 * WORDS_KEPT:
            self.fitting = {}
        new = {p: [p] if p.isalpha() or p in self.special else self.words.findall(p) for p in set(chain.from_iterable(pieces)) if p not in self.chunks}
        words = {w for w in chain.from_iterable(new.values()) if w not in self.encoded}
        named = words & self.special.keys()
        ids = self.encode_words(words - named) | {n: [self.special[n]] for n in named}
        self.encoded |= {word: array("i", x).tobytes() for word, x in ids.items()}
        self.chunks |= {p: b"".join(map(self.encoded.__getitem__, words)) for p, words in new.items()}
        known = self.chunks.__getitem__
        return [np.frombuffer(b"".join(map(known, p)), np.int32) for p in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """Token names joined by spaces, word ends marked, as the tokenizer
        file's missing decoder makes it."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


_LOADED: dict[int, WordBpe] = {}


def _codec(spec) -> WordBpe:
    """The worker's encoder for a broadcast tokenizer file, built once."""
    key = hash(spec.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(spec.value)
    return _LOADED[key]


def tokenizer_spec(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's text, from ``folder`` or else ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def blocks(texts: list[str], most: int = _BLOCK_CHARS) -> Iterable[list[str]]:
    """Consecutive runs of texts of about ``most`` characters together, so that
    a task's memory does not depend on the batch size."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text)
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


def ids_text(ids: str | Column) -> Column:
    """Token ids as decimal numbers joined by one space."""
    return F.array_join(F.col(ids).cast("array<string>") if isinstance(ids, str) else ids.cast("array<string>"), " ")


def encode_texts(documents: DataFrame, spec: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``documents`` with a column ``ids`` of token ids in place of any column
    of that name (a missing text counts as empty and has none). One task's rows
    leave it in small batches, as in ``round_trip``."""
    shared = documents.sparkSession.sparkContext.broadcast(spec)
    kept = documents.drop(ids)
    place = kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            at = 0
            for block in blocks([t or "" for t in batch.column(place).to_pylist()]):
                found = codec.encode(block)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(block)).columns, tokens], [*batch.schema.names, ids])
                at += len(block)

    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def round_trip(documents: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and the text ``decoded`` from them for every
    document. One task's rows leave it in small batches, so its memory does not
    depend on how many or how long they are together."""
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            at = 0
            for block in blocks([t or "" for t in batch.column(1).to_pylist()]):
                ids = codec.encode(block)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [
                    batch.column(0).slice(at, len(block)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array(map(codec.decode, ids), pa.string()),
                ]
                at += len(block)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(both, "doc_id long, token_ids array<int>, decoded string")


def encode_and_decode(documents: DataFrame, spec: str) -> DataFrame:
    """Encode every whole text and decode it again: the document's id, its
    token count and digests of the ids (decimal, joined by one space) and of
    the decoded text, to compare tokenizations without storing them."""
    return round_trip(documents, spec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
