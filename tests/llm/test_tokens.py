"""Encoding and counting against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import sentencepiece
import tokenizers

from martwright.llm import bpe, piece_counts
from tests.conftest import data_dir

# Made up for the test: capitals that change length or form, joined accents,
# control characters, other scripts and the names of special tokens.
ODD = [
    *"aAbBéÉ Σσς'\x1c\x85\n\t½²१,.!<|>漢😀İẞǄﬁ",
    "é",
    "<|endoftext|>",
    "'S",
    "'re",
    "123",
    "​",
]


def _odd_texts(number: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices(ODD, k=rnd.randrange(30))) for _ in range(number)]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_odd_texts_encode_and_decode_as_in_the_library(library):
    codec = bpe.WordBpe(bpe.tokenizer_spec())
    texts = _odd_texts(4000, 1)
    for text, ids in zip(texts, codec.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected, text
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_documents_encode_as_in_the_library(spark, library):
    documents = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 50_000)], documents.schema)
    rows = {r.doc_id: r for r in bpe.encode_and_decode(documents.union(extra), bpe.tokenizer_spec()).collect()}
    sha = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
    for row in documents.union(extra).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        found = rows[row.doc_id]
        assert found.n_tokens == len(ids)
        assert found.ids_sha256 == sha(" ".join(map(str, ids)))
        assert found.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_encoding_keeps_other_columns_and_replaces_its_own(spark):
    df = spark.createDataFrame([("the cat", 5, "x"), (None, None, None)], "text string, token_ids int, word string")
    rows = bpe.encode_texts(df, bpe.tokenizer_spec()).collect()
    assert rows[0].word == "x" and len(rows[0].token_ids) == 2
    assert rows[1].token_ids == []


@pytest.fixture(scope="module")
def unigram_model() -> bytes:
    """The vocabulary file with its kind set to unigram, and the scores of its
    unused runs of spaces brought near the others, so that the library's
    single-precision sums stay exact."""
    model = piece_counts.piece_model().replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000.0))
    kind = model.rindex(b"\x12\x06tok_v0\x18\x02") + 9
    return model[:kind] + b"\x01" + model[kind + 1 :]


def test_counts_equal_the_library_on_odd_texts(unigram_model):
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=unigram_model), piece_counts.PieceCounter(unigram_model)
    rnd = random.Random(2)
    words = ["".join(rnd.choices("etaoinshrdlu", k=rnd.randrange(1, 15))) for _ in range(3000)]
    texts = words + _odd_texts(2000, 3) + ["", " ", "  a  b ", "\n\n"]
    assert counter.count(texts) == [len(library.encode(t)) for t in texts]


def test_document_counts_equal_the_library(spark, unigram_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=unigram_model)
    documents = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    found = {r.doc_id: r.n_tokens for r in piece_counts.count_pieces(documents, unigram_model).collect()}
    assert found == {i: len(library.encode(t)) for i, t in texts.items()}
