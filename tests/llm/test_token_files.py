"""Files of token ids give back what the tokenizer library encodes."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tokenizers

from martwright.llm import bpe, token_files
from martwright.llm.id_codes import IdCode, code_lengths
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def spec() -> str:
    return bpe.tokenizer_spec(name="byte_bpe_50k.json")


def test_chunks_encode_as_whole_texts(library, spec):
    # Made up for the test: white space of all kinds beside letters and marks.
    rnd = random.Random(1)
    odd = [*"  \n\t\x1c\x85 aé漢😀'.1", "the", "'s", " '", "<|endoftext|>", " word"]
    texts = ["".join(rnd.choices(odd, k=rnd.randrange(20))) for _ in range(5000)]
    encoder = token_files.ChunkEncoder(spec)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.width).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_codes_are_the_best_of_their_length_and_decode():
    rnd = np.random.default_rng(1)
    assert code_lengths(np.array([1, 1, 2, 4, 0])).tolist() == [3, 3, 2, 1, 0]
    assert code_lengths(np.array([1, 1, 2, 4, 8]), 3).tolist() == [3, 3, 3, 3, 1]
    for values, number in [(1, 1), (1, 300), (2, 128), (3, 129), (40_000, 200_000)]:
        ids = (rnd.pareto(1, number) * 5).astype(int) % values
        lengths = code_lengths(np.bincount(ids, minlength=values + 3))
        code = IdCode(lengths)
        assert (code.unpack(*code.pack(ids), number) == ids).all()
        assert lengths.max() <= 18


def test_files_give_back_every_document(spark, library, spec, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 5_000)
    documents = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text", "n_chars")
    extra = [(None, "no id", 1), (-1, None, 2), (-2, "", 3), (5, "again", 4), (5, "again", 4), (10**12, "very long " * 50_000, 5)]
    documents = documents.union(spark.createDataFrame(extra, documents.schema)).withColumnRenamed("n_chars", "start")
    files = token_files.write_token_files(documents, scratch, spec, most_ids=60_000)
    found = token_files.read_token_files(files, token_ids=True).orderBy("start").collect()
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, (r.text or "").encode()))
    assert files.count() > 3 and len(found) == len(rows)
    start = 0
    for row, read in zip(rows, found):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert (read.doc_id, read.start, read.n_tokens, read.token_ids) == (row.doc_id, start, len(ids), ids)
        assert read.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents_make_no_files(spark, spec, scratch):
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch, spec)
    assert files.isEmpty() and token_files.read_token_files(files).isEmpty()


def test_a_cut_off_file_is_refused(spark, spec, scratch):
    files = token_files.write_token_files(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), scratch, spec)
    path = files.first().file
    with open(path, "rb") as file:
        data = file.read()
    with open(f"{scratch}/cut.ids", "wb") as file:
        file.write(data[:-3])
    with pytest.raises(ValueError):
        list(token_files.documents_of(f"{scratch}/cut.ids"))
