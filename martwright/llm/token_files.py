"""Files of token ids for training runs.

Documents are put in order of doc_id, encoded, and their ids, each document's
followed by an end id, are written to files under one canonical Huffman code
made from the counts of all ids. A file holds::

    magic, blocks of coded ids, index (three Arrow streams), their sizes, magic

The index lists the documents (doc_id, number of ids), the blocks (place, number
of ids, checkpoints) and the code lengths, so a reader can start at any block
and needs nothing else. Each file knows how many ids precede its first one.

Tasks write files under names of their own and report them; only reported files
count. What a lost or repeated task has left behind is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.bpe import blocks
from martwright.llm.id_codes import IdCode, code_lengths
from martwright.operators.keys import materialize
from martwright.session import new_scratch_path

CHUNKS_KEPT, CHUNK_CHARS_KEPT = 600_000, 12_000_000
"""Encoded chunks that a worker keeps, and their characters together; beyond
either the store starts afresh."""

BLOCK_IDS = 1 << 18
_MAGIC = b"TOKENS01"
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
_BLOCKS = pa.schema([("place", pa.int64()), ("bytes", pa.int64()), ("n_ids", pa.int64()), ("checkpoints", pa.list_(pa.uint32()))])
_CODE = pa.schema([("length", pa.uint8())])


class ChunkEncoder:
    """The tokenizers library with a memory of chunks. A byte-level vocabulary
    never joins characters across a space that other text follows, so a text
    can be cut there and each distinct chunk encoded once."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.width = np.min_scalar_type(max(self.library.get_vocab().values()))
        # Python's white space includes all of the library's.
        self.seam, self.open_end = re.compile(r" (?=\S)"), re.compile(r" (?:\s|$)")
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.width).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as numbers of type ``width``."""
        if len(self.known) > CHUNKS_KEPT or self.held > CHUNK_CHARS_KEPT:
            self.known, self.held = {}, 0
        whole = [any(s in t for s in self.special) for t in texts]
        cut = [[] if w else self.seam.split(t) if self.open_end.search(t) else t.split(" ") for t, w in zip(texts, whole)]
        new = list(set(chain.from_iterable(c[1:] for c in cut)).difference(self.known))
        self.known.update(zip(new, self._ids([" " + c for c in new])))
        self.held += sum(map(len, new))
        # What opens a text has no space before it.
        first = self._ids([t if w else c[0] for t, c, w in zip(texts, cut, whole)])
        return [a + b"".join(map(self.known.__getitem__, c[1:])) for a, c in zip(first, cut)]


_LOADED: dict[int, ChunkEncoder] = {}


def _encoder(spec: str) -> ChunkEncoder:
    key = hash(spec)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ChunkEncoder(spec)
    return _LOADED[key]


def encoded_in_order(documents: DataFrame, spec: str, end_id: int = 0) -> DataFrame:
    """Every document's ids in ascending order of doc_id: ``part`` and ``place``
    (the ids before it in its part) order them, parts in order of their number."""
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = _encoder(shared.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.width).tobytes()
        for batch in batches:
            at = 0
            for block in blocks([t or "" for t in batch.column(1).to_pylist()]):
                ids = [found + end for found in encoder.encode(block)]
                sizes = np.array(list(map(len, ids)), np.int64) // encoder.width.itemsize
                ends = place + np.cumsum(sizes)
                columns = [pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - sizes), batch.column(0).slice(at, len(ids)), pa.array(sizes), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "place", "doc_id", "n_tokens", "ids"])
                at, place = at + len(ids), int(ends[-1])

    rows = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return rows.mapInArrow(encode, "part int, place long, doc_id long, n_tokens long, ids binary")


def id_counts(encoded: DataFrame, width: np.dtype) -> np.ndarray:
    """How often each id occurs in all documents. The result has one number for
    each id of the vocabulary, however many documents there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"].to_numpy(int)] = rows["n"].to_numpy(int)
    return counts


class _FileWriter:
    """One file while it is written, a block at a time."""

    def __init__(self, stream, code: IdCode, start: int):
        self.stream, self.code, self.start = stream, code, start
        self.written, self.waiting, self.n_waiting, self.n_ids = stream.write(_MAGIC), [], 0, 0
        self.documents, self.blocks = [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids = np.concatenate(self.waiting or [np.empty(0, np.uint16)])
        stop = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, stop, BLOCK_IDS):
            block = ids[at : min(at + BLOCK_IDS, stop)]
            data, checkpoints = self.code.pack(block)
            self.blocks.append((self.written, len(data), len(block), checkpoints))
            self.written += self.stream.write(data)
        self.waiting, self.n_waiting = [ids[stop:].copy()], len(ids) - stop

    def close(self) -> tuple[int, int, int]:
        """Write the index. Returns the file's start, documents and ids."""
        self._write(last=True)
        tables = [
            (_DOCUMENTS, list(zip(*self.documents)) or [[], []]),
            (_BLOCKS, list(zip(*self.blocks)) or [[], [], [], []]),
            (_CODE, [self.code.lengths.astype(np.uint8)]),
        ]
        sizes = []
        for schema, columns in tables:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, schema) as stream:
                stream.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema))
            sizes.append(self.stream.write(sink.getvalue()))
        self.stream.write(struct.pack("<4Q", self.start, *sizes) + _MAGIC)
        self.stream.close()
        return self.start, len(self.documents), self.n_ids


def _file(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def write_token_files(documents: DataFrame, folder: str, spec: str, end_id: int = 0, most_ids: int = 1 << 27, most_documents: int = 1 << 20) -> DataFrame:
    """Write the ids of all ``documents`` (``doc_id``, ``text``) to files in
    ``folder``, which all executors must reach. Returns the files: ``file``,
    ``start`` (ids in all files before it), ``n_documents``, ``n_ids``.

    A missing text counts as empty and has the end id only; rows that share a
    doc_id follow one another in order of their texts; a missing doc_id comes
    first. Very long texts fill several blocks, and other columns are left out.
    Without documents there are no files.
    """
    # Written once, since counting and coding both read it.
    staged = new_scratch_path(documents.sparkSession, "token-ids")
    encoded_in_order(documents, spec, end_id).write.option("compression", "zstd").parquet(staged)
    encoded = documents.sparkSession.read.parquet(staged)
    width = ChunkEncoder(spec).width
    # One number for each part: bounded by the number of partitions.
    sizes = dict(encoded.groupBy("part").agg(F.max(F.col("place") + F.col("n_tokens"))).collect())
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part], total = total, total + sizes[part]
    lengths = code_lengths(id_counts(encoded, width))
    shared = documents.sparkSession.sparkContext.broadcast((lengths, starts))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file(folder)
        system.create_dir(root, recursive=True)
        lengths, starts = shared.value
        code, file, name, written = IdCode(lengths), None, "", []
        for batch in batches:
            for part, place, doc_id, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                start = starts[part] + place
                # A task can hold several stretches of a part, each in order.
                if file and (start != file.start + file.n_ids or file.n_ids >= most_ids or len(file.documents) >= most_documents):
                    written.append((name, *file.close()))
                    file = None
                if file is None:
                    name = f"{folder}/tokens-{uuid.uuid4().hex}.ids"
                    file = _FileWriter(system.open_output_stream(_file(name)[1], compression=None), code, start)
                file.add(doc_id, np.frombuffer(ids.as_buffer(), width))
        if file:
            written.append((name, *file.close()))
        columns = list(zip(*written)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["file", "start", "n_documents", "n_ids"])

    rows = encoded.select("part", "place", "doc_id", "ids")
    return materialize(rows.mapInArrow(write, "file string, start long, n_documents long, n_ids long"), "token-files")


def documents_of(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a file: its doc_id, the ids before it in all files, and
    its own ids, the end id included. One block is in memory at a time, and what
    the current document has so far."""
    system, name = _file(path)
    with system.open_input_file(name) as file:
        trailer = 32 + len(_MAGIC)
        end = file.size() - trailer
        file.seek(end)
        start, *sizes = struct.unpack("<4Q", file.read(32))
        if file.read(len(_MAGIC)) != _MAGIC:
            raise ValueError(f"{path} is no complete file of token ids")
        file.seek(end - sum(sizes))
        documents, parts, code = (pa.ipc.open_stream(file.read(size)).read_all() for size in sizes)
        code = IdCode(code["length"].to_numpy())
        stored = zip(*(parts[c].to_pylist() for c in ("place", "bytes", "n_ids")), parts["checkpoints"])
        left = np.empty(0, np.uint32)
        for doc_id, size in zip(documents["doc_id"].to_pylist(), documents["n_tokens"].to_pylist()):
            pieces, held = [left], len(left)
            while held < size:
                place, n_bytes, n_ids, checkpoints = next(stored)
                file.seek(place)
                pieces.append(code.unpack(file.read(n_bytes), checkpoints.values.to_numpy(), n_ids))
                held += n_ids
            ids = np.concatenate(pieces) if len(pieces) > 1 else left
            left = ids[size:]
            yield doc_id, start, ids[:size]
            start += size


def read_token_files(files: DataFrame, token_ids: bool = False) -> DataFrame:
    """The documents in ``files`` (column ``file``): ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers) and, on request, ``token_ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for doc_id, start, ids in documents_of(path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), *([ids.astype(np.int32)] if token_ids else [])))
                    held += 10 + (len(ids) if token_ids else 0)
                    if held > 1 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        arrays = [pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(c, pa.list_(pa.int32())) for c in columns[4:]]
        return pa.RecordBatch.from_arrays(arrays, names[: len(arrays)])

    names = ["doc_id", "start", "n_tokens", "ids_crc32", "token_ids"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", token_ids array<int>" if token_ids else "")
    # One task per file.
    spread = files.select("file").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, schema)
