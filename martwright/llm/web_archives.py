"""Write web pages to WARC archives and read them back.

Each record is a gzip member of its own, so an archive can be read from any
record on. The reader goes through an archive once: it unpacks piece by piece,
finds the end of a record by its content length and checks its digests on the
way, so memory depends neither on the archive's nor on a record's size unless
payloads are asked for.

Tasks write archives under names of their own and report them; only reported
archives count. What a lost or repeated task has left behind is never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.keys import materialize

_LINE = b"\r\n"
_READ = 1 << 20
ARCHIVES = "archive string, n_records long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, intact boolean, record_id string, refers_to_id string, payload binary"
)


def _file(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response with its payload, or a
    revisit that names the record holding an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {re.sub(r'\s', '', url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(level=6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + 2 * _LINE + block + 2 * _LINE) + packer.flush()


def write_archives(pages: DataFrame, folder: str, most_bytes: int = 1 << 28) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``payload`` string,
    ``payload_digest``, ``refers_to``) to archives of about ``most_bytes`` at
    most in ``folder``, which all executors must reach. Returns the archives
    written, with their number of records."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = _file(folder)
        system.create_dir(root, recursive=True)
        sink, name, held, count = None, "", 0, 0
        for batch in batches:
            for page_id, url, payload, digest, refers_to in batch.itertuples(index=False):
                packed = record(
                    None if pd.isna(page_id) else int(page_id), url, payload.encode("utf-8"), digest, None if pd.isna(refers_to) else int(refers_to), date
                )
                if sink is None:
                    name, held, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = system.open_output_stream(f"{root}/{name}", compression=None)
                sink.write(packed)
                held, count = held + len(packed), count + 1
                if held >= most_bytes:
                    sink.close()
                    sink = None
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"], "n_records": [count]})
        if sink is not None:
            sink.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "n_records": [count]})

    rows = pages.select("page_id", "url", "payload", "payload_digest", "refers_to")
    return materialize(rows.mapInPandas(write, ARCHIVES), "archives")


class _Stated:
    """A digest that a record states, hexadecimal or in Base32. One that is
    missing or of an unknown kind agrees with anything."""

    def __init__(self, text: str):
        kind, _, self.value = text.partition(":")
        kind = kind.lower().replace("-", "")
        self.hash = hashlib.new(kind) if kind in ("md5", "sha1", "sha256", "sha512") else None

    def update(self, data: bytes) -> None:
        if self.hash:
            self.hash.update(data)

    def agrees(self) -> bool:
        if self.hash is None:
            return True
        return self.value.lower() == self.hash.hexdigest() or self.value.upper().rstrip("=") == base64.b32encode(self.hash.digest()).decode().rstrip("=")


class _Record:
    """A record while it is read: header, then block by content length. What
    follows the HTTP header is the payload, or the whole block if it is not HTTP."""

    def __init__(self, keep: bool):
        self.head, self.fields, self.left = b"", None, 0
        self.http, self.block, self.stated, self.digest = b"", _Stated(""), _Stated(""), hashlib.sha256()
        self.in_payload, self.size, self.payload = False, 0, bytearray() if keep else None

    def feed(self, data: bytes) -> None:
        if self.fields is None:
            self.head += data
            end = self.head.find(2 * _LINE)
            if end < 0:
                return
            lines = self.head[:end].decode("utf-8").split("\r\n")[1:]
            self.fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            self.left = int(self.fields["content-length"])
            self.in_payload = not self.fields.get("content-type", "").lower().startswith("application/http")
            self.block, self.stated = (_Stated(self.fields.get(f"warc-{part}-digest", "")) for part in ("block", "payload"))
            data, self.head = self.head[end + 4 :], b""
        data = data[: self.left]
        self.left -= len(data)
        self.block.update(data)
        if not self.in_payload:
            self.http += data
            end = self.http.find(2 * _LINE)
            if end < 0:
                return
            data, self.http, self.in_payload = self.http[end + 4 :], self.http[:end], True
        self.digest.update(data)
        self.stated.update(data)
        self.size += len(data)
        if self.payload is not None:
            self.payload += data

    def row(self) -> tuple:
        f = self.fields or {}
        number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)>", f.get(name, ""))) else None
        revisit = f.get("warc-type") == "revisit"
        length = re.search(rb"(?i)content-length: *(\d+)", self.http)
        size = int(length[1]) if revisit and length else self.size
        digest = f.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else self.digest.hexdigest()
        intact = self.fields is not None and self.left == 0 and self.block.agrees() and (revisit or self.stated.agrees())
        name = lambda field: f[field].strip("<>") if field in f else None
        payload = None if revisit or self.payload is None else bytes(self.payload)
        return (
            number("warc-record-id"), f.get("warc-target-uri"), f.get("warc-type"), number("warc-refers-to"), size, digest, intact,
            name("warc-record-id"), name("warc-refers-to"), payload,
        )


def records(stream, keep: bool = False) -> Iterator[tuple]:
    """The records of an open archive, in the order of ``RECORDS``. An archive
    cut off within a record ends with that record, not intact."""
    unpack, current = zlib.decompressobj(wbits=31), None
    data = stream.read(_READ)
    while data:
        current = current or _Record(keep)
        current.feed(unpack.decompress(data, _READ))
        if unpack.eof:
            yield current.row()
            data, current, unpack = unpack.unused_data, None, zlib.decompressobj(wbits=31)
        else:
            data = unpack.unconsumed_tail
        data = data or stream.read(_READ)
    if current is not None:
        row = current.row()
        yield (*row[:6], False, *row[7:-1], None)


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of ``archives`` (column ``archive``), see ``RECORDS``.

    Archives of other writers can be read too: ``page_id`` and ``refers_to`` are
    missing there, ``record_id`` and ``refers_to_id`` always name the records.
    ``payload_digest`` is the payload's SHA-256; for a revisit it and
    ``payload_bytes`` are as stated for the payload it stands for. ``payload``
    is filled on request."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path in batch["archive"]:
                system, name = _file(path)
                rows, held = [], 0
                with system.open_input_stream(name, compression=None) as stream:
                    for row in records(stream, payloads):
                        rows.append(row)
                        held += 200 + len(row[-1] or b"")
                        if held > 1 << 24:
                            yield _frame(rows, columns)
                            rows, held = [], 0
                if rows:
                    yield _frame(rows, columns)

    # One task per archive.
    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return spread.mapInPandas(read, RECORDS)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages as ``write_archives`` takes them. Of pages with equal payloads of
    at least ``least_bytes`` the one with the smallest ``page_id`` holds the
    payload and the others refer to it. A missing html is an empty payload."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "payload_digest")
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").drop("last")
    # Written first, so that Spark knows its size when it picks the join.
    revisits = materialize(large.join(first, "payload_digest").where("page_id > refers_to").distinct(), "revisits")
    return rows.join(revisits, ["page_id", "payload_digest"], "left")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all ``pages`` in ``folder`` and list what the archives hold when
    read back: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` (response or revisit), ``refers_to`` and ``intact``."""
    written = write_archives(with_revisits(pages), folder)
    return read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
