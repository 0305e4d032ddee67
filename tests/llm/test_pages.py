"""Page text and web archives: hand-made pages and exact round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib

from martwright.llm import page_text as pt
from martwright.llm import web_archives as wa
from martwright.llm.labelled_pages import labelled_pages
from tests.conftest import data_dir

# A page made up for the test, with unclosed and cut-off tags.
PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1><p>Welcome.</header><nav><ul><li><a href="/">Home</a><li>Shop</ul></nav>
<div id="cookie-banner">We use cookies.</div><div class="layout"><div class="article-content"><h1>A  title</h1>
<p>One &amp; two &lt;three&gt;<br>and <b>four</b>.<p>Five&nbsp;&eacute;.<div class="advertisement">Buy now</div><form><label>Mail</label></form>
<p>Six.</div><aside><p>Aside.</aside><section id="comments"><h2>Comments</h2><p>Nice one.</section></div><footer>&copy; x</footer></bod"""


def test_main_text_of_a_hand_made_page(spark):
    df = spark.createDataFrame([(1, "u", PAGE, 9), (2, None, None, 9), (3, "u", "", 9), (4, "u", "plain text", 9)], "page_id long, url string, html string, text int")
    rows = {r.page_id: r for r in pt.page_texts(df).collect()}
    assert rows[1].text == "A title\nOne & two <three> and four.\nFive é.\nSix."
    assert rows[1].n_chars == len(rows[1].text) and rows[2].text == rows[3].text == ""
    assert pt.page_texts(df.limit(0), pt.BlockModel({}, ((0.0, 0.0), (0.0, 0.0)))).count() == 0


def test_formulas_are_part_of_the_text():
    formula = (
        '<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>'
        '<annotation encoding="application/x-tex">E = m c^2</annotation><annotation-xml><p>E is</p></annotation-xml></semantics></math>'
    )
    assert [b.text for b in pt.blocks(f"<p>So {formula} holds.</p><p>Next.</p>")] == ["So E=mc2 holds.", "Next."]


def test_labels_of_held_out_pages():
    pages = labelled_pages(600)
    model = pt.fit_block_model(pages[:400])
    right = [label == (b.text in main) for html, main in pages[400:] for b, label in zip(pt.blocks(html), model.labels(pt.blocks(html)))]
    assert sum(right) / len(right) > 0.97


def test_decoding_finds_the_best_labels():
    model = pt.BlockModel({"always": -0.2, "in p": 1.17, "in nav": -0.93}, ((0.4, -0.3), (-0.5, 0.6)))
    page = [pt.Block("x" * n, frozenset({f"in {tag}"}), 0.0) for n, tag in enumerate(("p", "nav", "nav", "p", "b", "p", "nav"), 1)]
    scores = model.scores(page, {})

    def worth(labels):
        moves = sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))
        return moves + sum(s for s, label in zip(scores, labels) if label)

    every = [[bool(n >> i & 1) for i in range(len(page))] for n in range(1 << len(page))]
    assert model.labels(page) == max(every, key=worth) and model.labels([]) == []


def test_archives_give_back_every_page(spark, scratch):
    long = "é" * 300
    rows = [(5, "http://a/ b", long), (3, None, long), (9, "u", long), (4, "u", "short"), (1, "u", "short"), (7, "u", None), (8, "u", "x" * 3_000_000), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = wa.write_archives(wa.with_revisits(pages), f"file:{scratch}/archives", most_bytes=500)
    assert archives.agg({"n_records": "sum"}).first()[0] == len(rows) and archives.count() > 1
    found = {r.page_id: r for r in wa.read_archives(archives, payloads=True).collect()}
    assert len(found) == len(rows) and all(r.intact for r in found.values())
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload


def test_each_record_is_a_gzip_member_and_damage_shows():
    packed = [wa.record(n, "u", b"<p>%d</p>" % n, hashlib.sha256(b"<p>%d</p>" % n).hexdigest(), None, "2024-01-01T00:00:00Z") for n in range(3)]
    assert all(gzip.decompress(p).startswith(b"WARC/1.1\r\n") for p in packed)
    assert [r[0] for r in wa.records(io.BytesIO(b"".join(packed)))] == [0, 1, 2]
    text = gzip.decompress(packed[1]).replace(b"<p>1", b"<p>2")
    changed = zlib.compressobj(wbits=31)
    rows = list(wa.records(io.BytesIO(packed[0] + changed.compress(text) + changed.flush() + packed[2][:-20])))
    assert [r[6] for r in rows] == [True, False, False]


def test_archives_of_the_test_pages(spark, scratch):
    pages = spark.read.parquet(data_dir("sf0.001") + "/pages.parquet")
    found = wa.archive_pages(pages, scratch)
    assert found.count() == pages.count() and found.where("NOT intact").count() == 0


def test_archives_of_other_writers_are_intact():
    def member(kind: str, content_type: str, block: bytes, **fields: str) -> bytes:
        head = [f"WARC/1.0\r\nWARC-Type: {kind}", f"Content-Type: {content_type}", f"Content-Length: {len(block)}", *[f"WARC-{k.replace('_', '-')}: {v}" for k, v in fields.items()]]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    base32 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    http, html = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", b"<p>made up</p>"
    info = member("warcinfo", "application/warc-fields", b"software: made up\r\n", Record_ID="<urn:uuid:1>")
    page = {"Record_ID": "<urn:uuid:2>", "Target_URI": "http://h/", "Block_Digest": base32(http + html)}
    good = member("response", "application/http; msgtype=response", http + html, Payload_Digest=base32(html), **page)
    bad = member("response", "application/http; msgtype=response", http + html, Payload_Digest=base32(b"other"), **page)
    columns = [c.split()[0] for c in wa.RECORDS.split(", ")]
    rows = [dict(zip(columns, r, strict=True)) for r in wa.records(io.BytesIO(info + good + bad), keep=True)]
    assert [(r["record_type"], r["record_id"], r["intact"]) for r in rows] == [("warcinfo", "urn:uuid:1", True), ("response", "urn:uuid:2", True), ("response", "urn:uuid:2", False)]
    assert rows[0]["payload"] == b"software: made up\r\n" and rows[1]["payload"] == html
    assert rows[1]["payload_digest"] == hashlib.sha256(html).hexdigest() and rows[1]["page_id"] is None
