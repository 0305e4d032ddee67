"""Loading raw CSV files as typed tables."""

from __future__ import annotations

import pytest

from martwright.plans import source_db
from martwright.sources.extracts import read_csv
from martwright.sources.schemas import RAW_EXTRACTS
from martwright.sources.store import TableExists, TableStore
from tests.conftest import data_dir

REVIEWS = RAW_EXTRACTS["order_reviews"]


def _written(path: str, header: list[str], rows: list[tuple]) -> str:
    """Texts quoted, NULL as an empty field."""
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(",".join(map(field, row)) + "\n" for row in [header, *rows]))
    return path


def test_awkward_texts_survive(spark, scratch):
    # Made up for the test.
    texts = ["", None, " padded ", 'say "x"', '""', '"', "a,b", "line\nfeed", "return\r\nfeed", "\r", "\n", "back\\slash\\", "\\", "\\n", "ação 😀", "NULL", "\t"]
    rows = [(f"r{i}", "o", 5, text, text, None, None) for i, text in enumerate(texts)]
    path = _written(f"{scratch}/reviews.csv", REVIEWS.fieldNames(), rows)
    found = {r.review_id: (r.review_comment_title, r.review_comment_message) for r in read_csv(spark, path, REVIEWS).collect()}
    assert found == {f"r{i}": (text, text) for i, text in enumerate(texts)}


@pytest.mark.parametrize("change", ["order", "name", "short row", "bad number"])
def test_files_that_do_not_fit_fail(spark, scratch, change):
    header, row = RAW_EXTRACTS["sellers"].fieldNames(), ("s1", 1037, "paulo", "SP")
    if change == "order":
        header = [*header[:2], header[3], header[2]]
    elif change == "name":
        header = [*header[:3], "state"]
    row = row[:3] if change == "short row" else ("s1", "x1", "paulo", "SP") if change == "bad number" else row
    path = _written(f"{scratch}/sellers.csv", header, [row])
    with pytest.raises(Exception, match="(?i)header|malformed"):
        read_csv(spark, path, RAW_EXTRACTS["sellers"]).collect()


def test_tables_are_created_once(spark, scratch):
    for name in source_db.CSV_EXTRACTS:
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(3)
        _written(f"{scratch}/{name}.csv", table.columns, [tuple(v if isinstance(v, (str, int, float, type(None))) else v.isoformat() for v in r) for r in table.collect()])
    store = f"{scratch}/store"
    profile = source_db.load_csv_extracts(spark, scratch, store).collect()
    assert len(profile) == sum(len(RAW_EXTRACTS[t]) for t in source_db.CSV_EXTRACTS) and {r.row_count for r in profile} == {3}
    before = TableStore(spark, store).manifest()
    with pytest.raises(TableExists):
        source_db.load_csv_extracts(spark, scratch, store)
    assert TableStore(spark, store).manifest() == before
