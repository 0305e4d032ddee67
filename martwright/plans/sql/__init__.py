"""Reference SQL (DuckDB dialect) stating what queries return.

Each ``<query>.sql`` file runs over the raw extracts registered as views under
their names. A file whose first line is ``-- over: marketplace model`` reads
the shared derived tables of ``marketplace_model.sql`` (current orders, zip
prefixes, dimensions, customer history, fact lines); the loader wraps it in
those common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_MARKER = "-- over: marketplace model"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "marketplace_model")


def reference_sql(name: str) -> str:
    body = (_HERE / f"{name}.sql").read_text()
    if body.lstrip().startswith(_MARKER):
        model = (_HERE / "marketplace_model.sql").read_text()
        return f"WITH {model}\nSELECT * FROM (\n{body}\n) AS result"
    return body
