"""Exactly-once micro-batch commits into a table store, and merge-on-read
keyed tables.

``foreachBatch`` may see a batch id again after a restart (the batch ran but
the stream's own commit was lost). Every batch's outputs are committed
together with its id, and a batch whose id is already committed is skipped,
so each batch takes effect once.

Keyed tables are merge-on-read: a batch appends its rows, and readers keep the
latest row per key. Writing costs only the batch; every ``compact_every``
batches the table is rewritten resolved, which bounds the read cost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.operators.cleaning import latest_per_key
from martwright.sources.store import TableStore


class BatchCommitter:
    """Runs ``work(batch_df, batch_id)`` at most once per batch id.

    ``work`` returns ``(tables, state)``: tables to commit as
    ``{name: (mode, DataFrame)}`` and extra state to publish with them.
    ``stream`` names the stream, so that several can share a store.
    """

    def __init__(self, store: TableStore, stream: str, work: Callable[[DataFrame, int], tuple[dict, dict]]):
        self.store = store
        self.stream = stream
        self.work = work

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        done = f"{self.stream}.last_batch"
        if self.store.state().get(done, -1) >= batch_id:
            return
        tables, extra = self.work(df, batch_id)
        run_id = self.store.next_run_id()
        entries = {}
        for name, (mode, frame) in tables.items():
            paths = self.store.write_run({name: frame}, run_id)
            entries[name] = (mode, paths[name])
        self.store.commit(run_id, entries, {**extra, done: batch_id})


def resolved(store: TableStore, table: str, keys: list[str], order_col: str) -> DataFrame:
    """The latest row per key of a merge-on-read table."""
    return latest_per_key(store.read(table), keys, order_col)


def keyed_append(
    store: TableStore, table: str, rows: DataFrame, keys: list[str], order_col: str, batch_id: int, compact_every: int
) -> tuple[str, DataFrame]:
    """The (mode, rows) to commit for a batch of a merge-on-read table: an
    append, or every ``compact_every`` batches the resolved table."""
    latest = latest_per_key(rows, keys, order_col)
    if store.has(table) and compact_every and (batch_id + 1) % compact_every == 0:
        merged = latest_per_key(store.read(table).unionByName(latest), keys, order_col)
        return "replace", merged
    return "append", latest


def run_available(stream_writer) -> None:
    """Process everything available now, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_rows(df: DataFrame) -> DataFrame:
    """A micro-batch's rows, kept once: an exact repeat within a batch adds nothing."""
    return df.distinct()

