"""Extract feeds: streaming reads of raw extracts under their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.sources.schemas import RAW_EXTRACTS


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file source accepts a folder or
    a glob but not a bare file. A path that is already a glob is kept."""
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def extract_stream(
    spark: SparkSession, path: str, extract: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of an extract feed (a file, a folder, or a
    glob) in arrival order, under the extract's declared schema."""
    reader = spark.readStream.schema(RAW_EXTRACTS[extract])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def event_time(wall_clock: Column) -> Column:
    """A wall-clock (time-zone-less) timestamp as the instant it names in UTC,
    the type event-time watermarks need; independent of the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wall_clock))


def wall_clock(instant: Column) -> Column:
    """Inverse of ``event_time``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())
