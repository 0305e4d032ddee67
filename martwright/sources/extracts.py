"""Readers for raw extracts that enforce the declared schemas."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.sources.schemas import RAW_EXTRACTS


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared column names and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give rows the declared names, order and types of a table.

    Columns are selected by name and cast to the declared type; a missing
    column is an error. Use this on query results headed for a table, not on
    raw input (raw input must already match, see ``read_extract``).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless names, order and types agree."""
    if _shape(actual) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored columns {_shape(actual)} differ from declared {_shape(declared)}"
        )


def read_parquet_enforced(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet under a declared schema, failing on any difference.

    The stored schema comes from the file footers (no data is scanned); the
    data is then read with the declared schema so that column pruning and
    filter pushdown work as usual.
    """
    stored = spark.read.parquet(path)
    check_schema(stored.schema, schema, what)
    files = stored.inputFiles()
    if len(files) > 1:
        # Spark takes the schema from one file and would fill what others lack.
        with ThreadPoolExecutor(16) as pool:
            for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
                check_schema(found, schema, f"{what} ({file})")
    return spark.read.schema(schema).parquet(path)


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw extract, stored as ``<data_dir>/<name>.parquet``, under its declared schema."""
    return read_parquet_enforced(spark, extract_path(data_dir, name), RAW_EXTRACTS[name], name)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load raw CSV files (UTF-8, a header line each) as a typed table.

    Quoted fields may hold commas, doubled quotes, backslashes and line breaks
    of any kind, and keep them. An empty field is NULL, a quoted one an empty
    text. A header with other names or another order and a row that does not
    fit fail the read.
    """
    # Spark tells the two kinds of empty field apart only by what stands for
    # them, so a quoted one is read as a mark that no text can hold by chance.
    mark = uuid.uuid4().hex
    rows = (
        spark.read.schema(schema)
        .options(header=True, quote='"', escape='"', multiLine=True, lineSep="\n", mode="FAILFAST", enforceSchema=False, emptyValue=mark)
        .csv(path)
    )
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == mark, "").otherwise(F.col(c)) for c in texts})
