"""Text normal forms.

The normalizing UDF is shipped to executors by value (this module depends on
the standard library only), so executors need no copy of the package.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def city_normal_form(text: str | None) -> str | None:
    """Compatibility-decomposed, without combining marks, lower case, with
    outer white space removed and inner runs of white space made one space."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


def _normalize_batch(values: pd.Series) -> pd.Series:
    return values.map(city_normal_form, na_action="ignore")


city_normal = F.pandas_udf(_normalize_batch, T.StringType())
city_normal.__doc__ = """Arrow-batched ``city_normal_form``. Apply it to distinct
spellings, not to every row: the distinct set is small and the rest stays in
the JVM."""


def _compose_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


composed = F.pandas_udf(_compose_batch, T.StringType())
composed.__doc__ = """Text in composed form (NFC), in which equal letters are
equal however their accents were coded."""

cloudpickle.register_pickle_by_value(sys.modules[__name__])
