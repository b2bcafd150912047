"""Text normalisation helpers.

Unicode NFC normalisation is the one step Spark has no built-in function
for; it runs as an Arrow-batched pandas UDF over whole columns. The rest of
each key (case, white space) is built from native expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return values.map(
        lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def name_key(c: str | Column) -> Column:
    """Grouping key of a name: NFC form, lower-cased, surrounding white space
    removed and inner runs of white space collapsed to one space."""
    value = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(nfc(value), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))
