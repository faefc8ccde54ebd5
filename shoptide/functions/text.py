"""Text normalisation and keyword token patterns.

Keywords are taken from NFKC-normalised, lower-cased text as maximal runs of
Han characters and maximal runs of other letters and digits.  Spark has no
NFKC function, so normalisation is a vectorised pandas UDF (Arrow batches);
the token split itself is a JVM regular expression.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Java regex: a run of Han characters, or a run of other letters and digits.
TOKEN_PATTERN = r"(\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+)"
HAN_RUN_PATTERN = r"^\p{IsHan}+$"


def _make_nfkc_lower():
    # Built inside a function so the UDF ships by value and workers need no
    # copy of this package on their path.
    import unicodedata

    def normalise(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: unicodedata.normalize("NFKC", s).lower(), na_action="ignore")

    return pandas_udf(normalise, StringType())


# NFKC normalisation followed by Unicode lower-casing, in Arrow batches.
nfkc_lower = _make_nfkc_lower()


def tokens(text: Column) -> Column:
    """Array of keyword tokens of a text (empty for null or empty text)."""
    norm = nfkc_lower(text)
    return F.coalesce(F.regexp_extract_all(norm, F.lit(TOKEN_PATTERN), 1), F.array().cast("array<string>"))
