"""Text folding for place names.

Spark has no Unicode normalisation function, so folding runs as an
Arrow-batched pandas UDF.  Callers apply it to pre-aggregated distinct
texts (a few thousand place names), never to raw rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = re.compile(r"\s+")


def fold_text(value: str | None) -> str | None:
    """Compatibility decomposition, combining marks removed, lower case, trimmed,
    inner runs of blanks collapsed to one."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _BLANKS.sub(" ", stripped.lower().strip())


def _fold_series(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


def fold_column(col: str | Column) -> Column:
    """Fold a text column (see ``fold_text``)."""
    udf = F.pandas_udf(_fold_series, "string")
    return udf(F.col(col) if isinstance(col, str) else col)
