"""Text normalisation for names typed by people (cities, comments)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def strip_marks_text(text: str | None) -> str | None:
    """NFD decomposition with combining marks removed: ``'São'`` -> ``'Sao'``."""
    if text is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))


@pandas_udf(T.StringType())
def strip_marks(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`strip_marks_text` (Spark has no Unicode normalisation)."""
    return texts.map(strip_marks_text)


def normalize_name(col: Column) -> Column:
    """Accents removed, lower case, trimmed, inner white space collapsed to one space.

    Idempotent, and values that differ only in case, accents or spacing meet.
    Only the accent removal runs in Python; callers apply it to distinct values.
    """
    return F.trim(F.regexp_replace(F.lower(strip_marks(col)), r"(?U)\s+", " "))


def letter_terms(col: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, in order, as an array."""
    return F.regexp_extract_all(F.lower(col), F.lit(r"\p{L}+"), 0)
