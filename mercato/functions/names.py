"""Unicode forms of text, which SQL has no functions for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def composed(text: Column) -> Column:
    """The text after canonical composition, so that an accented letter is one character."""
    @F.pandas_udf("string")
    def run(values: pd.Series) -> pd.Series:
        return values.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    return run(text)


def without_accents(text: Column) -> Column:
    """The text with its case folded and without combining marks, to compare names by."""
    def bare(text: str) -> str:
        folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
        return "".join(c for c in folded if unicodedata.category(c)[0] != "M")

    @F.pandas_udf("string")
    def run(values: pd.Series) -> pd.Series:
        return values.map(bare, na_action="ignore")

    return run(text)
