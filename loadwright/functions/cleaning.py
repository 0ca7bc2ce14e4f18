"""Cell and label cleaning expressions.

Most cleaners are native expressions (``translate``, ``regexp``), evaluated
inside generated code. Two need Python: Unicode NFKC normalisation of channel
labels (no JVM built-in exists) and the shortest round-trip decimal text of a
percentage. Both are Arrow-batched pandas UDFs, and callers apply them to as
few values as possible (distinct labels, cells that end in '%').
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

#: The Unicode White_Space code points: tab to carriage return, space, next
#: line, no-break space, ogham space mark, en quad to hair space, line
#: separator, paragraph separator, narrow no-break space, medium mathematical
#: space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000")

#: A decimal number: optional sign, digits with an optional fraction, or a
#: bare fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_label_text(value: str | None) -> str | None:
    """NFKC, drop format characters (Cf), trim white space, lower-case.

    Repeated until nothing changes: an accent may join its letter only once the
    character between them is gone. An empty result becomes None.
    """
    before, text = None, value
    while text != before:
        before = text
        text = unicodedata.normalize("NFKC", text)
        text = "".join(ch for ch in text if unicodedata.category(ch) != "Cf")
        text = text.strip(UNICODE_WHITE_SPACE).lower()
    return text or None


@pandas_udf(T.StringType())
def _clean_labels(values: pd.Series) -> pd.Series:
    return pd.Series([clean_label_text(v) if isinstance(v, str) else None
                      for v in values], dtype=object)


def clean_channel_label(col: Column) -> Column:
    """Clean label of a raw channel spelling (see ``clean_label_text``)."""
    return _clean_labels(col)


def strip_currency(col: Column, symbols: str = "$,") -> Column:
    """Delete every character of ``symbols`` (default '$' and ',')."""
    return F.translate(col, symbols, "")


def percent_number_text(col: Column) -> Column:
    """The text left after stripping '%' at both ends and surrounding spaces."""
    return F.trim(F.regexp_replace(col, r"^%+|%+$", ""))


def is_bad_percent(col: Column) -> Column:
    """True for a cell ending in '%' whose number part is not a decimal."""
    return col.endswith("%") & ~percent_number_text(col).rlike(DECIMAL_NUMBER)


def fraction_text(value: str) -> str:
    """'50%' -> '0.5': value / 100 as the shortest round-trip decimal, with
    at least one digit after the point and never an exponent."""
    number = float(value.strip("%")) / 100
    return np.format_float_positional(number, unique=True, trim="0")


@pandas_udf(T.StringType())
def _percent_fraction(values: pd.Series) -> pd.Series:
    return pd.Series([fraction_text(v) if isinstance(v, str) else None
                      for v in values], dtype=object)


def percent_to_fraction(col: Column) -> Column:
    """Cells ending in '%' become their fraction as text; others pass through.

    Callers reject non-numeric percentages first (``is_bad_percent``).
    """
    return F.when(col.endswith("%"), _percent_fraction(col)).otherwise(col)

