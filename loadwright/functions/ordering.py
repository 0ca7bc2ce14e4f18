"""Order keys with explicit NULL placement, and keep-the-best-row-per-key.

Spark's default NULL order (first when ascending, last when descending) is the
reverse of the convention the jobs follow, where a missing timestamp sorts
last in time order and a missing version counts as the newest. Every ordering
here spells its NULL placement out.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_first(col: Column | str) -> Column:
    """Descending with NULL counted as the greatest value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.desc_nulls_first()


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that compares like the columns ascending with NULLs last.

    Each value is preceded by its NULL flag, so the struct can be used with
    ``min``/``max`` aggregates, which lets the engine combine partial results
    before the shuffle instead of sorting whole groups.
    """
    fields = []
    for i, col in enumerate(cols):
        c = F.col(col) if isinstance(col, str) else col
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column], rank_col: str = "_rank") -> DataFrame:
    """Keep the first row of each key under ``order`` (a total order is the
    caller's job; exact repeats are interchangeable).

    Planned as a ``WindowGroupLimit`` on both sides of the shuffle, so each
    map task forwards at most one row per key: a key holding a large share of
    the rows does not overload the task that ranks it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) == 1)
              .drop(rank_col))
