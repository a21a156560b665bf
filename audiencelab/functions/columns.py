"""Generic row reshaping: glue columns into one key, pack columns into a bag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def concat_columns(cols: Sequence[str | Column]) -> Column:
    """The columns' text glued with no separator; null if any is null."""
    return F.concat(*[F.col(c) if isinstance(c, str) else c for c in cols])


def columns_to_rows(df: DataFrame, keep: Sequence[str], cols: Sequence[str], position: str = "position", value: str = "value") -> DataFrame:
    """One row per input row and listed column, ``(*keep, position, value)``; nulls kept.

    The columns are packed into an array (cast to text) and flattened with
    their 0-based position, in the order given.
    """
    packed = F.array(*[F.col(c).cast("string") for c in cols])
    return df.select(*keep, F.posexplode(packed).alias(position, value))
