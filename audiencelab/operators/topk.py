"""Top-N per group.

``row_number() <= n`` over a window lets Spark insert a partial group limit
before the shuffle (``WindowGroupLimit``), so each map task ships at most ``n``
rows per group and a large group never reaches one reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``; ``rank`` runs 1..n.

    ``order`` must be a total order within a group for the result to be stable.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
