"""Top-N rankings.

Ties are always broken by the caller's full ordering, so results are
deterministic. Per-group top-N is a ``row_number`` filter, which Spark plans
as a ``WindowGroupLimit``: each map task keeps only its own top ``n`` per
group before the shuffle, so a group with very many candidates (a hot window
or category) never moves more than ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows overall in ``order``, numbered from 1.

    ``orderBy().limit()`` runs as a two-phase take in which every task keeps
    only ``n`` rows; numbering then touches just the ``n`` survivors.
    """
    survivors = df.orderBy(*order).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(w))
