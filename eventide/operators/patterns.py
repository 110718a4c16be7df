"""Event patterns over ordered per-key sequences.

Each pattern is expressed with neighbours and segment numbers from
``eventide.operators.ordered`` rather than an automaton, so it runs as joins
and aggregations that stay parallel when one key holds most of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered
from eventide.operators.sequences import segment_by_marker


def pair_or_timeout(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
                    time_col: str, is_first: Column, is_second: Column, within: int,
                    carry: Sequence[str]) -> DataFrame:
    """For each row where ``is_first`` holds, judge the key's very next row.

    ``status`` is 'match' when the next row comes less than ``within`` (in
    ``time_col`` units) later and satisfies ``is_second``; 'timeout' when
    there is no next row or it comes ``within`` or more later; otherwise the
    row is dropped. ``next`` holds the ``carry`` columns of the next row.
    """
    flagged = (df.withColumn("_is_first", F.coalesce(is_first, F.lit(False)))
                 .withColumn("_is_second", F.coalesce(is_second, F.lit(False))))
    with_next = ordered.neighbour(flagged, keys, bucket, order,
                                  [time_col, "_is_second", *carry], "next", direction="next")
    soon = F.col("next").isNotNull() & ((F.col(f"next.{time_col}") - F.col(time_col)) < within)
    status = (F.when(~soon, F.lit("timeout"))
               .when(F.col("next._is_second"), F.lit("match")))
    return (with_next.where(F.col("_is_first"))
            .withColumn("status", status).where(F.col("status").isNotNull())
            .drop("_is_first", "_is_second"))


def followed_within(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
                    time_col: str, is_first: Column, is_second: Column, within: int,
                    first_cols: Sequence[str], second_cols: Sequence[str]) -> DataFrame:
    """One or more ``first`` rows followed by a strictly later ``second`` row.

    Each first row goes to the key's next second row if that comes less than
    ``within`` later. Every second row that receives at least one first row
    is one match: ``keys``, the second row's ``second_cols``, ``firsts`` (how
    many), and ``earliest`` (``first_cols`` of the earliest first row).

    Rows are numbered by how many second rows precede them, which pairs each
    first row with its next second row through an equi-join, never by
    listing pairs.
    """
    marked = segment_by_marker(df.where(is_first | is_second), keys, bucket, order,
                               is_second, "_seg")
    seconds = (marked.where(is_second)
               .select(*keys, "_seg", *[F.col(c).alias(f"_s_{c}") for c in second_cols],
                       F.col(time_col).alias("_s_time")))
    firsts = marked.where(is_first & ~is_second)
    joined = firsts.join(seconds, on=[*keys, "_seg"])
    in_time = joined.where(F.col("_s_time") - F.col(time_col) < within)
    first_rec = F.struct(*[F.col(c) for c in first_cols])
    position = F.struct(*[F.col(c) for c in order])
    return (in_time.groupBy(*keys, "_seg", *[f"_s_{c}" for c in second_cols])
            .agg(F.count(F.lit(1)).alias("firsts"), F.min_by(first_rec, position).alias("earliest"))
            .select(*keys, *[F.col(f"_s_{c}").alias(c) for c in second_cols], "firsts", "earliest"))
