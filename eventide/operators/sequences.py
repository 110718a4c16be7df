"""Sequence operators: paths cut at markers, count windows, per-key runs.

They are built on the bucketed running totals of ``eventide.operators.ordered``,
so a key with a very large number of rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import ordered


def segment_by_marker(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
                      is_marker: Column, out: str = "segment") -> DataFrame:
    """Number the segments that markers close.

    ``out`` is the number of markers strictly before the row, so a marker
    closes the segment of the rows since the previous marker and carries
    that segment's number.
    """
    return ordered.running_total(df, keys, bucket, order,
                                 F.when(is_marker, F.lit(1)).otherwise(F.lit(0)).cast("long"),
                                 out, inclusive=False)


def count_map(df: DataFrame, group_cols: Sequence[str], category: str, out: str = "counts",
              value_type: str = "int") -> DataFrame:
    """Per group, a map from ``category`` value to its number of rows.

    Counted per (group, category) first, so only one row per category and
    group reaches the map.
    """
    per_cat = df.groupBy(*group_cols, category).agg(F.count(F.lit(1)).alias("_n"))
    return per_cat.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(category), F.col("_n").cast(value_type))))
        .alias(out),
        F.sum("_n").alias("_total"))


def count_windows(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
                  size: int, out_index: str = "run_index") -> DataFrame:
    """Assign rows to consecutive runs of ``size`` per key (index from 0).

    Adds ``_pos`` (1-based position) and ``out_index``; callers aggregate per
    run and keep the full ones.
    """
    numbered = ordered.row_number(df, keys, bucket, order, "_pos")
    return numbered.withColumn(out_index, F.floor((F.col("_pos") - 1) / size).cast("long"))


def sliding_count_sums(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
                       value: str, size: int, step: int) -> DataFrame:
    """Every ``step`` rows of a key, the sum of ``value`` over its last ``size`` rows.

    Rows are summed per block of ``step`` positions first; each block total
    is then copied to the ``size / step`` emissions it belongs to. Returns
    ``keys``, ``point_number``, ``points`` and ``value_sum``; the timestamp of
    the emitting row is joined by the caller.
    """
    if size % step:
        raise ValueError("size must be a multiple of step")
    numbered = ordered.row_number(df, keys, bucket, order, "_pos")
    blocks = (numbered.groupBy(*keys, F.floor((F.col("_pos") - 1) / step).cast("long").alias("_blk"))
              .agg(F.sum(value).alias("_bsum"), F.count(F.lit(1)).alias("_bn")))
    reach = size // step
    spread = blocks.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(reach - 1))))
    emit_block = F.col("_blk") + F.col("_j")
    summed = (spread.groupBy(*keys, emit_block.alias("_eblk"))
              .agg(F.sum("_bsum").alias("value_sum"), F.sum("_bn").alias("points"),
                   F.max(F.when(F.col("_j") == 0, F.col("_bn"))).alias("_own")))
    full = summed.where(F.col("_own") == step)
    return full.select(*keys, ((F.col("_eblk") + 1) * step).alias("point_number"),
                       "points", "value_sum"), numbered
