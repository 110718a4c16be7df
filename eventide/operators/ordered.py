"""Per-key computations that follow row order, kept parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to
one task, which fails when a single user, turbine or host holds a large share
of the data. The helpers here split each key further by a *bucket*: a column
that never decreases along the order within a key (typically an epoch-aligned
time bucket). Work inside a bucket is an ordinary window function; what
crosses bucket boundaries is carried by a per-bucket summary (one row per key
and bucket), which is small and is itself ordered with a window over
buckets. The result equals the plain window function exactly.

All ``order`` arguments are column names, ascending, and must end in a column
that makes the order unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import bucket_index, col_of

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def time_bucket(ts, seconds: int) -> Column:
    """A bucket column for rows ordered by timestamp ``ts``."""
    return bucket_index(ts, seconds)


def _join_on_key_bucket(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-(key, bucket) summary back, treating null keys as equal."""
    renamed = small.select(*[F.col(k).alias(f"_sk{i}") for i, k in enumerate(keys)],
                           F.col("_bkt").alias("_sb"),
                           *[c for c in small.columns if c not in (*keys, "_bkt")])
    cond = [big[k].eqNullSafe(renamed[f"_sk{i}"]) for i, k in enumerate(keys)]
    cond.append(big["_bkt"] == renamed["_sb"])
    joined = big.join(renamed, on=cond, how="inner")
    return joined.drop(*[f"_sk{i}" for i in range(len(keys))], "_sb")


def running_total(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
                  value, out: str, agg: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add ``out``: the running ``agg`` (sum, max or min) of ``value`` per key in ``order``.

    ``inclusive=False`` aggregates only the rows strictly before each row;
    with nothing before, a sum is 0 and a max or min is null.
    """
    fn = _AGG[agg]
    d = df.withColumn("_bkt", bucket).withColumn("_val", col_of(value))
    local_w = (Window.partitionBy(*keys, "_bkt").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    d = d.withColumn("_local", fn("_val").over(local_w))
    per_bucket = d.groupBy(*keys, "_bkt").agg(fn("_val").alias("_btot"))
    prior_w = (Window.partitionBy(*keys).orderBy("_bkt")
               .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_bucket.select(*keys, "_bkt", fn("_btot").over(prior_w).alias("_prior"))
    d = _join_on_key_bucket(d, prior, keys)
    if agg == "sum":
        total = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_prior"), F.lit(0))
    elif agg == "max":
        total = F.greatest("_local", "_prior")
    else:
        total = F.least("_local", "_prior")
    return d.withColumn(out, total).drop("_bkt", "_val", "_local", "_prior")


def row_number(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
               out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key in ``order``."""
    return running_total(df, keys, bucket, order, F.lit(1).cast("long"), out)


def neighbour(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
              cols: Sequence[str], out: str, direction: str = "previous") -> DataFrame:
    """Add struct ``out`` holding ``cols`` of the previous (or next) row of the key.

    It is null for the first (or last) row of a key.
    """
    d = df.withColumn("_bkt", bucket)
    rec = F.struct(*[F.col(c).alias(c) for c in cols])
    position = F.struct(*[F.col(c) for c in order])
    local_w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    bucket_w = Window.partitionBy(*keys).orderBy("_bkt")
    if direction == "previous":
        d = d.withColumn("_near", F.lag(rec).over(local_w))
        edge = d.groupBy(*keys, "_bkt").agg(F.max_by(rec, position).alias("_edge"))
        across = edge.select(*keys, "_bkt", F.lag("_edge").over(bucket_w).alias("_far"))
    elif direction == "next":
        d = d.withColumn("_near", F.lead(rec).over(local_w))
        edge = d.groupBy(*keys, "_bkt").agg(F.min_by(rec, position).alias("_edge"))
        across = edge.select(*keys, "_bkt", F.lead("_edge").over(bucket_w).alias("_far"))
    else:
        raise ValueError("direction is 'previous' or 'next'")
    d = _join_on_key_bucket(d, across, keys)
    return d.withColumn(out, F.coalesce("_near", "_far")).drop("_bkt", "_near", "_far")


def gap_sessions(df: DataFrame, keys: Sequence[str], bucket: Column, ts: str, gap, out: str) -> DataFrame:
    """Add ``out``: the 1-based session number of each row within its key.

    A session starts at a key's first row and at every row more than ``gap``
    (in ``ts`` units) after the previous one. Rows are numbered inside each
    (key, bucket) with one ordered window; a one-row-per-bucket summary then
    says whether a bucket's first row starts a session and how many sessions
    began in earlier buckets. Rows equal in ``ts`` always share a session.
    """
    d = df.withColumn("_bkt", bucket)
    local_w = Window.partitionBy(*keys, "_bkt").orderBy(ts)
    running_w = local_w.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag(ts).over(local_w)
    d = d.withColumn("_inner", F.when(prev.isNotNull() & (F.col(ts) - prev > gap), 1)
                     .otherwise(0).cast("long"))
    d = d.withColumn("_local", F.sum("_inner").over(running_w))
    summary = d.groupBy(*keys, "_bkt").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                          F.sum("_inner").alias("_inner_n"))
    bucket_w = Window.partitionBy(*keys).orderBy("_bkt")
    before = bucket_w.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(bucket_w)
    opens = (F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), 1)
             .otherwise(0).cast("long"))
    summary = summary.withColumn("_opens", opens).withColumn("_n", F.col("_opens") + F.col("_inner_n"))
    summary = summary.select(*keys, "_bkt", "_opens",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior"))
    d = _join_on_key_bucket(d, summary, keys)
    return (d.withColumn(out, F.col("_prior") + F.col("_opens") + F.col("_local"))
             .drop("_bkt", "_inner", "_local", "_opens", "_prior"))
