"""User functions callable by name from SQL text and from DataFrame code.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so Spark
inlines their bodies into the plan: they run inside generated code like any
built-in expression, with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Multiplier used when a job passes none.
DEFAULT_FACTOR = 12


def register_scale_function(spark: SparkSession, factor: int = DEFAULT_FACTOR,
                            name: str = "scale_amount") -> str:
    """Register ``name(x BIGINT) -> DOUBLE`` returning ``x * factor``; return the name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x BIGINT) RETURNS DOUBLE "
              f"RETURN CAST(x AS DOUBLE) * {float(factor)!r}")
    return name


def register_millis_stamp_function(spark: SparkSession, name: str = "millis_remainder_stamp") -> str:
    """Register ``name(t BIGINT) -> TIMESTAMP``: ``t mod 1000`` milliseconds after the epoch."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t BIGINT) RETURNS TIMESTAMP "
              f"RETURN timestamp_millis(pmod(t, 1000))")
    return name
