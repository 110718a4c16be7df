"""Numbers in text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_number(text: Column) -> Column:
    """``text`` as a finite double, or null.

    A plain cast would also take type suffixes ("7d"), "NaN" and "Infinity".
    """
    value = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)
