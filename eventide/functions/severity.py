"""Grading a reading against a reference level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity bands below the reference level, each this many units wide.
BAND_WIDTH = 10.0


def band_severity(value: Column, mean: Column, width: float = BAND_WIDTH) -> Column:
    """CRITICAL above ``mean``; then MAJOR, MINOR and WARNING for each band of
    ``width`` below it; CLEAR further down. A value exactly on a boundary
    takes the less severe band."""
    return (F.when(value > mean, F.lit("CRITICAL"))
             .when(value > mean - width, F.lit("MAJOR"))
             .when(value > mean - 2 * width, F.lit("MINOR"))
             .when(value > mean - 3 * width, F.lit("WARNING"))
             .when(value.isNotNull() & mean.isNotNull(), F.lit("CLEAR")))
