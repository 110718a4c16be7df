"""Text splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and underscore; anything else separates words.
NON_WORD = r"[^a-z0-9_]+"


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` as an array (no empty entries)."""
    return F.filter(F.split(F.lower(text), NON_WORD), lambda w: w != "")


def space_pieces(text: Column) -> Column:
    """``text`` split on single spaces, keeping empty pieces except trailing ones."""
    trimmed = F.rtrim(text)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def line_words(line: Column) -> Column:
    """As ``space_pieces``, but an empty line is one empty word. A null line has none."""
    return F.when(line == "", F.array(F.lit(""))).otherwise(F.coalesce(space_pieces(line), F.array().cast("array<string>")))
