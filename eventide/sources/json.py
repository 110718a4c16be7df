"""JSON messages to typed tables with a declared schema.

``decode_json`` reads a string column of JSON objects into the declared
columns. By default a field that a message lacks reads as null. With
``fail_on_missing`` the table is strict: a well-formed object that lacks a
declared top-level field fails the query, so a producer that drops a field
is noticed instead of filling the table with nulls. Malformed messages (not
a JSON object) are left to the caller, as null rows with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def whole_objects(value: str, schema: T.StructType) -> Column:
    """``value`` as an array of the JSON objects it lists, with one item for a proper message.

    Parsing between brackets makes text after the object an error; alone, the
    parser stops at the object's end and ignores the rest.
    """
    return F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), T.ArrayType(schema))


def decode_json(df: DataFrame, schema: T.StructType, value: str = "value",
                fail_on_missing: bool = False, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of ``df``, then one column per field of ``schema``.

    Adds ``_raw``: the message text when it is not a JSON object, else null.
    """
    keep = list(keep or [])
    text = F.col(value).cast("string")
    out = df.select(*keep, text.alias("_text")).withColumn("_all", whole_objects("_text", schema))
    alone = F.size("_all") == 1
    out = out.select(*keep, "_text", F.when(alone, F.col("_all")[0]).alias("_j"),
                     F.when(alone, F.json_object_keys("_text")).alias("_keys"))
    incomplete = None
    if fail_on_missing:
        names = [f.name for f in schema.fields]
        lacking = F.filter(F.array(*[F.lit(n) for n in names]),
                           lambda name: ~F.array_contains("_keys", name))
        incomplete = F.col("_keys").isNotNull() & (F.size(lacking) > 0)
        error = F.raise_error(F.concat(F.lit("message lacks declared fields: "),
                                       F.array_join(lacking, ", ")))

    def guard(column):
        # In a strict table every output column carries the check, so no
        # projection can skip it.
        return column if incomplete is None else F.when(incomplete, error).otherwise(column)

    return out.select(*keep, *[guard(F.col(f"_j.{f.name}")).alias(f.name) for f in schema.fields],
                      guard(F.when(F.col("_keys").isNull(), F.col("_text"))).alias("_raw"))
