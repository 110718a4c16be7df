"""Application log messages: raw JSON values to typed rows.

A message carries ``{"level", "dateTime", "source", "tag", "content": {...}}``
where ``content`` maps names to strings. Messages are redelivered with the
same offset, so decoding keeps one row per ``msg_offset``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import parse_iso_instant
from eventide.sources.json import whole_objects

LOG_VALUE_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()),
    T.StructField("dateTime", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("content", T.MapType(T.StringType(), T.StringType())),
])

# The same fields as variants, read only to check their JSON types: reading a
# number, boolean or object into a string field silently turns it into text.
_TYPED_VALUE_SCHEMA = T.StructType([
    T.StructField("level", T.VariantType()),
    T.StructField("dateTime", T.VariantType()),
    T.StructField("source", T.VariantType()),
    T.StructField("tag", T.VariantType()),
    T.StructField("content", T.MapType(T.StringType(), T.VariantType())),
])


def _is_text(value) -> Column:
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


DECODED_COLUMNS = ["msg_offset", "recv_time", "status", "level", "source", "tag",
                   "event_time", "content", "raw"]


def decode_messages(raw: DataFrame, dedupe: bool = True, labelled: bool = True) -> DataFrame:
    """Decode ``(msg_offset, recv_time, value)`` rows, once per offset.

    ``dedupe=False`` keeps redelivered copies, for streams that drop them in
    their own bounded state.

    ``status`` is 'ok' for a JSON object with string ``level``, ``source`` and
    ``tag``, an object ``content`` whose values are all strings, and a string
    ISO-8601 ``dateTime`` with an offset; otherwise 'bad', with the decoded
    columns null and the original text in ``raw``. A number, boolean, null or
    object where text belongs makes the message bad. Unless ``labelled``, only ``content``
    and ``dateTime`` are needed, and content values of other types read as their text.
    """
    rows = once(raw) if dedupe else raw
    # A generator keeps the optimizer from parsing again for every later use of a field.
    once_parsed = F.inline_outer(F.array(F.struct(
        whole_objects("value", LOG_VALUE_SCHEMA).alias("_a"),
        F.from_json("value", _TYPED_VALUE_SCHEMA, {"mode": "PERMISSIVE"}).alias("_v"))))
    parsed = (rows.select("msg_offset", "recv_time", "value", once_parsed)
              .withColumn("_m", F.when(F.size("_a") == 1, F.get("_a", F.lit(0)))))
    all_text = _is_text(F.col("_v.dateTime"))
    if labelled:
        all_text &= F.coalesce(F.forall(F.map_values("_v.content"), _is_text), F.lit(False))
        for name in ("level", "source", "tag"):
            all_text &= _is_text(F.col(f"_v.{name}")) & F.col(f"_m.{name}").isNotNull()
    ok = (F.col("value").isNotNull() & F.col("_m").isNotNull()
          & F.col("_m.content").isNotNull()
          & F.col("_t").isNotNull() & all_text)
    # Likewise, each message is judged and its time read once, not for every column.
    once_judged = F.inline(F.array(F.struct(F.coalesce(ok, F.lit(False)).alias("_ok"))))
    decoded = parsed.withColumn("_t", parse_iso_instant(F.col("_m.dateTime"))).select("*", once_judged)

    def keep(c):
        return F.when(F.col("_ok"), c)

    return decoded.select(
        "msg_offset", "recv_time",
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        keep(F.col("_m.level")).alias("level"),
        keep(F.col("_m.source")).alias("source"),
        keep(F.col("_m.tag")).alias("tag"),
        keep(F.col("_t")).alias("event_time"),
        keep(F.col("_m.content")).alias("content"),
        F.when(~F.col("_ok"), F.col("value")).alias("raw"))


def ok_logs(raw: DataFrame, dedupe: bool = True, labelled: bool = True) -> DataFrame:
    """The well-formed decoded logs. Unless ``labelled``, they may lack level, source and tag.

    Copies are dropped after decoding, so no raw message is shuffled. Jobs that need few
    columns or rows pass ``dedupe=False``, narrow the logs, and then call ``once``.
    """
    ok = decode_messages(raw, False, labelled).where(F.col("status") == "ok").drop("status", "raw")
    return once(ok) if dedupe else ok


def once(logs: DataFrame) -> DataFrame:
    """One row per offset; redelivered copies are equal."""
    return logs.dropDuplicates(["msg_offset"])


def field(name: str):
    """A content value by name; null when the log does not carry it."""
    return F.try_element_at(F.col("content"), F.lit(name))
