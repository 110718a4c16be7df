"""Service call log lines to typed span rows.

A line is ``TAG,yyyy-MM-dd HH:mm:ss[.f],N,{json}`` with the time in local
time at UTC+8. The body is read by literal key lookup rather than a JSON
parser, so truncated bodies still yield the fields present before the cut:
for each key the value starts after the first ``"key":"`` anywhere in the
body and ends before the next ``"``, ``,`` or ``}``; it is cut to 512
characters, and an empty value is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import parse_local_time

LOCAL_OFFSET = "+08:00"
MAX_VALUE_CHARS = 512
CLIENT, SERVER = "REQUEST_CLIENT", "REQUEST_SERVER"

# Body key for each output column.
SPAN_KEYS = {
    "req_id": "reqid", "rpc_id": "rpcid", "app_id": "appid", "service": "service",
    "iface": "iface", "method": "method", "metric": "metric", "ip_address": "ipAddress",
}

SPAN_COLUMNS = ["line_id", "status", "log_time", *SPAN_KEYS]


def body_value(body, key: str):
    pattern = '"' + key + '":"([^",}]{0,' + str(MAX_VALUE_CHARS) + '})'
    return F.nullif(F.regexp_extract(body, pattern, 1), F.lit(""))


def parse_lines(lines: DataFrame, offset: str = LOCAL_OFFSET, dedupe: bool = True) -> DataFrame:
    """One span row per distinct ``line_id``; unusable lines get status 'bad'.

    ``dedupe=False`` keeps redelivered copies, for consumers that are not
    changed by them.
    """
    parts = F.split(F.col("line"), ",", 4)
    d = (lines.dropDuplicates(["line_id"]) if dedupe else lines).withColumn("_p", parts)
    body = F.when(F.size("_p") == 4, F.col("_p")[3])
    time_text = F.when(F.size("_p") >= 2, F.col("_p")[1])
    # A generator keeps the optimizer from searching the body again for every later use of a field.
    once_searched = F.inline(F.array(F.struct(
        parse_local_time(time_text, offset).alias("log_time"), F.size("_p").alias("_n"),
        *[body_value(body, key).alias(name) for name, key in SPAN_KEYS.items()])))
    d = d.select("line_id", once_searched)
    ok = ((F.col("_n") == 4) & F.col("log_time").isNotNull() & F.col("metric").isNotNull()
          & F.col("req_id").isNotNull() & F.col("rpc_id").isNotNull())
    return d.select("line_id", F.when(ok, "ok").otherwise("bad").alias("status"),
                    "log_time", *SPAN_KEYS)
