"""Time arithmetic on epoch values.

Every floor and bucket here is computed on epoch microseconds, so it is
aligned to the epoch and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
#: Timestamps are microseconds in a signed 64-bit number.
LARGEST = 2**63 - 1


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_ts(c) -> Column:
    """Epoch seconds (long) to a timestamp; null beyond what one can hold."""
    return F.when(col_of(c).between(-LARGEST // MICROS + 1, LARGEST // MICROS), F.timestamp_seconds(col_of(c)))


def millis_to_ts(c) -> Column:
    """Epoch milliseconds (long) to a timestamp; null beyond what one can hold."""
    return F.when(col_of(c).between(-LARGEST // 1000 + 1, LARGEST // 1000), F.timestamp_millis(col_of(c)))


def floor_div(value, divisor: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    v = col_of(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("long")


def floor_ts(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * MICROS)))


def bucket_index(ts, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return floor_div(F.unix_micros(col_of(ts)), seconds * MICROS)


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(col_of(ts)), 86400 * MICROS).cast("int"))


def millis_remainder_stamp(epoch_millis) -> Column:
    """An epoch-millisecond value reduced modulo 1000, typed as a timestamp."""
    return F.timestamp_millis(F.pmod(col_of(epoch_millis), F.lit(1000)))


def parse_local_time(text, offset: str = "+08:00") -> Column:
    """'yyyy-MM-dd HH:mm:ss' with an optional 1-3 digit fraction, read at a fixed offset.

    Anything else (more fraction digits, trailing text, impossible dates)
    gives null.
    """
    t = col_of(text)
    shaped = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?$")
    parsed = F.try_to_timestamp(F.concat(t, F.lit(offset)),
                                F.lit("yyyy-MM-dd HH:mm:ss[.SSS]XXX"))
    return F.when(shaped, parsed)


def parse_iso_instant(text) -> Column:
    """ISO-8601 date-time with a 'Z' or '+hh:mm' offset to an instant; else null."""
    t = col_of(text)
    shaped = t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$")
    parsed = F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mmXXX")))
    return F.when(shaped, parsed)
