"""Orders as a stream, joined with payments within one hour, or valued by a stream of exchange rates; payments completed by a service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide import sinks
from eventide.functions.time import MICROS, floor_ts
from eventide.lookups import Service, look_up
from eventide.plans.orders import ORDER_SCHEMA, hourly_turnover, match_payments
from eventide.streaming.common import END_US, landing_stream, on_time, run, start, with_end_marks

PAYMENT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("pay_type", T.StringType()),
    T.StructField("pay_time", T.TimestampType()),
])

MATCH_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("order_time", T.TimestampType()),
    T.StructField("pay_type", T.StringType()),
    T.StructField("pay_time", T.TimestampType()),
    T.StructField("delay_seconds", T.DoubleType()),
])


def order_payment_matches_stream(spark: SparkSession, orders_landing: str, payments_landing: str,
                                 out_path: str, checkpoint: str, delay_seconds: int = 10,
                                 files_per_batch: int | None = None) -> None:
    """Join the two streams within one hour either side; append matches to ``out_path``.

    Both sides carry a watermark, so Spark keeps each row in join state only
    while a partner can still arrive within the range; the file sink's
    commit log makes the output exactly once across restarts.
    """
    orders = (landing_stream(spark, orders_landing, ORDER_SCHEMA, files_per_batch=files_per_batch)
              .withWatermark("order_time", on_time(delay_seconds)))
    payments = (landing_stream(spark, payments_landing, PAYMENT_SCHEMA, files_per_batch=files_per_batch)
                .withWatermark("pay_time", on_time(delay_seconds)))
    matches = match_payments(orders, payments)
    query = (matches.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", out_path)
             .trigger(availableNow=True).start())
    run(query)


def read_matches(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(MATCH_SCHEMA).parquet(out_path).select(
        *[F.col(c) for c in MATCH_SCHEMA.fieldNames()])


RATE_SCHEMA = T.StructType([T.StructField("currency", T.StringType()), T.StructField("rate", T.LongType()),
                            T.StructField("rate_time", T.TimestampType())])
WAITING_SCHEMA = T.StructType([ORDER_SCHEMA["currency"], ORDER_SCHEMA["amount"], ORDER_SCHEMA["order_time"],
                               T.StructField("hour", T.LongType())])
TURNOVER_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("currency", T.StringType()), T.StructField("orders", T.LongType()),
    T.StructField("unvalued", T.LongType()), T.StructField("turnover", T.DecimalType(38, 0))])
HOUR = 3600


def _close_hours(batch: DataFrame, batch_id: int, out_root: str, delay_us: int) -> None:
    """Put this batch's orders and rates aside, then value the orders of the hours that both streams have passed."""
    spark = batch.sparkSession
    before = sinks.read_batch_output(spark, f"{out_root}/progress", batch_id - 1, "order_us long, rate_us long, closed long").first()
    order_us, rate_us, closed = before or (-END_US, -END_US, -END_US // MICROS // HOUR)
    batch = batch.persist()
    newest = {r["kind"]: r["us"] for r in batch.groupBy("kind").agg(F.max(F.unix_micros("at")).alias("us")).collect()}
    ended = newest.get(None)  # an end mark is neither an order nor a rate
    order_us, rate_us = (max(us, ended or newest.get(kind, us)) for us, kind in ((order_us, "order"), (rate_us, "rate")))
    until = max(closed, (min(order_us, rate_us) - delay_us) // MICROS // HOUR)

    orders = (batch.where("kind = 'order'").select("currency", F.col("value").alias("amount"), F.col("at").alias("order_time"))
              .withColumn("hour", F.floor(F.unix_micros(floor_ts("order_time", HOUR)) / (HOUR * MICROS)).cast("long")))
    sinks.write_batch_output(orders.where(F.col("hour") < closed), f"{out_root}/late", batch_id)
    sinks.write_batch_output(orders.where(F.col("hour") >= closed), f"{out_root}/orders", batch_id, partition_by=["hour"])
    sinks.write_batch_output(batch.where("kind = 'rate'").select("currency", F.col("value").alias("rate"), F.col("at").alias("rate_time")),
                             f"{out_root}/rates", batch_id)
    if until > closed:
        waiting = sinks.read_batch_outputs(spark, f"{out_root}/orders", WAITING_SCHEMA, partitioned=True)
        rates = sinks.read_batch_outputs(spark, f"{out_root}/rates", RATE_SCHEMA)
        found = hourly_turnover(waiting.where((F.col("hour") >= closed) & (F.col("hour") < until)), rates)
        sinks.write_batch_output(found, f"{out_root}/turnover", batch_id)
    progress = spark.createDataFrame([(order_us, rate_us, until)], "order_us long, rate_us long, closed long")
    sinks.write_batch_output(progress, f"{out_root}/progress", batch_id)
    batch.unpersist()


def hourly_turnover_stream(spark: SparkSession, orders_landing: str, rates_landing: str, out_root: str, checkpoint: str,
                           marks: str | None = None, delay_seconds: int = 10, every: str | None = None,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Turnover per hour and currency, each order at the rate in force when it was placed.

    An hour is valued once both streams are ``delay_seconds`` past its end, so rates that arrive
    after their orders count. Orders wait in a table with a folder for each hour, which is read only then.
    """
    orders = landing_stream(spark, orders_landing, ORDER_SCHEMA, files_per_batch=files_per_batch)
    rates = landing_stream(spark, rates_landing, RATE_SCHEMA, files_per_batch=files_per_batch)
    both = (orders.select(F.lit("order").alias("kind"), "currency", F.col("amount").alias("value"), F.col("order_time").alias("at"))
            .unionByName(rates.select(F.lit("rate").alias("kind"), "currency", F.col("rate").alias("value"), F.col("rate_time").alias("at"))))

    def close(batch: DataFrame, batch_id: int) -> None:
        _close_hours(batch, batch_id, out_root, delay_seconds * MICROS)

    return start(with_end_marks(both, "at", marks).writeStream.foreachBatch(close), checkpoint, every)


def read_turnover(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_batch_outputs(spark, f"{out_root}/turnover", TURNOVER_SCHEMA)


#: What the service tells about an order.
ORDER_DETAILS = T.StructType([ORDER_SCHEMA[name] for name in ("product_name", "amount", "currency")])
RECEIPT_SCHEMA = T.StructType([*PAYMENT_SCHEMA, *ORDER_DETAILS, T.StructField("lookup", T.StringType())])


def payment_receipts_stream(spark: SparkSession, landing: str, service: Service, out_root: str, checkpoint: str, open_requests: int = 100,
                            seconds: float = 1.0, every: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Each payment with its order's details, for which ``service`` is asked by order id.

    ``lookup`` tells whether the order was found, is unknown to the service, or could not be
    had within ``seconds``; such payments are in the output too and can be completed from there.
    """
    def complete(batch: DataFrame, batch_id: int) -> None:
        receipts = look_up(batch, "order_id", service, ORDER_DETAILS, open_requests=open_requests, seconds=seconds)
        sinks.write_batch_output(receipts, out_root, batch_id)

    payments = landing_stream(spark, landing, PAYMENT_SCHEMA, files_per_batch=files_per_batch)
    return start(payments.writeStream.foreachBatch(complete), checkpoint, every)


def read_receipts(spark: SparkSession, out_root: str) -> DataFrame:
    return sinks.read_batch_outputs(spark, out_root, RECEIPT_SCHEMA)
