"""Shop order jobs: payment matching, currency conversion, user functions, file exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import floor_ts
from eventide.functions.udfs import register_scale_function
from eventide.operators.iterate import ValueStep, iterate_values
from eventide.operators.joins import asof_join, interval_join, seconds_between, validity_intervals
from eventide.session import new_run_folder
from eventide.sources.files import read_delimited, write_delimited
from eventide.sources.tables import read_table

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("order_time", T.TimestampType()),
])

PAYMENT_WINDOW_SECONDS = 3600


def match_payments(orders: DataFrame, payments: DataFrame,
                   window_seconds: int = PAYMENT_WINDOW_SECONDS) -> DataFrame:
    """Orders joined to payments made within ``window_seconds`` either side."""
    joined = interval_join(orders.select("order_id", "product_name", "order_time"),
                           payments.select("order_id", "pay_type", "pay_time"),
                           ["order_id"], "order_time", "pay_time", window_seconds, window_seconds)
    return joined.select("order_id", "product_name", "order_time", "pay_type", "pay_time",
                         seconds_between("pay_time", "order_time").alias("delay_seconds"))


def order_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to payments within one hour before or after the order time."""
    return match_payments(read_table(spark, data_dir, "shop_orders"),
                          read_table(spark, data_dir, "order_payments"))


def payment_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type: matched payments, distinct orders, mean and max delay."""
    return (order_payment_matches(spark, data_dir).groupBy("pay_type")
            .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
                 F.avg("delay_seconds").alias("mean_delay_seconds"),
                 F.max("delay_seconds").alias("max_delay_seconds")))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id of either table: the order, its payments, and whether the two agree."""
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "amount", "currency", "order_time")
    payments = (read_table(spark, data_dir, "order_payments").distinct().groupBy("order_id")
                .agg(F.count(F.lit(1)).alias("payments"), F.min("pay_time").alias("first_pay_time"),
                     F.max("pay_time").alias("last_pay_time")))
    both = orders.withColumn("_known", F.lit(True)).join(payments, "order_id", "full_outer")
    n = F.coalesce("payments", F.lit(0).cast("long"))
    status = (F.when(F.col("_known").isNull(), "no order").when(n == 0, "unpaid")
              .when(n == 1, "paid").otherwise("paid again"))
    return both.select("order_id", "amount", "currency", "order_time", n.alias("payments"),
                       "first_pay_time", "last_pay_time", status.alias("status"))


def amounts_counted_down(spark: SparkSession, data_dir: str, step: ValueStep = lambda amounts: amounts - 1,
                         condition: ValueStep = lambda amounts: amounts > 0) -> DataFrame:
    """Every order's amount as it leaves the loop of ``step`` while ``condition`` holds, and its rounds."""
    looped = iterate_values(F.col("amount"), step, condition)
    orders = read_table(spark, data_dir, "shop_orders").select("order_id", "amount", looped.alias("_l"))
    return orders.select("order_id", "amount", "_l.result", "_l.rounds")


def rate_intervals(rates: DataFrame) -> DataFrame:
    """Exchange rates as validity intervals; at equal times the larger rate wins."""
    return validity_intervals(rates.select("currency", "rate", "rate_time"), ["currency"],
                              "rate_time", [F.col("rate").desc()])


def convert_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order with the rate in force at its time and ``base_amount``."""
    joined = asof_join(orders.where(F.col("currency").isNotNull()), rate_intervals(rates),
                       ["currency"], "order_time", ["rate", "valid_from"], out="r")
    return joined.select("order_id", "currency", "amount", F.col("r.rate").alias("rate"),
                         F.col("r.valid_from").alias("rate_time"),
                         (F.col("amount") * F.col("r.rate")).alias("base_amount"))


def hourly_turnover(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Per hour and currency: orders, those without a rate at their time, and the others' ``amount * rate`` summed up."""
    versions = validity_intervals(rates, ["currency"], "rate_time", [F.desc("rate")])
    valued = asof_join(orders, versions, ["currency"], "order_time", ["rate"], how="left")
    rate = F.col("version.rate")
    return (valued.groupBy(floor_ts("order_time", 3600).alias("hour_start"), "currency")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(rate.isNull()).alias("unvalued"),
                 F.coalesce(F.sum(F.col("amount").cast("decimal(19,0)") * rate.cast("decimal(19,0)")), F.lit(0))
                 .cast("decimal(38,0)").alias("turnover")))


def orders_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amounts converted with the exchange rate in force at the order time."""
    return convert_orders(read_table(spark, data_dir, "shop_orders"),
                          read_table(spark, data_dir, "currency_rates"))


def order_amount_scaled(spark: SparkSession, data_dir: str, factor: int = 31) -> DataFrame:
    """Order amounts scaled by a job parameter through a SQL-callable function."""
    name = register_scale_function(spark, factor)
    orders = read_table(spark, data_dir, "shop_orders")
    return orders.select("order_id", "amount",
                         F.call_function(name, F.col("amount")).alias("scaled_amount"))


def hash_delimited_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export orders as '#'-separated, '$'-terminated text and read them back.

    The export goes to a new folder (under the shared work root unless one
    is given) and the result is what a reader with the declared schema sees.
    """
    target = folder or new_run_folder(spark, "delimited_exports")
    write_delimited(read_table(spark, data_dir, "shop_orders").select(*ORDER_SCHEMA.fieldNames()),
                    target)
    return read_delimited(spark, target, ORDER_SCHEMA)
