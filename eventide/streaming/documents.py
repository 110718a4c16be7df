"""Word counts over text streams: documents with a side output for long words, and lines by arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide import sinks
from eventide.functions.text import line_words
from eventide.plans.documents import route_words, tokens
from eventide.streaming.common import landing_stream, on_time, run, start, watermarked

DOC_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])
COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
REJECTED_SCHEMA = T.StructType([T.StructField("word", T.StringType())])


def word_count_side_output(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Count kept words per micro-batch (the arrival window) into ``kept``, and
    send every longer word to the side output ``rejected``, one record per
    occurrence, as the text 'rejected: ' followed by the word.

    Each text is read and split once: the words of a micro-batch are counted
    into ``counts``, and both outputs are written from there.
    """
    words = tokens(landing_stream(spark, landing, DOC_SCHEMA, files_per_batch=files_per_batch))

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        sinks.write_batch_output(counts, f"{out_root}/counts", batch_id)
        routed = route_words(sinks.read_batch_output(batch.sparkSession, f"{out_root}/counts", batch_id, COUNT_SCHEMA))
        sinks.write_batch_output(routed.where(F.col("route") == "kept").drop("route"), f"{out_root}/kept", batch_id)
        sinks.write_batch_output(occurrences(routed.where(F.col("route") == "rejected")), f"{out_root}/rejected", batch_id)

    query = (words.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run(query)


def occurrences(counts: DataFrame, chunk: int = 4096) -> DataFrame:
    """Each ``word`` as often as its ``count`` says; made in chunks, so a very common word needs no huge array."""
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(chunk).cast("long")))
    size = F.least(F.lit(chunk), F.col("count") - F.col("start")).cast("int")
    return counts.select("word", "count", start.alias("start")).select(F.explode(F.array_repeat("word", size)).alias("word"))


def read_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Totals over all arrival windows: route, word, count."""
    if len(sinks.folders(spark, f"{out_root}/counts")) >= len(sinks.folders(spark, f"{out_root}/kept")):
        counts = sinks.read_batch_outputs(spark, f"{out_root}/counts", COUNT_SCHEMA)
        return route_words(counts.groupBy("word").agg(F.sum("count").alias("count")))
    # The stream's first micro-batches are from before counts were stored.
    kept = sinks.read_batch_outputs(spark, f"{out_root}/kept", COUNT_SCHEMA)
    rejected = sinks.read_batch_outputs(spark, f"{out_root}/rejected", REJECTED_SCHEMA)
    return (kept.withColumn("route", F.lit("kept"))
            .unionByName(rejected.withColumn("count", F.lit(1).cast("long"))
                         .withColumn("route", F.lit("rejected")))
            .groupBy("route", "word").agg(F.sum("count").alias("count")))


LINE_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("arrival_time", T.TimestampType()),
                            T.StructField("bus_key", T.StringType()), T.StructField("line", T.StringType())])
WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def arriving_lines(spark: SparkSession, landing: str, marks: str | None, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text as the message bus took them, redelivered records once.

    Arrival times never fall, so a copy is known until a later record has arrived.
    """
    lines = landing_stream(spark, landing, LINE_SCHEMA, files_per_batch=files_per_batch)
    return watermarked(lines, "arrival_time", on_time(0), marks).dropDuplicates(["record_id", "arrival_time"])


def arrival_window_word_count(spark: SparkSession, landing: str, out_path: str, checkpoint: str, marks: str | None = None,
                              window_seconds: int = 5, every: str | None = None,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Count the words of each window of arrival time; a window is appended once a later line arrives or the input ends."""
    words = arriving_lines(spark, landing, marks, files_per_batch).select("arrival_time", F.explode(line_words(F.col("line"))).alias("word"))
    counts = (words.groupBy(F.window("arrival_time", f"{window_seconds} seconds").alias("w"), "word").count()
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"))
    return start(counts.writeStream.format("parquet").outputMode("append").option("path", out_path), checkpoint, every)
