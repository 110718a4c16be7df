"""Document text jobs: word counts, rare words, space-separated pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import sinks
from eventide.functions.text import space_pieces, words
from eventide.sources.tables import read_table

MAX_KEPT_LENGTH = 5
REJECTED_PREFIX = "rejected: "


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def tokens(docs: DataFrame) -> DataFrame:
    """One row (column ``word``) per word occurrence."""
    return docs.select(F.explode(words(F.col("text"))).alias("word"))


def count_words(docs: DataFrame) -> DataFrame:
    return tokens(docs).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Frequency of each word over all documents, published as delimited text."""
    counts = count_words(_texts(spark, data_dir))
    path = sinks.publish(counts, spark, "word_counts", out_root, fmt="csv",
                         options={"header": "true", "sep": ","})
    return (spark.read.schema("word string, count long").option("header", "true").csv(path))


def rare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that occur exactly once over all documents."""
    return count_words(_texts(spark, data_dir)).where(F.col("count") == 1)


def route_words(words_df: DataFrame, max_len: int = MAX_KEPT_LENGTH) -> DataFrame:
    """Tag each word 'kept' (1 to ``max_len`` characters) or 'rejected' (longer).

    Rejected words carry the side-output text ``'rejected: ' + word``. Further columns stay.
    """
    kept = F.length("word") <= max_len
    return words_df.select(
        F.when(kept, F.lit("kept")).otherwise(F.lit("rejected")).alias("route"),
        F.when(kept, F.col("word")).otherwise(F.concat(F.lit(REJECTED_PREFIX), F.col("word")))
        .alias("word"), *[c for c in words_df.columns if c != "word"])


def split_words_with_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated piece of each text, with its position and length."""
    pieces = _texts(spark, data_dir).select(
        "doc_id", F.posexplode(space_pieces(F.col("text"))).alias("_pos", "piece"))
    return pieces.select("doc_id", (F.col("_pos") + 1).alias("position"), "piece",
                         F.length("piece").alias("length"))
