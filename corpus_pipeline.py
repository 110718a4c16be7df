"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it kept;
its result is written as Parquet and read again for the next. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.batches import row_name, stored, table
from eventide.llm.byte_tokens import tokenize
from eventide.llm.line_rules import clean_lines
from eventide.llm.near_copies import near_copy_groups
from eventide.llm.secrets import find_secrets, redact
from eventide.llm.source_mix import mix_sources, repeat_documents


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, ``row``, where no name can clash with a stage's own columns."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def _unpacked(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from packed rows with changed texts, the character counts brought up to date."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def keep_clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that break a rule go, and so do documents that fail or lose too much.

    Documents without text or words fail.
    """
    return _unpacked(docs, clean_lines(_packed(docs)).where("kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near copies, the document with the smallest id stays, as one row.

    Documents without an id are compared like all others; one stays if its group has no id
    at all. Different texts under one id are documents of their own.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"), row_name("doc_id", "text").alias("row_name"))
    groups = near_copy_groups(rows, "row_name").select(F.col("doc_id").alias("row_name"), "component_id").distinct()
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "row_name")
    kept = (groups.join(rows.select("row_name", "doc_id").distinct(), "row_name")
            .groupBy("component_id").agg(F.min(by_id)["row_name"].alias("row_name")))
    return rows.join(kept, "row_name", "left_semi").dropDuplicates(["row_name"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every secret in a text gives way to a mark; a document without text stays as it is."""
    found = find_secrets(_packed(docs))
    spans = F.array_sort(F.concat("known_spans", "random_spans"))
    return _unpacked(docs, found.withColumn("text", redact(F.col("text"), spans)))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: some sources are thinned, others repeat.

    Documents without a source are a source of their own; those without words are never taken.
    """
    return _unpacked(docs, _packed(repeat_documents(docs, mix_sources(docs))))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with a flag that they decode to exactly that text; a missing text has none."""
    encoded = tokenize(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    exact = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", exact.alias("exact"))


STAGES = [
    ("quality_rules", keep_clean_documents),
    ("near_copies", keep_one_of_near_copies),
    ("secrets", redact_secrets),
    ("source_mix", mix_by_source),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
