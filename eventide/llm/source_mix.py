"""Mixing sources to target weights.

Every source's documents, in a seeded order, form a stream of words cut into equal blocks.
Blocks are apportioned to sources by highest quotients (target divided by 1/2, 3/2, 5/2, ...
for a source's first, second, third block), shard after shard of the mix, so each shard has
a whole number of blocks from every source. A source then gives that many blocks from a
seeded start on, going round its stream again when it must repeat itself.

All figures come from word totals: blocks are never listed, and one large source is laid
out in many parallel parts. Only the table of sources itself is ordered in one task.

Defined results: a null source is a source of its own, ordered last; a null or empty text has
size 0 and nothing taken; repeated rows count each time; no document gives over ``most`` times its words;
documents without an id are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.batches import WORD, row_name, stored, table

#: A word with the white space before it; the last one also has what ends the text.
SPACED_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++(?:[\x20\x09-\x0D]++\z)?"


def with_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to ``(source, weight, source_size)``: shares of all words by weight.

    No target passes ``most`` times its source's size; what that frees is shared again by weight.
    """
    everything = Window.partitionBy()
    rising = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_first())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    capped = (sources.withColumn("cap", most * F.col("source_size"))
              .withColumn("capped", F.col("cap") * sharing <= left * F.col("weight")))
    free = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    rest = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0)))
    return (capped.withColumn("target", F.when(F.col("capped"), F.col("cap").cast("double"))
                              .otherwise(rest * F.col("weight") / free)).drop("cap", "capped"))


def block_quotas(sources: DataFrame, shards: int, block_words: int) -> DataFrame:
    """``(source, shard, quota, block)``: blocks of ``block`` words that each shard takes.

    Apportioning more blocks never takes one away, so a shard's quotas are what the blocks
    up to its end add to those before. Rounding all quotients at the mean block gives each
    source's count but for a few blocks; only the seats around it are ranked.
    """
    everything = Window.partitionBy()
    total, n = F.sum("target").over(everything), F.count("*").over(everything)
    # No block is over a hundredth of the smallest target, so rounding stays under 1 %.
    least = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(least / 100))).cast("long")
    houses = (sources.where("target > 0").withColumn("total", total).withColumn("n", n).withColumn("block", block)
              .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
              .withColumn("house", F.floor(F.round(F.col("total") / F.col("block")) * F.col("shard") / shards))
              .withColumn("near", F.floor(F.col("target") * F.col("house") / F.col("total") + 0.5))
              .withColumn("around", F.ceil(2 * F.col("n") * F.col("target") / F.col("total")) + 1)
              .withColumn("sure", F.greatest(F.lit(0), F.col("near") - F.col("around")))
              .withColumn("open", F.col("house") - F.sum("sure").over(Window.partitionBy("shard"))))
    by_quotient = Window.partitionBy("shard").orderBy(F.desc("quotient"), F.col("source").asc_nulls_last())
    seats = (houses.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("near") + F.col("around"))))
             .withColumn("quotient", F.col("target") / (F.col("seat") - 0.5))
             .withColumn("won", (F.row_number().over(by_quotient) <= F.col("open")).cast("long")))
    held = seats.groupBy("source", "shard", "block").agg((F.first("sure") + F.sum("won")).alias("held"))
    earlier = F.lag("held", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return held.select("source", "shard", (F.col("held") - earlier).alias("quota"), "block")


def _overlap(start: Column, stop: Column) -> tuple[Column, Column]:
    """Where the part in ``[start, stop)`` of the document at ``[at, at + size)`` starts and stops in it."""
    low, high = (F.greatest(F.lit(0), F.least(F.col("size"), place - F.col("at"))) for place in (start, stop))
    return low, F.greatest(low, high)


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3, shards: int = 16,
                block_words: int = 1024, seed: int = 17) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken, row_name, spans, shard_spans)`` for every row of ``docs``.

    Sizes are in words. ``weights`` go to the sources in code-point order, repeating. ``spans``
    lists what is taken as ranges of the document's words, a whole copy or a part each;
    ``shard_spans`` lists the same words by the shard of the mix that takes them.
    """
    order = F.xxhash64(F.when(F.col(doc_id).isNull(), row_name(doc_id, text)), F.col(doc_id), F.lit(seed))
    docs = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), order.alias("place"),
        F.shiftright(order, 52).alias("part"), row_name(doc_id, text).alias("row_name"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")

    parts = docs.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = with_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
                           .withColumn("weight", given), most)
    # A source's shards take its blocks one after the other.
    until = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    quotas = (block_quotas(sources, shards, block_words).withColumn("until", until).groupBy(F.col("source").alias("from"))
              .agg(F.sum("quota").alias("quota"), F.first("block").alias("block"),
                   F.sort_array(F.collect_list(F.struct("shard", (F.col("until") - F.col("quota")).alias("since"), "until")))
                   .alias("shares")))
    plan = (sources.join(quotas, F.col("source").eqNullSafe(F.col("from")), "left").drop("from")
            .fillna({"quota": 0, "block": 1})
            .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.col("block"))))
            .withColumn("quota", F.least("quota", most * F.col("blocks")))
            .withColumn("rounds", F.floor(F.col("quota") / F.col("blocks")))
            .withColumn("first", F.pmod(F.xxhash64("source", F.lit(seed)), F.col("blocks")))
            .withColumn("last", F.col("first") + F.col("quota") % F.col("blocks")))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
              .join(plan.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from")))
              .drop("from", "part_size").withColumnsRenamed({"source": "from", "part": "from_part"}))
    inside = (Window.partitionBy("source", "part").orderBy("place", "doc_id", "row_name")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = (docs.withColumn("at", F.sum("size").over(inside) - F.col("size"))
            .join(starts, F.col("source").eqNullSafe(F.col("from")) & (F.col("part") == F.col("from_part")))
            .withColumn("at", F.col("at") + F.col("part_start")))
    block = F.col("block")
    parts_taken = [_overlap(F.col("first") * block, F.col("last") * block),
                   _overlap(F.lit(0), (F.col("last") - F.col("blocks")) * block)]
    taken = F.col("rounds") * F.col("size") + sum(stop - start for start, stop in parts_taken)
    whole, *others = (F.struct(start.cast("long").alias("start"), stop.cast("long").alias("stop"))
                      for start, stop in [(F.lit(0), F.col("size")), *parts_taken])
    spans = F.filter(F.concat(F.array_repeat(whole, F.col("rounds").cast("int")), F.array(*others)),
                     lambda span: span["stop"] > span["start"])

    def in_shard(share: Column, lap: Column) -> Column:
        """What a shard takes of the document when its blocks go round the source for the ``lap``-th time."""
        start, stop = _overlap(*((F.col("first") + F.least(share[end], most * F.col("blocks")) - lap * F.col("blocks")) * block
                                 for end in ("since", "until")))
        return F.struct(share["shard"].alias("shard"), start.cast("long").alias("start"), stop.cast("long").alias("stop"))

    laps = F.sequence(F.lit(0), F.lit(most))
    shard_spans = F.filter(F.flatten(F.transform("shares", lambda share: F.transform(laps, lambda lap: in_shard(share, lap)))),
                           lambda span: span["stop"] > span["start"])
    return laid.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"),
                       "row_name", spans.alias("spans"), shard_spans.alias("shard_spans"))


def repeat_documents(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix as rows of ``docs``, with exactly the words it takes.

    A document comes as often as it is taken. Only where a source's share starts or ends inside
    a document is a row's text a part of it.
    """
    spans = mix.select("row_name", "size", F.explode("spans").alias("span"))
    start, n_words = F.col("span.start"), F.col("span.stop") - F.col("span.start")
    whole = F.col("row")[text]
    part = F.array_join(F.slice(F.regexp_extract_all(whole, F.lit(SPACED_WORD), F.lit(0)),
                                (start + 1).cast("int"), n_words.cast("int")), "")
    # Equal rows share a name, and each of them has spans of its own in the mix.
    named = docs.select(F.struct("*").alias("row"), row_name(doc_id, text).alias("row_name")).dropDuplicates(["row_name"])
    taken = F.when(n_words < F.col("size"), part).otherwise(whole)
    return named.join(spans, "row_name").select(*((taken if c == text else F.col("row")[c]).alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
