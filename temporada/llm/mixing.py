"""Mixing sources to target weights by capped water-filling.

Every source has a size (in words), a weight and a largest number of epochs.
The wanted total is shared out by weight. Sources whose share exceeds their
epochs are clamped there, and the excess goes to the others by weight, until
no share is too large. A source then takes whole passes over all its
documents and a seeded sample of them for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temporada.llm.shared import is_small, lookup, numbered, stored, word_count

#: Steps of the seeded order; only the step in which a source's sample ends is sorted.
STEPS = 4096
#: A document with more than this share of its source is sampled first, so that small ones can fill up.
LARGE = 0.005


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` (one row per ``source``) with weights dealt in turn, by code point, null last.

    The order is global, over one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(dealt, (F.pmod(turn, F.lit(len(weights))) + 1).cast("int")))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (with source_size and weight) with the ``target`` size of each.

    The targets add up to ``total``, or to all caps if those are lower. In
    each round Spark sums up the sources below and at their caps, and only
    the two sums return.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        filling = cap > F.col("weight") * F.lit(level)
        sums = sources.agg(
            F.sum(F.when(filling, F.col("weight"))).alias("weight"), F.sum(F.when(~filling, cap)).alias("full")
        ).first()
        higher = (total - (sums.full or 0.0)) / sums.weight if sums.weight else level
        if higher <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = higher


def _ends(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, end): the place in the seeded order where the sample of each key ends.

    ``rows`` (key, at, size) are taken while ``at < end``; they add up to the
    ``wanted`` size of the key, give or take half a document. Keys that want
    nothing or everything are left out.
    """
    step = F.floor(F.col("at") * STEPS)
    sums = rows.groupBy("key", step.alias("step")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("key").orderBy("step"))
    last = (
        sums.withColumn("before", upto - F.col("size"))
        .join(wanted, "key")
        .where((F.col("before") <= F.col("wanted")) & (F.col("wanted") < F.col("before") + F.col("size")))
        .select("key", "step", "before", "wanted")
    )
    middle = F.sum("size").over(Window.partitionBy("key").orderBy("at")) - F.col("size") / 2
    inside = rows.withColumn("step", step).join(last, ["key", "step"]).withColumn("middle", F.col("before") + middle)
    past = F.min(F.when(F.col("middle") > F.col("wanted"), F.col("at")))
    return inside.groupBy("key").agg(F.coalesce(past, (F.max("step") + 1) / STEPS).alias("end"))


def plan(rows: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """One row per source: its sizes, target, whole passes, and where the samples of its rows end.

    ``rows`` has key, source, at and size.
    """
    sizes = stored(rows.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size")))
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    targets = water_fill(stored(repeating_weights(sizes, weights)), total, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("int")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")
    )
    targets = stored(targets)
    sized = lookup(rows.select("key", "at", "size"), targets.select("key", "source_size", "rest"), "key", "at").where("rest > 0")
    sized = stored(sized.withColumn("large", F.col("size") > F.col("source_size") * LARGE))

    large, small = sized.where("large"), sized.where("not large")
    share_of = F.sum("size") * F.first("rest") / F.first("source_size")
    first = _ends(large, large.groupBy("key").agg(share_of.alias("wanted"))).withColumnRenamed("end", "large_end")
    first = stored(first)
    taken = large.join(first, "key").where("at < large_end").groupBy("key").agg(F.sum("size").alias("taken"))
    left = targets.where("rest > 0").join(taken, "key", "left")
    second = _ends(small, left.select("key", (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("wanted")))
    # no end: the small documents are all needed, or none is
    all_ = left.join(small.groupBy("key").agg(F.sum("size").alias("small")), "key", "left").select(
        "key", F.when(F.col("rest") - F.coalesce("taken", F.lit(0)) >= F.coalesce("small", F.lit(0)), 1.0).otherwise(0.0).alias("all")
    )
    ends = all_.join(second, "key", "left").join(first, "key", "left")
    return stored(
        targets.join(ends, "key", "left").select(
            "key", "source_size", "target", "passes",
            F.coalesce("large_end", F.lit(0.0)).alias("large_end"),
            F.coalesce("end", "all", F.lit(0.0)).alias("small_end"),
        )
    )


def _planned(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float, seed: int) -> DataFrame:
    """The numbered columns of ``docs`` with size, source_size, target and repeats."""
    doc_id, source, text = (F.col(f"_{docs.columns.index(n)}") for n in ("doc_id", "source", "text"))
    key = F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source))
    at = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) / float(1 << 52)
    rows = numbered(docs).withColumns({"key": key, "at": at, "size": word_count(text)})
    sources = plan(stored(rows.select("key", source.alias("source"), "at", "size")), weights, share, max_epochs)
    found = rows.join(F.broadcast(sources), "key", "left") if is_small(sources) else lookup(rows, sources, "key", "at")
    end = F.when(F.col("size") > F.col("source_size") * LARGE, F.col("large_end")).otherwise(F.col("small_end"))
    return found.withColumn("repeats", F.col("passes") + (F.col("at") < end).cast("int"))


def mixture_plan(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2, seed: int = 7
) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source_size, target (of the source, in
    words), taken (words, repeats counted) and repeats, one row per row of
    ``docs``. Sources get ``weights`` in turn, by code point, and share
    ``share`` times all words; none exceeds ``max_epochs`` times its size. A
    null source is a source of its own, and a null or empty text has size 0.
    The sample depends on ``seed`` and doc_id only: reruns agree, and rows
    with equal ids are taken alike.
    """
    found = _planned(docs, weights, share, max_epochs, seed)
    doc_id = F.col(f"_{docs.columns.index('doc_id')}").alias("doc_id")
    return found.select(
        doc_id, "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def mixture(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2, seed: int = 7
) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as ``mixture_plan`` says."""
    found = _planned(docs, weights, share, max_epochs, seed).where("repeats > 0")
    copies = found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
    return copies.select(*[f"_{i}" for i in range(len(docs.columns))]).toDF(*docs.columns)
