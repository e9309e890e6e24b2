"""Mix sources to target weights with a low-discrepancy schedule.

Each source has a weight. The mix takes as many words as all documents hold, shared by
weight, but a source gives at most ``max_passes`` times its own size; what it cannot give
goes to the others by weight. A source's documents are shuffled once, by a hash, into a
stream that repeats until the target is met, and the stream is cut into blocks of equal
size. Slots of the schedule follow the golden ratio: the fractional parts of i * phi,
mapped through the cumulative shares, give each source its slots evenly spread, and the
r-th slot of a source takes its r-th block. Whoever stops reading anywhere has seen the
sources close to their shares.

The schedule has a fixed number of slots, so its table stays small at any corpus size. A source
too small for any of them gets one behind the last. What a source gives are the words of its
blocks that have a slot; a block is as long as the source's target divided by its slots.
Null and empty texts have size 0 and are never taken; a null source is a source of its own;
repeated rows are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1 << 16
TOGETHER = 4096  # documents that a window runs over, about


def word_count(text) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the distinct sources, in code point order with null last, the weights in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (sources.select("source").distinct()
            .withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights))))


def _targets(totals: DataFrame, max_passes: float) -> DataFrame:
    """Share all words by weight, capped at ``max_passes`` times a source's size.

    In the order in which sources reach their caps, a source is capped when the level that
    the rest would share lies above its own cap; the first one below sets everyone's level.
    """
    cap = F.col("source_size") * max_passes
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("key"))  # one row per source
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (totals.withColumn("level", level)
            .withColumn("open", F.when(F.col("level") * F.col("weight") < cap, F.col("level")))
            .withColumn("target", F.least(cap, F.col("weight") * F.coalesce(F.max("open").over(every), F.lit(0.0))))
            .drop("level", "open"))


def _schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(key, block, slot): the slots of each source, numbered in order."""
    spark = targets.sparkSession
    order = Window.orderBy("key")
    total = F.sum("target").over(Window.partitionBy())
    edges = targets.where("target > 0").select(
        ((F.sum("target").over(order) - F.col("target")) / total).alias("u"), F.lit(-1).cast("long").alias("slot"), "key")
    points = spark.range(slots).select(
        F.expr("(id + 0.5D) * 0.6180339887498949D % 1D").alias("u"), F.col("id").alias("slot"),
        F.lit(None).cast("string").alias("key"))
    # At most one row per slot and source passes through these windows.
    found = edges.union(points).withColumn(
        "key", F.last("key", ignorenulls=True).over(Window.orderBy("u", "slot"))).where("slot >= 0").drop("u")
    without = targets.where("target > 0").join(found, "key", "left_anti").select(
        (F.row_number().over(order) + slots - 1).cast("long").alias("slot"), "key")
    found = found.unionByName(without)
    return found.select("key", "slot", (F.row_number().over(
        Window.partitionBy("key").orderBy("slot")) - 1).cast("long").alias("block"))


def mix_sources(df: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", keep: list[str] | None = None, max_passes: int = 3,
                slots: int = SLOTS, seed: int = 7) -> DataFrame:
    """The mix: one row per document and pass over its source.

    ``row`` holds the columns ``keep`` (all by default), ``pass`` counts from 0, ``words`` is
    how many words this pass takes (less than ``size`` only where a source's target ends
    inside the document), ``taken`` their sum over all passes, and ``slot`` the place in the
    schedule. Pass 0 is there for every document, also when it takes nothing.
    ``weights`` has one row per ``source`` with its ``weight``.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    keep = df.columns if keep is None else keep
    docs = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                     F.col(f"`{source_col}`").cast("string").alias("source"),
                     word_count(F.col(f"`{text_col}`")).alias("size"),
                     F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")).alias("place"))
    docs = docs.withColumn("key", key).withColumn("piece", F.pmod("place", F.lit(df.count() // TOGETHER + 64))).drop("source")
    pieces = docs.groupBy("key", "piece").agg(F.sum("size").alias("piece_size"))
    pieces = pieces.withColumn("before", F.sum("piece_size").over(Window.partitionBy("key").orderBy("piece"))
                               - F.col("piece_size"))
    totals = pieces.groupBy("key").agg(F.sum("piece_size").alias("source_size"))
    targets = _targets(totals.join(weights.select(key.alias("key"), "weight"), "key"), max_passes)
    plan = _schedule(targets, slots)
    targets = (targets.join(plan.groupBy("key").agg(F.count("*").alias("n_slots")), "key", "left")
               .withColumn("unit", F.col("target") / F.col("n_slots")))

    inside = Window.partitionBy("key", "piece").orderBy("place", "size")
    placed = (docs.join(pieces.join(targets, "key").drop("piece_size"), ["key", "piece"])
              .withColumn("start", F.col("before") + F.sum("size").over(
                  inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    # Words from here to the end of the source's last block.
    left = F.coalesce(F.round(F.col("n_slots") * F.col("unit")), F.lit(0)).cast("long") - F.col("start")
    words = [F.greatest(F.lit(0), F.least("size", left - p * F.col("source_size"))).cast("long")
             for p in range(max_passes)]
    placed = placed.withColumn("by_pass", F.array(*words)).withColumn(
        "taken", F.aggregate("by_pass", F.lit(0).cast("long"), lambda a, x: a + x))
    passes = placed.select("*", F.posexplode("by_pass").alias("pass", "words")).where("pass = 0 or words > 0")
    at = (F.col("pass") * F.col("source_size") + F.col("start")) / F.col("unit")
    passes = passes.withColumn("block", F.least(F.floor(at), F.col("n_slots") - 1))
    # The schedule has a fixed number of rows, whatever the corpus.
    return (passes.join(F.broadcast(plan), ["key", "block"], "left")
            .select("row", "size", "source_size", "target", "taken", "pass", "words", "slot"))


def first_words(text, count) -> F.Column:
    """The text up to the end of its ``count``-th word, spacing kept."""
    parts = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(parts, F.lit(1), count.cast("int")), "")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, cycled_weights(docs), keep=["doc_id"])
    return mixed.where("pass = 0").select("row.doc_id", "size", "source_size", "target", "taken",
                                         F.when(F.col("words") > 0, F.col("slot")).alias("slot"))
