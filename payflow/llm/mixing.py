"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks.

Every source is a stream of its documents in a shuffled, repeatable order, cut
into blocks of equally many words.  All blocks lie on one line, source after
source, as long as their targets.  The schedule visits the line in van der Corput
order (the bits of the slot's number, reversed, are the place), so every stretch
of the mix holds all sources in nearly their target proportions, and each block
has exactly one slot, however many there are.  The n-th slot of a source takes its
n-th block; a source wanted beyond its size starts over once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payflow.llm.rows import ROW_KEY, from_files, text_or_empty, with_row_key
from payflow.operators.running import running_total
from payflow.sources.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 1 << 10  # equal parts of all blocks, to find a block's source by an equality join
MAX_REPEATS = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """One row per source of ``sizes`` (``source, size``): its place, size and target.

    Sources are ordered by code point, NULL last, and weighted by ``weights`` in
    turn.  The targets add up to ``share`` times all sizes; a target stops at
    twice its source's size and the others share what it leaves by their weights.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    wanted = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(place))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                 (F.col("source_no") - 1) % len(weights) + 1))
              .withColumn("limit", F.lit(float(MAX_REPEATS)) * F.col("source_size")))
    # In the order in which sources reach their limit: the level that the rest would share.
    full = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    every = Window.partitionBy()
    level = ((share * F.sum("source_size").over(every)
              - F.coalesce(F.sum("limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
    wanted = wanted.withColumn("level", level)
    shared = F.min(F.when(F.col("level") <= F.col("limit") / F.col("weight"),
                          F.struct(F.col("limit") / F.col("weight"), "level"))).over(every)["level"]
    return (wanted.withColumn("target", F.least("limit", F.coalesce(shared, F.lit(0.0)) * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def slot_of(place: Column, places: int) -> Column:
    """When the van der Corput sequence over at least ``places`` places visits ``place``."""
    bits = max(1, (places - 1).bit_length())
    return F.conv(F.reverse(F.lpad(F.bin(place), bits, "0")), 2, 10).cast("long")


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``source_no, block, slot``: a slot of the mix for each block of every source."""
    targets = targets.select("source_no", F.ceil(F.round("target") / block_words).alias("blocks"))
    total = targets.agg(F.sum("blocks")).first()[0] or 0
    cell = -(-total // CELLS) or 1
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = (targets.withColumn("end", F.sum("blocks").over(upto)).withColumn("start", F.col("end") - F.col("blocks")).filter("blocks > 0")
             .select("source_no", "start", "end", F.explode(F.expr(f"sequence(start div {cell}, (end - 1) div {cell})")).alias("cell")))
    picked = (targets.sparkSession.range(total).withColumnRenamed("id", "place").withColumn("cell", F.expr(f"place div {cell}"))
              .join(lines, "cell").filter((F.col("place") >= F.col("start")) & (F.col("place") < F.col("end")))
              .select("source_no", slot_of(F.col("place"), total).alias("slot")).withColumn("part", F.shiftright("slot", 16)))
    return (running_total(picked, ["source_no"], "part", ["slot"], F.lit(1), "block")
            .select("source_no", "block", "slot"))


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        block_words: int = 1024) -> DataFrame:
    """What the mix takes of every document, one row per row of ``documents``.

    Columns: ``__row_key, doc_id, source, size, source_size, target, taken``
    (words, repeats counted), ``first_slot``, where in the mix the document
    first appears (NULL if it is not taken), and ``slots``, where each pass
    through its source begins it.  A NULL text has size 0, a NULL
    source is a source of its own, and equal rows count each for themselves.
    Only a source's last block is cut, so each source gives its rounded target.
    """
    scratch = Scratch(documents.sparkSession, "mix")
    sizes = scratch.save(with_row_key(documents.select("doc_id", "source", "text")).select(
        ROW_KEY, "doc_id", "source", F.regexp_count(text_or_empty("text"), F.lit(WORD)).cast("long").alias("size")))
    targets = scratch.save(source_targets(sizes, weights, share))
    shuffled = F.xxhash64("doc_id", "size")
    placed = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("order", shuffled).withColumn("part", F.shiftright("order", 52)))
    placed = scratch.save(running_total(placed, ["source_no"], "part", ["order", "doc_id", ROW_KEY], F.col("size"), "start"))
    # The source's stream runs through its documents up to twice and ends at the target.
    passes = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    pieces = (passes.select(ROW_KEY, "source_no", "pass", begin.alias("from"),
                            F.least(begin + F.col("size"), F.round("target").cast("long")).alias("to"))
              .filter("`from` < `to`")
              .withColumn("block", F.explode(F.expr(f"sequence(`from` div {block_words}, (`to` - 1) div {block_words})")))
              .withColumn("words", F.least("to", (F.col("block") + 1) * block_words)
                          - F.greatest("from", F.col("block") * block_words)))
    taken = (pieces.join(_schedule(targets, block_words), ["source_no", "block"])
             .groupBy(ROW_KEY, "pass").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
             .groupBy(ROW_KEY).agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"),
                                   F.array_sort(F.collect_list("slot")).alias("slots")))
    return (placed.join(taken, ROW_KEY, "left")
            .select(ROW_KEY, "doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot", "slots"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents, in its order: each as often as it was taken, rounded to whole documents.

    Documents without words are in no block and stay out of the mix.  The copies
    of a document from a source smaller than a block, which share a slot, stand
    half the mix apart.
    """
    documents = from_files(documents)
    copies = mix(documents).select(ROW_KEY, F.round(F.col("taken") / F.col("size")).cast("int").alias("__copies"),
                                   F.col("slots").alias("__slots")).filter("__copies > 0")
    copies = Scratch(documents.sparkSession, "copies").save(copies)
    slots = 1 + (copies.agg(F.max(F.array_max("__slots"))).first()[0] or 0)
    apart = F.expr(f"array(__slots[0], (__slots[0] + {slots // 2}) % {slots})")
    copies = copies.withColumn("__slots", F.when(F.expr("size(__slots) = 2 and __slots[0] = __slots[1]"), apart).otherwise(F.col("__slots")))
    return (with_row_key(documents).join(copies, ROW_KEY)
            .withColumn("__slot", F.explode(F.slice("__slots", F.lit(1), F.col("__copies"))))
            .sort("__slot", ROW_KEY).select(*documents.columns))
