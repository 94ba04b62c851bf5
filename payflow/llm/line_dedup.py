"""Remove boilerplate lines that spread over many sites, with mergeable distinct-site sketches.

Each line's sites are counted by HyperLogLog sketches that merge in one
aggregation, so a line that stands in most documents is reduced before it is
shuffled.  Lines whose estimate is near the threshold are counted exactly.

A document that is copied to many sites takes all its lines there, which does
not make them boilerplate.  So each distinct text counts once, however many
sites have it; whole copies are left to document deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.llm.rows import ROW_KEY, from_files, text_or_empty, with_row_key
from payflow.sources.scratch import Scratch

NEAR = 0.1  # estimates this close to the threshold, as a share of it, are counted exactly


def document_lines(documents: DataFrame) -> DataFrame:
    """``__row_key, doc_id, site, whole, line_no, line`` for every line that is not blank.

    ``line``, ``site`` and ``whole`` (the document's text) are hashes; white space
    at either end of a line does not count.
    """
    lines = F.transform(F.split(text_or_empty("text"), "\n"), lambda line: F.regexp_replace(line, r"^\s+|\s+$", ""))
    hashed = with_row_key(documents.select("doc_id", "source", "text")).select(
        ROW_KEY, "doc_id", F.when(F.col("source").isNotNull(), F.xxhash64("source")).alias("site"),
        F.xxhash64("text").alias("whole"), F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line))).alias("hashes"))
    return (hashed.select("*", F.posexplode("hashes").alias("line_no", "line")).filter(F.col("line").isNotNull())
            .select(ROW_KEY, "doc_id", "site", "whole", "line_no", "line"))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line, sites, first`` of the lines on at least ``min_sites`` sites, each distinct text counted once.

    A text that several sites have adds one to the count, not one per site.
    ``first`` is the line's first place (document id, row, line number).
    """
    counted = (lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"),
        F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), ROW_KEY, "line_no")).alias("first"))
        .filter(F.col("sites") >= min_sites * (1 - NEAR)))
    counted = Scratch(lines.sparkSession, "spread-lines").save(counted)
    near = counted.filter(F.col("sites") <= min_sites * (1 + NEAR))
    placed = lines.filter(F.col("site").isNotNull())
    exact = (placed.join(near.select("line"), "line", "left_semi")
             .groupBy("line", "site").agg(F.lit(1)).groupBy("line").agg(F.count(F.lit(1)).alias("exact_sites")))
    origin = F.when(F.min("site") == F.max("site"), F.min("site")).otherwise(F.col("whole"))
    origins = (placed.join(counted.select("line"), "line", "left_semi")
               .groupBy("line", "whole").agg(origin.alias("origin"))
               .groupBy("line", "origin").agg(F.lit(1)).groupBy("line").agg(F.count(F.lit(1)).alias("origins")))
    return (counted.join(exact, "line", "left").withColumn("sites", F.coalesce("exact_sites", "sites"))
            .join(origins, "line").filter((F.col("sites") >= min_sites) & (F.col("origins") >= min_sites))
            .select("line", "sites", "first"))


def remove_spread_lines(documents: DataFrame, min_sites: int = 10) -> DataFrame:
    """``documents`` with a text free of lines that stand on ``min_sites`` sites or more.

    Copies of a whole text count as one site together.
    The first document that has such a line keeps it, once, so nothing vanishes
    from the corpus; ties in the id go to one row.  ``source`` is the site;
    rows without one add no site but are cleaned too.  ``__removed_lines``
    counts what a document lost.  A NULL text stays NULL.
    """
    documents = from_files(documents)
    lines = Scratch(documents.sparkSession, "lines").save(document_lines(documents))
    spread = spread_lines(lines, min_sites)
    removed = (lines.join(spread, "line")
               .filter((F.col(ROW_KEY) != F.col("first")[ROW_KEY]) | (F.col("line_no") != F.col("first.line_no")))
               .groupBy(ROW_KEY).agg(F.collect_list("line_no").alias("__removed")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("__removed", i)), "\n")
    return (with_row_key(documents).join(removed, ROW_KEY, "left")
            .withColumn("text", F.when(F.col("__removed").isNull(), F.col("text")).otherwise(kept))
            .withColumn("__removed_lines", F.coalesce(F.size("__removed"), F.lit(0)))
            .select(*documents.columns, "__removed_lines"))


def documents_without_boilerplate(documents: DataFrame) -> DataFrame:
    """``documents`` without spread lines; a document that had nothing else goes."""
    cleaned = remove_spread_lines(documents)
    return (cleaned.filter((F.col("__removed_lines") == 0) | F.col("text").rlike(r"\S"))
            .drop("__removed_lines"))
