"""The ingest job: read landed batches, clean, screen and route to lake zones.

Zones live under one lake root, each partitioned by arrival day (taken from
the landed file's name):

* ``processed``  -- normal rows, without the reason column;
* ``suspicious`` -- flagged rows, with ``suspicion_reason``;
* ``rejected``   -- kept lines whose timestamp cannot be parsed, with stage and reason;
* ``metrics``    -- one row per batch with its line counts.

Zones only grow.  Every row carries the number of the run that wrote it, and
reading a zone returns, of each batch, the rows of its latest finished run: the
one that ``metrics``, written last, names.  So processing a batch again, with
other rules, after a correction or after a crash, replaces its rows in all zones
and never touches another batch.  One folder per day (not per batch) keeps the
number of partitions in step with time.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payflow.functions.columns import arrival_date
from payflow.functions.rules import DEFAULT_RULES, FraudRules, RuleList
from payflow.operators import reports
from payflow.operators.analytics import with_usd
from payflow.operators.cleaning import BAD_TIMESTAMP, clean_lines
from payflow.operators.screening import normal_rows, suspicious_rows, tag_lines
from payflow.operators.star import SOURCE_COLUMNS
from payflow.operators.warehouse import LOADED_BATCHES, load_normal_rows, path_exists, read_warehouse_table, table_location
from payflow.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from payflow.sources.lake import write_zone
from payflow.sources.scratch import saved

ZONES = ("processed", "suspicious", "rejected", "metrics")
#: Partition column of the zones written by the batch job.
DAY = "arrival_date"
#: The run that wrote a row.
RUN = "run"

PROCESSED_SCHEMA = CLEAN_SCHEMA
SUSPICIOUS_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields + [T.StructField("suspicion_reason", T.StringType(), True)])
REJECTED_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields + [T.StructField("stage", T.StringType(), True),
                           T.StructField("reason", T.StringType(), True)])


@dataclass(frozen=True)
class Lake:
    """Zone folders under one lake root."""

    root: str

    def zone(self, name: str) -> str:
        return os.path.join(self.root, name)


def zones_of(raw: DataFrame, tagged: DataFrame) -> dict[str, DataFrame]:
    """Processed, suspicious, rejected and metrics frames of tagged kept lines."""
    bad = F.col(BAD_TIMESTAMP)
    reason = F.col("suspicion_reason")
    return {
        "processed": tagged.filter(~bad & reason.isNull()).select(*CLEAN_COLUMNS),
        "suspicious": tagged.filter(reason.isNotNull()).select(*CLEAN_COLUMNS,
                                                               "suspicion_reason"),
        "rejected": tagged.filter(bad).select(*CLEAN_COLUMNS)
        .withColumn("stage", F.lit("clean")).withColumn("reason", F.lit("bad_timestamp")),
        "metrics": reports.batch_metrics_from_tags(raw, tagged),
    }


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, arrival_date("batch_file"))


def new_run() -> int:
    """A number larger than that of any earlier run."""
    return time.time_ns()


def add_to_zone(rows: DataFrame, lake: Lake, name: str, run: int, partition_by: str = DAY) -> None:
    """Add a run's rows, which have a ``batch_file``, to a zone."""
    (with_day(rows).withColumn(RUN, F.lit(run)).drop(*({DAY} - {partition_by}))
     .write.mode("append").partitionBy(partition_by).parquet(lake.zone(name)))


def screen_batches(raw: DataFrame, lake: Lake, rules: FraudRules | RuleList = DEFAULT_RULES,
                   batches: DataFrame | None = None, partition_by: str = DAY, fx: DataFrame | None = None) -> None:
    """Clean, screen and route landed lines to the lake zones.

    ``raw`` is the landed data; ``batches`` (rows with a ``batch_file``)
    limits the run to those batches.  Rules on ``amount_usd`` need the rates
    ``fx``.  Zones are partitioned by arrival day;
    ``partition_by="batch_file"`` gives one folder per batch instead, for small
    deployments that want a folder per landed file.  The tagged lines are
    persisted once so that the zone writes share one per-batch shuffle; the
    cache is released afterwards.
    """
    if batches is not None:
        raw = raw.join(batches.select("batch_file").distinct(), "batch_file", "left_semi")
    run = new_run()
    lines = clean_lines(raw, ordered=partition_by == DAY)
    lines = lines if fx is None else with_usd(lines, fx)
    tagged = tag_lines(lines, rules).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, frame in zones_of(raw, tagged).items():  # metrics, which finish the run, come last
            add_to_zone(frame, lake, name, run, partition_by)
    finally:
        tagged.unpersist()


def latest_only(rows: DataFrame, spark: SparkSession, lake: Lake) -> DataFrame:
    """Of each batch, the rows of its latest finished run."""
    if not path_exists(spark, lake.zone("metrics")):
        return rows.limit(0)
    metrics = spark.read.parquet(lake.zone("metrics"))
    return of_runs(rows, metrics, metrics.groupBy("batch_file").agg(F.max(RUN).alias(RUN)))


def of_runs(rows: DataFrame, metrics: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` of a zone that belong to the ``wanted`` batches and runs, which are some of those in ``metrics``.

    Where all batches of a run are wanted, its number tells its rows.  Only rows
    of other runs are matched batch by batch.
    """
    found = (metrics.filter("batch_file is not null").select("batch_file", RUN)
             .join(wanted.select("batch_file", RUN, F.lit(True).alias("_wanted")), ["batch_file", RUN], "left"))
    runs = (found.groupBy(RUN).agg(F.count_if(F.col("_wanted").isNull()).alias("others"), F.count("_wanted").alias("wanted"))
            .filter("wanted > 0").collect())  # a row for each run
    whole, partly = [r[RUN] for r in runs if not r.others], [r[RUN] for r in runs if r.others]
    taken = rows.filter(F.col("batch_file").isNotNull() & F.col(RUN).isin(whole))
    if not partly:
        return taken
    return taken.unionByName(rows.filter(F.col(RUN).isin(partly)).join(wanted, ["batch_file", RUN], "left_semi").select(*rows.columns))


def load_new_batches(spark: SparkSession, lake: Lake, folder: str) -> dict[str, int]:
    """Load the normal rows of batches that the warehouse ``folder`` has not seen yet, and remember them.

    Only the arrival days of those batches are read.  A batch that was screened
    again is loaded again, which adds what was not normal before.  A load that
    stops halfway is repeated by the next one and completes it.
    """
    if not path_exists(spark, lake.zone("metrics")):
        return {}
    metrics = spark.read.parquet(lake.zone("metrics"))
    runs = metrics.groupBy("batch_file").agg(F.max(RUN).alias(RUN))
    loaded = read_warehouse_table(spark, folder, LOADED_BATCHES)
    new = saved(runs if loaded is None else runs.join(loaded, ["batch_file", RUN], "left_anti"), "new-batches")
    days = [day for day, in new.select(arrival_date("batch_file")).distinct().collect()]  # as many as days
    if not days:
        return {}
    if path_exists(spark, lake.zone("processed")):
        stored = spark.read.schema(T.StructType([*PROCESSED_SCHEMA.fields, T.StructField(RUN, T.LongType()), T.StructField(DAY, T.DateType())]))
        rows = stored.parquet(lake.zone("processed")).filter(F.col(DAY).isin(days))
        appended = load_normal_rows(spark, saved(of_runs(rows, metrics, new).select(*SOURCE_COLUMNS), "new-rows"), folder)
    else:
        appended = {}
    new.select("batch_file", RUN).write.mode("append").parquet(table_location(folder, LOADED_BATCHES))
    return appended


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows in a zone's or table's folder, replaced ones included; None if it holds no file."""
    if not path_exists(spark, path):
        return None
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
             .load(path).select("path"))
    return None if files.isEmpty() else spark.read.parquet(path)


def read_zone(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """Read a zone back with its declared schema; an absent zone reads as empty."""
    schema = {"processed": PROCESSED_SCHEMA, "suspicious": SUSPICIOUS_SCHEMA,
              "rejected": REJECTED_SCHEMA}.get(name)
    path = lake.zone(name)
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    if schema is None:
        return latest_only(spark.read.parquet(path), spark, lake)
    # Declared data columns; a batch file that is a folder name is taken as text.
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(RUN, T.LongType())])).parquet(path)
    return latest_only(stored, spark, lake).select(*schema.names)


def zone_assignments(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per kept line across the zones: batch, line, id, zone and reason."""
    cols = ["batch_file", "line_no", "transaction_id"]
    processed = read_zone(spark, lake, "processed").select(
        *cols, F.lit("processed").alias("zone"), F.lit(None).cast("string").alias(
            "suspicion_reason"))
    suspicious = read_zone(spark, lake, "suspicious").select(
        *cols, F.lit("suspicious").alias("zone"), "suspicion_reason")
    rejected = read_zone(spark, lake, "rejected").select(
        *cols, F.lit("rejected").alias("zone"), F.lit(None).cast("string").alias(
            "suspicion_reason"))
    return processed.unionByName(suspicious).unionByName(rejected)


def write_split(screened: DataFrame, lake: Lake) -> dict[str, bool]:
    """Write the normal side (no reason column) and the suspicious side (with it).

    An empty side is not written.  Returns which sides were written.
    """
    screened, written = screened.persist(StorageLevel.MEMORY_AND_DISK), {}
    try:
        for name, side in (("processed", normal_rows(screened)), ("suspicious", suspicious_rows(screened))):
            written[name] = not side.isEmpty()
            if written[name]:
                write_zone(with_day(side), lake.zone(name), DAY)
    finally:
        screened.unpersist()
    return written


def read_side(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A side that ``write_split`` wrote, empty if it had no rows."""
    schema = {"processed": PROCESSED_SCHEMA, "suspicious": SUSPICIOUS_SCHEMA}[name]
    if not path_exists(spark, lake.zone(name)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(lake.zone(name))
