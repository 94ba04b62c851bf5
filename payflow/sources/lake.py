"""Data-lake I/O.

Landed transaction lines always carry their lineage: ``batch_file`` (the landed
file; names embed the arrival time, so they sort in arrival order) and
``line_no`` (1-based line in that file).  All reads use a declared schema;
nothing is inferred.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from payflow.operators.cleaning import dealt_by
from payflow.schemas import BUSINESS_COLUMNS, BUSINESS_SCHEMA, RAW_SCHEMA
from payflow.session import share_listing

#: CSV dialect of every file we write or read: RFC 4180 quoting, spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "nanValue": "NaN",
    "encoding": "UTF-8",
}


class SchemaMismatch(ValueError):
    """A landed file's columns differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table ``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def _type_name(t: T.DataType) -> str:
    return t.simpleString()


def check_schema(actual: T.StructType, expected: T.StructType, where: str) -> None:
    """Raise ``SchemaMismatch`` naming ``where`` unless names and types match exactly."""
    got = [(f.name, _type_name(f.dataType)) for f in actual.fields]
    want = [(f.name, _type_name(f.dataType)) for f in expected.fields]
    if sorted(got) != sorted(want):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(
            f"{where}: columns do not match the declared schema; "
            f"missing or retyped {missing}, unexpected {extra}")


SMALL_FILE = 64 << 20  # bytes


def check_landed_files(spark: SparkSession, path: str, expected: T.StructType) -> None:
    """Raise ``SchemaMismatch`` naming a Parquet file under ``path`` whose columns are not the expected ones.

    Tasks open the files, all in one job.  Landed files are small and read whole;
    files over ``SMALL_FILE``, which a job wrote and not a landing, have their
    schemas merged by Spark's own distributed footer reader instead, which
    notices other types and further columns.
    """
    names = {field.name: _type_name(field.dataType) for field in expected.fields}

    def problems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for file, content in zip(batch["path"], batch["content"], strict=True):
                stored = {field.name: _type_name(from_arrow_type(field.type)) for field in pq.read_schema(io.BytesIO(content))}
                if stored != names:
                    found.append((file, str(sorted(stored.items() ^ names.items()))))
            yield pd.DataFrame(found, columns=["file", "problem"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    wrong = files.filter(F.col("length") <= SMALL_FILE).select("path", "content").mapInPandas(problems, "file string, problem string").first()
    if wrong:
        raise SchemaMismatch(f"{wrong.file}: columns do not match the declared schema; they differ in {wrong.problem}")
    check_schema(spark.read.option("mergeSchema", "true").parquet(path).schema, expected, path)


def read_raw_batches(spark: SparkSession, path: str, check_each_file: bool = True) -> DataFrame:
    """Read landed transaction lines stored as Parquet with their lineage columns.

    ``path`` is a Parquet file or folder whose rows are landed lines (the 25
    business columns, ``batch_file`` and ``line_no``).  The stored schema must
    equal the declared one, or the read fails naming the path; each file is
    then scanned with the declared schema, so a file whose column types differ
    fails the scan with that file named.  A file lacking a column would read
    as NULLs, so tasks compare every file's own columns first;
    ``check_each_file=False`` leaves that out for folders of files that one job
    wrote, or that were checked when they landed.
    """
    if check_each_file and len(spark.read.schema(RAW_SCHEMA).parquet(path).inputFiles()) > 1:
        check_landed_files(spark, path, RAW_SCHEMA)
    check_schema(spark.read.parquet(path).schema, RAW_SCHEMA, path)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_landed_csv(spark: SparkSession, path: str,
                    glob: str = "*.csv") -> DataFrame:
    """Read flat landed CSV batch files (25-column header, one file per batch).

    ``batch_file`` is the file name and ``line_no`` the 1-based position of the
    line in its file.  A file whose header differs from the declared columns
    fails the read with the file named (``enforceSchema=false``).
    """
    df = (spark.read.options(**CSV_OPTIONS)
          .option("enforceSchema", "false")
          .option("multiLine", "true")
          .option("mode", "FAILFAST")
          .option("pathGlobFilter", glob)
          .schema(BUSINESS_SCHEMA)
          .csv(path))
    # File order survives the scan: block start, then the scan's own row id.
    df = df.select("*", F.col("_metadata.file_name").alias("batch_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"))
    order = Window.partitionBy("batch_file").orderBy("_block", "_pos")
    return (df.withColumn("line_no", F.row_number().over(order).cast("int"))
            .select(*BUSINESS_COLUMNS, "batch_file", "line_no"))


#: Export format of ``write_csv_batches``: business columns and the line number.
EXPORT_SCHEMA = T.StructType(
    BUSINESS_SCHEMA.fields + [T.StructField("line_no", T.IntegerType(), True)])


def write_csv_batches(raw: DataFrame, path: str) -> None:
    """Write landed lines as headed CSV, one ``batch_file=<name>`` folder per batch.

    Each batch's lines go to one file in ``line_no`` order.  Rewriting a batch
    replaces its folder (dynamic partition overwrite); other batches are kept.
    Tasks write batches in arrival order, so a stream that takes the oldest files
    first gets batches of few days at a time.
    """
    (raw.select(*BUSINESS_COLUMNS, "line_no", "batch_file")
        .repartitionByRange("batch_file")
        .sortWithinPartitions("batch_file", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("batch_file")
        .csv(path))


def land_csv_files(raw: DataFrame, path: str) -> None:
    """Add landed lines to a landing folder as headed CSV files that hold many whole batches each.

    ``batch_file`` is a column, so the number of files follows the lines and not
    the batches.  Files hold batches in arrival order.
    """
    (dealt_by(raw.select(*BUSINESS_COLUMNS, "line_no", "batch_file"), "batch_file", ordered=True)
     .sortWithinPartitions("batch_file", "line_no")
     .write.mode("append").options(**CSV_OPTIONS).csv(path))


def read_csv_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read folders written by ``write_csv_batches`` back with the declared schema."""
    share_listing(spark)
    schema = T.StructType(EXPORT_SCHEMA.fields
                          + [T.StructField("batch_file", T.StringType(), True)])
    return (spark.read.options(**CSV_OPTIONS)
            .option("enforceSchema", "false")
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path)
            .select(*BUSINESS_COLUMNS, "batch_file", "line_no"))


def write_zone(df: DataFrame, path: str, partition_by: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a lake zone; the partitions present in ``df`` are replaced.

    Dynamic partition overwrite makes reprocessing idempotent: rewriting a
    partition replaces it, other partitions are kept.  No shuffle is added:
    frames arrive range-partitioned on ``batch_file``, so each task writes to
    the few partitions its arrival-time range covers.
    """
    writer = (df.write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy(partition_by))
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
