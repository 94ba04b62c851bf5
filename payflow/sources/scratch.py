"""Intermediate tables of a running job, kept as Parquet in the shared checkpoint folder.

A written table cuts lineage like ``checkpoint()`` does, but keeps its columns
prunable and compressed.  Every table made here is removed when the job drops
it, or when the Python process ends.
"""

from __future__ import annotations

import atexit
import contextlib

from pyspark.sql import DataFrame, SparkSession

from payflow.session import scratch_dir


class Scratch:
    """A folder of its own for one job's intermediate tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = scratch_dir(spark, name)
        self._tables = 0
        atexit.register(self.close)

    def new_path(self) -> str:
        """A path in this folder that nothing uses yet."""
        self._tables += 1
        return f"{self.path}/{self._tables}"

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored rows."""
        path = self.new_path()
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Remove a table that ``save`` returned and that nothing reads any more."""
        folders = {f.rsplit("/", 1)[0] for f in table.inputFiles()}
        for folder in folders:
            if f"{self.path.rsplit('/', 1)[-1]}/" in folder:
                self._delete(folder)

    def close(self) -> None:
        """Remove the folder with all its tables."""
        atexit.unregister(self.close)
        with contextlib.suppress(Exception):  # the session may have ended before
            self._delete(self.path)

    def _delete(self, path: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)


def saved(df: DataFrame, name: str = "rows") -> DataFrame:
    """``df`` computed once and kept in the shared folder until the process ends."""
    return Scratch(df.sparkSession, name).save(df)
