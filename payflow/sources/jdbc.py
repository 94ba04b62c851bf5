"""Bulk export of the star schema into a relational database over JDBC.

Connection settings come from the caller.  Tables are exported dimensions
first, then facts; each export reads the target's key columns back and
appends only rows whose key is absent (NULL-safe for the payment-method
pair), so a second run inserts nothing.  Spark writes each partition over
its own connection, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow.operators import star
from payflow.operators.warehouse import insert_if_absent, read_warehouse_table


def read_keys(spark: SparkSession, url: str, table: str, keys: list[str],
              properties: dict[str, str]) -> DataFrame | None:
    """Key columns of a database table, or None when the table does not exist yet."""
    query = f"(SELECT {', '.join(keys)} FROM {table}) keys_of_{table}"
    try:
        return spark.read.jdbc(url, query, properties=properties)
    except Exception as exc:
        text = str(exc).lower()
        if "does not exist" in text or "not found" in text or "undefined table" in text:
            return None
        raise


def export_table(df: DataFrame, url: str, table: str, keys: list[str],
                 properties: dict[str, str], null_safe: bool = False) -> int:
    """Append rows of ``df`` whose key is absent from the database table; returns the count."""
    spark = df.sparkSession
    existing = read_keys(spark, url, table, keys, properties)
    new = insert_if_absent(df, existing, keys, null_safe).checkpoint(eager=True)
    n = new.count()
    if n or existing is None:
        new.write.jdbc(url, table, mode="append", properties=properties)
    return n


def export_warehouse(spark: SparkSession, warehouse: str, url: str,
                     properties: dict[str, str]) -> DataFrame:
    """Export the five warehouse tables; returns ``table_name, row_count`` read back."""
    for name in star.DIMENSIONS + ["fact_transactions"]:
        table = read_warehouse_table(spark, warehouse, name)
        if table is None:
            continue
        export_table(table.select(*star.TABLE_COLUMNS[name]), url, name,
                     star.NATURAL_KEYS[name], properties, name in star.NULL_SAFE_KEYS)
    counts = []
    for name in star.DIMENSIONS + ["fact_transactions"]:
        n = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {name}) c_{name}",
                            properties=properties).first()[0]
        counts.append((name, int(n)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint").select(
        "table_name", F.col("row_count"))
