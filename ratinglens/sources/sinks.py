"""Sinks: stored tables, exports and the listing of stored tables.

Every write replaces its target, so rerunning a job leaves the same
tables and rows instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path``, replacing what was there, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def stored_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables stored directly under ``root``, on any file system Spark can read."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return sorted(x.getPath().getName() for x in found
                  if x.isDirectory() and not x.getPath().getName().startswith((".", "_")))


def list_tables(spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> DataFrame:
    """(table_name, n_rows) of the tables under ``root``, or of those among ``names``."""
    result = spark.createDataFrame([], "table_name string, n_rows bigint")
    for name in stored_tables(spark, root):
        if names is None or name in names:
            rows = spark.read.parquet(f"{root}/{name}")
            result = result.unionByName(rows.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(name)))
    return result


# Null fields are written as this marker so that an empty text stays empty.
CSV_NULL = "\\N"


def export_csv(df: DataFrame, path: str) -> None:
    """Export rows as CSV with a header, keeping quotes, commas and outer spaces."""
    (df.write.mode("overwrite")
     .option("nullValue", CSV_NULL)
     .option("emptyValue", '""')
     .option("header", "true")
     .option("quote", '"')
     .option("escape", '"')
     .option("quoteAll", "false")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8")
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a CSV written by :func:`export_csv` with the given schema."""
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("nullValue", CSV_NULL)
            .option("emptyValue", "")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("encoding", "UTF-8")
            .csv(path))
