"""Declared schemas and readers for the raw tables.

Raw files are read with fixed schemas instead of inferred ones, so a file
with an extra or reordered column still yields the columns the jobs expect
and the parquet scan only decodes the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_s", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MOVIE_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

RATING_FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("op", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrival_time", T.TimestampType()),
])

REC_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n_recs", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("title_query", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "movie_updates": MOVIE_UPDATES_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "rec_requests": REC_REQUESTS_SCHEMA,
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_movie_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_updates")


def read_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed")


def read_rec_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a file stream with its declared schema.

    New parquet files dropped beside the table's files are picked up as
    they appear; a single-file table is a stream of one file.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if not _is_directory(spark, path):
        # A file stream watches a folder; a one-file table is matched by a
        # glob naming exactly that file.
        head, _, tail = path.rpartition("/")
        path = f"{head}/{tail[:-1]}{{{tail[-1]}}}"
    return reader.load(path)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
