"""Readers for the input tables.

Tables are Parquet files named ``<name>.parquet`` under a data folder (any
Hadoop URI).  Callers select the columns they need; Catalyst prunes the
scan to them and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import checkpoint_root


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity log: one logged app action per row."""
    return read_table(spark, data_dir, "listen_log")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed song catalog: one catalog record per row, artist inlined."""
    return read_table(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity-log files, one text line per row."""
    return read_table(spark, data_dir, "log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog files, one JSON object per file."""
    return read_table(spark, data_dir, "song_files")


def name_below(folder: str) -> Column:
    """``file_name`` without what comes before the folder's own name."""
    without_scheme = lambda path: F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/+", "/")
    parent = without_scheme(F.lit(folder.rstrip("/").rpartition("/")[0]))
    return F.substring(without_scheme(F.col("file_name")), F.length(parent) + 2, F.length("file_name"))


def _json_files(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Text of every ``.json`` file at any depth below ``folder``."""
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json").text(folder, **options)


def log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Activity-log files of JSON lines, as ``log_lines`` gives them; empty lines are left out.

    Large files are read in blocks by many tasks.  A line's number is its place
    in its block plus the lines of the blocks before.  The lines are kept
    in a checkpoint, since a second reading could cut the files into other blocks.
    """
    checkpoint_root(spark)
    lines = _json_files(spark, folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    ).checkpoint()
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.where("line != ''").join(F.broadcast(blocks), ["file_name", "block"])
    return numbered.select("file_name", (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line")


def song_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog files of one JSON object each, as ``song_files`` gives them."""
    files = _json_files(spark, folder, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body"))


def user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile-change messages from other systems."""
    return read_table(spark, data_dir, "user_updates")


def with_position(df: DataFrame) -> DataFrame:
    """Add ``position``, which grows from row to row in the order in which ``df`` was written or sorted.

    Spark reads large files first.  Rows read from Parquet files are therefore
    counted through in the order of the files' part numbers, from 0.  Rows of
    a frame that isn't read from files directly keep the frame's own order.
    """
    try:
        rows = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    except AnalysisException:
        return df.withColumn("position", F.monotonically_increasing_id())
    name = F.element_at(F.split("__file", "/"), -1)
    number = lambda pattern: F.regexp_extract(name, pattern, 1).try_cast("long")
    earlier = Window.orderBy(number("^part-([0-9]+)"), number("[.-]c([0-9]+)[.]"), "__file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("__file").agg(F.count(F.lit(1)).alias("__rows"))
    files = files.select("__file", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    placed = rows.join(F.broadcast(files), "__file")
    return placed.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("__before") + F.col("__row")).alias("position"))


def input_id(*frames: DataFrame) -> str:
    """Names the files that the frames read by path, size and time of change: changed input, another name."""
    parts = []
    for df in frames:
        files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first())
    return hashlib.sha1(repr([tuple(p) for p in parts]).encode()).hexdigest()[:16]
