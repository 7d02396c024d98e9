"""Read source files as DataFrames of numbered lines, so errors can be traced to a source line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestry import schemas
from harvestry.storage.scratch import materialized

# A DataFrame of lines, a ``.parquet`` table of lines, or a path or glob of text files.
LineSource = DataFrame | str


def read_delimited_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read delimited files as ``line_id``, ``file_name``, ``line_no`` and ``raw_line``."""
    if isinstance(source, DataFrame):
        return source
    if _is_line_table(source):
        return spark.read.schema(schemas.DELIMITED_LINE).parquet(source)
    return read_numbered_lines(spark, source)


def read_json_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read JSON Lines files as a unique ``line_id`` and a ``raw_line`` string."""
    if isinstance(source, DataFrame):
        return source
    if _is_line_table(source):
        return spark.read.schema(schemas.JSON_LINE).parquet(source)
    return spark.read.text(source).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("raw_line"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as raw bytes and number each file's lines from 1.

    A large file is read as parallel blocks. Lines are numbered within each block and only the
    per-block line counts are sorted, so no task has to process a whole file. The lines are
    materialized first because a second scan might split the files differently.
    """
    raw_df = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("raw_line"),
    )
    lines_df = materialized(raw_df, "lines")
    block_stats_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("num_lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("num_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = block_stats_df.select(
        "file_name", "block", (last_line_no - F.col("last_id")).alias("shift")
    )
    return (
        lines_df.join(materialized(offsets_df, "blocks"), ["file_name", "block"])
        .withColumn("line_no", F.col("line_id") + F.col("shift"))
        .select(*schemas.DELIMITED_LINE.names)
    )


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
