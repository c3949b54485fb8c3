"""Readers for log files and the province file, stored as plain text or as lines in Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from airtally.files import to_stream_path
from airtally.sizing import repartition_if_few_splits

LOG_LINES = "line_id bigint, file_name string, line_text string"
PROVINCE_LINES = "line_no bigint, line_text string"
PROVINCE_EDITS = "edit_no bigint, edited_at timestamp, line_text string"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log with ``read_lines``, repartitioning if needed to parse it across the cluster."""
    lines = read_lines(spark, path)
    return repartition_if_few_splits(lines, lines, "line_id")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from the text files at ``path``, or from Parquet if it ends in ``.parquet``.

    Lines from text files get unique IDs that increase monotonically within each file.
    """
    if _is_parquet_path(path):
        return spark.read.schema(LOG_LINES).parquet(path)
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )


def stream_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive at ``path``, reading each file once."""
    options = batch_size_options(spark, files_per_batch)
    lines = spark.readStream.options(**options).text(to_stream_path(spark, path))
    return lines.selectExpr("_metadata.file_name AS file_name", "value AS line_text")


def batch_size_options(spark: SparkSession, max_files: int | None) -> dict[str, int]:
    """Return options that cap each micro-batch at ``max_files``, or 256 MB per core if unset."""
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    return {"maxBytesPerTrigger": spark.sparkContext.defaultParallelism * 256 * 2**20}


def read_province_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the province file as numbered lines, from Parquet if ``path`` ends in ``.parquet``."""
    if _is_parquet_path(path):
        return spark.read.schema(PROVINCE_LINES).parquet(path)
    return read_lines(spark, path).selectExpr("line_id + 1 AS line_no", "line_text")


def read_province_edits(spark: SparkSession, path: str) -> DataFrame:
    """Read the timestamped edits to the province file."""
    return spark.read.schema(PROVINCE_EDITS).parquet(path)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
