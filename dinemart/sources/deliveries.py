"""Read delivered JSON files as rows of `line_id`, `delivered_at` and `json_line`.

A delivery is a directory named after its load timestamp, such as `delivery=20200519T011108548000`
(date, `T`, time, microseconds). Its lines are ordered by file path, then by position within the file.
Files outside a delivery directory use the caller's timestamp, defaulting to the current time.
"""

from __future__ import annotations

import os
import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.documents import is_blank, is_object, parse_json_array
from dinemart.functions.times import TimestampLike, timestamp_literal
from dinemart.sources.files import HadoopPath

# Sort key that orders lines from oldest to newest.
LINE_ORDER = ("delivered_at", "line_id")

_DELIVERY_DIR_PATTERN = r"delivery=([0-9]{8}T[0-9]{12})"
_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"


def read_lines(
    spark: SparkSession,
    path: str,
    loaded_at: TimestampLike | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read lines from the file at `path`, or recursively from all files under it.

    With `multiline`, each file holds one JSON array with any formatting, and each element becomes a line.
    A file with a single object becomes one line. Malformed content, such as a truncated array, fails
    the job with an error that includes the file path.
    """
    if not isinstance(path, str | os.PathLike):
        raise TypeError(f"expected exactly one input path, got {path!r}")
    raw_df = spark.read.text(
        os.fspath(path), wholetext=multiline, recursiveFileLookup=True
    )
    lines = _with_file_metadata(
        raw_df, timestamp_literal(loaded_at or get_session_time(spark))
    )
    if multiline:
        parse_error = F.raise_error(
            F.concat("file_path", F.lit(" is not one whole JSON array or object"))
        )
        fallback = F.when(
            is_blank("json_line") | is_object("json_line"), F.array("json_line")
        ).otherwise(parse_error)
        elements = F.coalesce(parse_json_array("json_line"), fallback)
        lines = lines.withColumn("json_line", F.explode(elements))
    return assign_line_ids(lines)


def stream_lines(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving under `path`. Pass each micro-batch through `assign_line_ids`."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _with_file_metadata(
        reader.text(path, recursiveFileLookup=True), F.localtimestamp()
    )


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Assign a `line_id` that sorts in delivery order. `lines` must come directly from the file scan.

    True line numbers would prevent reading a file in parallel. The file path, block offset and a
    monotonically increasing ID within the block give the same ordering.
    """
    line_id = F.struct(
        "file_path", "block_start", F.monotonically_increasing_id().alias("row")
    )
    return lines.select(line_id.alias("line_id"), "delivered_at", "json_line")


def write_deliveries(
    lines: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write `json_line` as text partitioned by `delivery`, preserving row order.

    `compression` is a Spark text codec, which `read_lines` detects from the file extension.
    """
    # Replace line breaks with tabs, which are equivalent to a JSON parser, to keep each document on one line.
    # Also insert a tab before a leading byte order mark, which readers would strip from a file's first line only.
    single_line = F.regexp_replace("json_line", r"[\r\n]|\A(?=\ufeff)", "\t")
    lines.select(single_line, "delivery").write.partitionBy("delivery").text(
        path, compression=compression
    )


def restore_deliveries(archive: DataFrame, path: str) -> str:
    """Rebuild the delivery files from archived lines and return `path`."""
    sort_keys = ("delivery", "line_id")
    lines = archive.withColumn("delivery", format_delivery_name("delivered_at"))
    write_deliveries(
        lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), path
    )
    return path


def format_delivery_name(timestamp_col: str) -> Column:
    """Format a load timestamp column as it appears in a delivery directory name."""
    digits = F.translate(F.col(timestamp_col).cast("string"), " -:.", "T")
    return F.rpad(digits, len(_TIMESTAMP_FORMAT.replace("'", "")), "0")


def list_deliveries(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the paths of the deliveries directly under `path`, keyed by name, oldest first."""
    root_dir = HadoopPath.at(spark, path)
    if not root_dir.exists():
        raise FileNotFoundError(f"no such folder: {root_dir}")
    matches = {
        name: re.fullmatch(_DELIVERY_DIR_PATTERN, name) for name in root_dir.names()
    }
    invalid_names = [name for name, match in matches.items() if match is None]
    if invalid_names:
        raise ValueError(
            f"{root_dir} holds entries that are not deliveries: {', '.join(invalid_names)}"
        )
    return {match[1]: str(root_dir / name) for name, match in matches.items()}


def get_session_time(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def _with_file_metadata(raw_df: DataFrame, default_timestamp: Column) -> DataFrame:
    name = F.regexp_extract("_metadata.file_path", f"/{_DELIVERY_DIR_PATTERN}/", 1)
    delivered_at = F.when(
        name != "", F.to_timestamp_ntz(name, F.lit(_TIMESTAMP_FORMAT))
    ).otherwise(default_timestamp)
    return raw_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        delivered_at.alias("delivered_at"),
        F.col("value").alias("json_line"),
    )
