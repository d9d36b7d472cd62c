"""Read and write text files with line numbers, which Spark's text data source does not preserve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.operators.joins import null_safe_join
from histore.operators.temporal import over
from histore.session import repartition_by_key


def read_numbered_lines(
    spark: SparkSession, path: str, line_break: str | None = None
) -> DataFrame:
    """Return ``file``, ``line_no`` (1-based) and ``line_text`` for every line under ``path``.

    By default CR, LF and CRLF are all line separators. Large files are still read in parallel: lines are numbered
    within each split, then offset by the line counts of the preceding splits.
    """
    lines = spark.read.text(
        path, lineSep=line_break, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )
    split_key = ["file", "split"]
    line_counts = lines.groupBy(*split_key).count()
    offsets = line_counts.selectExpr(
        *split_key, f"sum(count) {over(['file'], 'split')} - count AS lines_before"
    )
    numbered_lines = lines.withColumn(
        "arrival", F.monotonically_increasing_id()
    ).selectExpr(
        *split_key, "line_text", f"row_number() {over(split_key, 'arrival')} AS place"
    )
    return null_safe_join(numbered_lines, offsets, split_key).selectExpr(
        "file", "lines_before + place AS line_no", "line_text"
    )


def write_submitted_files(
    lines: DataFrame, output_dir: str, lines_per_piece: int = 1_000_000
) -> None:
    """Write rows of ``file_id``, ``line_no`` and ``line_text`` as text files in a new directory.

    Files longer than ``lines_per_piece`` are split into chunks, so no single task has to write a whole large file.
    Gaps in ``line_no`` are padded with empty lines to preserve subsequent line numbers.
    """
    chunk_key = ["file_id", "piece"]
    chunk_window = over(chunk_key, "line_no")
    chunked_lines = repartition_by_key(
        lines.selectExpr("*", f"floor((line_no - 1) / {lines_per_piece}) AS piece"),
        *chunk_key,
    )
    lines_with_gaps = chunked_lines.selectExpr(
        "file_id",
        "line_no",
        f"first(line_no) {chunk_window} AS first_line",
        f"CAST(coalesce(line_no - lag(line_no) {chunk_window} - 1, 0) AS INT) AS missing",
        "line_text",
    )
    output_df = lines_with_gaps.sortWithinPartitions(
        "file_id", "first_line", "line_no"
    ).selectExpr(
        "file_id", "first_line", r"concat(repeat('\n', missing), line_text) AS value"
    )
    output_df.write.partitionBy("file_id", "first_line").text(output_dir, lineSep="\n")


def read_submitted_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files written by `write_submitted_files`."""
    return read_numbered_lines(spark, input_dir, line_break="\n").selectExpr(
        "CAST(regexp_extract(file, '/file_id=(-?[0-9]+)/first_line=') AS BIGINT) AS file_id",
        "CAST(regexp_extract(file, '/first_line=(-?[0-9]+)/[^/]+$') AS BIGINT) + line_no - 1 AS line_no",
        "line_text",
    )
