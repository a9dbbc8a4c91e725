"""Text-file sources: plain lines, ``word<TAB>count`` files and count SequenceFiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """``(text)``: every line of the given files, folders or globs, as one bag (UNION ALL)."""
    return spark.read.text(list(paths)).withColumnRenamed("value", "text")


def parse_count_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``(word, count)`` from ``word<TAB>count`` lines; lines whose count does not parse are skipped."""
    parts = F.split(F.col(text_col), "\t", 2)
    parsed = lines.select(
        F.get(parts, 0).alias("word"),
        F.get(parts, 1).try_cast("bigint").alias("count"),
    )
    return parsed.where(F.col("count").isNotNull())


def read_counts(spark: SparkSession, pattern: str) -> DataFrame:
    """Count files matched by a path pattern (text, compressed text is decoded by extension)."""
    return parse_count_lines(spark.read.text(pattern))


def read_sequence_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(word, count)`` from a SequenceFile of Text keys and LongWritable values."""
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.LongWritable"
    )
    return spark.createDataFrame(rdd, "word string, count bigint")
