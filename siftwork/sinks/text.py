"""Text sinks: ``word<TAB>count`` part files, word lists, ranked pairs, SequenceFiles.

Writers fail when the output folder exists, as a Hadoop job does, unless a
``mode`` is given.  NULL values are written as the text ``null`` instead of
being skipped by ``concat_ws``.
"""

from __future__ import annotations

import struct

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def tab_lines(df: DataFrame, *cols: str) -> DataFrame:
    """One ``value`` line per row: the columns joined by tabs."""
    return df.select(F.concat_ws("\t", *[_text(c) for c in cols]).alias("value"))


def write_lines(lines: DataFrame, path: str, compression: str | None = None,
                mode: str = "errorifexists") -> None:
    writer = lines.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_counts(counts: DataFrame, path: str, compression: str | None = None,
                 mode: str = "errorifexists", sort: bool = False) -> None:
    """``word<TAB>count`` lines; ``sort`` orders them by word in byte order first."""
    if sort:
        counts = counts.orderBy("word")
    write_lines(tab_lines(counts, "word", "count"), path, compression, mode)


def write_tokens(words: DataFrame, path: str, mode: str = "errorifexists", sort: bool = True) -> None:
    """One word per line, in ascending byte order unless ``sort`` is off."""
    if sort:
        words = words.orderBy("word")
    write_lines(words.select(F.col("word").alias("value")), path, mode=mode)


def write_ranked(ranked: DataFrame, key: str, measure: str, path: str, mode: str = "errorifexists") -> None:
    """``key<TAB>measure`` lines of an already ordered DataFrame (order is kept)."""
    write_lines(tab_lines(ranked, key, measure), path, mode=mode)


def _vint(n: int) -> bytes:
    """Hadoop's variable-length encoding of a non-negative int (WritableUtils.writeVInt)."""
    if n <= 127:
        return bytes([n])
    body = n.to_bytes((n.bit_length() + 7) // 8, "big")
    return bytes([(-112 - len(body)) & 0xFF]) + body


def _text_and_long(row) -> tuple[bytearray, bytearray]:
    data = row[0].encode("utf-8")
    return bytearray(_vint(len(data)) + data), bytearray(struct.pack(">q", row[1]))


def write_sequence_counts(counts: DataFrame, path: str) -> None:
    """A SequenceFile with Text keys (the word) and LongWritable values (the count).

    Records are serialised in the tasks and handed to Hadoop's binary
    SequenceFile output format, which writes the file header for the two
    classes, sync markers, and commits through the Hadoop file system.
    """
    rdd = counts.select("word", "count").rdd.map(_text_and_long)
    rdd.saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat",
        keyClass="org.apache.hadoop.io.BytesWritable",
        valueClass="org.apache.hadoop.io.BytesWritable",
        conf={
            "mapreduce.output.seqbinaryoutputformat.key.class": "org.apache.hadoop.io.Text",
            "mapreduce.output.seqbinaryoutputformat.value.class": "org.apache.hadoop.io.LongWritable",
        },
    )
