"""Token counts of documents in flat token files that have no index.

A flat file is nothing but the ids of one document after another, each closed by an end-of-document id.
The files are read in blocks of equal size by many tasks.  Each block is searched for the end id at once
(vectorised); a prefix scan over the few numbers kept for each block then says how many documents and how
many open tokens come before it, which joins the documents that a block border cuts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .packing import WordTokenizer
from .words import slices
from .work import store

#: Bytes that one task reads and searches at a time.
BLOCK_BYTES = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI such as Spark lists it (``file:/...``, ``hdfs://...``, ``s3://...``)."""
    return fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Write the ids of all texts to flat files (unsigned 16-bit, little-endian) and return (file, nth, doc_id).

    Every task writes files of its own, under names that no other attempt uses; only files named in the
    returned table belong to the result.  Null and empty texts are documents of no tokens.
    """
    tokenizer = WordTokenizer(tokenizer_path, literal_specials=True)
    if tokenizer.tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("the vocabulary does not fit in 16-bit ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{uuid.uuid4().hex}.tokens"
        system, path = _open(f"{folder}/{name}")
        system.create_dir(path.rsplit("/", 1)[0])
        written = 0
        with system.open_output_stream(path) as out:
            for batch in batches:
                for run in slices(batch["text"]):
                    ids, counts = tokenizer.encode(run)
                    out.write(np.insert(ids, np.cumsum(counts), tokenizer.break_id).astype("<u2").tobytes())
                n = len(batch)
                yield pa.RecordBatch.from_arrays([pa.array([name] * n, pa.string()), pa.array(range(written, written + n), pa.int64()), batch["doc_id"]], ["file", "nth", "doc_id"])
                written += n

    return store(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, "file string, nth long, doc_id long"), "token-file-documents")


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, nth, start, tokens) for every document of the ``*.tokens`` files in ``folder``.

    ``start`` is the document's first token in its file and ``tokens`` its length without the end id.
    Tokens after a file's last end id form no document.  ``width`` is the bytes of one id, 2 or 4.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("path", "length")
    blocks = files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("at"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, at in zip(batch["path"], batch["at"]):
                system, inner = _open(path)
                with system.open_input_file(inner) as file:
                    ids = np.frombuffer(file.read_at(block_bytes, at), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + at // width
                yield pd.DataFrame({"path": [path], "at": [at], "ends": [ends]})

    found = store(blocks.repartition(F.col("path"), F.col("at")).mapInPandas(search, "path string, at long, ends array<long>"), "separators")
    # the scan runs over one narrow row for each block of a file
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("path", "at", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        F.col("path").alias("p"), F.col("at").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("open"))
    starts = F.transform(F.concat(F.array("open"), F.col("ends")), lambda e: e + 1)
    return (
        found.join(scan, (F.col("path") == F.col("p")) & (F.col("at") == F.col("b")))
        .select("path", "documents", F.posexplode(F.arrays_zip(F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))).alias("i", "d"))
        .select(F.substring_index("path", "/", -1).alias("file"), (F.col("documents") + F.col("i")).alias("nth"), "d.start", (F.col("d.end") - F.col("d.start")).alias("tokens"))
    )


def document_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, tokens, file, start): ``docs`` written to flat token files and counted by scanning them."""
    folder = run_folder(docs.sparkSession, "token-files")
    written = write_token_files(docs, tokenizer_path, folder)
    counts = count_tokens(docs.sparkSession, folder, WordTokenizer(tokenizer_path).break_id)
    return written.join(counts, ["file", "nth"]).select("doc_id", "tokens", "file", "start")
