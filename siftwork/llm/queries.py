"""The corpus jobs as queries: each reads the tables of a data folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from . import (
    embeddings, filter_audit, licenses, mixing, packing, repeats, sharding, simhash, surrogates, token_files, toxicity, version_sketch, whitening,
)
from .work import store


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix whose sources weigh 5, 2, 1 in turn and repeat up to 3 times."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mixed.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"), F.col("mix_copies").alias("copies"), "source",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and the group it is linked to within two bits."""
    docs = read_table(spark, data_dir, "documents")
    marked = store(docs.select("doc_id", simhash.simhash(F.col("text"), 3).alias("fingerprint")), "simhash")
    groups = simhash.near_duplicates(marked, max_bits=2)
    return marked.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and the offending spans of every document, learnt from labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def private_values_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its private values replaced by surrogates, and the kinds that were replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_private(docs, key="corpus-surrogates-1")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), path, sequence_tokens=2048, end_id=1)
    placed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_tokens=2048)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document after a global shuffle into 16 shards of equal row counts."""
    written = sharding.shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=16)
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they and its successor are.

    The edit replaces the last third of the characters by the beginning of the next document.
    """
    docs = version_sketch.with_next_text(read_table(spark, data_dir, "documents")).withColumn("n_chars", F.length("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - third), F.substring("next_text", F.lit(1), third))
    # generating the digests keeps the optimizer from splitting the texts again for each use
    digests = F.struct(*(version_sketch.passage_digests(t).alias(n) for n, t in (("own", F.col("text")), ("changed", F.col("edited")), ("next", F.col("next_text")))))
    versions = docs.withColumn("edited", edited).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.explode(F.array(digests)).alias("of"),
    ).select("doc_id", "n_chars", "edited_sha256", "of.*")
    named = versions.withColumns({"fingerprint": version_sketch.fingerprint("own"), "edited_fingerprint": version_sketch.fingerprint("changed")})
    return version_sketch.likeness(named, {"near_edited": ("own", "changed", 0.4), "near_next": ("own", "next", 1.0)})


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other vectors lie within a cosine of 0.9 of each embedding, and the group they form."""
    found = embeddings.similar_vectors(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document, counted in flat token files made from the table."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.document_token_counts(read_table(spark, data_dir, "documents"), path)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that is a licence notice, with its licence family."""
    return licenses.find_notices(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 or more bytes that earlier documents hold."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"), min_bytes=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "spans")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every step of all 120 orders of five quality filters removes, for each source of the documents."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates along the 16 directions of greatest variance, each scaled to variance one."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return white.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")
