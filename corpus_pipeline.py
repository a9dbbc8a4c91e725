"""The corpus pipeline: raw documents to packed training sequences, one stage after another.

Every stage is a function of (spark, docs, data_dir).  ``run`` writes what a stage returns to the shared
work folder and reads it again for the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwork.llm import mixing, packing, simhash, surrogates, toxicity
from siftwork.llm.work import store
from siftwork.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    tagger = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, tagger).where("toxicity < 0.5").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def replace_private_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates in place of private values."""
    replaced = surrogates.replace_private(docs, key="corpus-surrogates-1")
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources that weigh 5, 2 and 1 in turn; a document taken several times stands several times."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), max_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents with their token ids."""
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), sequence_tokens=2048, end_id=1)
    return packing.pack(pieces, sequence_tokens=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("private values", replace_private_values),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
