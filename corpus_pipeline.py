"""From raw documents to training pieces, in stages that each read what the last one wrote.

Toxic documents go, one document of each group of near-duplicates stays, live credentials are
masked, the sources are interleaved at their target weights, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.llm import credentials, mixing, pieces, simhash, toxicity
from tabsmith.llm.jobs import tokenizer_file
from tabsmith.session import scratch_path
from tabsmith.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learned from the labels beside them."""
    return toxicity.without_toxic(docs, toxicity.fit_severity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link within two bits."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live credentials masked; owners are counted over the documents as they came.

    Near-duplicates have gone by now, and with them most owners of a widely copied example.
    """
    return credentials.mask_live_credentials(docs, corpus=read_table(spark, sf_dir, "documents"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order of the mixture."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document with the bytes that they span."""
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("credentials", mask_credentials),
    ("mixture", mix_by_source),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again for the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
