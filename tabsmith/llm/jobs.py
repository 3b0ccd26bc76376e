"""Named jobs over the text and vector tables; each takes (spark, data_dir) and returns a DataFrame.

They apply the operators of this package to whole tables and add what makes their results
easy to compare: digests of spans and ids, fold marks and the like.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.llm import credentials, divergence, hard_negatives, language, likelihood, main_text, mixing, pieces, quality, simhash, token_files, toxicity, vector_search
from tabsmith.llm.texts import fold
from tabsmith.session import scratch_path
from tabsmith.sources.tables import read_table

END_OF_TEXT = 2
BASE_KINDS = ("assign", "access", "hex")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and how many are live or mere examples."""
    found = credentials.find_credentials(read_table(spark, data_dir, "documents"))

    def count(field: str, value: str) -> Column:
        return F.size(F.filter("credentials", lambda s: s[field] == value)).cast("long")

    base = F.filter("credentials", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count("kind", k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("credentials")).alias("spans"),
        count("verdict", "live").alias("n_live"),
        count("verdict", "example").alias("n_example"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the token files written from the corpus, and the checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    return token_files.tokens_through_files(docs, scratch_path(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Probability that each document is of good quality, learned from the labels outside fold 0."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = quality.score_quality(docs, labels, fold("doc_id"))
    return scored.select("doc_id", (F.col("fold") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's pieces and of the text they decode to, and the bytes that they span."""
    encoded = pieces.encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("spanned_bytes"),
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the texts and languages outside fold 0."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language.fit_dictionaries(docs.filter(fold("doc_id") != 0))
    found = language.predict_language(docs, dictionaries)
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity, grade and toxic flag of each document."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.grade_toxicity(docs, toxicity.fit_severity(docs, read_table(spark, data_dir, "labels")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, likeness to trusted text and the verdict of the quality rules for each document."""
    docs = read_table(spark, data_dir, "documents")
    return likelihood.quality_rules(docs, likelihood.fit_ratios(docs, read_table(spark, data_dir, "labels")))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document in a mixture that gives large sources less than their share."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the least id of its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page in one line, and its length."""
    pages = read_table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    texts = main_text.extract_main_text(pages, id_col="page").select("page.*", F.array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    Every seventh row counts under the next label, so that some of the nearest rows are negatives.
    """
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", shifted.alias("label"))
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
