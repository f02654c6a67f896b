"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, tables folder) and returns a DataFrame. `run` writes the result of each
stage to the shared folder and reads it back for the next, so a stage that is done is never repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, corpus_jobs, language_id, repeated_passages, simhash_groups, source_mix
from tillroll.session import saved
from tillroll.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language the trained model doesn't recognise."""
    return language_id.in_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_groups.keep_one_of_each(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that still occur more than once out of the texts."""
    return repeated_passages.without_repeated_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources stand at their target weights."""
    return source_mix.mixed_corpus(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts and decode them again.

    The ids column holds little-endian unsigned 32-bit token ids, decoded_sha256 the digest of the text
    that they decode to.
    """
    ranks = corpus_jobs.default_ranks()
    # Encoding is done before decoding starts, so that only one of them needs Python workers at a time.
    decoded = byte_bpe.decode(saved(byte_bpe.encode(docs, ranks), "token-ids"), ranks)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each", one_of_each),
    ("no_repeated_passages", no_repeated_passages),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
