"""The corpus operators as jobs over a folder of tables, one function each.

Every job reads its whole table, `documents`, `conversations` or `embeddings`, stored as Parquet under
``tables_dir``, and returns one row per document, conversation or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import (
    balanced_shards,
    byte_bpe,
    chat_examples,
    collocations,
    language_id,
    license_scan,
    nearest_neighbours,
    odd_sketches,
    quality_cascade,
    repeated_passages,
    simhash_groups,
    source_mix,
)
from tillroll.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def chat_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format every conversation into one training example per reply, and read the examples back."""
    return chat_examples.conversation_digests(read_table(spark, tables_dir, "conversations"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the quality rules and report the measures behind the verdict."""
    return quality_cascade.quality_report(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into equal shards that keep equal texts together."""
    return balanced_shards.assign_shards(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text with the multilingual vocabulary, decode it again and give digests of both."""
    return byte_bpe.token_digests(read_table(spark, tables_dir, "documents"), default_ranks())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in few bits."""
    return simhash_groups.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the licences that documents name or carry a notice of."""
    return license_scan.scan(read_table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest_neighbours.neighbours_of_every_twentieth(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the labelled ones."""
    return language_id.language_predictions(read_table(spark, tables_dir, "documents"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove long passages that occur more than once and report what each document keeps."""
    return repeated_passages.kept_digests(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the words taken from each document."""
    return source_mix.words_taken(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the strongest collocations of each language in the whole corpus."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share most of their word shingles, and mark the one of each group to keep."""
    return odd_sketches.similar_document_groups(read_table(spark, tables_dir, "documents"))
