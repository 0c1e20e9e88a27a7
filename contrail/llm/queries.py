"""The operators applied to a folder of text tables, each with its production settings.

Every function takes a session and a folder that holds ``<name>.parquet`` tables and works
on whole tables. Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    bpe,
    exact_search,
    jaccard_join,
    line_dedup,
    packing,
    permutation_index,
    quality,
    repeats,
    secrets,
)
from contrail.llm.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return exact_search.every_50th_vector(read_table(spark, folder, "embeddings"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to keep, with their expected grade and probability of the best one."""
    docs = quality.select_good(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return docs.select("doc_id", "expected_grade", "best_probability")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secrets.secret_digests(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packing.packed_pieces(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return repeats.repeat_digests(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    docs = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return docs.select("doc_id", "removed_lines", "text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.token_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def near_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return permutation_index.every_20th_vector(read_table(spark, folder, "embeddings"))
