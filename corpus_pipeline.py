"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept. Its result is written to the
shared checkpoint folder and read again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import jaccard_join, line_dedup, packing, quality, secrets
from contrail.llm.queries import tokenizer_file
from contrail.llm.tables import read_table, staged


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the text as it is now."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return quality.select_good(docs, read_table(spark, sf_dir, "labels")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of nearly equal lines only the first stays."""
    return _like(line_dedup.drop_repeated_lines(docs), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id stays.

    Training data is cut more strictly than the join's defaults: documents are similar when
    they share four fifths of their runs of five words. Of repeated rows one stays.
    """
    others = jaccard_join.similar_groups(docs, percent=80, words=5).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in the texts become ``[secret]``."""
    return _like(secrets.mask_secrets(secrets.find_secrets(docs)), docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed_pieces(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
