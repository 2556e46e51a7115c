"""The operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from almanac.llm.decontaminate import contained_items
from almanac.llm.exact_dedup import exact_duplicates
from almanac.llm.html_text import extracted_pages
from almanac.llm.lexical_search import ranked_documents
from almanac.llm.license_scan import license_notices, notice_table
from almanac.llm.minhash import near_duplicates
from almanac.llm.packing import packed_sequences
from almanac.llm.secret_scan import secrets
from almanac.llm.simhash import simhash_groups
from almanac.llm.token_counts import token_counts
from almanac.llm.token_ids import default_folder
from almanac.llm.token_store import read_documents, write_tokens
from almanac.llm.toxicity import scored_documents
from almanac.sources.storage import fresh_dir

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into full sequences of at most 4096 tokens."""
    return packed_sequences(_table(spark, tables_dir, "documents"), os.path.join(default_folder(), WORD_VOCABULARY))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over three-word shingles."""
    return simhash_groups(_table(spark, tables_dir, "documents"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact duplicates of every document, and which copy stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public license notices that documents contain."""
    return license_notices(_table(spark, tables_dir, "documents"), notice_table(spark))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens."""
    return token_counts(_table(spark, tables_dir, "documents"), os.path.join(default_folder(), PIECE_VOCABULARY))


def stored_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents as a compressed store; per document, what the store holds."""
    path = fresh_dir(spark, "tokens")
    write_tokens(_table(spark, tables_dir, "documents"), path, os.path.join(default_folder(), WORD_VOCABULARY))
    return read_documents(spark, path).drop("ids")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extracted_pages(_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    return scored_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secrets(_table(spark, tables_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share the most telling terms with each benchmark item."""
    return ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by the share of two-word shingles in common."""
    return near_duplicates(_table(spark, tables_dir, "documents"))
