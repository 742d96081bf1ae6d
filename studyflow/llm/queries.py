"""Run each corpus operator with its production settings on a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm import packing
from studyflow.llm.embedding_dedup import embedding_groups
from studyflow.llm.frames import WHITESPACE_PATTERN
from studyflow.llm.html_extraction import extract_main_text
from studyflow.llm.line_dedup import dedup_lines
from studyflow.llm.mixing import allocate_word_budget
from studyflow.llm.quality import fit_quality, score_quality
from studyflow.llm.search import quantise_to_sparse_vectors, top_k_search
from studyflow.llm.simhash import simhash_groups
from studyflow.llm.substring_dedup import remove_repeated_spans
from studyflow.llm.tokens import tokenize
from studyflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from studyflow.llm.training import is_held_out
from studyflow.session import apply_defaults

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
MIX_CONFIG = {"weights": (3, 1, 2), "total_share": 1.5, "max_epochs": 2}
MIN_REPEAT_WORDS = 35
MIN_COSINE = 0.98
SEARCH_SCALE = 64
SEARCH_HITS = 20
QUERY_STRIDE = 20
SEQUENCE_LENGTH = 2048
TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1

# Reference implementations for testing the queries expressible in plain DuckDB SQL.
# They are not designed to scale.
_SQL_DIR = Path(__file__).parent / "sql"
NEAREST_VECTORS_SQL = (_SQL_DIR / "nearest_vectors.sql").read_text("utf-8")
NEAR_DUPLICATE_VECTORS_SQL = (_SQL_DIR / "near_duplicate_vectors.sql").read_text(
    "utf-8"
)
REPEATED_PASSAGES_SQL = (_SQL_DIR / "repeated_passages.sql").read_text("utf-8")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train on the folder's labelled documents, excluding the 20% holdout set."""
    return fit_toxicity(
        read_table(spark, folder, "documents"), _read_training_labels(spark, folder)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_table(spark, folder, "documents")
    return _select_predictions(
        score_toxicity(docs, train_toxicity_model(spark, folder)), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, using only the positive labels for training."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(
        docs, trusted=_read_training_labels(spark, folder).filter("quality = 1")
    )
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    allocations = allocate_word_budget(
        read_table(spark, folder, "documents"), **MIX_CONFIG
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Run a top-k search over all embeddings, using every twentieth id as a query."""
    vectors = quantise_to_sparse_vectors(
        read_table(spark, folder, "embeddings"), SEARCH_SCALE
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, SEARCH_HITS
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return embedding_groups(read_table(spark, folder, "embeddings"), MIN_COSINE)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all long repeated passages and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_spans(
        read_table(spark, folder, "documents"), MIN_REPEAT_WORDS
    )
    text_hash = F.sha2(_normalize_whitespace(F.coalesce("text", F.lit(""))), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return the packed pieces of ``docs``. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    tokens = tokenize(docs, os.path.join(folder, TOKENIZER), EOS_TOKEN_ID)
    plan = packing.plan_packing(tokens, SEQUENCE_LENGTH)
    pieces = packing.split_into_pieces(tokens, plan).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(pieces, plan)


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    cleaned = dedup_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines_kept", "n_lines_removed")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def _normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace and trim. The regex skips single spaces to avoid no-op replacements."""
    return F.trim(
        F.regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
