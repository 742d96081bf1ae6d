"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns, including extra columns of any name, and keep
``n_chars`` in sync with the text. Null text is treated as empty, text is always read in full, ids
may be null or duplicated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.functions.sql_text import quote_identifier
from studyflow.llm import queries
from studyflow.llm.frames import unique_column_name
from studyflow.llm.line_dedup import dedup_lines
from studyflow.llm.mixing import mix_sources
from studyflow.llm.simhash import drop_near_duplicates
from studyflow.llm.toxicity import score_toxicity
from studyflow.session import apply_defaults, materialize_job, release


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    score_col = unique_column_name(docs, "score")
    scored_df = score_toxicity(
        docs, queries.train_toxicity_model(spark, sf_dir), score_col
    )
    return scored_df.filter(F.col(score_col) < queries.TOXICITY_THRESHOLD).drop(
        score_col
    )


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, dropping documents that lose all lines."""
    apply_defaults(spark)
    deduped_df = dedup_lines(_nest_passthrough_columns(docs))
    return _restore_passthrough_columns(
        deduped_df.filter("n_lines_kept > 0 OR n_lines_removed = 0"), docs
    )


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row by id in each cluster of SimHash near-duplicates."""
    apply_defaults(spark)
    return drop_near_duplicates(docs)


def apply_source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat or truncate documents so that each source meets its target share of words."""
    apply_defaults(spark)
    return _restore_passthrough_columns(
        mix_sources(_nest_passthrough_columns(docs, "source"), **queries.MIX_CONFIG),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's position in a training sequence, packing every copy of a document."""
    apply_defaults(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_duplicate_lines),
    ("simhash_near_dedup", drop_near_duplicate_documents),
    ("mixing", apply_source_mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet.

    Once a result is written, the previous result and the stage's intermediate data are deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = materialize_job(partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs


def _nest_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Nest passthrough columns in a struct so that an operator cannot overwrite them."""
    passthrough_cols = [
        quote_identifier(name) for name in docs.columns if name != "text"
    ]
    return docs.select(
        "doc_id", "text", *required_cols, F.struct(*passthrough_cols).alias("others")
    )


def _restore_passthrough_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    restored_df = nested_df.select("text", "others.*")
    with_length_df = restored_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return with_length_df.select(*map(quote_identifier, docs.columns))
