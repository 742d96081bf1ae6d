"""An exact similarity self-join on strings within a Levenshtein distance of two.

Comparing all pairs with the same blocking key would be quadratic in the block size. Instead, each
string emits signatures such that any two similar strings are guaranteed to share one, and only
strings with a common signature are compared.

The first signatures come from splitting each string into three segments. If a segment is shared by
more strings than the shortest of them has code points, those strings fall back to deletion
signatures, which only near matches share. The work per string is therefore bounded by its own
length, regardless of how many others have the same prefix or suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.operators.joins import join_null_safe

MAX_EDITS = 2


def find_similar_texts(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Find pairs of distinct strings with the same ``block_col`` that are at most two edits apart.

    An edit inserts, deletes or substitutes one code point. Each pair is returned once, with
    ``text_a < text_b`` and the edit distance in ``edits``.
    """
    distance = F.levenshtein("text_a", "text_b", MAX_EDITS)
    scored = generate_candidate_pairs(df, block_col, text_col).withColumn(
        "edits", distance
    )
    return scored.filter(F.col("edits") >= 0).distinct()


def generate_candidate_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Return the candidate pairs for :func:`find_similar_texts`, once per shared signature."""
    texts = df.select(block_col, F.col(text_col).alias("_text")).dropna().distinct()

    def hash_signatures(raw_signatures: DataFrame) -> DataFrame:
        return raw_signatures.select(
            F.xxhash64(block_col, "_piece").alias("_signature"), block_col, "_text"
        )

    coarse = hash_signatures(_segment_signatures(texts))
    frequency = F.count("*")
    signature_stats = coarse.groupBy("_signature").agg(
        (frequency > 1).alias("_shared"),
        (frequency > F.min(F.length("_text"))).alias("_crowded"),
    )
    shared = join_null_safe(coarse, signature_stats.filter("_shared"), ["_signature"])
    fine = hash_signatures(
        _deletion_signatures(
            shared.filter("_crowded").select(*texts.columns).distinct()
        )
    )
    signatures = shared.filter("NOT _crowded").select(*fine.columns).union(fine)
    # Both sides have the same shuffle, so Spark computes the signatures once and reuses the exchange.
    left, right = (
        signatures.withColumnRenamed("_text", side) for side in ("text_a", "text_b")
    )
    candidates = left.join(right.hint("merge"), ["_signature", block_col])
    return candidates.filter(F.col("text_a") < F.col("text_b")).drop("_signature")


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Emit one ``_piece`` row per variant of each string with up to two code points deleted.

    Strings within two edits can always be made equal by at most two deletions from each. The
    position past the end deletes nothing, and in a run of equal code points only the leading ones
    are tried.
    """
    text = F.col("_text")
    first_pos = F.col("_first")
    second_pos = F.col("_second")
    end_pos = F.length(text) + 1

    def is_run_start(pos: Column) -> Column:
        return (pos == 1) | (F.substring(text, pos, 1) != F.substring(text, pos - 1, 1))

    prefix = F.substring(text, 1, first_pos - 1)
    middle = F.substring(text, first_pos + 1, second_pos - first_pos - 1)
    variant = F.concat(prefix, middle, F.substring(text, second_pos + 1, end_pos))
    return (
        texts.withColumn("_first", F.explode(F.sequence(F.lit(1), end_pos)))
        .filter(is_run_start(first_pos))
        .withColumn(
            "_second", F.explode(F.sequence(F.least(first_pos + 1, end_pos), end_pos))
        )
        .filter((second_pos == first_pos + 1) | is_run_start(second_pos))
        .select(*texts.columns, variant.alias("_piece"))
    )


def _segment_signatures(texts: DataFrame) -> DataFrame:
    """Emit one ``_piece`` row per substring that could be a segment of a similar string.

    Only similar strings of equal or shorter length are considered. Two edits leave at least one of
    the three segments intact and shift it by at most two positions.
    """
    text, width = F.col("_text"), F.col("_width")
    widths = F.sequence(
        *(
            ((F.length(text) - deletions) / 3).cast("int")
            for deletions in (MAX_EDITS, 0)
        )
    )
    substrings = [
        F.substring(text, width * segment_index + shift + 1, width)
        for segment_index in range(3)
        for shift in range(-MAX_EDITS if segment_index else 0, MAX_EDITS + 1)
    ]
    segments = F.explode(F.array_distinct(F.array(*substrings))).alias("_piece")
    return texts.withColumn("_width", F.explode(widths)).select(
        *texts.columns, segments
    )
