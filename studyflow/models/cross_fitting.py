"""Out-of-fold predictions using group k-fold splits to prevent label leakage."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.operators.rows import union_all
from studyflow.session import run_in_parallel

Scorer = Callable[[DataFrame], DataFrame]
"""A function that adds a ``probability`` column to a DataFrame."""

FOLDS = 4


def cross_fit(
    df: DataFrame,
    group_column: str,
    fit: Callable[[DataFrame], Scorer],
    num_folds: int = FOLDS,
) -> DataFrame:
    """Add the out-of-fold ``probability`` that the nullable boolean ``label`` is true.

    ``df`` should be materialized. Groups are assigned to folds by hash, and each fold is scored by
    a model that ``fit`` trains on the other folds' labelled rows, with the label cast to 0 or 1.
    If that training set lacks either class, no model is fitted and the fold scores 0.5.
    """
    fold = F.pmod(F.xxhash64(group_column), F.lit(num_folds))
    labelled = df.filter(F.col("label").isNotNull())
    fold_labels = labelled.select(fold, "label").distinct().collect()

    def score_fold(held_out_fold: int) -> DataFrame:
        held_out = df.filter(fold == held_out_fold)
        if (
            len({label for fold_id, label in fold_labels if fold_id != held_out_fold})
            < 2
        ):
            return held_out.withColumn("probability", F.lit(0.5))
        training = labelled.filter(fold != held_out_fold).withColumn(
            "label", F.col("label").cast("int")
        )
        return fit(training)(held_out).select(*df.columns, "probability")

    fold_jobs = {
        f"fold {fold_id}": partial(score_fold, fold_id) for fold_id in range(num_folds)
    }
    return union_all(run_in_parallel(df.sparkSession, fold_jobs).values())
