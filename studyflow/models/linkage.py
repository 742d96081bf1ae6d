"""Unsupervised probabilistic record linkage of subject registrations to persons.

Uses the Fellegi-Sunter model ("A theory for record linkage", 1969): each field has one probability
of agreement for matching pairs and another for non-matching pairs. The model is fitted to the
agreement patterns of *all* subject pairs without generating any pairs. Group sizes give the number
of pairs that agree on at least a given set of fields, and inclusion-exclusion gives the counts of
exact patterns. A pattern is a bitmask over :data:`MATCH_FIELDS`.

All values are compared. Two subjects agree on a set of fields if any entry of one and any entry of
the other share a value in each of those fields.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import let
from studyflow.functions.json_bodies import json_integer, json_text
from studyflow.functions.parsing import parse_date
from studyflow.functions.text import empty_to_null, normalize_key
from studyflow.operators.graph import cluster_by_shared_keys
from studyflow.operators.joins import join_null_safe
from studyflow.operators.rows import compute_once
from studyflow.session import materialize

MATCH_FIELDS = (
    "first_name",
    "last_name",
    "near_name",
    "dob",
    "chart_number",
    "record_id",
)
_AGREEMENT_PATTERNS = range(1 << len(MATCH_FIELDS))
_AGREEMENT_MATRIX = np.array(
    [
        [pattern >> bit & 1 for bit in range(len(MATCH_FIELDS))]
        for pattern in _AGREEMENT_PATTERNS
    ]
)

# The three name fields are not independent, so they are modelled as one field with eight levels.
# Each field has a one-hot matrix that gives its level in each pattern.
_FIELD_INDICATORS = [
    np.eye(8)[_AGREEMENT_MATRIX[:, :3] @ [1, 2, 4]],
    *(np.eye(2)[agreement] for agreement in _AGREEMENT_MATRIX.T[3:]),
]

_EM_STEPS = 200
# Pseudocount added to each level of a field to avoid zero probabilities.
_SMOOTHING = 0.2


@dataclass(frozen=True)
class LinkageModel:
    """The prior match probability and each pattern's likelihood for matches and non-matches."""

    match_share: float
    if_same: np.ndarray
    if_different: np.ndarray

    def match_probabilities(self) -> np.ndarray:
        """Return the posterior match probability for each agreement pattern."""
        joint_match = self.match_share * self.if_same
        return joint_match / (joint_match + (1 - self.match_share) * self.if_different)

    @classmethod
    def fit(cls, pair_counts: np.ndarray) -> LinkageModel:
        """Fit the model to per-pattern pair counts by expectation-maximization with smoothing."""
        match_counts = pair_counts * (
            _AGREEMENT_MATRIX.sum(axis=1) > len(MATCH_FIELDS) / 2
        )
        for _ in range(_EM_STEPS):
            prior = (match_counts.sum() + 0.5) / (pair_counts.sum() + 2)
            model = cls(
                prior,
                _pattern_likelihoods(match_counts),
                _pattern_likelihoods(pair_counts - match_counts),
            )
            match_counts = pair_counts * model.match_probabilities()
        return model


def resolve_persons(entries: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Assign each subject a ``person_id``, the smallest subject id in its connected component.

    Two subjects are linked if the fields they agree on give a match probability of at least
    ``threshold``. ``registrations`` counts the person's subject ids, and ``match_probability``
    is the probability of the subject's strongest link, or null if it has no links.
    """
    profiles = materialize(build_match_profiles(entries))
    probabilities = LinkageModel.fit(pattern_counts(profiles)).match_probabilities()
    # Score each set of agreeing fields by the minimum probability over its superset patterns.
    lower_bounds = [
        min(float(probabilities[p]) for p in _superset_patterns(pattern))
        for pattern in _AGREEMENT_PATTERNS
    ]
    keys = _blocking_keys(
        profiles, [p for p in _AGREEMENT_PATTERNS[1:] if lower_bounds[p] >= threshold]
    )
    shared_keys = keys.groupBy("pattern", "key").count().filter(F.col("count") > 1)
    links = materialize(
        join_null_safe(keys, shared_keys, ["pattern", "key"], "left_semi")
    )
    subject_keys = links.select(
        "subject_id", F.struct("pattern", "key").alias("key")
    ).unionByName(profiles.select("subject_id"), allowMissingColumns=True)
    persons = cluster_by_shared_keys(
        subject_keys.withColumnRenamed("subject_id", "node")
    )
    best_matches = links.groupBy("subject_id").agg(
        F.max(F.lit(lower_bounds)[F.col("pattern")]).alias("match_probability")
    )
    return persons.toDF("subject_id", "person_id", "registrations").join(
        best_matches, "subject_id", "left"
    )


def build_match_profiles(entries: DataFrame) -> DataFrame:
    """Build ``tokens`` for each distinct subject entry, with one token per shared field value.

    A token is a hash of the set of subjects that have the value. Names are therefore not retained,
    and values shared by the same subjects, such as all the records of two registrations, collapse
    to one token.
    """
    name = F.concat(
        _normalize_name(F.col("first_name")),
        F.lit(" "),
        _normalize_name(F.col("last_name")),
    )
    values_by_field = F.array(
        F.array(_normalize_name(F.col("first_name"))),
        F.array(_normalize_name(F.col("last_name"))),
        let(name, _deletion_hashes),
        F.array(parse_date(F.col("dob")).cast("string")),
        F.array(
            _qualify_id(F.col("organization_id"), F.col("organization_subject_id"))
        ),
        F.transform(
            "external_records",
            lambda r: _qualify_id(r["external_system_id"], r["record_id"]),
        ),
    )
    entry_keys = ["subject_id", "entry"]
    field_values = (
        compute_once(entries, "by_trait", values_by_field)
        .withColumn("entry", F.xxhash64(F.to_json("by_trait")))
        .select(*entry_keys, F.posexplode("by_trait").alias("trait", "values"))
        .select(*entry_keys, "trait", F.explode("values").alias("value"))
        .distinct()
    )
    subject_hash_sum = F.sum(F.xxhash64("subject_id").cast("decimal(19)"))
    shared_values = (
        field_values.drop("entry")
        .distinct()
        .groupBy("trait", "value")
        .agg(
            F.count("value").alias("holders"),
            F.xxhash64(subject_hash_sum).alias("token"),
        )
        .filter(F.col("holders") > 1)
    )
    field_tokens = (
        F.when(F.col("trait") == bit, F.col("token"))
        for bit in range(len(MATCH_FIELDS))
    )
    tokens = F.array(
        *(F.sort_array(F.collect_set(token)) for token in field_tokens)
    ).alias("tokens")
    tokenized = join_null_safe(field_values, shared_values, ["trait", "value"], "left")
    return tokenized.groupBy(*entry_keys).agg(tokens).drop("entry").distinct()


def pattern_counts(profiles: DataFrame) -> np.ndarray:
    """Count the subject pairs with each exact agreement pattern.

    A pair that shares several tokens in one field is counted more than once. This is rare and only
    affects the fitted parameters, since links are derived from the tokens themselves.
    """
    block_size = F.col("count").cast("decimal(19)")
    blocks = (
        _blocking_keys(profiles, _AGREEMENT_PATTERNS).groupBy("pattern", "key").count()
    )
    ordered_pair_counts = dict(
        blocks.groupBy("pattern").agg(F.sum(block_size * (block_size - 1))).collect()
    )
    exact_counts = [
        sum(
            (-1) ** (p ^ pattern).bit_count() * int(ordered_pair_counts.get(p, 0))
            for p in _superset_patterns(pattern)
        )
        for pattern in _AGREEMENT_PATTERNS
    ]
    return np.array(exact_counts, dtype=float).clip(0) / 2


def _blocking_keys(profiles: DataFrame, patterns: Iterable[int]) -> DataFrame:
    """Generate blocking keys so that subjects agreeing on a ``pattern``'s fields share a ``key``."""
    keys = profiles.withColumn(
        "pattern", F.explode(F.lit([*patterns]).cast("array<int>"))
    )
    for bit, field in enumerate(MATCH_FIELDS):
        tokens = F.when(F.bit_get("pattern", F.lit(bit)) == 1, F.col("tokens")[bit])
        keys = keys.withColumn(field, F.explode(tokens.otherwise(F.array(F.lit(0)))))
    return keys.select(
        "subject_id", "pattern", F.array(*MATCH_FIELDS).alias("key")
    ).distinct()


def _superset_patterns(pattern: int) -> list[int]:
    return [other for other in _AGREEMENT_PATTERNS if other & pattern == pattern]


def _pattern_likelihoods(pair_counts: np.ndarray) -> np.ndarray:
    """Compute each pattern's likelihood as the product of its fields' smoothed level frequencies."""
    level_counts = [
        pair_counts @ indicators + _SMOOTHING for indicators in _FIELD_INDICATORS
    ]
    return np.prod(
        [
            indicators @ n / n.sum()
            for indicators, n in zip(_FIELD_INDICATORS, level_counts)
        ],
        axis=0,
    )


def _normalize_name(name: Column) -> Column:
    return empty_to_null(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", ""))


def _deletion_hashes(name: Column) -> Column:
    """Hash the name and each of its single-character deletions.

    Names one edit or adjacent transposition apart share a hash.
    """

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(F.overlay(name, F.lit(""), position, 1)).cast("string")

    return F.transform(F.sequence(F.lit(1), F.length(name) + 1), hash_deletion)


def _qualify_id(scope: Column, identifier: Column) -> Column:
    """Prefix an id with its organization or system, since it is only unique within that scope."""
    normalized_id = empty_to_null(normalize_key(json_text(identifier)))
    return F.concat(json_integer(scope).cast("string"), F.lit(":"), normalized_id)
