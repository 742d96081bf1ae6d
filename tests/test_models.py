import itertools
import random

import numpy as np
import pytest

from studyflow.models import classifiers, imputation, linkage, phenotypes
from studyflow.plans import portal
from studyflow.queries import research
from tests.helpers import row_multiset, make_envelope_response, make_df, make_subject

MEAL_SCHEMA = "_export_id long, _record_no int, study_id string, meal_description string, healthy string"
VISIT_SCHEMA = """ehb_id string, visit_id string, visit_type string, height int, weight int,
    prealbumin double, creatine double, total_chol double, transferrin double"""


def compute_auc(scored_df):
    labelled = scored_df.dropna(subset="label").toPandas()
    ranks = labelled.probability.rank()
    num_positives = labelled.label.sum()
    return (
        (ranks[labelled.label].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labelled) - num_positives)
    )


@pytest.mark.parametrize(
    "query", [research.ibd_classifier, research.meal_health_classifier]
)
def test_held_out_scores_are_accurate_and_deterministic(spark, sample_folder, query):
    scored_df = query(spark, sample_folder)
    assert scored_df.where(
        "probability IS NULL OR probability NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert compute_auc(scored_df) > 0.9
    assert row_multiset(query(spark, sample_folder)) == row_multiset(scored_df)


def test_scores_ignore_own_subject_labels_and_text_case(spark):
    def compute_scores(own_label, convert_case):
        rows = [
            (1, n, f"R{n}", *(("Weißkohl", "Yes"), ("fries", "No"))[n % 2])
            for n in range(40)
        ]
        rows += [
            (2, n, None, text, own_label)
            for n, text in enumerate(["Weißkohl", "rare", "?"])
        ]
        meals_df = make_df(
            spark,
            MEAL_SCHEMA,
            [(*row[:3], convert_case(row[3]), row[4]) for row in rows],
        )
        scored_df = classifiers.predict_healthy_meals(meals_df).where(
            "study_id IS NULL"
        )
        return dict(scored_df.select("record_no", "probability").collect())

    assert compute_scores("Yes", str.lower) == (
        scores := compute_scores("No", str.upper)
    )
    assert scores[0] > 0.8


def test_scores_default_to_one_half_without_labels(spark):
    visits_df = make_df(
        spark, "_export_id bigint, _record_no int, study_id string", [(1, 1, "R")]
    )
    assert row_multiset(classifiers.predict_bowel_disease(visits_df)) == row_multiset(
        [(1, 1, "R", None, 0.5)]
    )


@pytest.mark.parametrize(
    "predictors",
    [
        [],
        [(n, n * n, 0.1) for n in range(99)],
        [(n, n * n, 0.1 * n + n * n) for n in range(9)],
    ],
    ids=["no weights", "constant", "dependent"],
)
def test_rank_deficient_fit_leaves_imputed_weight_null(spark, predictors):
    rows = [
        dict(zip(imputation.PREDICTORS, values), weight=70) for values in predictors
    ]
    rows.append(dict.fromkeys(imputation.PREDICTORS, 1))
    imputed_df = imputation.impute_weights(make_df(spark, VISIT_SCHEMA, rows))
    assert row_multiset(imputed_df, "imputed_weight") == row_multiset([(None,)])


@pytest.mark.parametrize("subjects", [0, 1, 3])
def test_each_subject_gets_own_cluster_when_fewer_subjects_than_clusters(
    spark, subjects
):
    rows = [(str(n), None, None, None, None, n, 0.1, 2, 3) for n in range(subjects)]
    clustered_df = phenotypes.cluster_phenotypes(make_df(spark, VISIT_SCHEMA, rows))
    assert row_multiset(clustered_df, "ehb_id", "cluster") == row_multiset(
        [(str(n), n) for n in range(subjects)]
    )


def test_pattern_counts_match_brute_force(spark):
    rng = random.Random(6)
    tokens = [
        [rng.choice([[], [1], [1], [2], [3]]) for _ in linkage.MATCH_FIELDS]
        for _ in range(80)
    ]
    expected = [0] * 64
    for left, right in itertools.combinations(tokens, 2):
        expected[
            sum(1 << bit for bit, (a, b) in enumerate(zip(left, right)) if a and a == b)
        ] += 1
    profiles_df = make_df(
        spark, "subject_id bigint, tokens array<array<bigint>>", [*enumerate(tokens)]
    )
    assert linkage.pattern_counts(profiles_df).tolist() == expected


def make_subject_entries(spark, subjects):
    responses_df = make_df(
        spark, "portal_responses", [make_envelope_response(1, 1, subjects)]
    )
    return portal.subject_entries(portal.decode_envelopes(responses_df))


def test_match_tokens_overlap_exactly_when_subjects_share_a_value(spark):
    # These names are synthetic test data.
    names = ["Abel", "Abell", "Bael", "Corvin", "Drusk", "Emmet", "Fyodor"]
    records = [["A", "B"], ["A"], ["B"], ["C"], ["C"], ["C", "R"], ["R"]]
    subjects = [
        make_subject(
            n,
            *record_ids,
            last_name=name,
            organization_id=n % 6,
            organization_subject_id="77",
        )
        for n, (record_ids, name) in enumerate(zip(records, names), 1)
    ]
    tokens = dict(
        linkage.build_match_profiles(make_subject_entries(spark, subjects)).collect()
    )

    def find_matching_pairs(field):
        field_tokens = {
            n: set(profile[linkage.MATCH_FIELDS.index(field)])
            for n, profile in tokens.items()
        }
        return {
            (a, b)
            for a, b in itertools.combinations(sorted(field_tokens), 2)
            if field_tokens[a] & field_tokens[b]
        }

    assert find_matching_pairs("record_id") == {
        (1, 2),
        (1, 3),
        (4, 5),
        (4, 6),
        (5, 6),
        (6, 7),
    }
    assert find_matching_pairs("chart_number") == {(1, 7)}
    assert find_matching_pairs("near_name") == {
        (1, 2),
        (1, 3),
    } and not find_matching_pairs("last_name")


def test_linkage_merges_duplicate_registrations_but_not_namesakes(spark):
    rng = random.Random(7)

    # These people are synthetic test data. About a third have a placeholder birth date.
    def generate_attributes():
        birth_date = (
            f"{rng.randint(1930, 2020)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        )
        return {
            "first_name": f"First{rng.randrange(400)}",
            "last_name": f"Last{rng.randrange(2000)}",
            "dob": rng.choice([birth_date, birth_date, "1900-01-01"]),
            "organization_subject_id": str(rng.randrange(10**9)),
        }

    # Chart numbers repeat across organizations, and many subjects share each ward's record id.
    people = {
        n: generate_attributes() | {"organization_subject_id": str(n // 5)}
        for n in range(1, 1501)
    }

    def make_registration(subject_id, person_id, record_id, **overrides):
        attributes = people[person_id] | overrides | {"organization_id": person_id % 5}
        return make_subject(
            subject_id,
            record_id,
            f"ward{subject_id % 7}",
            f"own{subject_id}",
            **attributes,
        )

    subjects = [make_registration(n, n, f"R{n}") for n in people]
    for n in range(1, 151):
        changed_field = rng.choice(list(people[n]))
        record_id = rng.choice([f"R{n}", f"new{n}"])
        subjects.append(
            make_registration(
                10_000 + n,
                n,
                record_id,
                **{changed_field: generate_attributes()[changed_field]},
            )
        )
    persons_df = linkage.resolve_persons(make_subject_entries(spark, subjects))
    rows = persons_df.collect()
    merged = [row for row in rows if row.person_id != row.subject_id]
    true_positives = sum(row.person_id == row.subject_id - 10_000 for row in merged)
    assert len(rows) == len(subjects)
    assert true_positives >= 0.8 * 150 and true_positives >= 0.97 * len(merged)
    assert all(row.match_probability >= 0.9 for row in merged)
