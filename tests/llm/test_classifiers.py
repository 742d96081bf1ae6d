import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from studyflow.llm import queries
from studyflow.llm.quality import fit_quality, score_quality
from studyflow.llm.toxicity import (
    FtrlConfig,
    fit_toxicity,
    ftrl_proximal,
    score_toxicity,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(n):
    # The insults are synthetic. Only the word pair is toxic; each word alone is harmless.
    phrase = ["you {} turnip", "turnip {} you", "you {} gardener", "a {} turnip"][n % 4]
    return f"{generate_text(n, 20)} {phrase.format(f'x{n}')} {generate_text(-n, 20)}"


@pytest.mark.parametrize(
    ("query", "label", "threshold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.5, 0.97),
        (queries.quality_scores, "quality", 0.3, 0.99),
    ],
)
def test_held_out_accuracy(spark, sample_folder, query, label, threshold, accuracy):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    true_labels = {row["doc_id"]: row[label] for row in table(folder, "labels")}
    rows = query(spark, folder).collect()
    assert len(rows) == len(table(folder, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out])
        >= accuracy
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, sample_folder, tmp_path, query
):
    docs = queries.read_table(spark, sample_folder, "documents")
    docs.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_expr = "int(crc32(string(doc_id)) % 5 = 0)"
    queries.read_table(spark, sample_folder, "labels").selectExpr(
        "doc_id", f"quality ^ {flip_expr} AS quality", f"toxic ^ {flip_expr} AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        sorted(query(spark, str(f)).collect()) for f in (sample_folder, tmp_path)
    )
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=1e-12
    )


def test_ftrl_keeps_noise_feature_weights_at_zero():
    rng = np.random.default_rng(0)
    labels = rng.random(2000) < 0.3
    rows = [np.append(2 + rng.choice(498, 10, replace=False), int(y)) for y in labels]
    weights = ftrl_proximal(rows, labels, np.ones(500), FtrlConfig(l1=2))
    assert weights[0] < -3 and weights[1] > 3 and np.count_nonzero(weights) < 10


def test_toxicity_learns_skip_grams_and_scores_edge_case_rows(spark):
    texts = [make_toxic_text(n) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (400, 0),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None, (0, texts[0])])
    )
    model = fit_toxicity(
        docs, with_conflicting_columns(make_df(spark, LABEL_SCHEMA, labels))
    )
    assert len(model.hashes) < 50
    rows = [(1, None), (2, ""), (3, "you"), (3, "turnip"), (None, "turnip, said you")]
    rows += [(4, "YOU «utter» turnip!")] * 2 + [
        (5, f"{generate_text(1, 300_000, 9)} you big old turnip")
    ]
    scored = score_toxicity(
        with_conflicting_columns(make_documents(spark, rows)), model
    ).collect()
    assert len(scored) == len(rows)
    assert all((row.score >= 0.5) == (row.doc_id in (4, 5)) for row in scored)


def test_training_sample_respects_size_limits(spark):
    docs = make_documents(spark, [make_toxic_text(n) for n in range(400)])
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(400)])
    for config in (FtrlConfig(max_rows=1), FtrlConfig(max_features=300)):
        assert not len(fit_toxicity(docs, labels, config).hashes)


@pytest.mark.parametrize("prior", [0.4, 0.8])
def test_quality_estimates_prior_and_classifies_without_negative_labels(spark, prior):
    rng = random.Random(1)
    is_high_quality = [rng.random() < prior for _ in range(1500)]
    # Synthetic low-quality text: menu separators, all caps and repetition.
    corruptions = [
        lambda t: t.replace(" ", " | "),
        str.upper,
        lambda t: f"{t[:20]} " * 9,
    ]
    texts = [
        generate_text(n, 60) if ok else corruptions[n % 3](generate_text(n, 60))
        for n, ok in enumerate(is_high_quality)
    ]
    positive_ids = [
        (n,) for n, ok in enumerate(is_high_quality) if ok and n % 2
    ] * 2 + [(None,)]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None, "", (None, generate_text(1, 200_000))])
    )
    model = fit_quality(
        docs, with_conflicting_columns(make_df(spark, "doc_id long", positive_ids))
    )
    assert model.prior == pytest.approx(prior, abs=0.05)
    scores = dict(score_quality(docs, model).select("doc_id", "score").collect())
    assert (
        np.mean([(scores[n] >= 0.3) == ok for n, ok in enumerate(is_high_quality)])
        > 0.99
    )
    assert scores[1500] == scores[1501] and scores[None] > 0.5


def test_empty_input_produces_neutral_models(spark):
    docs = make_documents(spark, [])
    labels = make_df(spark, LABEL_SCHEMA, [])
    for fit, score in ((fit_toxicity, score_toxicity), (fit_quality, score_quality)):
        model = fit(docs, labels)
        assert model.scores(pa.array(["some text", "", None])).tolist() == [0.5] * 3
        assert model.scores(pa.array([None], pa.string())).tolist() == [0.5]
        assert score(docs, model).isEmpty()
