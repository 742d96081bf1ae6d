from collections import Counter

import pytest

import corpus_pipeline
from studyflow.llm import queries
from studyflow.session import materialize
from tests.helpers import row_multiset, make_df
from tests.llm.corpus import generate_text, table, with_conflicting_columns, split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, folder))
        assert name == "packing" or result.columns == docs.columns
        results[name], docs = result.collect(), result
    return results


def test_each_stage_transforms_previous_stage_output(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents")
    non_toxic, line_deduped, near_deduped, mixed, pieces = run_stages(
        spark, docs, sample_folder
    ).values()
    non_toxic_ids = {row.doc_id for row in non_toxic}
    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in non_toxic_ids)
        for row in table(sample_folder, "labels")
    )
    assert (
        confusion_matrix[1, False] > 4 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 50 * confusion_matrix[0, False]
    )
    scores = queries.toxicity_scores(spark, sample_folder).collect()
    assert non_toxic_ids == {row.doc_id for row in scores if not row.predicted}
    line_counts = Counter(
        line
        for row in line_deduped
        for line in (row.text or "").split("\n")
        if line.strip()
    )
    assert max(line_counts.values()) == 1
    assert (
        {row.doc_id for row in near_deduped}
        <= {row.doc_id for row in line_deduped}
        < non_toxic_ids
    )
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=10)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert row_multiset([(p.doc_id,) for p in pieces if p.start == 0]) == row_multiset(
        [(r.doc_id,) for r in mixed]
    )
    columns = ("doc_id", "start", "length", "ids_crc32")
    assert row_multiset(
        corpus_pipeline.run(spark, sample_folder), *columns
    ) == row_multiset([p[:4] for p in pieces])


def test_handles_edge_case_rows(spark, sample_folder):
    long_text = generate_text(0, 50_000)
    # The insults are synthetic test data.
    texts = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "no id")]
    texts += [
        (4, "stupid idiot scum"),
        (5, long_text),
        (6, f"a near copy {long_text}"),
        (7, "twice"),
    ]
    docs = make_df(
        spark, SCHEMA, [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    )
    docs = with_conflicting_columns(docs).withColumnRenamed("name", "others")
    results = run_stages(
        spark, docs.withColumnRenamed("row", "n_lines_kept"), sample_folder
    )
    ids_by_stage = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["toxicity"] == Counter([1, 2, 3, 3, None, 5, 6, 7])
    assert ids_by_stage["line_dedup"] == Counter([1, 2, 3, 3, None, 5, 6])
    assert ids_by_stage["simhash_near_dedup"] == Counter([1, 3, None, 5])
    assert (
        ids_by_stage["mixing"].keys() == ids_by_stage["packing"].keys() == {3, None, 5}
    )
    for row in results["mixing"]:
        assert row.epoch == row.score == row.others == row.n_lines_kept == "other"


def test_handles_empty_input(spark, sample_folder):
    assert not any(
        run_stages(spark, make_df(spark, SCHEMA, []), sample_folder).values()
    )
