import random

import pytest

from studyflow.llm import queries
from studyflow.llm.line_dedup import dedup_lines
from tests.helpers import row_multiset
from tests.llm.corpus import (
    make_documents,
    generate_text,
    uses_python_udf,
    table,
    with_conflicting_columns,
    split_words,
)


def is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits or not max_edits:
        return a == b
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return a == b or any(
        is_within_edit_distance(a[prefix_len + x :], b[prefix_len + y :], max_edits - 1)
        for x, y in edit_offsets
    )


def brute_force_deduplicate(texts, max_edits, min_chars):
    seen_by_length, results = {}, []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            lengths = range(
                max(min_chars, len(line) - max_edits), len(line) + max_edits + 1
            )
            candidates = (
                other for length in lengths for other in seen_by_length.get(length, ())
            )
            is_near_duplicate = len(line) >= min_chars and any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            )
            if not split_words(line) or not (
                is_near_duplicate or line in seen_by_length.get(len(line), ())
            ):
                retained_lines.append(line)
            if split_words(line):
                seen_by_length.setdefault(len(line), set()).add(line)
        results.append(text and "\n".join(retained_lines))
    return results


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        position = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        inserted = rng.choice(["", "a", "é", "😀"])
        num_deleted = rng.randint(0, 1)
        line = line[:position] + inserted + line[position + num_deleted :]
    return line


@pytest.mark.parametrize(("edits", "min_chars"), [(0, 1), (1, 1), (1, 12), (2, 3)])
def test_random_edits_match_brute_force(spark, edits, min_chars):
    rng = random.Random(edits + min_chars)
    lengths = [1, 2, 5, 12, 33, 60] + [11, 12, 13, 31, 32, 34, 150, 600, 1100] * 3 * (
        edits < 2
    )
    base_lines = ["".join(rng.choices("ab é😀", k=length)) for length in lengths]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, edits + 2))
        for base in base_lines * 7
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[n : n + 5]) for n in range(0, len(lines), 5)]
    actual = dedup_lines(make_documents(spark, texts), edits, min_chars)
    assert row_multiset(actual, "doc_id", "text") == row_multiset(
        [*enumerate(brute_force_deduplicate(texts, edits, min_chars))]
    )


def test_query_matches_brute_force(spark, sample_folder):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in table(sample_folder, "documents")
    )
    ids, texts = zip(*rows)
    actual = queries.unique_lines(spark, sample_folder)
    assert not uses_python_udf(actual)
    assert row_multiset(actual, "doc_id", "text") == row_multiset(
        [*zip(ids, brute_force_deduplicate(texts, 1, 12))]
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n \na\n"),
        (4, "twice"),
        (4, "twice"),
        (None, "first"),
    ]
    rows += [
        (5, "first\nb"),
        (6, long_text),
        (7, f"{long_text[:700_000]}!{long_text[700_000:]}\nend"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = dedup_lines(docs)
    assert actual.columns == [*docs.columns, "n_lines_kept", "n_lines_removed"]
    assert row_multiset(
        actual, "doc_id", "text", "n_lines_kept", "n_lines_removed"
    ) == row_multiset(
        [(1, None, 0, 0), (2, "", 0, 0), (3, "a\n\n \n", 1, 1), (None, "first", 1, 0)]
        + [(4, "twice", 1, 0)] * 2
        + [(5, "b", 1, 1), (6, long_text, 1, 0), (7, "end", 1, 1)]
    )


def test_keeps_only_first_line_of_large_near_duplicate_cluster(spark):
    texts = [f"Visitor number {chr(0x4E00 + n)} of today" for n in range(5000)]
    deduplicated = dedup_lines(make_documents(spark, texts)).filter("n_lines_kept > 0")
    assert row_multiset(deduplicated, "doc_id") == row_multiset([(0,)])


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
