"""Removing lines that repeat an earlier line, exactly or nearly, with built-in functions only.

Two lines within ``k`` edits become equal when each loses at most ``k`` characters. So each line
emits those variants as hashed keys, equal variants are joined, the edit distance is verified, and
the earliest line stays (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries",
2007). A key also records where the variant's gaps are. All lines under one key are then near one
another, and each needs comparing only with the earliest, however many there are.

Most variants cannot meet another, and those are never made. The edits of a pair lie in at most
``k`` parts of a line, and all else, its context, is equal. Parts whose context no other line has
are ruled out, and the others are divided again until they are short. A variant is hashed from its
context's hash and the short rest, so with one edit even a huge line costs little more than its
length. Each further edit multiplies the work for lines that have neighbours by about their length.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise, product
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import let
from studyflow.llm.frames import (
    WORD_CHAR_PATTERN,
    array_literal,
    digest,
    document_key,
    join_lookup,
    repartition_for_compute,
    unique_column_name,
)
from studyflow.operators.joins import join_null_safe
from studyflow.operators.rows import union_all
from studyflow.session import materialize, release

MAX_EDITS = 1
MIN_NEAR_CHARS = 12

# The rest of a line is divided into this many parts, until it has at most this many characters.
_NUM_SEGMENTS = 16
_SHORT_LINE_CHARS = 16


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """Remove from ``text`` each line that is within ``max_edits`` of an earlier line of the input.

    Lines end at a line feed and are ordered by ``doc_id``, null first, then by position; texts
    that share an id are ordered by their hash. An edit inserts, deletes or replaces a character.
    Lines under ``min_near_chars`` characters match only exactly, since one edit can change all
    that they say. Blank lines always stay, and lines of any length are compared whole.

    Returns every row with all its columns, and the numbers of lines with words that were kept and
    removed, ``n_lines_kept`` and ``n_lines_removed``. Null and empty texts are unchanged. Rows
    equal in id and text are one document and get the same result. An empty table stays empty.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    lines = _explode_lines(docs)
    if max_edits == 0:
        firsts = lines.groupBy(digest("rest")).agg(F.min("place").alias("place"))
        return _rebuild_texts(docs, firsts.select("place"))
    contexts = F.when(
        F.col("length") >= min_near_chars, _initial_context_hashes(max_edits)
    )
    firsts = materialize(
        lines.select(digest("rest").alias("line"), "place", contexts.alias("contexts"))
        .groupBy("line")
        .agg(F.min("place").alias("place"), F.first("contexts").alias("contexts"))
    )
    offered = firsts.select("place", F.explode("contexts").alias("context"))
    suspects = materialize(
        _group_line_numbers(_filter_duplicate_keys(offered, "context"))
    )
    chosen = join_lookup(
        docs.select("doc_id", "text"), document_key(), suspects, "numbers"
    )
    near = _find_near_duplicate_lines(
        _explode_lines(chosen.dropna(subset="numbers"), "numbers"), max_edits
    )
    release(suspects)
    return _rebuild_texts(docs, firsts.select("place").join(near, "place", "left_anti"))


def _explode_lines(docs: DataFrame, numbers: str | None = None) -> DataFrame:
    """List the lines with words, or the numbered ones, by ``place``, ``rest`` and ``length``."""
    split = F.split("text", "\n")
    if numbers:
        chosen = let(split, lambda lines: F.transform(numbers, lambda n: lines[n]))
        each = F.inline(F.arrays_zip(numbers, chosen))
    else:
        each = F.posexplode(split)
    lines = docs.withColumn("doc", document_key()).select(
        "doc", each.alias("number", "rest")
    )
    return lines.filter(F.col("rest").rlike(WORD_CHAR_PATTERN)).select(
        F.struct("doc", "number").alias("place"),
        "rest",
        F.length("rest").alias("length"),
    )


def _group_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("place.doc").agg(
        F.collect_set("place.number").alias("numbers")
    )


def _rebuild_texts(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and those whose ``place`` is listed."""
    name = unique_column_name(docs, "kept")
    split = unique_column_name(docs, "lines")
    rows = join_lookup(docs, document_key(), _group_line_numbers(kept), name)
    lines = F.col(split)
    numbers = F.coalesce(name, F.array())
    blanks = F.array_compact(
        F.transform(lines, lambda line, n: F.when(~line.rlike(WORD_CHAR_PATTERN), n))
    )
    staying = F.transform(F.sort_array(F.concat(numbers, blanks)), lambda n: lines[n])
    removed = F.array_size(lines) - F.array_size(blanks) - F.size(numbers)
    results = {
        "text": F.array_join(staying, "\n"),
        "n_lines_kept": F.size(numbers).cast("bigint"),
        "n_lines_removed": F.zeroifnull(removed).cast("bigint"),
    }
    return (
        rows.withColumn(split, F.split("text", "\n"))
        .withColumns(results)
        .drop(name, split)
    )


def _filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs more than once."""
    shared = rows.groupBy(key).count().filter("count > 1").select(key)
    return join_null_safe(rows, shared, [key], "left_semi")


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Find the ``place`` of each distinct line that has an earlier one within the bound."""
    levels = _refine_candidates(lines, max_edits)
    short = union_all(level.filter(_is_short(max_edits)) for level in levels)
    variants = _hash_edit_variants(repartition_for_compute(short, "place"), max_edits)
    earliest = (
        variants.groupBy("variant")
        .agg(
            F.min(F.struct("place", "context", "rest")).alias("first"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    verified = join_null_safe(variants, earliest, ["variant"]).filter(
        (F.col("first.place") < F.col("place"))
        & (F.col("first.context") == F.col("context"))
        & (F.levenshtein("first.rest", "rest", max_edits) >= 0)
    )
    near = materialize(verified.select("place").distinct())
    release(*levels)
    return near


def _refine_candidates(lines: DataFrame, max_edits: int) -> list[DataFrame]:
    """Store, level by level, each ``rest`` of a line whose ``context`` another line shares.

    Parts are measured on the longer line of a pair, so a line is tried with each length, its
    ``frame``, that a partner may have.
    """
    length = F.col("length")
    rows = lines.withColumn("frame", F.explode(F.sequence(length, length + max_edits)))
    rows = rows.withColumn("context", F.col("frame"))
    levels, parts = [], max_edits + 1
    while not levels or not rows.isEmpty():
        cuts = array_literal(_enumerate_splits(parts, max_edits), "array<array<int>>")
        cut = [F.col("cut")[n] for n in range(2 * max_edits - 1)]
        fits, results = _apply_split(F.col("context"), F.col("frame"), cut, parts)
        divided = (
            rows.withColumn("cut", F.explode(cuts)).filter(fits).withColumns(results)
        )
        divided = divided.select("place", *results, F.length("rest").alias("length"))
        divided = materialize(divided.distinct())
        has_pair = (F.min("place") < F.max("place")) & F.bool_or(
            length == F.col("frame")
        )
        shared = (
            divided.groupBy("context")
            .agg(has_pair.alias("has_pair"))
            .filter("has_pair")
        )
        levels.append(
            materialize(join_null_safe(divided, shared, ["context"], "left_semi"))
        )
        release(divided)
        rows = levels[-1].filter(~_is_short(max_edits))
        parts = max(_NUM_SEGMENTS // max_edits, 2 * max_edits)
    return levels


def _is_short(max_edits: int) -> Column:
    return F.col("frame") <= max(_SHORT_LINE_CHARS, 4 * max_edits)


def _initial_context_hashes(max_edits: int) -> Column:
    """Hash the contexts of a line's coarsest division, so that no text has to be shuffled."""
    frames = [F.col("length") + extra for extra in range(max_edits + 1)]
    cuts = [
        [F.lit(n) for n in cut] for cut in _enumerate_splits(max_edits + 1, max_edits)
    ]
    divisions = (
        _apply_split(frame, frame, cut, max_edits + 1)
        for frame, cut in product(frames, cuts)
    )
    return F.array(*(results["context"] for _, results in divisions))


def _enumerate_splits(parts: int, max_edits: int) -> list[tuple[int, ...]]:
    """List each choice of the parts that hold edits, then of how far the text between has moved."""
    moves = list(product(range(-max_edits, max_edits + 1), repeat=max_edits - 1))
    return [
        chosen + moved
        for chosen in combinations(range(parts), max_edits)
        for moved in moves
    ]


def _apply_split(
    context: Column, frame: Column, cut: list[Column], parts: int
) -> tuple[Column, dict[str, Column]]:
    """Move all of ``rest`` but the cut's parts into the context; also tell if the cut fits.

    The parts that are left are joined by line feeds, which no line holds and no variant deletes.
    """
    holes = (len(cut) + 1) // 2
    moves = [F.lit(0), *cut[holes:], F.col("length") - frame]
    widths, borders = [], [F.lit(0)]
    for part, (before, after) in zip(cut[:holes], pairwise(moves)):
        start, end = (
            (frame.cast("bigint") * n / parts).cast("int") for n in (part, part + 1)
        )
        widths.append(end - start)
        borders += [start + before, end + after]
    borders.append(F.col("length"))
    pieces = [_slice_rest(start, end) for start, end in pairwise(borders)]
    settled, open_parts = pieces[::2], pieces[1::2]
    older_joints = [F.regexp_count(part, F.lit("\n")) for part in open_parts[1:]]
    return reduce(and_, (start <= end for start, end in pairwise(borders))), {
        "context": F.xxhash64(context, *cut[:holes], *settled, *older_joints),
        "rest": F.concat_ws("\n", *open_parts),
        "frame": reduce(add, widths) + (holes - 1),
    }


def _hash_edit_variants(rows: DataFrame, max_edits: int) -> DataFrame:
    """Hash each way to leave ``max_edits`` gaps in ``rest``, of one character or none."""
    kept, position = [], F.lit(0)
    for n in range(max_edits):
        gap = F.col(f"gap_{n}")
        width = F.col(f"width_{n}")
        rows = (
            rows.withColumn(
                f"gap_{n}", F.explode(F.sequence(position, F.col("length")))
            )
            .withColumn(f"width_{n}", F.explode(F.lit([0, 1])))
            .filter((width == 0) | ~_slice_rest(gap, gap + 1).isin("", "\n"))
        )
        kept.append(_slice_rest(position, gap))
        position = gap + width
    variant = F.xxhash64("context", *kept, _slice_rest(position, F.col("length")))
    return rows.select("place", "context", "rest", variant.alias("variant"))


def _slice_rest(start: Column, end: Column) -> Column:
    return F.col("rest").substr(start + 1, end - start)
