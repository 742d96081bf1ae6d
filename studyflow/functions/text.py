"""String normalization and validation rules shared by the feeds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, preserving whitespace and the literal string ``NULL``."""
    return F.when(text != "", text)


def concat_null_as_empty(first: Column, second: Column) -> Column:
    """Concatenate two strings with a space, keeping the space even if either is null."""
    return F.concat(
        F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(second, F.lit(""))
    )


def rtrimmed_length(text: Column) -> Column:
    """Count code points, excluding trailing spaces, which a fixed-width column may truncate."""
    return F.length(F.rtrim(text))


def normalize_key(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters to handle common errors in manually entered ids."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def label_to_boolean(answer: Column, true_label: str) -> Column:
    """Return true for an exact match of ``true_label`` and false otherwise, including for null."""
    return answer.eqNullSafe(true_label)


def yes_no_to_boolean(answer: Column) -> Column:
    """Return true for ``Yes``, false for ``No`` and null for any other answer."""
    return F.when(answer.isin("Yes", "No"), answer == "Yes")


@dataclass(frozen=True)
class Denylist:
    """Case-sensitive denylist of exact values, prefixes and substrings."""

    values: tuple[str, ...] = ()
    beginnings: tuple[str, ...] = ()
    fragments: tuple[str, ...] = ()
    allow_null: bool = False

    def allows(self, text: Column) -> Column:
        """Check whether ``text`` is allowed. The result is never null."""
        matches = [text.isin(*self.values)]
        matches += [text.startswith(prefix) for prefix in self.beginnings]
        matches += [text.contains(substring) for substring in self.fragments]
        return F.coalesce(~reduce(or_, matches), F.lit(self.allow_null))
