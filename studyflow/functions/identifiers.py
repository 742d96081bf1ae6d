"""Identifiers derived from subject ids and chart numbers.

These provide pseudonymization only: the hash is unsalted and the research id is reversible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Research ids already issued consist of this prefix and the subject id multiplied by this factor.
RESEARCH_ID_PREFIX = "Z"
RESEARCH_ID_FACTOR = 177

# The fixed width of a universal id, and the sentinel reference that falls back to the group name.
UNIVERSAL_ID_WIDTH = 16
MISSING_REFERENCE = "0"


def md5_pseudonym(subject_id: Column) -> Column:
    """Hash a subject id's decimal string into 32 lowercase hex digits."""
    return F.md5(subject_id.cast("string"))


def research_id(subject_id: Column) -> Column:
    """Derive a subject's researcher-facing id, e.g. ``Z1239`` for subject 7."""
    product = subject_id.cast("bigint") * RESEARCH_ID_FACTOR
    return F.concat(F.lit(RESEARCH_ID_PREFIX), product.cast("string"))


def universal_id(external_reference: Column, group_name: Column) -> Column:
    """Pad or truncate a group's external reference to a fixed width, or fall back to its name."""
    padded = F.lpad(external_reference, UNIVERSAL_ID_WIDTH, " ")
    return F.when(external_reference == MISSING_REFERENCE, group_name).otherwise(padded)
