"""SQL quoting for identifiers in expressions and for non-parameterized catalog statements."""

import hashlib
import re


def sanitize_identifier(name: str) -> str:
    """Return ``name`` if it is valid in every catalog, otherwise a unique, hash-suffixed name."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", name):
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[:80]
    return f"t_{slug}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def quote_identifier(name: str) -> str:
    """Quote a table or column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: str) -> str:
    """Quote a string literal, escaping ``$`` to prevent Spark's variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
