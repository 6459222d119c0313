"""Text expressions: tokenizer, outlet name and blank detection.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters, digits and underscore, taken
# after lower-casing.  Everything else (accented letters, apostrophes,
# punctuation, other scripts) separates tokens, so "Don't" gives "don", "t".
TOKEN_PATTERN = "[a-z0-9_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(content: str | Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Ordered lower-case tokens of ``content``; null content gives an empty list."""
    tokens = F.regexp_extract_all(F.lower(_col(content)), F.lit(pattern), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def token_count(content: str | Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Number of tokens of ``content`` (0 for null or blank text)."""
    return F.size(tokenize(content, pattern)).cast("long")


def outlet_from_file(path: str | Column) -> Column:
    """Outlet name of a file: its base name without the last extension.

    'daily.courier.json' gives 'daily.courier', 'dir/a.json' gives 'a' and a
    name without a dot stays whole.
    """
    base = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.[^.]*$", "")


def is_blank(text: str | Column) -> Column:
    """True when text is null, empty or white space only."""
    c = _col(text)
    return c.isNull() | F.regexp_like(c, F.lit(r"^\s*$"))
