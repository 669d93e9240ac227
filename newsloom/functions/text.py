"""Text preparation as built-in Spark expressions.

``compose_text`` joins title and summary with exactly one space; ``clean_text``
lower-cases, removes URLs and every character that is not a letter (any
script, combining marks kept) or white space, and collapses spaces;
``tokens`` splits cleaned text into its letter runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_PATTERN = r"(?:https?://|www\.)\S*"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\s]"
LETTER_RUN_PATTERN = r"[\p{L}\p{M}]+"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def compose_text(title="title", summary="summary") -> Column:
    """Title, one space, summary; nulls read as empty strings."""
    return F.concat(F.coalesce(_c(title), F.lit("")), F.lit(" "), F.coalesce(_c(summary), F.lit("")))


def clean_text(text) -> Column:
    """Lower-case, strip URLs, digits and punctuation, collapse white space."""
    s = F.lower(F.coalesce(_c(text), F.lit("")))
    s = F.regexp_replace(s, URL_PATTERN, " ")
    s = F.regexp_replace(s, NON_LETTER_PATTERN, " ")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def tokens(clean) -> Column:
    """Ordered letter runs of cleaned text; empty array for empty text."""
    return F.regexp_extract_all(F.coalesce(_c(clean), F.lit("")), F.lit(LETTER_RUN_PATTERN), F.lit(0))


def truncate(col, n: int) -> Column:
    """First ``n`` characters (code points); nulls stay null."""
    return F.substring(_c(col), 1, n)
