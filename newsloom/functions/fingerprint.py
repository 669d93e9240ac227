"""Story fingerprints.

A story's fingerprint is the lower-case hex MD5 of the UTF-8 bytes of its
title followed by its link, with nulls read as empty strings and no
separator, trimming or case folding.  Social posts have no title or link and
are fingerprinted by their text.  Keeping this exact rule keeps existing
ledgers of seen fingerprints usable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def title_link_hash(title, link) -> Column:
    """MD5 hex of title then link, nulls as empty strings."""
    return F.md5(F.concat(F.coalesce(_c(title), F.lit("")), F.coalesce(_c(link), F.lit(""))))


def content_hash(source_type="source_type", title="title", url="url", summary="summary") -> Column:
    """Fingerprint of an article row: its text for tweets, else title then link."""
    text_hash = F.md5(F.coalesce(_c(summary), F.lit("")))
    return F.when(_c(source_type) == F.lit("twitter"), text_hash).otherwise(title_link_hash(title, url))
