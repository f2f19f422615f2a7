"""Text normalisation expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space: tabs, newlines, no-break and thin spaces included.
UNICODE_SPACE = r"(?U)\s+"


def split_words(c) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces; null -> []."""
    x = F.col(c) if isinstance(c, str) else c
    parts = F.split(F.coalesce(x, F.lit("")), UNICODE_SPACE)
    return F.filter(parts, lambda p: p != F.lit(""))


def clean_text(c, stop_words: Sequence[str] = ()) -> Column:
    """Remove stop words (case-sensitive, before lower-casing), lower-case, rejoin.

    ``The the CAT`` with stop word ``the`` gives ``the cat``.
    """
    words = split_words(c)
    if stop_words:
        stops = F.array(*[F.lit(w) for w in stop_words])
        words = F.filter(words, lambda w: ~F.array_contains(stops, w))
    return F.array_join(F.transform(words, lambda w: F.lower(w)), " ")
