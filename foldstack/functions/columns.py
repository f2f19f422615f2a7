"""Column -> Column builders used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- buckets

# Driver age cuts; a bucket is the number of cuts strictly below the value.
AGE_CUTS = [18, 25, 35, 45, 55, 65]


def bucketize_right_closed(c, cuts: Sequence[float] = AGE_CUTS) -> Column:
    """Bucket 0..len(cuts), intervals closed on the right (18 -> 0, 19 -> 1).

    ``Bucketizer`` closes intervals on the left, so the bucket is computed as
    the count of cuts strictly below the value.  Null stays null.
    """
    x = _col(c)
    total = sum((F.when(x > F.lit(cut), 1).otherwise(0) for cut in cuts), F.lit(0))
    return F.when(x.isNotNull(), total)


# ------------------------------------------------------ look-alike letters

# Cyrillic capitals and the Latin capitals they look like, pair by pair.
CYRILLIC_UPPER = "АЕКМНОРСТУХВ"
LATIN_UPPER = "AEKMHOPCTYXB"


def lookalike_canonical(c) -> Column:
    """Replace each Cyrillic look-alike letter by the Latin letter of the same case."""
    src = CYRILLIC_UPPER + CYRILLIC_UPPER.lower()
    dst = LATIN_UPPER + LATIN_UPPER.lower()
    return F.translate(_col(c), src, dst)


def lookalike_pattern(c) -> Column:
    """A regex that matches the text written in either alphabet.

    Each character whose upper case is a letter of a pair becomes the class
    ``[cl]`` of that pair's Cyrillic and Latin capitals; other characters are
    kept as they are (the pattern is meant to be used case-insensitively).
    """
    out = _col(c)
    for cyr, lat in zip(CYRILLIC_UPPER, LATIN_UPPER):
        chars = "".join(sorted({cyr, cyr.lower(), lat, lat.lower()}))
        out = F.regexp_replace(out, f"[{chars}]", f"[{cyr}{lat}]")
    return out


# ------------------------------------------------------------- names

def clean_name_expr(c, strip_digit_underscores: bool = True) -> Column:
    """Lower case, ``(`` and ``.`` to ``_``, ``)`` removed, ``_`` between digits removed."""
    out = F.lower(_col(c))
    out = F.replace(out, F.lit("("), F.lit("_"))
    out = F.replace(out, F.lit(")"), F.lit(""))
    out = F.replace(out, F.lit("."), F.lit("_"))
    if strip_digit_underscores:
        out = F.regexp_replace(out, r"(?<=\d)_(?=\d)", "")
    return out


def clean_name(name: str, strip_digit_underscores: bool = True) -> str:
    """The same rule on a plain Python string (for renaming columns)."""
    import re
    out = name.lower().replace("(", "_").replace(")", "").replace(".", "_")
    if strip_digit_underscores:
        out = re.sub(r"(?<=\d)_(?=\d)", "", out)
    return out


# ------------------------------------------------------------- predictions

def clip_negative(c) -> Column:
    """Raise negative values to 0; null stays null (``greatest`` would not)."""
    x = _col(c)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def argmax_label(scores, labels) -> Column:
    """Label of the largest score; the first wins a tie; nulls are skipped."""
    s = _col(scores)
    pairs = F.arrays_zip(s.alias("s"), _col(labels).alias("l"))
    best = F.aggregate(
        F.filter(pairs, lambda p: p["s"].isNotNull()),
        F.struct(F.lit(None).cast("double").alias("s"), F.lit(None).cast("string").alias("l")),
        lambda acc, p: F.when(acc["s"].isNull() | (p["s"] > acc["s"]), p).otherwise(acc),
    )
    return best["l"]


# ------------------------------------------------------------- statistics

def adjusted_skewness(c) -> Column:
    """Aggregate: sample-adjusted skewness; null for n < 3, 0 for constant values."""
    x = _col(c)
    n = F.count(x)
    g1 = F.skewness(x)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.min(x) == F.max(x), F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def zero_sum(c) -> Column:
    """Aggregate: sum where an all-missing group gives 0, not null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("double")


def row_stats(cols: Sequence, prefix_suffix: str = "_row") -> list[Column]:
    """min, max, mean, median, population std and adjusted skew across columns.

    Nulls are skipped in all six.  Computed on one sorted array per row.
    """
    arr = F.array_sort(F.array_compact(F.array(*[_col(c).cast("double") for c in cols])))
    n = F.size(arr).cast("double")
    total = F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)
    mean = total / n
    m2 = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
    m3 = F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean) * (x - mean)) / n
    k = F.size(arr)
    mid_hi = F.element_at(arr, (F.floor(k / 2) + 1).cast("int"))
    mid_lo = F.element_at(arr, F.floor((k + 1) / 2).cast("int"))
    has = k > 0
    first = F.element_at(arr, 1)
    last = F.element_at(arr, -1)
    skew = (F.when(k < 3, F.lit(None).cast("double"))
            .when(first == last, F.lit(0.0))
            .otherwise(F.sqrt(n * (n - 1)) / (n - 2) * m3 / F.pow(m2, 1.5)))
    s = prefix_suffix
    return [
        F.when(has, first).alias(f"min{s}"),
        F.when(has, last).alias(f"max{s}"),
        F.when(has, mean).alias(f"mean{s}"),
        F.when(has, (mid_lo + mid_hi) / 2).alias(f"median{s}"),
        F.when(has, F.sqrt(m2)).alias(f"std{s}"),
        skew.alias(f"skew{s}"),
    ]
