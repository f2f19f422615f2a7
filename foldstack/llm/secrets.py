"""Secret scanning with multipart credential linking, in column expressions only.

Assigned secrets, access identifiers and long hexadecimal strings are reported
wherever they stand.  Weaker parts of a credential (other identifiers, long random
strings, service endpoints) mean little alone: an interval join inside each text
reports them only where the parts that complete them lie within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.llm.spans import SPAN, find_spans, replace_spans, running

_NAMES = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = rf"""{_NAMES}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Greedy runs: too short a run has no match inside it either, so lengths are in the patterns.
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
STRONG = ("assign", "access", "hex")

WEAK_ACCESS = r"\b(?:ASIA|AIDA|AROA)[A-Z0-9]{12,}\b"
WEAK_SECRET = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?[^\s\"'<>]*"
# Characters between two parts of one credential.
SCOPE = 200
# Ranks of the kinds below: those reported anywhere, and the two parts of a credential.
_STRONG, _SECRETS, _IDENTIFIERS = (0, 1, 2), (0, 2, 4), (1, 3)


_MET = f"struct<span:{SPAN},secret:boolean,identifier:boolean,strong:boolean>"


def _met(found: Column, scope: int, forward: bool) -> Column:
    """Which parts each span meets among those before it, or after it if not ``forward``.

    Spans come and leave by their start.  Of the parts passed so far, only the one that
    reaches farthest counts: a secret or an identifier within ``scope``, a strong part
    that overlaps.
    """
    items = found if forward else F.reverse(found)

    def step(reach: Column, item: Column) -> tuple[Column, Column]:
        span = item["span"]
        front, back = (span["start"], span["end"]) if forward else (-span["end"], -span["start"])
        kinds = {"secret": _SECRETS, "identifier": _IDENTIFIERS, "strong": _STRONG}
        after = F.struct(*[F.greatest(reach[name], F.when(span["rank"].isin(*ranks), back)).alias(name)
                           for name, ranks in kinds.items()])
        near = {"secret": reach["secret"] >= front - scope,
                "identifier": reach["identifier"] >= front - scope, "strong": reach["strong"] > front}
        return after, F.struct(span.alias("span"), *[
            (item[name] | F.coalesce(met, F.lit(False))).alias(name) for name, met in near.items()])

    nothing = F.lit(None).cast("struct<secret:int,identifier:int,strong:int>")
    met = running(items, nothing, step, _MET)
    return met if forward else F.reverse(met)


def _link(found: Column, scope: int) -> Column:
    """Strong spans, and weak ones that lie apart from them and near what completes them."""
    no = F.lit(False)
    items = F.transform(F.array_sort(found), lambda span: F.struct(
        span.alias("span"), no.alias("secret"), no.alias("identifier"), no.alias("strong")))
    met = _met(_met(items, scope, True), scope, False)

    def complete(item: Column) -> Column:
        rank = item["span"]["rank"]
        return (rank.isin(*_STRONG) | ~item["strong"] & (
            F.when(rank == 3, item["secret"]).when(rank == 4, item["identifier"])
            .otherwise(item["secret"] & item["identifier"])))

    return F.transform(F.filter(met, complete), lambda item: item["span"])


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets",
                 scope: int = SCOPE) -> DataFrame:
    """``docs`` with an array column of spans (start, rank, end, kind) of secrets.

    Kinds are ``assign``, ``access`` and ``hex``, then the linked parts ``linked_id``,
    ``linked_secret`` and ``linked_endpoint``.  Offsets count code points.  A null or
    empty text has no spans.  Rows, repeated or not, and other columns stay as they
    are, but a column named ``out_col`` is replaced.  There is no shuffle.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    patterns = [
        dict(pattern=ASSIGN, kind="assign", group=1, least=8, only_if=_NAMES),
        dict(pattern=ACCESS, kind="access"),
        dict(pattern=HEX, kind="hex"),
        dict(pattern=WEAK_ACCESS, kind="linked_id"),
        dict(pattern=WEAK_SECRET, kind="linked_secret"),
        dict(pattern=ENDPOINT, kind="linked_endpoint"),
    ]
    found = F.concat(*[find_spans(text, rank=rank, **how) for rank, how in enumerate(patterns)])
    docs = docs.withColumn(out_col, found)
    spans = F.col(out_col)

    def has(ranks: tuple[int, ...]) -> Column:
        return F.exists(spans, lambda span: span["rank"].isin(*ranks))

    # Without both parts nothing can be linked.
    strong = F.array_sort(F.filter(spans, lambda span: span["rank"].isin(*_STRONG)))
    return docs.withColumn(out_col, F.when(has((3, 4, 5)) & has(_SECRETS) & has(_IDENTIFIERS),
                                           _link(spans, scope)).otherwise(strong))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; null stays null."""
    found = find_secrets(docs, text_col, "_secrets")
    return found.withColumn(text_col, replace_spans(F.col(text_col), F.col("_secrets"), mark)
                            ).drop("_secrets")
