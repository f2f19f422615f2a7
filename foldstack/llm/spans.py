"""Positions of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
# Items whose outputs are gathered before they join the others.  An array is copied when it
# grows, so gathering all outputs one by one would take time with the square of their number.
BLOCK = 256


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]],
            output: str) -> Column:
    """An array with one output for each item, in order.

    ``step`` takes the state left by the items before and an item, and gives the next
    state and the output, of type ``output``.
    """
    none = F.array().cast(f"array<{output}>")

    def one(held: Column, item: Column) -> Column:
        after, out = step(held["state"], item)
        return F.struct(after.alias("state"), F.concat(held["out"], F.array(out)).alias("out"))

    def whole(items: Column) -> Column:
        def block(held: Column, at: Column) -> Column:
            done = F.aggregate(F.slice(items, at, F.lit(BLOCK)),
                               F.struct(held["state"].alias("state"), none.alias("out")), one)
            return bind(done, lambda done: F.struct(
                done["state"].alias("state"),
                F.concat(held["out"], F.array(done["out"])).alias("out")))

        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(starts, F.struct(state.alias("state"), F.array(none).alias("out")), block,
                           lambda held: F.flatten(held["out"]))

    return bind(items, whole)


def find_spans(text: Column, pattern: str, kind: str, rank: int, group: int = 0,
               least: int = 0, only_if: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    Matches whose ``group`` has fewer than ``least`` characters are dropped after
    matching.  ``only_if`` is a cheaper pattern that every text with a match has.
    Offsets are code points; the text between matches gives each match its place.
    """
    whole, part = F.lit(pattern), F.lit(group)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, whole, F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, whole, part).alias("value"))

    def place(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"))
        return end, F.when(part["found"].isNotNull() & (F.length(part["value"]) >= least), span)

    found = F.filter(running(parts, F.lit(0), place, SPAN), lambda span: span.isNotNull())
    return F.when(text.rlike(only_if or pattern), found).otherwise(no_spans())


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind's rank, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    def before(at: Column, span: Column) -> tuple[Column, Column]:
        kept = F.struct(at.alias("start"), span["start"].alias("end"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, kept)

    size = F.length(text)
    last = F.struct(size.alias("start"), F.lit(0).alias("rank"), size.alias("end"), F.lit("").alias("kind"))
    kept = F.filter(running(F.concat(F.array_sort(spans), F.array(last)), F.lit(0), before,
                            "struct<start:int,end:int>"), lambda piece: piece.isNotNull())

    def cut(kept: Column) -> Column:
        # A place in a text is found by reading up to it, so a block's text is cut out first.
        def block(at: Column) -> Column:
            return bind(F.slice(kept, at, F.lit(BLOCK)), lambda pieces: bind(
                F.substring(text, pieces[0]["start"] + 1,
                            F.element_at(pieces, -1)["end"] - pieces[0]["start"]),
                lambda near: F.transform(pieces, lambda piece: F.substring(
                    near, piece["start"] - pieces[0]["start"] + 1, piece["end"] - piece["start"]))))

        return F.array_join(F.flatten(F.transform(
            F.sequence(F.lit(1), F.size(kept), F.lit(BLOCK)), block)), mark)

    return F.when(F.size(spans) > 0, bind(kept, cut)).otherwise(text)
