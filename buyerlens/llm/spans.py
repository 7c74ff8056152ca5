"""Positions of pattern matches as columns, with built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, stop: int, value: string>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost and not overlapping: array of (start, stop, value).

    Positions count code points, ``stop`` is the one after the last.  The gaps
    that splitting the text leaves between matches give the positions; they are
    computed only where there is a match.  The pattern must not match nothing.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")

    def place(done: Column, item: Column) -> Column:
        start = done["at"] + F.length(item["gap"])
        stop = start + F.length(item["value"])
        span = F.struct(start.alias("start"), stop.alias("stop"), item["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(gaps, 1, F.size(gaps) - 1), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def span_list(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
