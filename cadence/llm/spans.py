"""Find, order and replace spans of text with SQL functions only.

A span is a struct ``kind``, ``start``, ``end``, ``text``; positions count code points
from 0 and ``end`` is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,text:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find(text: Column, kind: str, pattern: str, valid=None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern``, in order.

    ``valid`` maps a match to whether it counts.  A match that doesn't is dropped
    and the text inside it isn't searched again.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    step = lambda seen, pair: F.struct(
        (seen.at + F.length(pair["before"]) + F.length(pair["match"])).alias("at"),
        F.concat(
            seen.found,
            F.array(
                F.struct(
                    F.lit(kind).alias("kind"),
                    (seen.at + F.length(pair["before"])).alias("start"),
                    (seen.at + F.length(pair["before"]) + F.length(pair["match"])).alias("end"),
                    pair["match"].alias("text"),
                )
            ),
        ).alias("found"),
    )
    pairs = F.zip_with(
        F.slice(between, F.lit(1), F.size(matches)), matches, lambda b, m: F.struct(b.alias("before"), m.alias("match"))
    )
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), no_spans().alias("found")), step, lambda seen: seen.found)
    if valid is not None:
        found = F.filter(found, lambda s: valid(s["text"]))
    # Most texts hold no match, and one search tells.
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_start(spans: Column, kinds: list[str]) -> Column:
    """Sort by start, then by the place of the kind in ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("a"), F.array_position(order, s["kind"]).alias("b"), s["end"].alias("c"), s.alias("s"))
    )
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def replaced(text: Column, spans: Column, by: str) -> Column:
    """``text`` with each stretch that spans cover, sorted by start, replaced."""
    step = lambda seen, s: F.when(s["end"] <= seen.at, seen).otherwise(
        F.struct(
            s["end"].alias("at"),
            F.concat(
                seen.out,
                F.when(
                    s["start"] >= seen.at,
                    F.concat(F.substr(text, seen.at + 1, s["start"] - seen.at), F.lit(by)),
                ).otherwise(""),
            ).alias("out"),
        )
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    new = F.aggregate(spans, start, step, lambda seen: F.concat(seen.out, F.substr(text, seen.at + 1)))
    return F.when(F.size(spans) > 0, new).otherwise(text)
