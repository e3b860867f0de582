"""Song-play facts: logged plays matched to catalog records.

A fact is a log row with page ``NextSong`` paired with every catalog record
whose ``title`` equals its ``song`` and whose ``artist_name`` equals its
``artist``, exactly (case, blanks and Unicode form matter; NULL never
matches).  Repeated rows and repeated records multiply facts.

Two plans are offered:

* :func:`match_catalog` keeps one row per fact, for jobs that need the
  fact's own columns.
* :func:`fact_counts` first collapses the log to one row per distinct
  (song, artist, grouping columns) with a count -- a map-side partial
  aggregate -- and only then joins the catalog.  Count-only reports use it:
  the join input shrinks from the whole log to its distinct keys, and a hot
  artist's millions of rows become a handful of pre-counted keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """True on rows that are song plays."""
    return F.col("page") == F.lit(PLAY_PAGE)


def has_user() -> Column:
    """True on rows of a known account."""
    return F.col("userId").isNotNull()


def plays(log: DataFrame) -> DataFrame:
    """Rows of the activity log that are song plays."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def _catalog_side(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    wanted = list(dict.fromkeys(["title", "artist_name", *columns]))
    return catalog.select(*wanted).where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull()
    )


def match_catalog(
    log: DataFrame,
    catalog: DataFrame,
    log_columns: Sequence[str],
    catalog_columns: Sequence[str],
) -> DataFrame:
    """One row per fact with the requested log and catalog columns.

    The join is a plain inner equi-join; Catalyst picks a broadcast of the
    catalog while it is under the broadcast threshold and a sort-merge join
    (with AQE skew splitting) beyond it.
    """
    log_side = plays(log).select(
        *dict.fromkeys(["song", "artist", *log_columns])
    ).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    cat = _catalog_side(catalog, catalog_columns)
    joined = log_side.join(
        cat,
        (log_side["song"] == cat["title"]) & (log_side["artist"] == cat["artist_name"]),
        "inner",
    )
    out = [log_side[c] for c in dict.fromkeys(log_columns)]
    out += [cat[c] for c in dict.fromkeys(catalog_columns) if c not in log_columns]
    return joined.select(*out)


def fact_counts(
    log: DataFrame,
    catalog: DataFrame,
    log_keys: Sequence[str],
    catalog_columns: Sequence[str],
    count_name: str = "facts",
) -> DataFrame:
    """Fact counts per (log keys, catalog columns), pre-aggregated.

    The log is first reduced to distinct (song, artist, *log_keys) with a
    row count, the catalog likewise to (title, artist_name, *catalog_columns)
    with a record count; the join multiplies the two counts.  The result has
    one row per distinct combination that holds facts, with ``count_name``.
    """
    keys = list(dict.fromkeys(log_keys))
    cat_cols = [c for c in dict.fromkeys(catalog_columns)]
    log_side = (
        plays(log)
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull())
        .groupBy("song", "artist", *keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    cat = (
        _catalog_side(catalog, cat_cols)
        .groupBy("title", "artist_name", *[c for c in cat_cols if c not in ("title", "artist_name")])
        .agg(F.count(F.lit(1)).alias("_records"))
    )
    joined = log_side.join(
        cat,
        (log_side["song"] == cat["title"]) & (log_side["artist"] == cat["artist_name"]),
        "inner",
    )
    out = [log_side[c] for c in keys]
    out += [cat[c] for c in cat_cols if c not in keys]
    out.append((log_side["_rows"] * cat["_records"]).alias(count_name))
    return joined.select(*out)

