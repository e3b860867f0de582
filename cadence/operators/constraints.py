"""Column constraints: required values, byte widths and key audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.textfn import utf8_length


def require_not_null(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Make any action over ``df`` fail when a required column is NULL.

    The check is a ``raise_error`` inside the projection, so it runs in the
    write itself (no extra pass) and aborts the job before commit.
    """
    checked = []
    for c in df.columns:
        if c in columns:
            checked.append(
                F.coalesce(
                    F.col(c),
                    F.raise_error(F.lit(f"{table}.{c} must not be NULL")).cast(
                        df.schema[c].dataType
                    ),
                ).alias(c)
            )
        else:
            checked.append(F.col(c))
    return df.select(*checked)


def rule_violation_counts(
    df: DataFrame, required: Sequence[str], widths: Mapping[str, int]
) -> DataFrame:
    """Count rows breaking each rule in one aggregate pass.

    Rules are ``<col>_null`` for required columns and ``<col>_too_wide`` for
    strings over their UTF-8 byte width.  Returns (rule, facts) for rules
    with at least one violation.
    """
    aggs = [F.count_if(F.col(c).isNull()).alias(f"{c}_null") for c in required]
    aggs += [
        F.count_if(utf8_length(c) > F.lit(w)).alias(f"{c}_too_wide") for c, w in widths.items()
    ]
    totals = df.agg(*aggs)
    names = [f"{c}_null" for c in required] + [f"{c}_too_wide" for c in widths]
    stacked = totals.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("facts")) for n in names]
            )
        ).alias("r")
    ).select("r.rule", "r.facts")
    return stacked.where(F.col("facts") > 0)


def audit_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """One row: table_name, rows, null_keys, repeated_keys.

    ``repeated_keys`` counts distinct non-NULL key values held by more than
    one row.  Two aggregates: per key (partial-aggregated before shuffle),
    then a single global roll-up of the small per-key result.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("long").alias("repeated_keys"),
    ).select(F.lit(table).alias("table_name"), "rows", "null_keys", "repeated_keys")
