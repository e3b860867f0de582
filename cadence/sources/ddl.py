"""Catalog management of the staging and star tables: create, drop, append.

Tables are Parquet tables in a database; their column layouts come from
:mod:`cadence.schemas`, with the warehouse's NOT NULL columns and byte
widths enforced on append rather than by the storage format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadence.functions.textfn import utf8_length
from cadence.operators.constraints import require_not_null
from cadence.schemas import (
    ARTISTS_COLUMNS,
    CATALOG_SCHEMA,
    LOG_SCHEMA,
    SONGPLAYS_FIELDS,
    STAR_REQUIRED,
    STAR_WIDTHS,
)

_SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]
)
_USERS = T.StructType([T.StructField(c, T.IntegerType() if c == "user_id" else T.StringType()) for c in
                       ["user_id", "first_name", "last_name", "gender", "level"]])
_ARTISTS = T.StructType(
    [T.StructField(c, T.DoubleType() if c in ("latitude", "longitude") else T.StringType()) for c in ARTISTS_COLUMNS]
)
_TIME = T.StructType(
    [T.StructField("start_time", T.TimestampNTZType())]
    + [T.StructField(c, T.IntegerType()) for c in ["hour", "day", "week", "month", "year", "weekday"]]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "staging_events": LOG_SCHEMA,
    "staging_songs": CATALOG_SCHEMA,
    "songplays": T.StructType([T.StructField(n, t) for n, t in SONGPLAYS_FIELDS]),
    "users": _USERS,
    "songs": _SONGS,
    "artists": _ARTISTS,
    "time": _TIME,
}

def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and its seven empty tables; fails if one exists."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    for name, schema in TABLE_SCHEMAS.items():
        spark.sql(f"CREATE TABLE {database}.{name} ({schema.toDDL()}) USING parquet")


def drop_tables(spark: SparkSession, database: str) -> None:
    """Drop the seven tables if they exist."""
    for name in TABLE_SCHEMAS:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")


def append_rows(df: DataFrame, database: str, table: str) -> None:
    """Append a result to a table by column name, enforcing its constraints.

    A NULL in a required column or a string over its byte width fails the
    write before anything is committed.
    """
    from pyspark.sql import functions as F

    schema = TABLE_SCHEMAS[table]
    shaped = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if table in STAR_REQUIRED:
        shaped = require_not_null(shaped, STAR_REQUIRED[table], table)
    for col, width in STAR_WIDTHS.get(table, {}).items():
        shaped = shaped.withColumn(
            col,
            F.when(
                utf8_length(col) > width,
                F.raise_error(F.lit(f"{table}.{col} exceeds {width} bytes")).cast("string"),
            ).otherwise(F.col(col)),
        )
    shaped.write.insertInto(f"{database}.{table}")
