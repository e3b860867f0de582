"""Column layouts of the staging and star tables.

Widths are limits in UTF-8 bytes, as the warehouse design declares them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Staged activity log: column name, Spark type, in table order.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.LongType()),
    ("session_id", T.IntegerType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.IntegerType()),
]
LOG_COLUMNS = [name for name, _ in LOG_FIELDS]
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

# Byte widths of the staged log's string columns.
LOG_WIDTHS: dict[str, int] = {
    "artist": 100,
    "auth": 15,
    "firstName": 20,
    "gender": 1,
    "lastName": 20,
    "level": 4,
    "location": 60,
    "method": 3,
    "page": 20,
    "song": 200,
    "userAgent": 200,
}

# JSON key of each staged log column where it differs from the column name.
LOG_JSON_KEYS: dict[str, str] = {"session_id": "sessionId"}

# Staged song catalog.
CATALOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("num_songs", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.IntegerType()),
]
CATALOG_COLUMNS = [name for name, _ in CATALOG_FIELDS]
CATALOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CATALOG_FIELDS])

# Byte widths of the staged catalog's string columns.
CATALOG_WIDTHS: dict[str, int] = {
    "artist_id": 30,
    "artist_location": 200,
    "artist_name": 200,
    "song_id": 25,
    "title": 200,
}

SONGPLAYS_FIELDS: list[tuple[str, T.DataType]] = [
    ("songplay_id", T.LongType()),
    ("start_time", T.TimestampNTZType()),
    ("user_id", T.IntegerType()),
    ("level", T.StringType()),
    ("song_id", T.StringType()),
    ("artist_id", T.StringType()),
    ("session_id", T.IntegerType()),
    ("location", T.StringType()),
    ("user_agent", T.StringType()),
]
SONGPLAYS_COLUMNS = [name for name, _ in SONGPLAYS_FIELDS]

# Columns of the star tables that must not be NULL.
STAR_REQUIRED: dict[str, list[str]] = {
    "songplays": ["songplay_id", "start_time", "user_id", "song_id", "artist_id"],
    "users": ["user_id"],
    "songs": ["song_id", "artist_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}
# Byte widths of the star tables' string columns.
STAR_WIDTHS: dict[str, dict[str, int]] = {
    "songplays": {"level": 4, "song_id": 25, "artist_id": 30, "location": 60, "user_agent": 200},
    "users": {"first_name": 20, "last_name": 20, "gender": 1, "level": 4},
    "songs": {"song_id": 25, "title": 200, "artist_id": 30},
    "artists": {"artist_id": 50, "name": 200, "location": 200},
    "time": {},
}

USERS_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONGS_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTISTS_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]

# Declared key of each star table.
STAR_KEYS: dict[str, str] = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}
