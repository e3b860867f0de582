"""End-to-end jobs: the initial load, its restart, increments and upserts.

The initial load stages both feeds, then builds and stores the star tables
in the warehouse layout:

* ``songplays`` bucketed on ``song_id`` and sorted on ``start_time`` within
  buckets, so time filters skip row groups and the fact-to-song join needs
  no shuffle;
* ``songs`` bucketed on ``song_id`` with the same bucket count;
* ``users`` and ``artists`` in slices of their key, so an update writes only the
  slices of the keys that changed (joins broadcast both while they are small);
* ``time`` derived from the stored fact table.

Every table write is a new version switched in atomically by the table
store and recorded with the run id, so an interrupted run restarted with
the same run id keeps the tables it finished and rewrites the rest whole.

Later batches of the log or the catalog add files to the stored tables and switch all of
them at once (:func:`apply_log_increment`, :func:`apply_catalog_increment`); the files
written before stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.textfn import utf8_length
from cadence.operators.constraints import audit_key
from cadence.plans import loads
from cadence.plans.loads import LOAD_ACTIVITY_LOG_SQL, LOAD_SONG_CATALOG_SQL
from cadence.plans.star import (
    ARTISTS_SQL,
    FACTS_CTE,
    TIME_SQL,
    STAR_LAYOUT,
    USERS_SQL,
    build_artists,
    build_songplays,
    build_songs,
    build_time,
    build_users,
    store_star_table,
)
from cadence.schemas import CATALOG_SCHEMA, LOG_SCHEMA, STAR_KEYS, STAR_REQUIRED, STAR_WIDTHS, USERS_COLUMNS
from cadence.sources import tables
from cadence.sources.store import PART, TableStore, default_store

STAR_TABLES = ["songplays", "users", "songs", "artists", "time"]
ALL_TABLES = ["staging_events", "staging_songs", *STAR_TABLES]


def run_initial_load(
    store: TableStore,
    lines: DataFrame,
    files: DataFrame,
    run_id: str | None = None,
    max_rejects: int = loads.MAX_LOG_REJECTS,
    after_step: Callable[[str], None] | None = None,
    json_paths: list[str] | None = None,
) -> DataFrame:
    """Stage both feeds, then build and store the five star tables.

    ``json_paths`` says where a log record has each staged column, if not under its own name.

    Tables already finished under ``run_id`` are kept, and a newer version
    that another run has put in place since stays current; the others are
    (re)written whole.  A failed staging load raises before any star table
    is written.  ``after_step`` is called with each finished table name.
    Returns the stored fact table.
    """
    run_id = run_id or uuid.uuid4().hex
    done = store.finished(run_id)
    if "staging_events" in done and "staging_songs" in done:
        events, catalog = store.adopt(done["staging_events"]), store.adopt(done["staging_songs"])
    else:
        loads.load_staging(store, lines, files, max_rejects=max_rejects, run_id=run_id, json_paths=json_paths)
        events, catalog = store.read("staging_events"), store.read("staging_songs")
    if after_step:
        after_step("staging")
    stored: dict[str, DataFrame] = {}
    builders: dict[str, Callable[[], DataFrame]] = {
        "songplays": lambda: build_songplays(events, catalog),
        "users": lambda: build_users(events),
        "songs": lambda: build_songs(catalog),
        "artists": lambda: build_artists(catalog),
        "time": lambda: build_time(stored["songplays"]),
    }
    for name in STAR_TABLES:
        stored[name] = store.adopt(done[name]) if name in done else store_star_table(store, name, builders[name](), run_id)
        if after_step:
            after_step(name)
    return stored["songplays"]


def resume_initial_load(
    store: TableStore, lines: DataFrame, files: DataFrame, run_id: str
) -> DataFrame:
    """Finish the initial load of ``run_id``; (table_name, rows) of every table.

    Counts come from the run's own commit records, so later writes of the
    same tables by other jobs do not affect the report.
    """
    run_initial_load(store, lines, files, run_id=run_id)
    done = store.finished(run_id)
    return store.spark.createDataFrame(
        [(name, done[name]["rows"]) for name in ALL_TABLES],
        "table_name string, rows bigint",
    )


def apply_log_increment(
    store: TableStore,
    new_lines: DataFrame,
    max_rejects: int = loads.MAX_LOG_REJECTS,
    run_id: str | None = None,
) -> DataFrame:
    """Add a later batch of log lines to a stored star schema; returns the stored facts.

    The result equals a full reload over all lines, songplay ids aside:
    new facts get fresh ids above the current maximum, users seen in the
    batch are re-derived from all their staged rows, and ``time`` gains
    the new seconds.  Rejects of both batches count against the budget.

    Facts, calendar and staged rows get new files besides the old ones; of
    the users only the slices of those in the batch are written.  All tables
    are switched at once.  A batch given again under the same ``run_id`` adds nothing.
    """
    run_id = run_id or uuid.uuid4().hex
    if "songplays" in store.finished(run_id):
        return store.read("songplays")
    staged = loads.stage_feed(store, "staging_events", loads.parse_log_lines(new_lines), keep_text="line")
    now = store.records(["staging_events_rejects"])
    loads.check_log_policy(staged, max_rejects, now["staging_events_rejects"]["rows"])
    events = loads.accepted_record(store, staged, LOG_SCHEMA, run_id)
    new_rows = store.spark.read.schema(LOG_SCHEMA).parquet(events["path"])
    old = store.snapshot(["staging_events", "staging_songs", "time"])

    facts = store.stage_append("songplays", build_songplays(new_rows, old["staging_songs"]), identity="songplay_id", run_id=run_id)
    seconds = new_seconds(facts, old["time"])

    seen = new_rows.where(F.col("userId").isNotNull()).select("userId").distinct()
    history = old["staging_events"].unionByName(new_rows).join(seen, "userId", "left_semi")
    users = store.stage_merge("users", build_users(history), seen.withColumnRenamed("userId", "user_id"), run_id)
    store.switch(
        store.extended(events),
        store.extended(loads.quarantine_record(store, staged, run_id)),
        users,
        store.stage_append("time", seconds, run_id=run_id),
        facts,
    )
    return store.read("songplays")


def new_seconds(facts: dict, time: DataFrame) -> DataFrame:
    """Calendar rows of the facts just staged that ``time`` lacks."""
    written = time.sparkSession.read.schema("start_time timestamp_ntz").parquet(facts["path"])
    return build_time(written).join(time.select("start_time"), "start_time", "left_anti")


def apply_catalog_increment(store: TableStore, new_files: DataFrame, run_id: str | None = None) -> DataFrame:
    """Add later catalog files to a stored star schema, so that earlier plays of their songs become facts.

    The result equals a full reload over all files, songplay ids aside:
    existing facts keep theirs.  Artists with new records are re-derived from all of their
    records.  Returns the stored facts with ``added``, true for those that came with these
    files.  A malformed file, or a new fact without a user, fails the job and leaves the star as it was.
    Files given again under the same ``run_id`` add nothing.
    """
    run_id = run_id or uuid.uuid4().hex
    done = store.finished(run_id).get("songplays")
    if done is None:
        staged = loads.stage_feed(store, "staging_songs", loads.parse_song_files(new_files), keep_text=None)
        loads.check_catalog_policy(staged)
        songs = loads.accepted_record(store, staged, CATALOG_SCHEMA, run_id)
        records = store.spark.read.schema(CATALOG_SCHEMA).parquet(songs["path"])
        old = store.snapshot(["staging_events", "staging_songs", "time"])
        done = store.stage_append("songplays", build_songplays(old["staging_events"], records), identity="songplay_id", run_id=run_id)
        seen = records.where("artist_id IS NOT NULL").select("artist_id").distinct()
        known = old["staging_songs"].unionByName(records).join(seen, "artist_id", "left_semi")
        store.switch(
            store.extended(songs),
            store.stage_append("songs", build_songs(records), run_id=run_id),
            store.stage_merge("artists", build_artists(known), seen, run_id),
            store.stage_append("time", new_seconds(done, old["time"]), run_id=run_id),
            done,
        )
    facts = store.version(store.current("songplays"), with_part=True)
    return facts.withColumn("added", F.col(PART) == done["version"]).drop(PART)


def latest_profiles(updates: DataFrame) -> DataFrame:
    """One profile for each user with messages: that of the greatest ``updated_at``, then ``update_id``.

    Repeated messages and their order make no difference.
    """
    best = F.max(F.struct("updated_at", "update_id", *USERS_COLUMNS[1:])).alias("best")
    return updates.where("user_id IS NOT NULL").groupBy("user_id").agg(best).select("user_id", *[f"best.{c}" for c in USERS_COLUMNS[1:]])


def upsert_users(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace every row of each updated user by its latest update.

    Users without updates keep their rows; updated users absent from
    ``users`` are added.  Applying the same updates again gives the same table.
    """
    winners = latest_profiles(updates)
    kept = users.join(winners.select("user_id"), "user_id", "left_anti")
    return kept.select(*USERS_COLUMNS).unionByName(winners)


def upsert_stored_users(store: TableStore, updates: DataFrame, run_id: str | None = None) -> DataFrame:
    """Apply profile changes to the stored users, as :func:`upsert_users` does; returns the stored table.

    Only users whose stored rows differ from their latest profile are
    written, with the slices of the table that hold them.  Updates that change
    nothing, such as those applied before, write nothing.
    """
    stored = store.read("users").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first(F.struct(*USERS_COLUMNS[1:])).alias("stored")
    )
    latest = latest_profiles(updates).join(stored, "user_id", "left")
    same = (F.col("rows") == 1) & F.col("stored").eqNullSafe(F.struct(*USERS_COLUMNS[1:]))
    changed = latest.where(~F.coalesce(same, F.lit(False))).select(*USERS_COLUMNS).persist()
    try:
        if not changed.isEmpty():
            store.switch(store.stage_merge("users", changed, changed.select("user_id"), run_id))
    finally:
        changed.unpersist()
    return store.read("users")


def load_then_upsert(store: TableStore, lines: DataFrame, files: DataFrame, updates: DataFrame) -> DataFrame:
    """The initial load, then profile changes from other systems on its stored users; returns the users.

    A load that fails leaves the users as they were.
    """
    run_initial_load(store, lines, files)
    return upsert_stored_users(store, updates)


USER_KEYS = {"staging_events": "userId", "songplays": "user_id", "users": "user_id"}


def cancelled_users(log: DataFrame) -> DataFrame:
    """(``user_id``) of everyone who confirmed the cancellation of their account."""
    rows = log.where("page = 'CancelConfirm' AND userId IS NOT NULL")
    return rows.select(F.col("userId").alias("user_id")).distinct()


def erase_users(store: TableStore, users: DataFrame) -> DataFrame:
    """Remove everything about some users from the stored staging and star tables.

    Returns (table_name, rows_before, rows_after) of all seven tables.
    Afterwards each table holds what it would hold had the log never
    mentioned the users; other facts keep their ids.  Tables without such a row
    keep their files.  The others are written anew and switched at once, so
    that :meth:`TableStore.snapshot` never gives a half-erased star; then the files that this store
    object wrote and no table uses any more are emptied.  Older files of other runs, and
    quarantined log lines, are left to an operator.
    """
    before = store.records(ALL_TABLES)
    stored = store.snapshot(ALL_TABLES)
    new: dict[str, dict] = {}
    # Once held, the users have a known size: as long as they are few, the tables needn't be shuffled to meet them.
    users = users.select("user_id").distinct().persist()
    try:
        users.count()
        for name, key in USER_KEYS.items():
            gone = users.select(F.col("user_id").alias(key))
            if not stored[name].join(gone, key, "left_semi").isEmpty():
                left = stored[name].join(gone, key, "left_anti").select(*stored[name].columns)
                new[name] = store.stage_again(name, left, in_layout=True)
    finally:
        users.unpersist()
    if "songplays" in new:
        left = store.spark.read.schema("start_time timestamp_ntz").parquet(new["songplays"]["path"]).distinct()
        new["time"] = store.stage_again("time", stored["time"].join(left, "start_time", "left_semi"))
    if new:
        store.switch(*new.values())
        store.forget_replaced()
    return store.spark.createDataFrame(
        [(name, before[name]["rows"], new.get(name, before[name])["rows"]) for name in ALL_TABLES],
        "table_name string, rows_before bigint, rows_after bigint",
    )


def store_clean_star(store: TableStore, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Write the five star tables, and publish those that keep their declared constraints.

    Returns (table_name, column_name, rule, rows) for every broken rule: 'required'
    counts NULLs, 'width' strings over their limit of UTF-8 bytes.  The rules are
    counted while the tables are written; all clean tables are switched
    at once, the others stay as they were.  Facts without a user are reported here instead of stopping the write.
    """
    tables_of = {
        "songplays": lambda: build_songplays(log, catalog, require_user=False),
        "users": lambda: build_users(log),
        "songs": lambda: build_songs(catalog),
        "artists": lambda: build_artists(catalog),
        "time": lambda: build_time(store.spark.read.schema("start_time timestamp_ntz").parquet(staged["songplays"]["path"])),
    }
    staged: dict[str, dict] = {}
    broken = []
    for name in STAR_TABLES:
        rules = {f"{c} required": F.count_if(F.col(c).isNull()) for c in STAR_REQUIRED[name]}
        rules |= {f"{c} width": F.count_if(utf8_length(c) > width) for c, width in STAR_WIDTHS[name].items()}
        staged[name] = store.stage(name, tables_of[name](), measures=rules, **STAR_LAYOUT[name])
        broken += [(name, *rule.split(" "), rows) for rule, rows in staged[name]["measures"].items() if rows]
    dirty = {b[0] for b in broken}
    if clean := [record for name, record in staged.items() if name not in dirty]:
        store.switch(*clean)
    return store.spark.createDataFrame(broken, "table_name string, column_name string, rule string, rows bigint")


DIMENSION_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id", "time": "start_time"}


def star_join_coverage(store: TableStore) -> DataFrame:
    """How many stored facts each dimension join loses or multiplies.

    One row per dimension: facts, unmatched (facts without a dimension row
    of their key), multiplied (with several) and joined_rows of the inner join.  Facts and
    dimension rows are counted for each key before they meet, so a frequent key is one row of the join.
    """
    star = store.snapshot(STAR_TABLES)
    report = None
    for name, key in DIMENSION_KEYS.items():
        plays = star["songplays"].groupBy(key).agg(F.count(F.lit(1)).alias("plays"))
        held = star[name].groupBy(key).agg(F.count(F.lit(1)).alias("held"))
        total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
        one = plays.join(held, key, "left").agg(
            total("plays").alias("facts"),
            total(F.when(F.col("held").isNull(), F.col("plays"))).alias("unmatched"),
            total(F.when(F.col("held") > 1, F.col("plays"))).alias("multiplied"),
            total(F.col("plays") * F.col("held")).alias("joined_rows"),
        )
        one = one.select(F.lit(name).alias("dimension"), "*")
        report = one if report is None else report.unionByName(one)
    return report


def write_star_layout(store: TableStore, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store the five star tables built from typed inputs; (table_name, rows)."""
    store_star_table(store, "songplays", build_songplays(log, catalog))
    store_star_table(store, "users", build_users(log))
    store_star_table(store, "songs", build_songs(catalog))
    store_star_table(store, "artists", build_artists(catalog))
    store_star_table(store, "time", build_time(store.read("songplays")))
    return store.row_counts(STAR_TABLES)


def audit_star_keys(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """NULL and repeated declared keys of the five star tables."""
    facts = build_songplays(log, catalog)
    parts = {
        "songplays": facts,
        "users": build_users(log),
        "songs": build_songs(catalog),
        "artists": build_artists(catalog),
        "time": build_time(facts),
    }
    out = None
    for name, df in parts.items():
        one = audit_key(df, STAR_KEYS[name], name)
        out = one if out is None else out.unionByName(one)
    return out


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def run_initial_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_initial_load(
        default_store(spark), tables.log_lines(spark, data_dir), tables.song_files(spark, data_dir)
    )


def resume_initial_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish (or confirm) the initial load of these very input files; changed files are a new load."""
    lines, files = tables.log_lines(spark, data_dir), tables.song_files(spark, data_dir)
    return resume_initial_load(default_store(spark), lines, files, run_id=f"initial-{tables.input_id(lines, files)}")


INCREMENT_CUTOFF = "2018-12-17"


def incremental_log_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load of the lines filed before the cutoff day, then the rest as a batch."""
    store = new_store(spark, "increment")
    lines = tables.log_lines(spark, data_dir)
    early = loads.file_date(F.col("file_name")) < F.lit(INCREMENT_CUTOFF).cast("date")
    run_initial_load(store, lines.where(early), tables.song_files(spark, data_dir))
    return apply_log_increment(store, lines.where(~F.coalesce(early, F.lit(False))))


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """A store of its own for one run, below the default one."""
    return TableStore(spark, f"{default_store(spark).root}/{purpose}-{uuid.uuid4().hex[:8]}")


def load_then_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, files = tables.log_lines(spark, data_dir), tables.song_files(spark, data_dir)
    return load_then_upsert(default_store(spark), lines, files, tables.user_updates(spark, data_dir))


def erase_cancelled_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed feeds and their star, then erase everyone who cancelled their account."""
    store = new_store(spark, "erasure")
    log, catalog = tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    store.switch(store.stage("staging_events", log), store.stage("staging_songs", catalog))
    write_star_layout(store, log, catalog)
    return erase_users(store, cancelled_users(store.read("staging_events")))


def check_star_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_clean_star(
        new_store(spark, "checked"), tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    )


def star_join_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = default_store(spark)
    write_star_layout(store, tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return star_join_coverage(store)


CATALOG_CUTOFF = "song_data/C/"


def incremental_catalog_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load with the catalog files named before the cutoff, then the rest as a batch."""
    store = new_store(spark, "catalog-increment")
    files = tables.song_files(spark, data_dir)
    early = F.coalesce(F.col("file_name") < CATALOG_CUTOFF, F.lit(False))
    run_initial_load(store, tables.log_lines(spark, data_dir), files.where(early))
    return apply_catalog_increment(store, files.where(~early))


def upsert_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all profile changes to the user dimension built from the typed log."""
    store = default_store(spark)
    target = build_users(tables.listen_log(spark, data_dir))
    return store.write("users", upsert_users(target, tables.user_updates(spark, data_dir)))


def write_star_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_star_layout(
        default_store(spark), tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    )


def audit_star_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_star_keys(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


# ---------------------------------------------------------------- SQL of the same results


_STAR_COUNTS = f"""
SELECT 'songplays' AS table_name, CAST((SELECT count(*) FROM ({FACTS_CTE.split(' AS (', 1)[1].rsplit(')', 1)[0]})) AS BIGINT) AS rows
UNION ALL SELECT 'users', CAST((SELECT count(*) FROM ({USERS_SQL})) AS BIGINT)
UNION ALL SELECT 'songs', CAST((SELECT count(*) FROM song_catalog) AS BIGINT)
UNION ALL SELECT 'artists', CAST((SELECT count(*) FROM ({ARTISTS_SQL})) AS BIGINT)
UNION ALL SELECT 'time', CAST((SELECT count(*) FROM ({TIME_SQL})) AS BIGINT)
"""

WRITE_STAR_LAYOUT_SQL = _STAR_COUNTS

RESUME_INITIAL_LOAD_SQL = f"""
WITH listen_log AS ({LOAD_ACTIVITY_LOG_SQL}), song_catalog AS ({LOAD_SONG_CATALOG_SQL})
SELECT 'staging_events' AS table_name, CAST((SELECT count(*) FROM listen_log) AS BIGINT) AS rows
UNION ALL SELECT 'staging_songs', CAST((SELECT count(*) FROM song_catalog) AS BIGINT)
UNION ALL {_STAR_COUNTS.strip()}
"""

AUDIT_STAR_KEYS_SQL = f"""
WITH u AS ({USERS_SQL}), a AS ({ARTISTS_SQL}), t AS ({TIME_SQL}),
f AS ({FACTS_CTE.split(' AS (', 1)[1].rsplit(')', 1)[0]})
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS null_keys,
       CAST(0 AS BIGINT) AS repeated_keys FROM f
UNION ALL SELECT 'users', CAST((SELECT count(*) FROM u) AS BIGINT),
       CAST((SELECT count(*) FROM u WHERE user_id IS NULL) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT user_id FROM u WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'songs', CAST((SELECT count(*) FROM song_catalog) AS BIGINT),
       CAST((SELECT count(*) FROM song_catalog WHERE song_id IS NULL) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT song_id FROM song_catalog WHERE song_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'artists', CAST((SELECT count(*) FROM a) AS BIGINT),
       CAST((SELECT count(*) FROM a WHERE artist_id IS NULL) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT artist_id FROM a WHERE artist_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'time', CAST((SELECT count(*) FROM t) AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
"""

UPSERT_USERS_SQL = f"""
WITH target AS ({USERS_SQL}),
upd AS (SELECT DISTINCT * FROM user_updates),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, update_id DESC) AS rn
                     FROM upd) WHERE rn = 1)
SELECT user_id, first_name, last_name, gender, level FROM target
WHERE user_id NOT IN (SELECT user_id FROM w)
UNION ALL
SELECT user_id, first_name, last_name, gender, level FROM w
"""

LOAD_THEN_UPSERT_SQL = f"""
WITH listen_log AS ({LOAD_ACTIVITY_LOG_SQL}), song_catalog AS ({LOAD_SONG_CATALOG_SQL})
SELECT * FROM ({UPSERT_USERS_SQL})
"""
