"""A table store whose versions are lists of folders, with one atomic switch.

A version of a table is a list of folders of Parquet files.  Writing a table
whole makes a version of one new folder; appending makes one that lists the
folders of the version before and a new one; a table kept in slices of its key
has a folder for each slice, so a change of some keys writes the
slices of these keys and lists the others as they are.  Spark sees a version as an
external table, whose folders are its partitions where there are several.

New folders are written first (:meth:`TableStore.stage`) and seen by nobody.
:meth:`TableStore.switch` then records the new versions of one or more tables
in a single commit file below ``<root>/_commits`` and points the stable names
``<db>.<table>``, which are views, to them.  A failed write leaves the
current versions untouched.  Commit records carry a run id, so that an interrupted run can
tell which of its tables finished, and let a new session find the
current versions.  Old versions stay until an operator removes them;
:meth:`TableStore.forget_replaced` empties those that this store object has written itself.
One job at a time may write to a store.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.identity import assign_identity

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("bucket_by", T.StringType()),
        T.StructField("num_buckets", T.IntegerType()),
        T.StructField("sort_by", T.StringType()),
        T.StructField("schema_ddl", T.StringType()),
        T.StructField("rows", T.LongType()),
        # Folder of each part; null for a version of one folder.
        T.StructField("parts", T.MapType(T.StringType(), T.StringType())),
        # Key and number of slices of a table whose parts are slices.
        T.StructField("slice_by", T.StringType()),
        T.StructField("num_slices", T.IntegerType()),
        # Versions whose files are gone.
        T.StructField("emptied", T.ArrayType(T.StringType())),
    ]
)
PART = "_part"


def _ident(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", text)


class TableStore:
    """Versioned Parquet tables below ``root``, registered in their own database."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        # One catalog database per store root, so stores never see each
        # other's tables.
        digest = hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self.database = _ident(database or f"cadence_{digest}")
        self._buckets = buckets
        self._written: list[dict] = []
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'"
        )

    def in_session(self, spark: SparkSession) -> TableStore:
        """The same store as seen from another session, such as that of a micro-batch."""
        return TableStore(spark, self.root, self.database, self._buckets)

    @property
    def buckets(self) -> int:
        """Buckets of co-located tables.

        Tables join without a shuffle only if they agree on this count, so a
        store keeps the one of its newest bucketed table.  The first takes the
        session's number of shuffle partitions, which is set to fit the data.
        """
        if self._buckets is None:
            kept = self.commits().agg(F.max_by("num_buckets", F.when(F.col("num_buckets").isNotNull(), F.col("version"))))
            self._buckets = kept.first()[0] or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self._buckets

    # -------------------------------------------------------------- writing

    def write(self, name: str, df: DataFrame, **layout) -> DataFrame:
        """Write ``df`` whole as the new version of ``name`` and switch to it; ``layout`` as for :meth:`stage`."""
        self.switch(self.stage(name, df, **layout))
        return self.read(name)

    def append(self, name: str, df: DataFrame, **layout) -> DataFrame:
        """Add the rows to the current version of ``name``, whose files stay as they are, and switch."""
        self.switch(self.stage_append(name, df, **layout))
        return self.read(name)

    def stage(
        self,
        name: str,
        df: DataFrame,
        *,
        bucket_by: str | None = None,
        num_buckets: int | None = None,
        sort_by: Sequence[str] | str | None = None,
        slice_by: str | None = None,
        num_slices: int | None = None,
        identity: str | None = None,
        seed: int = 0,
        run_id: str | None = None,
        measures: Mapping[str, Column] | None = None,
        in_layout: bool = False,
    ) -> dict:
        """Write ``df`` to a new folder and return the record of a version that nobody sees before :meth:`switch`.

        ``identity`` names a column that gets a unique number from ``seed`` on.  It is
        given after the last shuffle: a repeated task numbers its rows anew and
        writes them with these numbers, so none is used twice.  ``measures`` are aggregates
        taken while the rows are written; the record has them under ``measures``.
        ``in_layout`` says that the rows come straight from files of this very layout, so they needn't
        be shuffled: each task writes the buckets or slices that it has read.
        """
        version, path = self.new_version_path(name)
        sort_cols = [sort_by] if isinstance(sort_by, str) else list(sort_by or [])
        columns = df.columns
        if bucket_by is not None:
            num_buckets = num_buckets or self.buckets
            # Rows of a bucket go to one task, unless they are too many: then the
            # rebalancing splits them, and the bucket gets several sorted files.
            bucket = F.pmod(F.hash(bucket_by), F.lit(num_buckets))
            if not in_layout:
                df = df.withColumn("_bucket", bucket).hint("rebalance", F.col("_bucket")).drop("_bucket")
        elif slice_by is not None:
            num_slices = num_slices or self.buckets
            df = df.withColumn(PART, self._slice(slice_by, num_slices))
            df = df if in_layout else df.hint("rebalance", F.col(PART))
        elif sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
        if identity is not None:
            rest = [c for c in df.columns if c != identity]
            df = assign_identity(df.select(*rest), identity, seed).select(*columns)
        schema_ddl = df.drop(PART).schema.toDDL()
        seen = Observation()
        df = df.observe(seen, F.count(F.lit(1)).alias("_rows"), *[m.alias(n) for n, m in (measures or {}).items()])
        if bucket_by is not None:
            writer = df.write.format("parquet").mode("errorifexists").option("path", path).bucketBy(num_buckets, bucket_by)
            # Bucketed files can only be written as a table; the version's own table is made by the switch.
            written = f"{self.database}.{_ident(name)}__{version}_files"
            (writer.sortBy(*sort_cols) if sort_cols else writer).saveAsTable(written)
            self.spark.sql(f"DROP TABLE {written}")
        elif slice_by is not None:
            df.write.partitionBy(PART).parquet(path)
        else:
            df.write.parquet(path)
        found = dict(seen.get)
        record = self.record(name, version, path, schema_ddl, found.pop("_rows"), run_id)
        record |= {"bucket_by": bucket_by, "num_buckets": num_buckets if bucket_by else None, "measures": found}
        record["sort_by"] = ",".join(sort_cols) if (bucket_by and sort_cols) else None
        if slice_by is not None:
            record["parts"] = {str(i): f"{path}/{PART}={i}" for i in range(num_slices)}
            record |= {"slice_by": slice_by, "num_slices": num_slices}
        return record

    def stage_again(self, name: str, df: DataFrame, **options) -> dict:
        """As :meth:`stage`, in the layout that the current version of ``name`` has."""
        now = self._require(name)
        layout = {c: now[c] for c in ("bucket_by", "num_buckets", "slice_by", "num_slices")}
        return self.stage(name, df, sort_by=now["sort_by"].split(",") if now["sort_by"] else None, **layout, **options)

    def stage_append(self, name: str, df: DataFrame, *, identity: str | None = None, run_id: str | None = None) -> dict:
        """As :meth:`stage`, for a version that has the current folders of ``name`` and one with the new rows."""
        seed = 0
        if identity is not None:
            last = self.version(self._require(name)).agg(F.max(identity)).first()[0]
            seed = 0 if last is None else last + 1
        return self.extended(self.stage_again(name, df, identity=identity, seed=seed, run_id=run_id))

    def extended(self, new: dict) -> dict:
        """Let a staged version have the current folders of its table besides its own."""
        now = self._require(new["table"])
        if now["slice_by"]:
            raise ValueError(f"{now['table']} is kept in slices; rows are added with stage_merge")
        # Without new rows the version is recorded all the same, as the run's result.
        added = {new["version"]: new["path"]} if new["rows"] else {}
        return new | {"parts": (now["parts"] or {now["version"]: now["path"]}) | added, "rows": now["rows"] + new["rows"]}

    def stage_merge(self, name: str, rows: DataFrame, keys: DataFrame, run_id: str | None = None) -> dict:
        """As :meth:`stage`, for a version of a sliced table in which ``rows`` replace all rows with one of ``keys``.

        Only slices that hold one of the keys are written; the others keep their files.
        """
        now = self._require(name)
        key, slices = now["slice_by"], now["num_slices"]
        touched = [r[0] for r in keys.select(self._slice(key, slices)).distinct().collect()]
        stored = self.version(now, with_part=True)
        merged = stored.where(F.col(PART).isin(touched)).drop(PART).join(keys, key, "left_anti").unionByName(rows)
        new = self.stage(name, merged, slice_by=key, num_slices=slices, run_id=run_id)
        kept = {part: folder for part, folder in now["parts"].items() if part not in touched}
        others = stored.where(F.col(PART).isin(list(kept))).count() if kept else 0
        return new | {"parts": new["parts"] | kept, "rows": new["rows"] + others}

    @staticmethod
    def _slice(key: str, slices: int) -> Column:
        return F.pmod(F.hash(key), F.lit(slices)).cast("string")

    def new_version_path(self, name: str) -> tuple[str, str]:
        """(version, folder) for a version written outside :meth:`write`."""
        version = f"v{time.time_ns()}_{uuid.uuid4().hex[:8]}"
        return version, f"{self.root}/{name}/{version}"

    def record(self, name: str, version: str, path: str, schema_ddl: str, rows: int, run_id: str | None = None) -> dict:
        """Record of a plain version whose folder the caller has just written, for :meth:`switch`."""
        record = dict.fromkeys(_COMMIT_SCHEMA.names)
        record |= {"table": name, "version": version, "path": path, "run_id": run_id, "schema_ddl": schema_ddl, "rows": rows}
        self._written.append(record)
        return record

    def switch(self, *records: dict) -> None:
        """Make staged versions the current ones of their tables, all at once.

        The one commit file decides: after it, :meth:`snapshot` and new
        sessions see all new versions, before it none.  The SQL names follow one after the other.
        """
        rows = [tuple(r[c] for c in _COMMIT_SCHEMA.names) for r in records]
        commit = f"{max(r['version'] for r in records)}-{_ident(records[0]['table'])}"
        (
            self.spark.createDataFrame(rows, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/_commits/{commit}")
        )
        for r in records:
            self._register(r)
            self._point(r)

    def _versioned(self, rec: dict) -> str:
        return f"{self.database}.{_ident(rec['table'])}__{rec['version']}"

    def _register(self, rec: dict) -> str:
        """Make a version a table of this session's catalog."""
        versioned = self._versioned(rec)
        if self.spark.catalog.tableExists(versioned):
            return versioned
        columns, parts = rec["schema_ddl"], rec.get("parts")
        clause = ""
        if parts is not None:
            columns += f", {PART} STRING"
            clause += f" PARTITIONED BY ({PART})"
        if rec.get("bucket_by"):
            clause += f" CLUSTERED BY ({rec['bucket_by']})"
            if rec.get("sort_by"):
                clause += f" SORTED BY ({rec['sort_by']})"
            clause += f" INTO {rec['num_buckets']} BUCKETS"
        self.spark.sql(f"CREATE TABLE {versioned} ({columns}) USING parquet{clause} LOCATION '{rec['path']}'")
        if parts:
            folders = " ".join(f"PARTITION ({PART}='{part}') LOCATION '{folder}'" for part, folder in sorted(parts.items()))
            self.spark.sql(f"ALTER TABLE {versioned} ADD {folders}")
        if parts is not None:
            # Without a size the optimizer takes a table of several folders for a huge one and never broadcasts it.
            self.spark.sql(f"ANALYZE TABLE {versioned} COMPUTE STATISTICS NOSCAN")
        return versioned

    def _point(self, rec: dict) -> None:
        columns = ", ".join(f"`{c}`" for c in T.StructType.fromDDL(rec["schema_ddl"]).names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{_ident(rec['table'])} AS SELECT {columns} FROM {self._versioned(rec)}"
        )

    def forget_replaced(self) -> None:
        """Empty every folder that this object wrote and that no table's current version uses.

        Folders that other runs wrote are never touched.
        """
        names = [r["table"] for r in self.commits().select("table").distinct().collect()]
        used = {folder for now in self.records(names).values() for folder in self._folders(now)}
        emptied = set()
        for record in self._written:
            # A version's own folders; those that it shares belong to the version that wrote them.
            for folder in {f for f in self._folders(record) if f.startswith(record["path"])} - used:
                # An overwrite deletes what the folder holds.
                self.spark.range(0).write.mode("overwrite").parquet(folder)
                emptied.add(record["version"])
        self._written = [r for r in self._written if r["version"] not in emptied]
        if emptied:
            now = self._require(names[0])
            self.switch(now | {"version": self.new_version_path(names[0])[0], "emptied": sorted(emptied)})

    @staticmethod
    def _folders(rec: dict) -> set[str]:
        return {rec["path"]} if rec["parts"] is None else set(rec["parts"].values())

    # -------------------------------------------------------------- reading

    def commits(self) -> DataFrame:
        """All commit records (one row per written version)."""
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/*")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)  # nothing written yet

    def records(self, names: Sequence[str]) -> dict[str, dict]:
        """Commit records of the current versions of several tables, as of one moment."""
        rows = self.commits().where(F.col("table").isin(list(names))).groupBy("table")
        newest = rows.agg(F.max_by(F.struct(*_COMMIT_SCHEMA.names), "version").alias("r")).collect()
        return {r["table"]: r["r"].asDict() for r in newest}

    def current(self, name: str) -> dict | None:
        """Commit record of the current version of ``name``, if any."""
        return self.records([name]).get(name)

    def _require(self, name: str) -> dict:
        rec = self.current(name)
        if rec is None:
            raise LookupError(f"table {name} has no committed version in {self.root}")
        return rec

    def finished(self, run_id: str) -> dict[str, dict]:
        """Tables whose write under ``run_id`` committed, with their records."""
        rows = self.commits().where((F.col("run_id") == run_id) | F.col("emptied").isNotNull()).collect()
        emptied = {v for r in rows for v in r["emptied"] or ()}
        out: dict[str, dict] = {}
        for r in rows:
            d = r.asDict()
            if d["run_id"] != run_id or d["version"] in emptied:
                continue
            if d["table"] not in out or d["version"] > out[d["table"]]["version"]:
                out[d["table"]] = d
        return out

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``."""
        stable = f"{self.database}.{_ident(name)}"
        if not self.spark.catalog.tableExists(stable):
            self.adopt(self._require(name))
        return self.spark.table(stable)

    def snapshot(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """The current versions of several tables as of one moment, even while a job switches them."""
        newest = self.records(names)
        if missing := set(names) - newest.keys():
            raise LookupError(f"no committed version in {self.root} of {sorted(missing)}")
        return {name: self.version(newest[name]) for name in names}

    def version(self, rec: dict, with_part: bool = False) -> DataFrame:
        """The rows of a recorded version; ``with_part`` adds the column ``_part`` of a version of several folders."""
        df = self.spark.table(self._register(rec))
        return df if with_part else df.drop(PART)

    def adopt(self, rec: dict) -> DataFrame:
        """Register a committed version in this session; the newest version also becomes the current one."""
        df = self.version(rec)
        if self.current(rec["table"])["version"] == rec["version"]:
            self._point(rec)
        return df

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """(table_name, rows) of the current versions, from their commit records."""
        newest = self.records(names)
        data = [(n, newest[n]["rows"] if n in newest else None) for n in names]
        return self.spark.createDataFrame(data, "table_name string, rows bigint")


def default_store(spark: SparkSession) -> TableStore:
    """A store below the session's warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return TableStore(spark, f"{warehouse.rstrip('/')}/cadence")
