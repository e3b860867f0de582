"""Stream plumbing: sources, running to completion, keyed upsert sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cadence.session import checkpoint_root
from cadence.sources.store import TableStore
from cadence.sources.tables import table_path

LATENESS = "5 days"  # rows up to four days late still count


def stream_source(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file source over a folder of arriving files.

    ``file_glob`` restricts the source to matching file names, so several
    tables' files may share a folder.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over the files of one table, be it stored as a single file or as a folder of part files."""
    # A file source takes a single file only through a pattern.
    return stream_source(spark, table_path(data_dir, f"{{{name}}}"), schema, max_files_per_trigger=max_files_per_trigger)


def batch_key(batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch for good: the stream's id, which its checkpoint keeps, and the batch number."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream or 'batch'}/{batch_id}"


def event_time(ms: Column | str = "ts") -> Column:
    """Event-time instant of an epoch-millisecond column (zone independent)."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(c.cast("long"))


def instant_to_utc_wall(ts: Column) -> Column:
    """An instant as UTC wall-clock ``TIMESTAMP_NTZ``, independent of session zone."""
    return F.timestamp_add(
        "MILLISECOND", F.unix_millis(ts), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )


def new_checkpoint(spark: SparkSession, name: str) -> str:
    """A fresh checkpoint folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; re-raise a query failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception as exc:
        raise RuntimeError(f"stream failed: {exc}") from exc
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")


class KeyedUpsertSink:
    """A ``foreachBatch`` sink keeping the latest row per key, merged on read.

    Each micro-batch appends its rows once, as its own version in the table
    store.  Its commit record names the stream, the batch and the batch's
    position among all that the sink has taken; a batch replayed after a
    restart finds that record and is skipped, so every batch lands exactly
    once and costs only its own size.  A stream with a new checkpoint adds
    to what earlier streams left.  Reading resolves the table: the row of
    the latest batch per key, or -- with ``superseded`` -- every row not
    replaced by an overlapping row of a later batch (sessions that grew or
    merged).
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        superseded: Callable[[DataFrame, DataFrame], Column] | None = None,
        compact_every: int | None = 50,
    ) -> None:
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.superseded = superseded
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store.in_session(batch.sparkSession)
        key = batch_key(batch, batch_id)
        landed = self._commits(store, self.name)
        last, known = landed.agg(F.max("position"), F.bool_or(F.col("run_id").endswith(f"/{key}"))).first()
        if known:
            return
        position = (last or 0) + 1
        rows = batch.withColumn("_batch", F.lit(position).cast("long"))
        store.write(self.name, rows, run_id=f"{position}/{key}")
        if self.compact_every and position % self.compact_every == 0:
            self.compact(store)

    @property
    def _base(self) -> str:
        return f"{self.name}__base"

    @staticmethod
    def _commits(store: TableStore, table: str) -> DataFrame:
        position = F.split_part("run_id", F.lit("/"), F.lit(1)).cast("long")
        return store.commits().where(F.col("table") == table).select("run_id", "path", position.alias("position"))

    def deltas(self, store: TableStore | None = None) -> DataFrame | None:
        """The latest compacted base plus every batch committed after it."""
        store = store or self.store
        base = self._commits(store, self._base).orderBy(F.col("position").desc()).limit(1).collect()
        upto = base[0]["position"] if base else 0
        batches = self._commits(store, self.name).where(F.col("position") > upto).collect()
        paths = [r["path"] for r in base + batches]
        return store.spark.read.parquet(*paths) if paths else None

    def compact(self, store: TableStore | None = None) -> None:
        """Fold the resolved state into a new base; later reads skip older batches.

        The base carries the newest batch position it includes, so rows of
        later batches still win over it; compacting twice gives the same state.
        """
        store = store or self.store
        upto = self._commits(store, self.name).agg(F.max("position")).first()[0]
        rows = self.deltas(store)
        if rows is None:
            return
        state = self._resolve(rows.where(F.col("_batch") <= upto)).withColumn("_batch", F.lit(upto).cast("long"))
        store.write(self._base, state, run_id=str(upto))

    def read(self) -> DataFrame:
        rows = self.deltas()
        if rows is None:
            raise LookupError(f"{self.name} has no committed batches")
        return self._resolve(rows)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c != "_batch"]
        if self.superseded is None:
            latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), "_batch").alias("_r"))
            return latest.select("_r.*")
        older = rows
        # Fresh column identities for the second side of the self-join.
        newer = rows.select(*[F.col(c).alias(c) for c in rows.columns])
        cond = self.superseded(older, newer) & (newer["_batch"] > older["_batch"])
        return older.join(newer, cond, "left_anti").select(*cols)
