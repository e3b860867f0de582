"""Continuous load of raw activity-log lines into staging.

Each micro-batch is parsed and validated by the batch loader's rules,
written once (accepted and rejected rows apart) and committed in the table
store under the stream's id and the batch's.  A batch replayed after a restart finds its
commit and is skipped, so every line is staged exactly once.  After each
batch the rejects of all committed batches are totalled, and the stream
stops with an error once they reach the budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.plans import loads
from cadence.schemas import LOG_SCHEMA
from cadence.sources.store import TableStore
from cadence.streaming.runner import batch_key, new_checkpoint, run_available, stream_source, table_stream

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
ACCEPTED = "stream_staging_events"
REJECTED = f"{ACCEPTED}_rejects"


class LogLoadSink:
    """``foreachBatch`` sink staging each micro-batch exactly once."""

    def __init__(self, store: TableStore, max_rejects: int = loads.MAX_LOG_REJECTS) -> None:
        self.store = store
        self.max_rejects = max_rejects

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store.in_session(batch.sparkSession)
        key = batch_key(batch, batch_id)
        if ACCEPTED in store.finished(key):
            self.check_budget(store)  # a restart must not get past the failure that stopped the stream
            return
        staged = loads.stage_feed(store, ACCEPTED, loads.parse_log_lines(batch), keep_text="line")
        store.switch(
            loads.accepted_record(store, staged, LOG_SCHEMA, key), loads.quarantine_record(store, staged, key)
        )
        self.check_budget(store)

    def check_budget(self, store: TableStore) -> None:
        total = self.total_rejects(store)
        if total >= self.max_rejects:
            raise loads.LoadFailed(f"streamed log load rejected {total} lines (limit {self.max_rejects})")

    @staticmethod
    def _latest(store: TableStore, table: str) -> DataFrame:
        recs = store.commits().where(F.col("table") == table)
        return recs.groupBy("run_id").agg(F.max_by("path", "version").alias("path"), F.max_by("rows", "version").alias("rows"))

    def total_rejects(self, store: TableStore | None = None) -> int:
        store = store or self.store
        return int(self._latest(store, REJECTED).select(F.coalesce(F.sum("rows"), F.lit(0))).first()[0])

    def staged(self) -> DataFrame:
        """All accepted rows of committed batches."""
        spark = self.store.spark
        paths = [r["path"] for r in self._latest(self.store, ACCEPTED).collect()]
        if not paths:
            return spark.createDataFrame([], LOG_SCHEMA)
        return spark.read.schema(LOG_SCHEMA).parquet(*paths)

    def quarantine(self) -> DataFrame:
        spark = self.store.spark
        paths = [r["path"] for r in self._latest(self.store, REJECTED).collect()]
        if not paths:
            return spark.createDataFrame([], "file_name string, line_no int, reason string, line string")
        return spark.read.parquet(*paths)


def run_log_load_stream(
    lines: DataFrame, store: TableStore, checkpoint: str, max_rejects: int = loads.MAX_LOG_REJECTS
) -> DataFrame:
    """Stage every line that the stream ``lines`` delivers; return all staged rows."""
    sink = LogLoadSink(store, max_rejects)
    run_available(lines.writeStream.foreachBatch(sink), checkpoint)
    return sink.staged()


def line_files(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw lines as a stream over a folder of arriving Parquet files."""
    return stream_source(spark, folder, LINES_SCHEMA, file_glob, max_files_per_trigger)


def stream_load_activity_log_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load what has arrived; the same ``state_dir`` continues where the last run stopped."""
    state = state_dir or new_checkpoint(spark, "log-load")
    lines = table_stream(spark, data_dir, "log_lines", LINES_SCHEMA)
    return run_log_load_stream(lines, TableStore(spark, f"{state}/tables"), f"{state}/checkpoint")
