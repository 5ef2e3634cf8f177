"""Report edits to the stored exclusion set.

The set follows from the latest restore and the deletes after it, so only those are kept as
the store's state, and a batch costs no more than itself and the state.  Edits are ordered by
edit time, never by arrival, so an edit logged late still lands in its place, and they are
told apart by ``edit_id``, so an edit that arrives again changes nothing.

All edits are also kept in a log, by period of edit time, from which the set at any earlier
time can be told.  Each edit is in it once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisift.operators.exclusions import DELETE, RESTORE_ALL, exclusion_set, last_restore
from equisift.sources.storage import completed_at, path_exists
from equisift.sources.tables import SCHEMAS, delivery_files

EDIT_COLUMNS = [f.name for f in SCHEMAS["exclusion_edits"].fields]
PERIOD_SECONDS = 30 * 86_400


class ExclusionStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def log(self) -> DataFrame:
        """Every edit so far, once."""
        return self._read(f"{self.path}/edits").select(*EDIT_COLUMNS)

    def _read(self, path: str) -> DataFrame:
        if path_exists(self.spark, path):
            return self.spark.read.parquet(path)
        return self.spark.createDataFrame([], SCHEMAS["exclusion_edits"]).withColumn("period", F.lit(0).cast("long"))

    def _slots(self) -> list[str]:
        """The two folders that take turns in holding the state, the current one first."""
        slots = [f"{self.path}/state/{s}" for s in ("a", "b")]
        return sorted(slots, key=lambda p: completed_at(self.spark, p), reverse=True)

    def ingest(self, edits: DataFrame) -> None:
        period = F.floor(F.unix_seconds("edited_at") / PERIOD_SECONDS).alias("period")
        batch = edits.select(*EDIT_COLUMNS, period).dropDuplicates(["edit_id"])
        # A few calendar periods; they limit how much of the log is looked up.
        periods = [r.period for r in batch.select("period").distinct().collect()]
        known = self._read(f"{self.path}/edits").where(F.col("period").isin(periods)).select("edit_id")
        batch.join(known, "edit_id", "left_anti").write.mode("append").partitionBy("period").parquet(f"{self.path}/edits")

        now, other = self._slots()
        merged = self._read(now).select(*EDIT_COLUMNS).unionByName(batch.select(*EDIT_COLUMNS)).dropDuplicates(["edit_id"])
        restore = last_restore(merged)
        matters = merged.where(restore.isNull() | (F.struct("edited_at", "edit_id") >= restore))
        matters.write.mode("overwrite").parquet(other)

    def edit(self, delete=(), restore_all: bool = False, session: str = "command line") -> None:
        """Log a user's edits, made now: first ``restore_all``, then each symbol to ``delete``."""
        actions = [(RESTORE_ALL, None)] * restore_all + [(DELETE, symbol) for symbol in delete]
        if actions:
            now = dt.datetime.now(dt.timezone.utc)
            first = uuid.uuid4().int >> 66  # Leaves room below 2**63 for the edits' own numbers.
            rows = [(first + i, session, action, symbol, now, now) for i, (action, symbol) in enumerate(actions)]
            self.ingest(self.spark.createDataFrame(rows, "edit_id long, session_id string, action string, symbol string, "
                                                   "edited_at timestamp, received_at timestamp"))

    def exclusions(self, at=None) -> DataFrame:
        """The exclusion set now, or as of the edit time ``at``."""
        return exclusion_set(self._read(self._slots()[0])) if at is None else exclusion_set(self.log(), at)


def stream_exclusion_edits(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Fold edit files under ``source`` into the store: everything available now (returns
    the store), or continuously with ``processing_time`` (returns ``(store, query)``).  All
    waiting files make one batch unless ``max_files_per_trigger`` says otherwise."""
    store = ExclusionStore(spark, store_path)
    stream = delivery_files(spark, "exclusion_edits", source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, _batch_id: store.ingest(df))
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True}))
        .start()
    )
    if processing_time:
        return store, query
    query.awaitTermination()
    return store
