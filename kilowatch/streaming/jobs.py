"""The continuous jobs: ingest, totals, modeler and detectors.

Every job reads the transport-event table as a file stream with its declared
schema and uses the same DataFrame functions as the batch jobs.  Windows are
closed by an event-time watermark on ``ts``, set on the raw events so that
every delivered event advances it (also one that carries no reading).  Sinks
are exactly-once: Spark's file sink commits each micro-batch through its
metadata log, and the modeler records each batch after writing its slots to a new
folder, so a batch replayed after a failure is skipped when it has a record and
never mixes with a half-written one.  Nothing is deleted.  A restart with the same checkpoint resumes where the last
committed batch ended.

Each ``run_*`` function starts the query with the given trigger and, for
``availableNow`` (the default), waits until the available input is consumed.
Production runs pass ``trigger={"processingTime": "60 seconds"}`` and manage
the returned query.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch import settings
from kilowatch.functions import keys
from kilowatch.operators import detect as D
from kilowatch.operators import models as M
from kilowatch.operators import notifications as N
from kilowatch.operators import profiles as P
from kilowatch.operators import totals as T
from kilowatch.sources import tables

AVAILABLE_NOW = {"availableNow": True}


def finish(query: StreamingQuery, trigger: dict) -> StreamingQuery:
    """Wait for a query whose trigger ends by itself, and raise its error."""
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def event_stream(spark: SparkSession, source, watermark: str | None = None,
                 glob: str = "*.parquet") -> DataFrame:
    """Transport events arriving as Parquet files.

    ``source`` is a folder, or a list of folders or ``(folder, glob)`` pairs
    whose streams are merged (for example a landing folder and a folder of
    heartbeat events).  The watermark is set on the merged stream, so every
    event of every folder advances the same event-time clock.
    """
    parts = [source] if isinstance(source, str) else list(source)
    pairs = [p if isinstance(p, tuple) else (p, glob) for p in parts]
    streams = [tables.stream_table(spark, folder, "notify_events", pattern)
               for folder, pattern in pairs]
    events = streams[0]
    for other in streams[1:]:
        events = events.unionByName(other)
    return events.withWatermark("ts", watermark) if watermark else events


# -- ingest -------------------------------------------------------------------

def run_ingest(spark: SparkSession, source, out: str, checkpoint: str,
               trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append readings and rejects of every delivered event to ``out``.

    One file sink partitioned by ``outcome``: ``reading`` rows form the
    readings table and ``reject`` rows the quarantine table.
    """
    classified = N.classify_events(event_stream(spark, source))
    query = (classified.writeStream.format("parquet").outputMode("append")
             .partitionBy("outcome")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(**trigger).start())
    return finish(query, trigger)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk (RocksDB) and not in the
    executors' memory. Their rows are not counted, which would cost a read for each
    row written."""
    store = "spark.sql.streaming.stateStore"
    settings_within = {f"{store}.providerClass": ROCKSDB, f"{store}.rocksdb.trackTotalNumberOfRows": "false"}
    before = {name: spark.conf.get(name, None) for name in settings_within}
    for name, value in settings_within.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_unique_ingest(spark: SparkSession, source, out: str, checkpoint: str,
                      trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """:func:`run_ingest` that takes each ``event_id`` once, however late a
    redelivered copy comes.

    The ids seen so far are the query's state, on disk. They are never dropped.
    """
    with state_on_disk(spark):
        query = (N.classify_events(event_stream(spark, source).dropDuplicates(["event_id"]))
                 .writeStream.format("parquet").outputMode("append").partitionBy("outcome")
                 .option("path", out).option("checkpointLocation", checkpoint)
                 .trigger(**trigger).start())
    return finish(query, trigger)


def read_ingested(spark: SparkSession, out: str, outcome: str = "reading") -> DataFrame:
    """Committed rows of an ingest sink (through its metadata log)."""
    return N.read_classified(spark, out, outcome)


def run_preview(spark: SparkSession, source, checkpoint: str, n: int = 10,
                trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Print the first ``n`` readings of each micro-batch to the console, for
    inspecting a live ingestion."""
    readings = stream_readings(event_stream(spark, source))
    query = (readings.writeStream.format("console").outputMode("append")
             .option("numRows", str(n)).option("truncate", "false")
             .option("checkpointLocation", checkpoint)
             .trigger(**trigger).start())
    return finish(query, trigger)


# -- totals -------------------------------------------------------------------

def stream_readings(events: DataFrame) -> DataFrame:
    """Readings of a watermarked event stream.

    Built on the outer explodes of :func:`classify_events`: a plain
    ``posexplode`` lets the optimizer infer a ``size(list) > 0`` filter and
    push it below the watermark, which would hide events without readings
    (such as heartbeats) from the event-time clock.
    """
    return (N.classify_events(events).where(F.col("outcome") == "reading")
            .select(*N.READING_COLUMNS))


def stream_totals(spark: SparkSession, source, window: str = settings.WINDOW,
                  watermark: str = settings.WATERMARK, slot_unit: str = "minute",
                  num_slots: int = settings.NUM_SLOTS) -> DataFrame:
    """Entity and fleet totals of the event stream, one row per closed window."""
    readings = stream_readings(event_stream(spark, source, watermark))
    return T.total_two_level(readings, window, slot_unit=slot_unit, num_slots=num_slots)


def run_tumbling_totals(spark: SparkSession, source, out: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append each window's totals to ``out`` once the window has closed."""
    query = (stream_totals(spark, source).writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(**trigger).start())
    return finish(query, trigger)


# -- modeler ------------------------------------------------------------------

def run_modeler(spark: SparkSession, source, store: str, checkpoint: str,
                window: str = settings.WINDOW, watermark: str = settings.WATERMARK,
                slot_unit: str = "minute", num_slots: int = settings.NUM_SLOTS,
                trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Learn profiles of ``num_slots`` slots continuously and keep them readable.

    Each micro-batch with closed windows writes the slots that it changed and
    a record that names them; one without writes nothing.  After every
    ``MERGE_EVERY`` such batches the changes are merged into a new snapshot of
    all slots.  Readers take the latest record, so they always see a complete
    profile.  A replayed batch that has a record is skipped, and a restart
    goes on from the latest record.
    """
    profile = ProfileStore(spark, store, {"window": window, "slot_unit": slot_unit,
                                          "num_slots": str(num_slots), "time_zone": "UTC"})

    def save(batch: DataFrame, batch_id: int) -> None:
        profile.add(batch, batch_id)

    query = (stream_totals(spark, source, window, watermark, slot_unit, num_slots).writeStream.outputMode("append")
             .foreachBatch(save).option("checkpointLocation", checkpoint)
             .trigger(**trigger).start())
    return finish(query, trigger)


MERGE_EVERY = 20
RECORDS_PER_FOLDER = 1000


class ProfileStore:
    """Learned slots in a folder: ``changes`` and ``snapshots`` written once
    each, and ``records`` that say which of them make up the profile.

    ``folders`` names the record folders, of which only the last is read, so
    opening a store does not list all past batches.  ``learned`` are the window
    and slot settings; a store made under other settings is refused.
    """

    def __init__(self, spark: SparkSession, path: str, learned: dict[str, str] | None = None):
        self.path, self.learned = path, learned
        self.batch_id, self.snapshot, self.changes, self.folder = -1, None, [], None
        folders = self._read(spark, "folders", "folder bigint")
        if folders is None:
            return
        self.folder = folders.agg(F.max("folder")).first()[0]
        last = self._read(spark, f"records/{self.folder}", self._RECORD)
        last = last and last.orderBy(F.col("batch_id").desc()).first()
        if not last:
            return
        self.batch_id, self.snapshot, self.changes = last.batch_id, last.snapshot, list(last.changes)
        if learned is not None and learned != last.learned:
            raise ValueError(f"the profiles in {path} were learned with {last.learned}, not {learned}")
        self.learned = last.learned

    _RECORD = "batch_id bigint, snapshot string, changes array<string>, learned map<string,string>"

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame | None:
        try:
            return spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Take in the totals of windows that closed in one micro-batch."""
        if batch_id <= self.batch_id:
            return
        spark = totals.sparkSession
        totals.persist()
        try:
            if totals.isEmpty():
                return
            name = f"{batch_id}-{uuid.uuid4().hex}"
            P.fit(totals).write.parquet(f"{self.path}/changes/{name}")
        finally:
            totals.unpersist()
        snapshot, changes = self.snapshot, [*self.changes, name]
        if len(changes) >= MERGE_EVERY:
            self._merged(spark, snapshot, changes).write.parquet(f"{self.path}/snapshots/{name}")
            snapshot, changes = name, []
        folder = batch_id // RECORDS_PER_FOLDER
        record = spark.createDataFrame([(batch_id, snapshot, changes, self.learned)], self._RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/records/{folder}")
        if folder != self.folder:
            spark.createDataFrame([(folder,)], "folder bigint").coalesce(1).write.mode("append").parquet(
                f"{self.path}/folders")
        self.batch_id, self.snapshot, self.changes, self.folder = batch_id, snapshot, changes, folder

    def _merged(self, spark: SparkSession, snapshot: str | None, changes: list[str]) -> DataFrame:
        old = spark.read.parquet(f"{self.path}/snapshots/{snapshot}") if snapshot else None
        if not changes:
            return old
        new = spark.read.parquet(*(f"{self.path}/changes/{c}" for c in changes)).withColumnsRenamed(
            {"baseline": "total", "updated_at": "window_start"})
        return (P.fit(new) if old is None else P.update(old, new)).select(*P.PROFILE_COLUMNS)

    def profile(self, spark: SparkSession) -> DataFrame | None:
        """The learned slots as of the latest record, if there is any."""
        return self._merged(spark, self.snapshot, self.changes) if self.batch_id >= 0 else None


def latest_snapshot(spark: SparkSession, store: str, learned: dict[str, str] | None = None) -> DataFrame | None:
    """The most recent complete profile of a modeler store."""
    return ProfileStore(spark, store, learned).profile(spark)


def export_store(spark: SparkSession, store: str, out: str,
                 num_slots: int = settings.NUM_SLOTS) -> DataFrame:
    """Dense profiles of a modeler store, written as a table and as model text
    files under ``out``."""
    snap = latest_snapshot(spark, store)
    if snap is None:
        snap = spark.createDataFrame([], _profile_schema())
    dense = P.densify(snap, num_slots)
    dense.write.parquet(f"{out}/profiles")
    stored = spark.read.parquet(f"{out}/profiles")
    M.write_text_files(M.to_lines(stored), f"{out}/models")
    return stored.select(*P.DENSE_COLUMNS)


def _profile_schema() -> str:
    return ("scope string, entity_id string, entity_type string, model_key string, slot int, "
            f"baseline {settings.TOTAL_TYPE}, updated_at timestamp")


# -- detectors ----------------------------------------------------------------

def pin_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Write the profiles a detector will use and read them back, so that the
    running query tests against one fixed snapshot.

    Joins with them are sort-merge joins: small files can hold many slots, and a
    broadcast would build them all in the driver's memory for each micro-batch.
    """
    profiles.select(*keys.SERIES, "slot", "baseline").write.parquet(path)
    return profiles.sparkSession.read.parquet(path).hint("merge")


def run_detector(spark: SparkSession, source, profiles: DataFrame, out: str,
                 checkpoint: str, window: str = settings.WINDOW,
                 watermark: str = settings.WATERMARK, slot_unit: str = "minute",
                 with_message: bool = True, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Test each closed window's totals against ``profiles`` and append alerts.

    The totals stream is joined with the static, pinned profiles (a
    stream-static left join: no state), filtered by the ratio rule and
    appended to a file sink, so each alert is written once, when its window
    closes.
    """
    totals = stream_totals(spark, source, window, watermark, slot_unit)
    alerts = D.anomalies(D.lookup(totals, profiles))
    cols = ["scope", "entity_id", "entity_type", "model_key", "window_start", "slot",
            "total", "baseline", "ratio"]
    if with_message:
        alerts = alerts.withColumn(
            "message", D.alert_message(F.col("model_key"), F.col("total"), F.col("baseline")))
        cols.append("message")
    query = (alerts.select(*cols).writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(**trigger).start())
    return finish(query, trigger)


# -- lateness -------------------------------------------------------------------

def arrivals(events: DataFrame, block: int = 10_000) -> DataFrame:
    """event_id, ts and arrival time in epoch milliseconds (``arrival_ms``).

    A missing arrival is that of the nearest earlier ``event_id``, looked up
    within blocks of ids and, at the start of a block, from the last arrival of
    the blocks before it (one row per block, itself looked up in two steps); the
    event time if there is none.
    """
    known = F.col("headers").getItem("timestamp").try_cast("bigint")
    rows = events.select("event_id", "ts", known.alias("known"),
                         F.floor(F.col("event_id") / block).alias("block"),
                         F.floor(F.col("event_id") / block / block).alias("span"))

    def last_before(*part: str, order: str):
        earlier = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("known", ignorenulls=True).over(earlier)

    by_block = rows.groupBy("span", "block").agg(
        F.max_by("known", F.when(F.col("known").isNotNull(), F.col("event_id"))).alias("known"))
    by_span = by_block.groupBy("span").agg(
        F.max_by("known", F.when(F.col("known").isNotNull(), F.col("block"))).alias("known"))
    spans = by_span.select("span", last_before(order="span").alias("before_span"))
    blocks = (by_block.withColumn("before_block", last_before("span", order="block")).join(spans, "span")
              .select("block", F.coalesce("before_block", "before_span").alias("before")))
    within = Window.partitionBy("block").orderBy("event_id")
    nearest = F.last("known", ignorenulls=True).over(within)
    own = F.floor(F.unix_micros("ts") / 1000)
    return (rows.withColumn("nearest", nearest).join(blocks, "block")
            .select("event_id", "ts", F.coalesce("known", "nearest", "before", own).alias("arrival_ms")))


def late_rows(events: DataFrame, window: str = settings.WINDOW,
              watermark_delay_seconds: int = 60, batch_seconds: int = 60) -> DataFrame:
    """Events a streaming run in arrival order would drop as too late.

    Events are cut into micro-batches by arrival time (the transport
    ``timestamp`` header, epoch milliseconds) of ``batch_seconds`` each.  An
    event without that header arrived right after the event that the receiver
    numbered before it.  The watermark in force for a batch is the greatest
    event time of all earlier batches minus the delay; an event is dropped
    when its window has already closed, i.e. the window end is not after that
    watermark.  The maxima are taken per batch interval (a partial
    aggregation), so the running maximum works on one row per interval, split
    by day.  Columns: event_id, ts, arrival_batch, watermark, window_end.
    """
    rows = (arrivals(events).where(F.col("ts").isNotNull())
            .select("event_id", "ts",
                    F.timestamp_seconds(F.floor(F.col("arrival_ms") / 1000 / batch_seconds) * batch_seconds)
                    .alias("arrival_batch"),
                    F.window("ts", window)["end"].alias("window_end")))
    per_batch = (rows.groupBy("arrival_batch").agg(F.max("ts").alias("max_ts"))
                 .withColumn("day", T.utc_date(F.col("arrival_batch"))))
    # Running maximum over earlier batches in two levels, so no window sees
    # more than one day of batches: the maxima of earlier days (one row per
    # day), then the earlier batches of the same day.
    per_day = per_batch.groupBy("day").agg(F.max("max_ts").alias("day_max"))
    before_day = per_day.select(
        "day", F.max("day_max").over(Window.orderBy("day").rowsBetween(
            Window.unboundedPreceding, -1)).alias("before_day"))
    within_day = Window.partitionBy("day").orderBy("arrival_batch").rowsBetween(
        Window.unboundedPreceding, -1)
    delay = F.expr(f"INTERVAL {int(watermark_delay_seconds)} SECONDS")
    marks = (per_batch.withColumn("before_batch", F.max("max_ts").over(within_day))
             .join(before_day, "day")
             .select("arrival_batch",
                     (F.greatest("before_day", "before_batch") - delay).alias("watermark")))
    return (rows.join(marks, "arrival_batch")
            .where(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")))
            .select("event_id", "ts", "arrival_batch", "watermark", "window_end"))


def late_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events that a one-minute-lateness stream in arrival order drops."""
    return late_rows(tables.read_notify_events(spark, folder))


# -- reference SQL (DuckDB) ----------------------------------------------------

LATE_ROWS_SQL = """
WITH r AS (
  SELECT event_id, ts AT TIME ZONE 'UTC' AS ts,
         coalesce(last_value(TRY_CAST(element_at(headers, 'timestamp')[1] AS BIGINT) IGNORE NULLS)
                    OVER (ORDER BY event_id), epoch_ms(ts)) AS arrival_ms
  FROM notify_events
), b AS (
  SELECT event_id, ts,
         to_timestamp(floor(arrival_ms / 1000 / 60) * 60) AT TIME ZONE 'UTC' AS arrival_batch,
         date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end
  FROM r WHERE ts IS NOT NULL
), m AS (
  SELECT arrival_batch, max(ts) AS max_ts FROM b GROUP BY arrival_batch
), w AS (
  SELECT arrival_batch,
         max(max_ts) OVER (ORDER BY arrival_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 60 SECOND AS watermark
  FROM m
)
SELECT b.event_id, b.ts, b.arrival_batch, w.watermark, b.window_end
FROM b JOIN w USING (arrival_batch)
WHERE w.watermark IS NOT NULL AND b.window_end <= w.watermark
"""
