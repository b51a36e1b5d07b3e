"""A live view of every processing stage, for debugging a running job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch import settings
from kilowatch.operators import notifications as N
from kilowatch.plans import ingest
from kilowatch.streaming import jobs

TRACE_DDL = f"window_start timestamp, stage string, pos int, item string, value {settings.TOTAL_TYPE}"


def run_stage_trace(spark: SparkSession, source, out: str, checkpoint: str, n: int = 10, console: bool = False,
                    watermark: str = settings.WATERMARK, trigger: dict = jobs.AVAILABLE_NOW) -> StreamingQuery:
    """Append the first ``n`` rows of each stage once a minute is complete, and
    print them if ``console`` is set.

    The query's state, on disk, holds the events of open minutes. All events of a
    minute leave it in the same micro-batch, which is then traced like a stored
    table. A micro-batch repeated after a failure writes the same rows again;
    :func:`read_stage_trace` takes them once.
    """
    events = jobs.event_stream(spark, source, watermark)
    # The window itself is dropped here: Spark does not find the cached rows of a micro-batch that is still
    # partitioned by its columns once a plan uses it twice, and restores the state and parses the payloads again.
    complete = (events.groupBy(F.window("ts", settings.WINDOW), "event_id", "body").agg(F.count("*").alias("copies"))
                .select(F.col("window.start").alias("ts"), "event_id", "body", "copies"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            # each delivery counts, so copies become rows again
            minute = batch.select("ts", "event_id", "body", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            readings = N.readings_from_events(minute).persist(StorageLevel.DISK_ONLY)
            readings.count()  # parsed before the stages that use them run side by side
            trace = ingest.trace_stages(minute, n, readings)
            if console:
                trace.persist()
            trace.write.mode("append").parquet(out)
            if console:
                trace.orderBy("window_start", "stage", "pos").show(trace.count(), truncate=False)
                trace.unpersist()
            readings.unpersist()
        finally:
            batch.unpersist()

    spark.createDataFrame([], TRACE_DDL).write.mode("append").parquet(out)  # readers find a table from the start
    with jobs.state_on_disk(spark):
        query = (complete.writeStream.outputMode("append").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    return jobs.finish(query, trigger)


def read_stage_trace(spark: SparkSession, out: str) -> DataFrame:
    """The rows that :func:`run_stage_trace` has written so far, each once."""
    return spark.read.schema(TRACE_DDL).parquet(out).dropDuplicates(["window_start", "stage", "pos"])
