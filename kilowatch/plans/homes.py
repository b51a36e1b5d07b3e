"""Jobs about the homes themselves: silences and spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kilowatch import settings
from kilowatch.operators.totals import utc_date
from kilowatch.plans import modeling
from kilowatch.plans import totals as totals_plan
from kilowatch.plans.totals import event_readings, history_readings

HOME = ["entity_id", "entity_type"]


def _all_readings(spark: SparkSession, folder: str) -> DataFrame:
    return (history_readings(spark, folder).select("ts", *HOME)
            .unionByName(event_readings(spark, folder).select("ts", *HOME)))


def silent_homes(spark: SparkSession, folder: str) -> DataFrame:
    """When each home last reported, and its longest silence.

    Silences are first sought within each day of a home, then between its
    days, so a home that sends very many readings is spread over its days.
    """
    times = (_all_readings(spark, folder).where("ts is not null")
             .groupBy(*HOME, "ts").agg(F.count("*").alias("n"))
             .withColumn("day", utc_date(F.col("ts"))))
    end = F.lit(times.agg(F.max("ts")).first()[0])

    def silence(start: Column, stop: Column) -> Column:
        """Longer silences are greater, and of equal ones the earliest."""
        length = F.unix_micros(stop) - F.unix_micros(start)
        return F.when(length.isNotNull(), F.struct(length.alias("length"), (-F.unix_micros(start)).alias("start")))

    before = F.lag("ts").over(Window.partitionBy(*HOME, "day").orderBy("ts"))
    days = times.withColumn("silence", silence(before, F.col("ts"))).groupBy(*HOME, "day").agg(
        F.sum("n").alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max("silence").alias("within"))
    night = F.lag("last_ts").over(Window.partitionBy(*HOME).orderBy("day"))
    homes = days.withColumn("between", silence(night, F.col("first_ts"))).groupBy(*HOME).agg(
        F.sum("n").alias("n_readings"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.max("within").alias("within"), F.max("between").alias("between"))
    longest = homes.withColumn("longest", F.greatest("within", "between", silence(F.col("last_ts"), end)))
    return longest.select(
        *HOME, "n_readings", "first_ts", "last_ts",
        F.floor((F.unix_micros(end) - F.unix_micros("last_ts")) / 1_000_000).alias("silent_seconds"),
        F.floor(F.col("longest.length") / 1_000_000).alias("longest_seconds"),
        F.timestamp_micros(-F.col("longest.start")).alias("longest_from"))


def home_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a home's id and type, with its most used one.

    Spellings belong to one home when they agree without outer white space and
    regardless of case.
    """
    models = (modeling.model_load(spark, folder).where(F.col("scope") == settings.SCOPE_ENTITY)
              .select(*HOME, F.lit(0).alias("n"), F.lit(True).alias("has_model")))
    counts = _all_readings(spark, folder).groupBy(*HOME).agg(F.count("*").alias("n"))
    pairs = (counts.withColumn("has_model", F.lit(False)).unionByName(models)
             .groupBy(*HOME).agg(F.sum("n").alias("n_readings"), F.max("has_model").alias("has_model")))
    plain = [F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")).alias(f"plain_{c}") for c in HOME]
    home = Window.partitionBy("plain_entity_id", "plain_entity_type")
    first = home.orderBy(F.col("n_readings").desc(), *(F.col(c).asc_nulls_last() for c in HOME))
    return pairs.select("*", *plain).select(
        *HOME, F.first("entity_id").over(first).alias("main_id"), F.first("entity_type").over(first).alias("main_type"),
        F.count("*").over(home).alias("n_spellings"), "n_readings", "has_model")


# -- reference SQL (DuckDB) ----------------------------------------------------

_ALL_READINGS_SQL = f"""
SELECT ts, entity_id, entity_type FROM ({totals_plan.HISTORY_READINGS_SQL})
UNION ALL SELECT ts, entity_id, entity_type FROM ({totals_plan.EVENT_READINGS_SQL})
"""

SILENT_HOMES_SQL = f"""
WITH r AS (SELECT * FROM ({_ALL_READINGS_SQL}) WHERE ts IS NOT NULL), e AS (SELECT max(ts) AS stop FROM r), g AS (
  SELECT entity_id, entity_type, ts, stop,
         epoch_us(coalesce(lead(ts) OVER (PARTITION BY entity_id, entity_type ORDER BY ts), stop)) - epoch_us(ts) AS gap
  FROM r, e
)
SELECT entity_id, entity_type, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(stop)) - epoch_us(max(ts))) // 1000000 AS silent_seconds,
       max(gap) // 1000000 AS longest_seconds, arg_max(ts, (gap, -epoch_us(ts))) AS longest_from
FROM g GROUP BY entity_id, entity_type
"""

HOME_REGISTRY_SQL = f"""
WITH p AS (
  SELECT entity_id, entity_type, sum(n)::BIGINT AS n_readings, bool_or(m) AS has_model FROM (
    SELECT entity_id, entity_type, 1 AS n, false AS m FROM ({_ALL_READINGS_SQL})
    UNION ALL SELECT entity_id, entity_type, 0, true FROM ({modeling.MODEL_LOAD_SQL}) WHERE scope = 'entity')
  GROUP BY entity_id, entity_type
), k AS (
  SELECT *, lower(trim(entity_id, E' \\t\\n\\r')) AS i, lower(trim(entity_type, E' \\t\\n\\r')) AS t FROM p
)
SELECT entity_id, entity_type,
       first_value(entity_id) OVER w AS main_id, first_value(entity_type) OVER w AS main_type,
       count(*) OVER (PARTITION BY i, t) AS n_spellings, n_readings, has_model
FROM k WINDOW w AS (PARTITION BY i, t ORDER BY n_readings DESC, entity_id NULLS LAST, entity_type NULLS LAST)
"""
