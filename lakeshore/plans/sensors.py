"""Sensor-stream jobs over the topic table in a folder.

Streaming jobs run with an ``availableNow`` trigger (everything present at
start, then stop) into a new run folder under the shared folder, with their
checkpoints beside the output, and return the output read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.timefmt import as_date, as_instant, date_lit, instant_lit
from lakeshore.operators.anomalies import far_from_past
from lakeshore.plans.cache import kv_category
from lakeshore.session import run_dir, shared_dir, use_platform_settings
from lakeshore.sources.tables import read_table
from lakeshore.sources.topic import read_topic
from lakeshore.streaming import jobs, sensor

DOCUMENT_SCHEMA = sensor.READING_SCHEMA + ", reading_date date"


def _stream(spark, data_dir, **kw):
    use_platform_settings(spark)
    return read_topic(spark, data_dir, stream=True, **kw)


def _batch(spark, data_dir):
    use_platform_settings(spark)
    return read_topic(spark, data_dir, stream=False)


def _check(errors: dict) -> None:
    failed = {k: v for k, v in errors.items() if v}
    if failed:
        raise RuntimeError(f"streaming sinks failed: {failed}")


def sensor_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the topic as a stream into date-partitioned documents and a quarantine."""
    out = out_dir or run_dir(spark, "sensor_ingest")
    stream = _stream(spark, data_dir)
    _check(jobs.await_all({
        "ingest": jobs.start_ingest(stream, f"{out}/documents", f"{out}/quarantine", f"{out}/_checkpoint"),
    }))
    return read_documents(spark, f"{out}/documents")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents (any micro-batch folder, any reading date)."""
    return spark.read.schema(DOCUMENT_SCHEMA + ", batch_id bigint").parquet(path).select(*sensor.READING_COLUMNS)


def point_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Time-series points keyed by sensor, location and whole second; the last written message wins."""
    out = out_dir or run_dir(spark, "point_sink")
    _check(jobs.await_all({"points": jobs.start_points(_stream(spark, data_dir), f"{out}/points", f"{out}/_checkpoint")}))
    return jobs.read_points(spark, f"{out}/points")


def stream_running_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of valid messages, re-stated after every micro-batch; the final count."""
    out = out_dir or run_dir(spark, "running_count")
    _check(jobs.await_all({"count": jobs.start_running_count(_stream(spark, data_dir), f"{out}/count", f"{out}/_checkpoint")}))
    return jobs.read_latest_batch(spark, f"{out}/count", "messages bigint")


def readings_per_sensor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored readings per sensor, largest first, kept current as the stream runs."""
    out = out_dir or run_dir(spark, "readings_per_sensor")
    _check(jobs.await_all({
        "per_sensor": jobs.start_readings_per_sensor(_stream(spark, data_dir), f"{out}/counts", f"{out}/_checkpoint")
    }))
    return jobs.read_latest_batch(spark, f"{out}/counts", "sensor_id string, readings bigint").orderBy(
        F.col("readings").desc(), F.col("sensor_id").asc()
    )


def latest_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n newest readings across all sensors by reading time (a bounded top-k)."""
    return (
        sensor.readings(_batch(spark, data_dir))
        .orderBy(F.col("reading_ts").desc(), "sensor_id", "partition", "offset")
        .limit(n)
        .select("sensor_id", "location", "temperature", "humidity", "reading_ts", "partition", "offset")
    )


def recent_mean(spark: SparkSession, data_dir: str, now="2024-06-08T00:00:00Z") -> DataFrame:
    """Mean temperature per sensor over the hour before ``now``, from the stored points."""
    points = sensor.last_written(sensor.point_candidates(_batch(spark, data_dir)))
    end = instant_lit(now)
    recent = points.where(
        (F.col("time") >= end - F.expr("INTERVAL 1 HOUR")) & (F.col("time") < end) & F.col("temperature").isNotNull()
    )
    return recent.groupBy("sensor_id").agg(F.avg("temperature").alias("avg_temperature"))


def sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored temperatures that stand far out from the same sensor's previous 24 hours, with the usual temperature."""
    points = sensor.last_written(sensor.point_candidates(_batch(spark, data_dir))).where("temperature IS NOT NULL")
    shared_dir(spark)
    # decoded once, for the sums of whole hours and for the points themselves
    stored = points.select("sensor_id", "location", "time", "temperature").checkpoint()
    return far_from_past(stored, "sensor_id", "time", "temperature").withColumnRenamed("usual", "usual_temperature")


def hourly_mean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming hourly mean temperature per sensor, leaving out readings over an hour late."""
    out = out_dir or run_dir(spark, "hourly_mean")
    _check(jobs.await_all({"hourly": jobs.start_hourly_mean(_stream(spark, data_dir), f"{out}/hourly", f"{out}/_checkpoint")}))
    return jobs.read_hourly(spark, f"{out}/hourly")


def stream_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Readings without redelivered copies (up to ten minutes after the first), in whatever order their files arrive."""
    out = out_dir or run_dir(spark, "stream_dedup")
    stream = _stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    _check(jobs.await_all({"dedup": jobs.start_dedup(stream, f"{out}/readings", f"{out}/_checkpoint")}))
    return jobs.read_unique(spark, f"{out}/readings")


def stream_drain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int = 1
) -> DataFrame:
    """Consume everything available in bounded micro-batches, commit and stop."""
    out = out_dir or run_dir(spark, "stream_drain")
    stream = _stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    _check(jobs.await_all({"drain": jobs.start_drain(stream, f"{out}/consumed", f"{out}/_checkpoint")}))
    return spark.read.schema("partition int, offset bigint, key string").parquet(f"{out}/consumed")


def stream_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded readings republished as UTF-8 JSON messages keyed by sensor id."""
    out = out_dir or run_dir(spark, "stream_publish")
    _check(jobs.await_all({"publish": jobs.start_publish(_stream(spark, data_dir), f"{out}/topic", f"{out}/_checkpoint")}))
    return spark.read.schema("key string, value string").parquet(f"{out}/topic")


def sensor_fan_out(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed the document sink, the point sink and the running count from one topic, each with its own progress.

    Returns one row per sink: sink, ok, error and the rows it holds.
    """
    out = out_dir or run_dir(spark, "sensor_fan_out")
    stream = _stream(spark, data_dir)
    errors = jobs.await_all({
        "documents": jobs.start_documents(stream, f"{out}/documents", f"{out}/_checkpoints/documents"),
        "points": jobs.start_points(stream, f"{out}/points", f"{out}/_checkpoints/points"),
        "running_count": jobs.start_running_count(stream, f"{out}/count", f"{out}/_checkpoints/count"),
    })
    readers = {
        "documents": lambda: spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{out}/documents").count(),
        "points": lambda: jobs.read_points(spark, f"{out}/points").count(),
        "running_count": lambda: jobs.read_latest_batch(spark, f"{out}/count", "messages bigint").count(),
    }
    rows = []
    for sink, error in errors.items():
        rows.append((sink, error is None, error, readers[sink]() if error is None else None))
    return spark.createDataFrame(rows, "sink string, ok boolean, error string, rows bigint")


def temperature_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 95th-percentile temperature per location.

    Quantile sketches are merged map-side, so a busy location is not
    gathered into one task.
    """
    rows = sensor.readings(_batch(spark, data_dir)).where(
        F.col("temperature").isNotNull() & F.col("location").isNotNull()
    )
    agg = rows.groupBy("location", F.to_date("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("location", "day", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


class DatedStore:
    """Tables of one run, with a partition per day of a time column, from which expired rows are removed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.name = "store_" + uuid.uuid4().hex
        spark.sql(f"CREATE DATABASE {self.name} LOCATION '{folder}'")

    def add(self, table: str, rows: DataFrame, time: str) -> str:
        """Store rows under the day of ``time``; returns the table's full name."""
        name = f"{self.name}.{table}"
        rows.withColumn("stored_day", F.to_date(time)).write.partitionBy("stored_day").saveAsTable(name)
        return name

    def expire(self, name: str, time: str, cutoff: dt.datetime) -> None:
        """Remove the rows with a ``time`` before ``cutoff``.

        Days that ended before it are dropped whole, without reading them; only
        its own day is written anew. Files of later days are not touched.
        """
        day, moment = as_date(cutoff), instant_lit(cutoff)
        days = self.spark.sql(f"SHOW PARTITIONS {name}").select(F.split("partition", "=")[1].alias("day"))
        expired = [r.day for r in days.where((F.col("day").try_cast("date") < date_lit(day))).collect()]  # one value a day
        if expired:
            self.spark.sql(f"ALTER TABLE {name} DROP " + ", ".join(f"PARTITION (stored_day = DATE '{d}')" for d in expired))
        last = self.spark.table(name).where(F.col("stored_day") == date_lit(day))
        if last.where(F.col(time) < moment).isEmpty():
            return
        kept = last.where(F.col(time) >= moment).drop("stored_day").checkpoint()
        kept.createOrReplaceTempView("_kept")
        self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (stored_day = DATE '{day}') SELECT * FROM _kept")


def retention(
    spark: SparkSession, data_dir: str, now="2024-06-09T00:00:00Z", cache_written="2024-06-07T12:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Store documents, metric samples and cache rows, then remove what is past its time to live; the documents left.

    Documents and metric samples live for 7 days, by reading time and sample
    time; cache rows until they expire.
    """
    use_platform_settings(spark)
    shared_dir(spark)
    store = DatedStore(spark, out_dir or run_dir(spark, "retention"))
    end = as_instant(now)
    week_ago = end - dt.timedelta(days=7)
    documents = store.add("documents", sensor.readings(_batch(spark, data_dir)), "reading_ts")
    samples = store.add("metric_samples", read_table(spark, data_dir, "metric_samples"), "ts")
    cached = store.add("cache", kv_category(spark, data_dir, written_at=cache_written), "expires_at")
    store.expire(documents, "reading_ts", week_ago)
    store.expire(samples, "ts", week_ago)
    store.expire(cached, "expires_at", end + dt.timedelta(microseconds=1))  # a row lives until just before it expires
    return spark.table(documents).select(*sensor.READING_COLUMNS)


# Reference SQL (DuckDB) for the sensor jobs whose results can be stated exactly.
# A message is valid when its value is a JSON object with a non-empty string
# sensor_id and a timestamp string that parses (no zone means UTC).
READINGS_CTE = """
m AS (SELECT partition, "offset", key, "timestamp" AS broker_ts, try(decode(value)) AS payload FROM sensor_messages),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM m),
r AS (
  SELECT partition, "offset",
         CASE WHEN json_type(doc, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(doc, '$.sensor_id') END AS sensor_id,
         CASE WHEN json_type(doc, '$.location') = 'VARCHAR' THEN json_extract_string(doc, '$.location') END AS location,
         CASE WHEN json_type(doc, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(doc, '$.temperature') AS DOUBLE) END AS temperature,
         CASE WHEN json_type(doc, '$.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract(doc, '$.humidity') AS DOUBLE) END AS humidity,
         CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(doc, '$.timestamp') AS TIMESTAMPTZ) END AS reading_ts,
         payload, key, broker_ts,
         json_type(doc) = 'OBJECT' AS is_object
  FROM j),
readings AS (SELECT * FROM r WHERE is_object AND length(sensor_id) > 0 AND reading_ts IS NOT NULL)
"""

SENSOR_INGEST_SQL = f"""WITH {READINGS_CTE}
SELECT partition, "offset", sensor_id, location, temperature, humidity, reading_ts, payload FROM readings"""

STREAM_RUNNING_COUNT_SQL = f"WITH {READINGS_CTE} SELECT count(*) AS messages FROM readings"

READINGS_PER_SENSOR_SQL = f"""WITH {READINGS_CTE}
SELECT sensor_id, count(*) AS readings FROM readings GROUP BY sensor_id ORDER BY readings DESC, sensor_id"""

LATEST_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT sensor_id, location, temperature, humidity, reading_ts, partition, "offset" FROM readings
ORDER BY reading_ts DESC, sensor_id, partition, "offset" LIMIT 5"""

POINTS_CTE = """
points AS (
  SELECT sensor_id, location, date_trunc('second', reading_ts) AS time,
         arg_max(struct_pack(t := temperature), (broker_ts, partition, "offset")).t AS temperature,
         arg_max(struct_pack(h := humidity), (broker_ts, partition, "offset")).h AS humidity
  FROM readings WHERE location IS NOT NULL GROUP BY ALL)
"""

POINT_SINK_SQL = f"WITH {READINGS_CTE}, {POINTS_CTE} SELECT * FROM points"

SENSOR_ANOMALIES_SQL = f"""WITH {READINGS_CTE}, {POINTS_CTE}
SELECT sensor_id, location, time, temperature, usual_temperature FROM (
  SELECT *, avg(temperature) OVER past AS usual_temperature, stddev_pop(temperature) OVER past AS s, count(*) OVER past AS n
  FROM points WHERE temperature IS NOT NULL
  WINDOW past AS (PARTITION BY sensor_id ORDER BY epoch(time) RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING))
WHERE n >= 10 AND abs(temperature - usual_temperature) > 3 * s + 0.01"""

RECENT_MEAN_SQL = f"""WITH {READINGS_CTE}, {POINTS_CTE}
SELECT sensor_id, avg(temperature) AS avg_temperature FROM points
WHERE time >= TIMESTAMPTZ '2024-06-07 23:00:00+00' AND time < TIMESTAMPTZ '2024-06-08 00:00:00+00'
  AND temperature IS NOT NULL
GROUP BY sensor_id"""

HOURLY_MEAN_SQL = f"""WITH {READINGS_CTE}
SELECT sensor_id, date_trunc('hour', reading_ts) AS window_start,
       date_trunc('hour', reading_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM readings
WHERE temperature IS NOT NULL AND broker_ts <= reading_ts + INTERVAL 1 HOUR
GROUP BY ALL"""

RETENTION_SQL = f"""WITH {READINGS_CTE}
SELECT partition, "offset", sensor_id, location, temperature, humidity, reading_ts, payload FROM readings
WHERE reading_ts >= TIMESTAMPTZ '2024-06-02 00:00:00+00'"""

STREAM_DRAIN_SQL = """SELECT partition, "offset", try(decode(key)) AS key FROM sensor_messages"""
