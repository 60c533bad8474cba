"""Structured Streaming jobs over the sensor topic.

Each job takes a streaming DataFrame of topic records (see
``sources.topic.read_topic``), an output folder and a checkpoint folder.
Restarting from the checkpoint neither loses nor repeats messages:

* append-only outputs use the file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* outputs that are re-stated per micro-batch (points, running counts, window
  updates) are written with ``foreachBatch`` into a folder named by the batch
  id, overwritten on replay, and resolved on read (latest batch wins).

``trigger`` defaults to ``availableNow``: process everything present when
the run starts, in bounded micro-batches, then stop. Pass
``{"processingTime": "10 seconds"}`` for a continuously running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.streaming import sensor

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def await_all(queries: dict[str, StreamingQuery]) -> dict[str, str | None]:
    """Wait for every query; a failing one never stops the others. Returns name -> error text or None."""
    errors = {}
    for name, q in queries.items():
        try:
            q.awaitTermination()
            errors[name] = None
        except Exception as exc:  # each sink reports its own failure
            errors[name] = str(exc)
    return errors


def start_documents(stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append every valid reading as a document, partitioned by reading date."""
    docs = sensor.readings(stream).withColumn("reading_date", F.to_date("reading_ts"))
    return _start(
        docs.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("reading_date"),
        trigger,
    )


def start_ingest(stream: DataFrame, documents: str, quarantine: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Decode each micro-batch once and write both of its outputs.

    Valid readings go to ``documents`` partitioned by reading date, every
    other message whole to ``quarantine``. Each micro-batch writes into a
    folder named by its batch id, overwritten if the batch is replayed after
    a failure, so a restart neither loses nor repeats a message. The topic is
    read once for both outputs. Between them a message is kept with one copy
    of its text, and without what only the other output needs.
    """
    broker_columns = [c for c in sensor.QUARANTINE_COLUMNS if c not in ("partition", "offset", "value")]

    def write(batch: DataFrame, batch_id: int) -> None:
        set_aside = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in broker_columns]
        fields = [c for c in sensor.READING_COLUMNS if c != "payload"]
        decoded = sensor.decode(batch).select(*fields, "value", *set_aside, "valid").persist()
        try:
            # a valid message is UTF-8, so its bytes are its text
            docs = decoded.where("valid").withColumn("payload", F.col("value").cast("string")).select(
                *sensor.READING_COLUMNS, F.to_date("reading_ts").alias("reading_date")
            )
            docs.write.mode("overwrite").partitionBy("reading_date").parquet(f"{documents}/batch_id={batch_id}")
            decoded.where(~F.col("valid")).select(*sensor.QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
                f"{quarantine}/batch_id={batch_id}"
            )
        finally:
            decoded.unpersist()

    return _start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def start_quarantine(stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Set aside, whole, every message that does not decode to a reading."""
    return _start(
        sensor.quarantined(stream).writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint),
        trigger,
    )


def _per_batch_folder(out: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        frame = transform(batch) if transform else batch
        frame.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def start_points(stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Time-series points, last write per (sensor, location, second) within each micro-batch."""
    return _start(
        sensor.point_candidates(stream).writeStream.foreachBatch(_per_batch_folder(out, sensor.last_written))
        .option("checkpointLocation", checkpoint),
        trigger,
    )


def read_points(spark: SparkSession, out: str) -> DataFrame:
    """Resolve points across micro-batches: the last written message per key wins."""
    batches = spark.read.schema(
        sensor.POINT_SCHEMA + ", written struct<broker_ts: timestamp, partition: int, offset: bigint>, batch_id bigint"
    ).parquet(out)
    return sensor.last_written(batches).drop("written")


def start_running_count(stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Number of valid messages consumed so far, re-stated after every micro-batch."""
    counts = sensor.readings(stream).groupBy().agg(F.count(F.lit(1)).alias("messages"))
    return _start(
        counts.writeStream.outputMode("complete")
        .foreachBatch(_per_batch_folder(out))
        .option("checkpointLocation", checkpoint),
        trigger,
    )


def start_readings_per_sensor(stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    counts = sensor.readings(stream).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"))
    return _start(
        counts.writeStream.outputMode("complete")
        .foreachBatch(_per_batch_folder(out))
        .option("checkpointLocation", checkpoint),
        trigger,
    )


def read_latest_batch(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The rows of the newest micro-batch folder (the current state of a complete-mode result)."""
    rows = spark.read.schema(schema + ", batch_id bigint").parquet(out)
    newest = rows.agg(F.max("batch_id")).scalar()
    return rows.where(F.col("batch_id") == newest).drop("batch_id")


def start_hourly_mean(stream: DataFrame, out: str, checkpoint: str, trigger=None, lateness: str = "1 hour") -> StreamingQuery:
    """Hourly temperature sums per sensor; readings arriving over ``lateness`` late are left out.

    Each micro-batch stores the sums and counts of its own readings, which
    ``read_hourly`` adds up. So the order in which files arrive does not
    matter, and the stream keeps no state.
    """
    counts = F.col("temperature").isNotNull() & (F.col("broker_ts") <= F.col("reading_ts") + F.expr(f"INTERVAL {lateness}"))

    def sums(batch: DataFrame) -> DataFrame:
        return batch.groupBy("sensor_id", F.date_trunc("hour", "reading_ts").alias("window_start"), "partition").agg(
            F.count_if(counts).alias("readings"),
            F.sum(F.when(counts, F.col("temperature"))).alias("total"),
            F.max("broker_ts").alias("newest"),
        )

    writer = sensor.with_broker_time(stream).writeStream.foreachBatch(_per_batch_folder(out, sums))
    return _start(writer.option("checkpointLocation", checkpoint), trigger)


HOURLY_SUMS = "sensor_id string, window_start timestamp, partition int, readings bigint, total double, newest timestamp"


def read_hourly(spark: SparkSession, out: str, final_for: int | None = None, lateness: str = "1 hour") -> DataFrame:
    """Hourly means of all readings so far.

    With ``final_for``, the topic's number of partitions, only windows that no
    message can still change: every partition has passed their end by ``lateness``.
    """
    sums = spark.read.schema(HOURLY_SUMS).parquet(out)
    hourly = sums.groupBy("sensor_id", "window_start").agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
    means = hourly.where("readings > 0").select(
        "sensor_id",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "readings",
        (F.col("total") / F.col("readings")).alias("avg_temperature"),
    )
    if final_for is None:
        return means
    reached = sums.groupBy("partition").agg(F.max("newest").alias("newest"))
    passed = reached.agg(F.when(F.count("*") >= final_for, F.min("newest"))).scalar()
    return means.where(F.col("window_end") + F.expr(f"INTERVAL {lateness}") < passed)


def start_dedup(stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Store every reading with its message key and broker time, for ``read_unique`` to leave out redelivered copies.

    Which copy came first can change with every file that arrives late, so
    copies are told apart on reading. The stream itself keeps no state.
    """
    writer = sensor.with_broker_time(stream).drop("value").writeStream.foreachBatch(_per_batch_folder(out))
    return _start(writer.option("checkpointLocation", checkpoint), trigger)


def read_unique(spark: SparkSession, out: str, within: str = "10 minutes") -> DataFrame:
    """Readings so far without copies that the broker took up to ``within`` after the first; see ``sensor.first_copies``."""
    stored = spark.read.schema(sensor.READING_SCHEMA + ", key binary, broker_ts timestamp").parquet(out)
    return sensor.first_copies(stored, within)


def start_drain(stream: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Record (partition, offset, key) of every message consumed; the checkpoint holds the progress."""
    rows = stream.select("partition", "offset", F.col("key").cast("string").alias("key"))
    return _start(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint), trigger)


def start_publish(stream: DataFrame, out: str, checkpoint: str, trigger=None, partitions: int = 12) -> StreamingQuery:
    """Publish decoded readings as keyed JSON messages; one key always lands in one output partition.

    ``out`` is a folder sink with the topic's key and value columns; for a
    Kafka topic use ``format("kafka")`` with ``kafka.acks=all``.
    """
    records = sensor.publish_records(sensor.readings(stream)).repartition(partitions, "key")
    return _start(
        records.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint), trigger
    )
