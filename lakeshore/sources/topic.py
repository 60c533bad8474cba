"""The sensor topic as a DataFrame, in batch or as a stream.

In production the topic is a Kafka topic (``fmt="kafka"``, which needs the
Kafka connector on the classpath). A topic landed as Parquet files with the
Kafka record columns is read with the file source. Every micro-batch is
bounded, by bytes of files or by offsets, however long the backlog is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 64 << 30  # bytes of files that one micro-batch reads, about; one file is never split
BATCH_OFFSETS = 200_000_000  # messages that one micro-batch reads from a broker

# Record layout of a message read from the broker.
TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)


def read_topic(
    spark: SparkSession,
    location: str,
    name: str = "sensor_messages",
    stream: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int = BATCH_OFFSETS,
    starting_offsets: str = "earliest",
    kafka_servers: str | None = None,
) -> DataFrame:
    """Read topic ``name``.

    For ``fmt="parquet"`` ``location`` is either a folder holding
    ``<name>.parquet`` or a landing folder of record files. A stream's
    micro-batches take ``max_files_per_trigger`` files, or ``BATCH_BYTES`` without it.
    """
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers or "")
            .option("subscribe", name)
            .option("startingOffsets", starting_offsets)
        )
        if stream:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    if stream:
        reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        else:
            reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    else:
        reader = spark.read.schema(TOPIC_SCHEMA).format("parquet")
    location = location.rstrip("/")
    if location.endswith(".parquet"):
        return reader.load(location)
    # a pattern rather than a plain path, so that a stream takes one file as well as a folder of files
    return reader.load(f"{location}/{name}.parque[t]")
