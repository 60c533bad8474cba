"""Decoding sensor messages and the per-reading transforms shared by batch and stream jobs.

Every function here works the same on a batch DataFrame and on a streaming
one, so a stream's final result can be checked against the batch form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of a stored reading (a document).
READING_COLUMNS = ["partition", "offset", "sensor_id", "location", "temperature", "humidity", "reading_ts", "payload"]
READING_SCHEMA = (
    "partition int, offset bigint, sensor_id string, location string, temperature double, "
    "humidity double, reading_ts timestamp, payload string"
)
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


_FIELDS = ("sensor_id", "location", "temperature", "humidity", "timestamp")


def _number(field: Column) -> Column:
    """A field variant as a double when its JSON value is a number, else null."""
    return F.when(F.schema_of_variant(field).rlike(_NUMERIC), F.try_variant_get(field, "$", "double"))


def _text(field: Column) -> Column:
    """A field variant as text when its JSON value is a string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


# ISO-8601: a date, or a date and time with an offset, Z or no zone
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"


def _instant(text: Column) -> Column:
    """An ISO-8601 time as an instant; its basic form (20240601T000000Z) counts too, anything else is null."""
    text = F.regexp_replace(text, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})", "$1-$2-$3T$4:$5:$6")
    text = F.regexp_replace(text, r"(:\d{2}(?:\.\d+)?[+-]\d{2})(\d{2})\z", "$1:$2")
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp"))


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message value; ``valid`` marks UTF-8 JSON for one object with a non-empty string
    sensor_id and a timestamp string with an offset, 'Z' or no zone (read as UTC).

    The JSON text is parsed once per message and each field is looked up
    once; the typed fields are built inside a generator (``inline``), so a
    later filter on ``valid`` cannot be pushed below it and re-run the parse.
    Needs a UTC session time zone for zone-less timestamps.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    # the parser ignores what follows a value, so the text is put in a list, and a mark behind it that it cannot foresee
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = messages.select("*", text.alias("payload"), mark.alias("_mark"), listed.alias("_doc"))
    located = parsed.select(
        *messages.columns,
        "payload",
        # a list of one value and the mark, whose text opens with '{' and ends with '}' holds a JSON object
        (
            F.coalesce(F.try_variant_get("_doc", "$[1]", "bigint") == F.col("_mark"), F.lit(False))
            & F.col("payload").rlike(r"^\s*\{") & F.col("payload").rlike(r"\}\s*\z")
        ).alias("_object"),
        *[F.variant_get("_doc", f"$[0].{f}", "variant").alias(f"_{f}") for f in _FIELDS],
    )
    sensor_id = _text(F.col("_sensor_id"))
    reading_ts = _instant(_text(F.col("_timestamp")))
    fields = F.struct(
        sensor_id.alias("sensor_id"),
        _text(F.col("_location")).alias("location"),
        _number(F.col("_temperature")).alias("temperature"),
        _number(F.col("_humidity")).alias("humidity"),
        reading_ts.alias("reading_ts"),
        (F.col("_object") & F.coalesce(F.length(sensor_id) > 0, F.lit(False)) & reading_ts.isNotNull()).alias("valid"),
    )
    return located.select(*messages.columns, "payload", F.inline(F.array(fields)))


def readings(messages: DataFrame) -> DataFrame:
    """Valid messages as stored readings, redeliveries and late messages kept."""
    return decode(messages).where("valid").select(*READING_COLUMNS)


QUARANTINE_COLUMNS = ["partition", "offset", "key", "value", "topic", "timestamp", "timestampType"]


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages that do not decode to a reading, whole, with partition and offset."""
    return decode(messages).where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def with_broker_time(messages: DataFrame) -> DataFrame:
    """Valid readings plus the message key and the broker timestamp."""
    return decode(messages).where("valid").select(*READING_COLUMNS, "key", "value", F.col("timestamp").alias("broker_ts"))


POINT_SCHEMA = "sensor_id string, location string, time timestamp, temperature double, humidity double"


def point_candidates(messages: DataFrame) -> DataFrame:
    """Readings with a location as time-series points keyed by (sensor, location, whole second)."""
    return (
        with_broker_time(messages)
        .where(F.col("location").isNotNull())
        .select(
            "sensor_id",
            "location",
            F.date_trunc("second", "reading_ts").alias("time"),
            "temperature",
            "humidity",
            F.struct("broker_ts", "partition", "offset").alias("written"),
        )
    )


def last_written(points: DataFrame) -> DataFrame:
    """One point per key: the last written (greatest broker time, then partition, then offset).

    A map-side combined aggregate, so a busy sensor second costs little.
    """
    agg = points.groupBy("sensor_id", "location", "time").agg(
        F.max_by(F.struct("temperature", "humidity", "written"), "written").alias("w")
    )
    return agg.select(
        "sensor_id",
        "location",
        "time",
        F.col("w.temperature").alias("temperature"),
        F.col("w.humidity").alias("humidity"),
        F.col("w.written").alias("written"),
    )


def first_copies(messages: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Readings without redelivered copies: of messages with equal key and payload, the first of every set.

    A set is a first copy, by broker time, partition and offset, and all copies
    up to ``within`` after it; the next copy begins a new set. Takes the rows of
    ``with_broker_time`` in any order. Copies differ only in where and when the
    broker took them, so nothing else of them is gathered.
    """
    same = [c for c in READING_COLUMNS if c not in ("partition", "offset", "payload")]
    copies = messages.groupBy("key", "payload").agg(
        *[F.first(c).alias(c) for c in same], F.array_sort(F.collect_list(F.struct("broker_ts", "partition", "offset"))).alias("_copies")
    )

    def add(kept: Column, copy: Column) -> Column:
        begins = (F.size(kept) == 0) | (copy["broker_ts"] > F.try_element_at(kept, F.lit(-1))["broker_ts"] + F.expr(f"INTERVAL {within}"))
        return F.when(begins, F.array_append(kept, copy)).otherwise(kept)

    none = F.array().cast("array<struct<broker_ts: timestamp, partition: int, offset: bigint>>")
    return copies.select("*", F.explode(F.aggregate("_copies", none, add)).alias("_first")).select("*", "_first.*").select(*READING_COLUMNS)


def publish_records(readings_df: DataFrame) -> DataFrame:
    """Readings as keyed messages: key = sensor id, value = UTF-8 JSON of the five fields."""
    stamp = F.concat(F.date_format("reading_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    body = F.struct(
        F.col("sensor_id").alias("sensor_id"),
        F.col("location").alias("location"),
        F.col("temperature").alias("temperature"),
        F.col("humidity").alias("humidity"),
        stamp.alias("timestamp"),
    )
    return readings_df.select(
        F.col("sensor_id").alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value")
    )
