"""Sensor stream jobs: decoding against a plain-Python decoder, stream against batch, and restarts."""

import datetime as dt
import json
import math
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from lakeshore.operators.anomalies import far_from_past
from lakeshore.plans import sensors
from lakeshore.sources.topic import TOPIC_SCHEMA, read_topic
from lakeshore.streaming import jobs, sensor

UTC = dt.timezone.utc


def _reject(_):
    raise ValueError("not JSON")


def _py_decode(value: bytes | None):
    """Reference decoder written directly from the message rules."""
    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8"), parse_constant=_reject)
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(doc, dict):
        return None
    sid, ts = doc.get("sensor_id"), doc.get("timestamp")
    if not isinstance(sid, str) or not sid or not isinstance(ts, str):
        return None
    try:
        moment = dt.datetime.fromisoformat(ts)
    except ValueError:
        return None
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    moment = moment.astimezone(UTC).replace(tzinfo=None)

    def num(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    loc = doc.get("location")
    return (sid, loc if isinstance(loc, str) else None, num(doc.get("temperature")), num(doc.get("humidity")), moment)


def _messages(data_dir):
    return pq.read_table(os.path.join(data_dir, "sensor_messages.parquet")).to_pylist()


def _same_float(a, b):
    return (a is None and b is None) or (a is not None and b is not None and (a == b or math.isclose(a, b)))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_ingest_matches_plain_decoder(spark, request, folder, scratch):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    bad = set()
    for m in _messages(data_dir):
        d = _py_decode(m["value"])
        if d is None:
            bad.add((m["partition"], m["offset"]))
        else:
            expected[(m["partition"], m["offset"])] = d
    got = sensors.sensor_ingest(spark, data_dir, out_dir=scratch + "/ingest").collect()
    got_keys = {(r.partition, r.offset) for r in got}
    assert got_keys == set(expected)
    for r in got:
        e = expected[(r.partition, r.offset)]
        assert (r.sensor_id, r.location) == e[:2]
        assert _same_float(r.temperature, e[2]) and _same_float(r.humidity, e[3])
        assert r.reading_ts == e[4]
    quarantine = spark.read.parquet(scratch + "/ingest/quarantine").select("partition", "offset").collect()
    assert {(r.partition, r.offset) for r in quarantine} == bad


def _split_topic(spark, data_dir, folder, parts):
    """Land the topic as several record files, as a broker export would."""
    topic = read_topic(spark, data_dir).orderBy("timestamp", "partition", "offset")
    rows = topic.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, topic.schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/stage{i}")
    return rows


def _land(src, dst_folder, i):
    import glob
    import shutil

    for f in glob.glob(f"{src}/stage{i}/*.parquet"):
        shutil.copy(f, f"{dst_folder}/part-{i}.parquet")


def test_restarts_neither_lose_nor_repeat(spark, small_dir, scratch):
    staged = scratch + "/staged"
    landing = scratch + "/landing"
    os.makedirs(landing)
    all_rows = _split_topic(spark, small_dir, staged, 4)
    out, ck = scratch + "/out", scratch + "/ck"

    def run():
        stream = read_topic(spark, landing + "/part-*.parquet", stream=True, max_files_per_trigger=1)
        errors = jobs.await_all({
            "ingest": jobs.start_ingest(stream, f"{out}/documents", f"{out}/quarantine", f"{ck}/ingest"),
            "drain": jobs.start_drain(stream, f"{out}/drain", f"{ck}/drain"),
            "points": jobs.start_points(stream, f"{out}/points", f"{ck}/points"),
            "count": jobs.start_running_count(stream, f"{out}/count", f"{ck}/count"),
            "hourly": jobs.start_hourly_mean(stream, f"{out}/hourly", f"{ck}/hourly"),
            "dedup": jobs.start_dedup(stream, f"{out}/dedup", f"{ck}/dedup"),
        })
        assert not any(errors.values()), errors

    _land(staged, landing, 0)
    _land(staged, landing, 1)
    run()
    first = spark.read.parquet(f"{out}/drain").count()
    _land(staged, landing, 2)
    _land(staged, landing, 3)
    run()
    run()  # nothing new: changes nothing
    drained = spark.read.schema("partition int, offset bigint, key string").parquet(f"{out}/drain")
    assert 0 < first < len(all_rows)
    assert drained.count() == len(all_rows) == drained.select("partition", "offset").distinct().count()

    batch = read_topic(spark, small_dir)
    docs = sensors.read_documents(spark, f"{out}/documents")
    expected = sensor.readings(batch)
    assert docs.count() == expected.count()
    assert docs.exceptAll(expected).count() == 0 and expected.exceptAll(docs).count() == 0

    points = jobs.read_points(spark, f"{out}/points")
    points_batch = sensor.last_written(sensor.point_candidates(batch)).drop("written")
    assert points.exceptAll(points_batch).count() == 0 and points_batch.exceptAll(points).count() == 0

    count = jobs.read_latest_batch(spark, f"{out}/count", "messages bigint").first()[0]
    assert count == expected.count()

    hourly = {(r.sensor_id, r.window_start): (r.readings, r.avg_temperature) for r in jobs.read_hourly(spark, f"{out}/hourly").collect()}
    counted = sensor.with_broker_time(batch).where(
        F.col("temperature").isNotNull() & (F.col("broker_ts") <= F.col("reading_ts") + F.expr("INTERVAL 1 HOUR"))
    )
    want = counted.groupBy("sensor_id", F.window("reading_ts", "1 hour").start.alias("ws")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("avg")
    ).collect()
    # files land in broker-time order, so the reading-time watermark never drops a reading that counts
    assert set(hourly) == {(r.sensor_id, r.ws) for r in want}
    for r in want:
        got = hourly[(r.sensor_id, r.ws)]
        assert got[0] == r.n and math.isclose(got[1], r.avg)

    kept = jobs.read_unique(spark, f"{out}/dedup")
    unique = sensor.first_copies(sensor.with_broker_time(batch))
    assert kept.count() == unique.count() <= expected.count() and kept.exceptAll(unique).count() == 0


def test_streams_equal_batch_forms(spark, mid_dir, scratch):
    batch = read_topic(spark, mid_dir)
    per_sensor = sensors.readings_per_sensor(spark, mid_dir, out_dir=scratch + "/rps").collect()
    expected = sensor.readings(batch).groupBy("sensor_id").count().collect()
    assert sorted((r.sensor_id, r.readings) for r in per_sensor) == sorted((r.sensor_id, r[1]) for r in expected)
    assert [r.readings for r in per_sensor] == sorted((r.readings for r in per_sensor), reverse=True)

    hourly = sensors.hourly_mean(spark, mid_dir, out_dir=scratch + "/hourly")
    counted = sensor.with_broker_time(batch).where(
        F.col("temperature").isNotNull() & (F.col("broker_ts") <= F.col("reading_ts") + F.expr("INTERVAL 1 HOUR"))
    )
    direct = counted.groupBy("sensor_id", F.window("reading_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")
    ).select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "readings", "avg_temperature")
    got = {(r.sensor_id, r.window_start): (r.readings, r.avg_temperature) for r in hourly.collect()}
    want = {(r.sensor_id, r.window_start): (r.readings, r.avg_temperature) for r in direct.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1])


def test_dedup_law(spark, mid_dir, scratch):
    out = sensors.stream_dedup(spark, mid_dir, out_dir=scratch + "/dd")
    batch = read_topic(spark, mid_dir)
    stamped = out.join(batch.select("partition", "offset", "key", "value", "timestamp"), ["partition", "offset"])
    a, b = stamped.alias("a"), stamped.alias("b")
    clash = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.value") == F.col("b.value"))
                   & ((F.col("a.partition") != F.col("b.partition")) | (F.col("a.offset") != F.col("b.offset")))
                   & (F.abs(F.unix_micros("a.timestamp") - F.unix_micros("b.timestamp")) <= 600_000_000))
    assert clash.count() == 0
    assert out.count() < sensor.readings(batch).count()


def test_publish_round_trip(spark, small_dir, scratch):
    published = sensors.stream_publish(spark, small_dir, out_dir=scratch + "/pub").collect()
    readings = {(r.sensor_id, r.reading_ts, r.temperature) for r in sensor.readings(read_topic(spark, small_dir)).collect()}
    assert len(published) == sensor.readings(read_topic(spark, small_dir)).count()
    for r in published:
        doc = json.loads(r.value)
        assert set(doc) == {"sensor_id", "location", "temperature", "humidity", "timestamp"}
        assert doc["sensor_id"] == r.key
        moment = dt.datetime.fromisoformat(doc["timestamp"]).astimezone(UTC).replace(tzinfo=None)
        assert (doc["sensor_id"], moment, doc["temperature"]) in readings
    files = spark.read.parquet(scratch + "/pub/topic").select("key", F.input_file_name().alias("f")).distinct()
    assert files.groupBy("key").count().where("count > 1").count() == 0


SQL_CASES = [
    (sensors.sensor_ingest, sensors.SENSOR_INGEST_SQL),
    (sensors.stream_running_count, sensors.STREAM_RUNNING_COUNT_SQL),
    (sensors.readings_per_sensor, sensors.READINGS_PER_SENSOR_SQL),
    (sensors.latest_readings, sensors.LATEST_READINGS_SQL),
    (sensors.point_sink, sensors.POINT_SINK_SQL),
    (sensors.recent_mean, sensors.RECENT_MEAN_SQL),
    (sensors.hourly_mean, sensors.HOURLY_MEAN_SQL),
    (sensors.retention, sensors.RETENTION_SQL),
    (sensors.stream_drain, sensors.STREAM_DRAIN_SQL),
    (sensors.sensor_anomalies, sensors.SENSOR_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    from tests.support import assert_matches_sql

    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_drain_runs_bounded_micro_batches(spark, small_dir, scratch):
    staged, landing = scratch + "/staged", scratch + "/landing"
    import os
    os.makedirs(landing)
    rows = _split_topic(spark, small_dir, staged, 4)
    for i in range(4):
        _land(staged, landing, i)
    stream = read_topic(spark, landing + "/part-*.parquet", stream=True, max_files_per_trigger=1)
    q = jobs.start_drain(stream, scratch + "/out", scratch + "/ck")
    q.awaitTermination()
    batches = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 4 and max(p["numInputRows"] for p in batches) < len(rows)
    assert spark.read.parquet(scratch + "/out").count() == len(rows)


def test_hourly_means_do_not_depend_on_arrival_order(spark, small_dir, scratch):
    batch = read_topic(spark, small_dir)
    batch.repartition(3, "partition").write.parquet(scratch + "/landing")  # each file spans the whole time
    stream = read_topic(spark, scratch + "/landing/part-*.parquet", stream=True, max_files_per_trigger=1)
    jobs.start_hourly_mean(stream, scratch + "/means", scratch + "/ck").awaitTermination()
    means = {(r.sensor_id, r.window_start): r.readings for r in jobs.read_hourly(spark, scratch + "/means").collect()}
    counted = sensor.with_broker_time(batch).where("temperature IS NOT NULL AND broker_ts <= reading_ts + INTERVAL 1 HOUR")
    want = counted.groupBy("sensor_id", F.date_trunc("hour", "reading_ts").alias("w")).count().collect()
    assert means == {(r.sensor_id, r.w): r[2] for r in want}

    partitions = batch.select("partition").distinct().count()
    final = {(r.sensor_id, r.window_start) for r in jobs.read_hourly(spark, scratch + "/means", final_for=partitions).collect()}
    assert final and final < set(means) and max(w for _, w in final) < max(w for _, w in means)
    assert jobs.read_hourly(spark, scratch + "/means", final_for=partitions + 1).count() == 0


def test_only_whole_objects_with_iso_times_are_readings(spark):
    # messages made up for the test
    stamped = '{"sensor_id": "s", "timestamp": "%s"}'
    good = [stamped % t for t in ("2024-06-01T00:00:00Z", "2024-06-01T01:00:00+01:00", "2024-06-01 00:00:00", "20240601T000000Z", "2024-06-01T01:00:00+0100")]
    good += ['{"sensor_id": "x", "sensor_id": "s", "timestamp": "2024-06-01T00:00:00"}', " " + good[0] + "\n"]
    bad = [stamped % t for t in ("12:30", "2024", "2024-06-01T00:00:00 Europe/London", "", "2024-13-01T00:00:00Z")]
    bad += [good[0] + "] [{}", good[0] + ", 1] [{}", good[0] + " rest", good[0] + good[0], good[0] + ", {}", "[" + good[0] + "]", good[0][:-1], "", "null"]
    values = [g.encode() for g in good] + [b.encode() for b in bad] + [good[0].encode().replace(b'"s"', b'"\xff"'), None]
    rows = [(0, i, None, v, None) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, key binary, value binary, timestamp timestamp")
    found = {r.offset: (r.sensor_id, str(r.t)) for r in sensor.readings(messages).withColumn("t", F.col("reading_ts").cast("string")).collect()}
    assert found == {i: ("s", "2024-06-01 00:00:00") for i in range(len(good))}


def test_copies_are_told_apart_in_any_arrival_order(spark, scratch):
    # messages made up for the test: a few values sent again and again within an hour
    rng = random.Random(6)
    start = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(300):
        value = json.dumps({"sensor_id": f"s{rng.randrange(4)}", "timestamp": "2024-06-01T00:00:00Z"})
        moment = start + dt.timedelta(minutes=rng.randrange(60)) if i % 7 else start + dt.timedelta(minutes=10 * (i % 5))
        rows.append((rng.choice([b"k", b"l", None]), value.encode(), "t", i % 3, i, moment, 0))
    rng.shuffle(rows)
    for i in range(10):
        part = spark.createDataFrame(rows[i::10], TOPIC_SCHEMA).coalesce(1)
        part.write.mode("append").parquet(scratch + "/landing")
    stream = read_topic(spark, scratch + "/landing/part-*.parquet", stream=True, max_files_per_trigger=1)
    query = jobs.start_dedup(stream, scratch + "/out", scratch + "/ck")
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 10
    expected, last = set(), {}
    for key, value, _, partition, offset, moment, _ in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        if (key, value) not in last or moment - last[key, value] > dt.timedelta(minutes=10):
            last[key, value] = moment
            expected.add((partition, offset))
    got = [(r.partition, r.offset) for r in jobs.read_unique(spark, scratch + "/out").collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) < 100


def test_anomalies_match_a_loop_over_each_sensor(spark):
    # temperatures made up for the test: one busy sensor, one rare one, and a value far beyond all others
    rng = random.Random(7)
    start = dt.datetime(2024, 6, 1, 0, 30)
    points = [("busy", start + dt.timedelta(seconds=rng.randrange(4 * 86400)), rng.gauss(20, 1)) for _ in range(3000)]
    points += [("rare", start + dt.timedelta(hours=5 * i), 20.0 + i % 2) for i in range(20)]
    points += [("busy", start + dt.timedelta(hours=30), 1e200), ("busy", start + dt.timedelta(hours=60), 35.0), ("rare", start, None), (None, start, 5.0)]
    points += [("flat", start + dt.timedelta(hours=i), 5.0 if i < 24 else 5.02) for i in range(26)]
    df = spark.createDataFrame(points, "sensor string, at timestamp, value double").repartition(5)
    got = {(r.sensor, r.at, r.value): r.usual for r in far_from_past(df, "sensor", "at", "value").collect()}
    expected = {}
    for name, moment, value in points:
        past = [v for n, t, v in points if n == name and name and v is not None and moment - dt.timedelta(hours=24) <= t < moment]
        if value is not None and len(past) >= 10 and max(past) < 1e100:
            mean = math.fsum(past) / len(past)
            spread = math.sqrt(math.fsum((v - mean) ** 2 for v in past) / len(past))
            if abs(value - mean) > 3 * spread + 0.01:
                expected[name, moment, value] = mean
    assert got.keys() == expected.keys() and len(got) > 5
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9) for k in got)


def test_each_sink_has_its_own_progress(spark, small_dir, scratch):
    found = {r.sink: r for r in sensors.sensor_fan_out(spark, small_dir, out_dir=scratch + "/fan").collect()}
    readings = sensor.readings(read_topic(spark, small_dir))
    assert all(r.ok and r.error is None for r in found.values())
    assert found["documents"].rows == readings.count() and found["running_count"].rows == 1
    assert found["points"].rows == readings.where("location IS NOT NULL").select("sensor_id", "location", F.date_trunc("second", "reading_ts")).distinct().count()
    failing = read_topic(spark, small_dir, stream=True).withColumn("value", F.raise_error(F.lit("made up")).cast("binary"))
    good = read_topic(spark, small_dir, stream=True)
    errors = jobs.await_all({"bad": jobs.start_documents(failing, scratch + "/a", scratch + "/ca"), "good": jobs.start_documents(good, scratch + "/b", scratch + "/cb")})
    assert "made up" in errors["bad"] and errors["good"] is None


def test_retention_removes_whole_days_and_leaves_later_files_alone(spark, scratch):
    # rows made up for the test
    times = [dt.datetime(2024, 6, day, hour) for day in (1, 2, 3, 4) for hour in (1, 13)]
    store = sensors.DatedStore(spark, scratch + "/store")
    name = store.add("readings", spark.createDataFrame([(t, i) for i, t in enumerate(times)] + [(None, 99)], "at timestamp, n int"), "at")

    def files():
        found = spark.table(name).select("stored_day", F.input_file_name().alias("f")).distinct().collect()
        return {(str(r.stored_day), r.f) for r in found}

    before = files()
    store.expire(name, "at", dt.datetime(2024, 6, 3, 12))
    assert sorted(r.n for r in spark.table(name).collect()) == [5, 6, 7, 99]
    assert {x for x in before if x[0] > "2024-06-03"} < files()
    paths = [f.removeprefix("file:") for day, f in before if day < "2024-06-03"]
    assert paths and not any(map(os.path.exists, paths))
    after = files()
    store.expire(name, "at", dt.datetime(2024, 6, 3, 12))
    assert files() == after


def test_ingest_keeps_one_copy_of_a_message_between_its_outputs(spark, scratch, monkeypatch):
    # made-up messages, one of them no JSON
    good = '{"sensor_id": "s1", "timestamp": "2024-06-01T00:00:00Z"}'
    rows = [(b"k", text.encode(), "t", 0, i, dt.datetime(2024, 6, 1), 0) for i, text in enumerate([good, "no json"])]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{scratch}/sensor_messages.parquet")
    kept, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *a: kept.append(df.columns) or persist(df, *a))
    stream = read_topic(spark, scratch, stream=True)
    errors = jobs.await_all({"ingest": jobs.start_ingest(stream, f"{scratch}/docs", f"{scratch}/aside", f"{scratch}/ck")})
    assert errors == {"ingest": None}
    assert kept and all("value" in columns and "payload" not in columns for columns in kept)
    assert [r.payload for r in sensors.read_documents(spark, f"{scratch}/docs").collect()] == [good]
    aside = spark.read.parquet(f"{scratch}/aside").drop("batch_id").first()
    assert (bytes(aside.key), bytes(aside.value), aside.topic, aside.offset) == (b"k", b"no json", "t", 1)
