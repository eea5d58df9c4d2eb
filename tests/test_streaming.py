"""Streaming rollups: late data against the watermark, and stream equals
batch across a restart."""

import datetime
import os
import time
import uuid

import numpy as np
from pyspark.sql import functions as F

from wattline.operators.profiles import METER
from wattline.operators.registry import sensor_topics
from wattline.operators.rollup import meter_rollup
from wattline.plans import inputs
from wattline.plans.streams import add_open_counts
from wattline.sinks import tables
from wattline.sources.messages import ENVELOPE, read_messages
from wattline.streaming import jobs
from wattline.streaming.notices import settle
from wattline.streaming.readings import read_readings
from support import assert_same_rows, data_dir

T0 = 1704067200
TOPIC = "data/lab/sch/7"


def _registry(spark):
    return spark.createDataFrame([(0, "m1", "lab", 3, "7")],
                                 "entry_pos long, sensor_id string, location string, channel int, mac_id string")


def _message(t):
    fields = [float(t)] + [float(T0 + t)] + [1.0] * 33
    recv = datetime.datetime.fromtimestamp(T0 + t + 1, datetime.timezone.utc).replace(tzinfo=None)
    return (TOPIC, ",".join(repr(v) for v in fields), recv)


def _land(spark, folder, batches):
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, times in enumerate(batches):
        part = os.path.join(folder, f"part-{i}")
        spark.createDataFrame([_message(t) for t in times], ENVELOPE).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.rename(os.path.join(part, f), os.path.join(folder, f"batch-{i:03d}.parquet"))
        stamp = time.time() - 100 + i
        os.utime(os.path.join(folder, f"batch-{i:03d}.parquet"), (stamp, stamp))


def test_late_data_against_watermark(spark, scratch):
    landed = os.path.join(scratch, "landed")
    _land(spark, landed, [[10, 20], [5], [900], [910], [30, 605]])
    stream = read_messages(spark, landed + "/*.parquet", streaming=True, max_files_per_trigger=1)
    table = os.path.join(scratch, "rollup")
    queries = jobs.start_rollup(stream, sensor_topics(_registry(spark)), METER, table,
                                os.path.join(scratch, "rejects"), os.path.join(scratch, "cp"))
    jobs.await_all(queries)
    emitted = spark.read.parquet(table).select(
        "batch_id", (F.col("TS") - T0).alias("start"), F.round(F.col("data_percent") * 60 / 100).alias("n")
    ).collect()
    got = sorted((r["batch_id"], r["start"], r["n"]) for r in emitted)
    assert got == [(0, 0.0, 2.0), (1, 0.0, 3.0), (2, 900.0, 1.0), (3, 900.0, 2.0), (4, 600.0, 1.0)]
    first = tables.read_latest(spark, table, ["sensor_id", "TS"]).where(F.col("TS") == T0).first()
    assert first["srl"] == 5.0


def test_stream_equals_batch_across_restart(spark, scratch):
    data = inputs
    d = data_dir("sf0.001")
    messages = spark.read.parquet(f"{d}/sensor_messages.parquet")
    landed = os.path.join(scratch, "landed")
    cut = messages.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    messages.where(F.col("timestamp") <= cut).coalesce(1).write.parquet(os.path.join(landed, "a"))
    topics = data.topics(spark, d)
    table, rejects, cp = (os.path.join(scratch, n) for n in ("rollup", "rejects", "cp"))

    def run():
        stream = read_messages(spark, landed + "/*/*.parquet", streaming=True)
        jobs.await_all(jobs.start_rollup(stream, topics, METER, table, rejects, cp, lateness="10000 days"))

    run()
    messages.where(F.col("timestamp") > cut).coalesce(1).write.parquet(os.path.join(landed, "b"))
    run()
    run()  # nothing new: no batch, table unchanged
    streamed = tables.read_latest(spark, table, ["sensor_id", "TS"])
    expected = meter_rollup(data.meter_readings(spark, d))
    want = (expected.columns, [tuple(r) for r in expected.collect()])
    assert_same_rows(streamed, want)
    # replaying the last slice leaves the read-back unchanged
    last = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    copy = os.path.join(scratch, "replay")
    spark.read.parquet(table).where(F.col("batch_id") == last).drop("batch_id").write.parquet(copy)
    tables.write_slice(spark.read.parquet(copy), last, table)
    assert_same_rows(tables.read_latest(spark, table, ["sensor_id", "TS"]), want)


def test_rollup_stream_into_a_caller_given_sink(spark, scratch):
    landed, seen = os.path.join(scratch, "landed"), {}
    _land(spark, landed, [[10, 20], [30, 70]])
    stream = read_messages(spark, landed + "/*.parquet", streaming=True, max_files_per_trigger=1)

    def upsert(rows, batch_id):  # stands in for a database table
        seen.update({(r.sensor_id, r.TS - T0): round(r.data_percent * 0.6) for r in rows.collect()})

    jobs.await_all(jobs.start_rollup(stream, sensor_topics(_registry(spark)), METER, upsert,
                                     os.path.join(scratch, "rejects"), os.path.join(scratch, "cp")))
    assert seen == {("m1", 0.0): 3, ("m1", 60.0): 1}


def test_topic_counts_stream_appends_finished_windows(spark, scratch):
    landed = os.path.join(scratch, "landed")
    _land(spark, landed, [[0, 10, 70], [200], [400]])
    spark.createDataFrame([(None, "x", datetime.datetime.fromtimestamp(T0 + s)) for s in (5, 395, 401)], ENVELOPE).coalesce(1).write.parquet(f"{landed}/x")
    for f in os.listdir(f"{landed}/x"):  # messages without a topic come last
        if f.endswith(".parquet"):
            os.rename(f"{landed}/x/{f}", f"{landed}/last.parquet")
    stream = read_messages(spark, landed + "/*.parquet", streaming=True)
    out = os.path.join(scratch, "counts")
    jobs.await_all([jobs.start_topic_counts(stream, out, os.path.join(scratch, "cp"), state_partitions=2)])
    counts = lambda df: sorted((r.topic or "", r.window_start.minute, r.messages) for r in df.collect())
    # windows are appended once the 1-second watermark has passed their end
    closed = [("", 0, 1), (TOPIC, 0, 2), (TOPIC, 1, 1), (TOPIC, 3, 1)]
    assert counts(spark.read.parquet(out)) == closed
    messages = read_messages(spark, landed + "/*.parquet")
    assert counts(add_open_counts(messages, out, f"{scratch}/open")) == sorted([*closed, ("", 6, 2), (TOPIC, 6, 1)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_alert_stream_survives_quiet_batches_and_sends(spark, scratch):
    landed, sent = os.path.join(scratch, "landed"), os.path.join(scratch, "sent")
    os.makedirs(sent)
    topics = spark.createDataFrame([("data/a/dht/1", "cl-1", 7)], "topic string, sensor_id string, channel int")

    def land(name, *temperatures):
        rows = [("data/a/dht/1", f"{T0},3,{t},40,3.6") for t in temperatures]
        df = spark.createDataFrame(rows, "topic string, value string").withColumn("timestamp", F.timestamp_seconds(F.lit(T0)))
        df.coalesce(1).write.parquet(f"{landed}/{name}")

    def run():
        stream = read_messages(spark, landed + "/*/*.parquet", streaming=True)
        tables_at = [f"{scratch}/{n}" for n in ("alerts", "rejects", "deliveries", "cp")]
        sender = lambda url: open(os.path.join(sent, uuid.uuid4().hex), "w").close()
        jobs.await_all(jobs.start_alerts(stream, topics, *tables_at, "http://alerts.invalid/", sender))

    land("quiet", 20, 21)
    run()
    assert os.listdir(sent) == []
    land("fire", 50, 22)
    run()
    land("fault", 90)
    run()
    assert tables.read_slices(spark, f"{scratch}/alerts").count() == len(os.listdir(sent)) == 2


def test_notices_of_lasting_faults():
    def told(*readings, hold=60.0):
        times, raised = np.array([t for t, _ in readings], float), np.array([r for _, r in readings], bool)
        whole, _ = settle(times, raised, hold, (None, None, False, False))
        state, parts = (None, None, False, False), []
        for i in range(len(times)):  # one reading at a time gives the same
            found, state = settle(times[i:i + 1], raised[i:i + 1], hold, state)
            parts += found
        assert parts == whole
        return whole

    assert told((0, 1), (59, 1), (60, 1), (500, 1)) == [("started", 0.0, 60.0)]
    assert told((0, 1), (59, 1), (60, 0), (61, 1), (120, 1)) == []  # no run lasts
    assert told((0, 0), (90, 0), (100, 1), (170, 1), (180, 0), (190, 1), (260, 1), (300, 0), (400, 0)) == [
        ("started", 100.0, 170.0), ("ended", 300.0, 400.0)]
    assert told((5, 1), (6, 0), hold=0.0) == [("started", 5.0, 5.0), ("ended", 6.0, 6.0)]


def test_notices_survive_a_restart_and_disorder(spark, scratch):
    landed = os.path.join(scratch, "landed")
    topics = spark.createDataFrame([("data/a/dht/1", "cl-1", 7)], "topic string, sensor_id string, channel int")

    def run(name, *readings):
        rows = [("data/a/dht/1", f"{T0 + t},3,{temperature},40,3.6") for t, temperature in readings]
        df = spark.createDataFrame(rows, "topic string, value string").withColumn("timestamp", F.timestamp_seconds(F.lit(T0)))
        df.coalesce(1).write.parquet(f"{landed}/{name}")
        stream = read_messages(spark, landed + "/*/*.parquet", streaming=True)
        tables_at = [f"{scratch}/{n}" for n in ("notices", "rejects", "deliveries", "cp")]
        jobs.await_all(jobs.start_notices(stream, topics, *tables_at, "http://alerts.invalid/", None, lateness="30 seconds", state_partitions=2))

    run("a", (30, 50), (0, 50), (0, 20), (20, 50))
    run("b", (10, 50), (10, 50), (100, 50), (95, 50))  # the fault goes on after a restart; 10 comes late but in time
    run("c", (200, 20), (300, 20), (400, 20))
    got = sorted((r.event, r.since - T0, r.TS - T0, r.url) for r in tables.read_slices(spark, f"{scratch}/notices").collect())
    url = "http://alerts.invalid/?target_id=cl-1_3.0&level=danger&type=AnomalousTemperature&event="
    assert [g[:3] for g in got] == [("ended", 200.0, 300.0), ("started", 0.0, 95.0)]
    assert got[1][3].startswith(url + "started&since=")
    assert tables.read_slices(spark, f"{scratch}/deliveries").count() == 2


def test_silences_are_reported_at_once_and_completed_later(spark, scratch):
    landed, table = os.path.join(scratch, "landed"), os.path.join(scratch, "silences")
    topics = spark.createDataFrame([("a", "s1", 3), ("b", "s2", 3)], "topic string, sensor_id string, channel int")

    def run(name, *messages):
        df = spark.createDataFrame([(topic, None, T0 + t) for topic, t in messages], "topic string, value string, t long")
        df.select("topic", "value", F.timestamp_seconds("t").alias("timestamp")).coalesce(1).write.parquet(f"{landed}/{name}")
        stream = read_messages(spark, landed + "/*/*.parquet", streaming=True)
        jobs.await_all([jobs.start_silences(stream, topics, table, f"{scratch}/cp", lateness="0 seconds", state_partitions=2)])
        found = tables.read_latest(spark, table, ["sensor_id", "last_received"], silent).select("sensor_id", F.unix_timestamp("last_received") - T0, F.unix_timestamp("resumed") - T0)
        return sorted(map(tuple, found.collect()))

    silent = spark.createDataFrame([], "sensor_id string, topic string, last_received timestamp, resumed timestamp").schema
    assert run("a", ("a", 0), ("b", 300), ("b", 300), ("a", 0)) == []  # exactly the limit
    assert run("b", ("unknown", 302)) == [("s1", 0, None)]
    assert run("c", ("a", 400), ("a", 900)) == [("s1", 0, 400), ("s1", 400, 900), ("s2", 300, None)]


def test_reading_store_reads_each_message_once(spark, scratch):
    # Made-up messages: one without a payload, one sent again in a later batch, one with an unusable time.
    landed = os.path.join(scratch, "landed")
    _land(spark, landed, [[10, 20], [20, 30]])
    odd = spark.createDataFrame([(TOPIC, None, None), (TOPIC, ",".join(["nan"] * 35), None), (None, "1,2", None)], ENVELOPE)
    odd.coalesce(1).write.parquet(os.path.join(landed, "odd"))
    stream = read_messages(spark, landed + "/{*.parquet,odd/*.parquet}", streaming=True, max_files_per_trigger=1)
    store, rejects = os.path.join(scratch, "store"), os.path.join(scratch, "rejects")
    queries = jobs.start_reading_store(stream, sensor_topics(_registry(spark)), store, rejects, os.path.join(scratch, "cp"))
    jobs.await_all(queries)
    assert sum(p["numInputRows"] for q in queries for p in q.recentProgress) == 7
    assert sorted(r.TS - T0 for r in read_readings(spark, store, METER).collect()) == [10, 20, 30]
    found = tables.read_slices(spark, f"{rejects}/{METER.type}").select("reason", "raw").collect()
    assert sorted(map(tuple, found), key=str) == [("bad_time", ",".join(["nan"] * 35)), ("field_count", None)]
