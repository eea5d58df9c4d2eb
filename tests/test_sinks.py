"""Upsert tables, the JDBC staged merge, and alert delivery."""

import os
import uuid

from pyspark.sql import functions as F
from wattline.sinks import tables
from wattline.sinks.delivery import deliver

SCHEMA = "sensor_id string, TS double, W double"


def test_slices_keep_latest_row_per_key(spark, scratch):
    path = os.path.join(scratch, "t")
    tables.write_slice(spark.createDataFrame([("a", 0.0, 1.0), ("b", 0.0, 2.0)], SCHEMA), 0, path)
    tables.write_slice(spark.createDataFrame([("a", 0.0, 5.0)], SCHEMA), 1, path)
    tables.write_slice(spark.createDataFrame([("a", 0.0, 5.0)], SCHEMA), 1, path)  # replayed batch
    got = sorted(tuple(r) for r in tables.read_latest(spark, path, ["sensor_id", "TS"]).collect())
    assert got == [("a", 0.0, 5.0), ("b", 0.0, 2.0)]
    assert tables.next_batch_id(spark, os.path.join(scratch, "absent")) == tables.BATCH_RUNS


def test_backfilled_rows_survive_later_stream_batches(spark, scratch):
    path = os.path.join(scratch, "t")
    row = lambda w: spark.createDataFrame([("a", 0.0, w)], SCHEMA)
    tables.write_slice(row(1.0), 0, path)
    assert tables.upsert_batch(row(3.0), path) == tables.BATCH_RUNS
    tables.write_slice(row(1.0), 1, path)  # the restarted stream's next batch
    assert [r.W for r in tables.read_latest(spark, path, ["sensor_id", "TS"]).collect()] == [3.0]
    assert tables.upsert_batch(row(4.0), path) == tables.BATCH_RUNS + 1
    assert [r.W for r in tables.read_latest(spark, path, ["sensor_id", "TS"]).collect()] == [4.0]


def test_compacted_tables_go_on_like_the_old_one(spark, scratch):
    old, new, newer = (os.path.join(scratch, n) for n in ("old", "new", "newer"))
    keys = ["sensor_id", "TS"]
    rows = lambda *r: spark.createDataFrame(r, SCHEMA)
    read = lambda path: sorted((r.sensor_id, r.W) for r in tables.read_latest(spark, path, keys).collect())
    tables.write_slice(rows(("a", 0.0, 1.0), ("b", 0.0, 1.0), ("c", 0.0, None)), 0, old)
    tables.write_slice(rows(("b", 0.0, 2.0)), 1, old)
    tables.upsert_batch(rows(("a", 0.0, 9.0)), old)
    tables.compact(spark, old, keys, new)
    assert read(new) == read(old) == [("a", 9.0), ("b", 2.0), ("c", None)]
    assert [f for f in os.listdir(new) if "=" in f] == [f"batch_id=-{tables.BATCH_RUNS}"] and spark.read.parquet(new).count() == 3
    tables.write_slice(rows(("b", 0.0, 2.0)), 1, new)  # the stream replays its last batch
    tables.write_slice(rows(("a", 0.0, 3.0), ("c", 0.0, 3.0)), 2, new)  # the backfilled row stays
    assert read(new) == [("a", 9.0), ("b", 2.0), ("c", 3.0)]
    assert tables.upsert_batch(rows(("a", 0.0, 4.0)), new) == tables.BATCH_RUNS + 1
    tables.compact(spark, new, keys, newer)
    assert read(newer) == [("a", 4.0), ("b", 2.0), ("c", 3.0)]


def test_one_slice_of_very_many(spark, scratch):
    path = os.path.join(scratch, "t")
    row = spark.createDataFrame([("a", 0.0, 1.0)], SCHEMA)
    for i in range(1_000):  # folders that any read of rows would stumble over
        os.makedirs(os.path.join(path, f"batch_id={i}"))
        with open(os.path.join(path, f"batch_id={i}", "part-0.parquet"), "w") as f:
            f.write("not Parquet")
    assert tables.upsert_batch(row, path) == tables.BATCH_RUNS
    assert tables.upsert_batch(row, path) == tables.BATCH_RUNS + 1
    assert len(tables.slice_ids(spark, path)) == 1_002
    assert [tuple(r) for r in tables.read_slice(spark, path, tables.BATCH_RUNS, row.schema).collect()] == [("a", 0.0, 1.0)]
    assert tables.read_slice(spark, path, 5_000, row.schema).collect() == []


def test_a_table_without_slices_is_empty(spark, scratch):
    path, none = os.path.join(scratch, "t"), spark.createDataFrame([], SCHEMA)
    tables.write_slice(none, 0, path)
    assert tables.read_slices(spark, path, none.schema).collect() == []
    assert tables.read_latest(spark, path, ["sensor_id", "TS"], none.schema).collect() == []


def test_delivery_sends_each_request_once(spark, scratch):
    folder = os.path.join(scratch, "sent")

    def record(url):  # stands in for the endpoint in this test
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
            out.write(url)

    urls = [f"http://h/a?i={i % 7}" for i in range(50)]
    requests = spark.createDataFrame([(u,) for u in urls], "url string").repartition(4)
    journal = deliver(requests, record)
    assert sorted(r["url"] for r in journal.collect()) == sorted(urls)
    sent = sorted(open(os.path.join(folder, f)).read() for f in os.listdir(folder))
    assert sent == sorted(urls)
