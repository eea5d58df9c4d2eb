"""Quality reports checked against brute-force computations."""

import random

from wattline.operators import quality as qa


def test_counter_resets_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for sensor in ("a", "b"):
        counter = 0.0
        for i in range(400):
            ts = 1704067200.0 + i * 37 + rng.choice([0, 0, 0.5])
            counter = 0.0 if rng.random() < 0.03 else counter + rng.choice([0, 1, 2])
            fwd = float("nan") if rng.random() < 0.02 else counter
            rows.append((sensor, ts, ts + rng.random(), fwd))
    rows += rows[:5]  # exact repeats
    df = spark.createDataFrame(rows, "sensor_id string, TS double, TS_RECV double, FwdWh double")
    got = sorted(tuple(r) for r in qa.counter_resets(df, bucket_seconds=600).collect())
    want = []
    for sensor in ("a", "b"):
        seq = sorted((r for r in rows if r[0] == sensor and r[3] == r[3]), key=lambda r: (r[1], r[2], r[3]))
        for prev, cur in zip(seq, seq[1:]):
            if cur[3] < prev[3]:
                want.append((sensor, cur[1], cur[2], prev[3], cur[3]))
    assert got == sorted(want)


def test_missing_minutes_match_brute_force(spark):
    keys = [("a", float(m * 60)) for m in (0, 1, 5, 6, 9)] + [("b", 120.0)] + [("c", 0.0), ("c", 60.0)]
    df = spark.createDataFrame(keys, "sensor_id string, TS double")
    got = sorted(tuple(r) for r in qa.missing_minutes(df).collect())
    assert got == [("a", 120.0), ("a", 180.0), ("a", 240.0), ("a", 420.0), ("a", 480.0)]


def test_counter_resets_use_one_order_for_ties_at_a_bucket_edge(spark):
    rows = [("a", 59.0, 60.0, 10.0), ("a", 59.0, 60.0, 5.0), ("a", 61.0, 62.0, 7.0)]
    df = spark.createDataFrame(rows, "sensor_id string, TS double, TS_RECV double, FwdWh double")
    assert [(r.prev_FwdWh, r.FwdWh) for r in qa.counter_resets(df).collect()] == [(10.0, 7.0)]


def test_missing_minutes_of_a_clock_set_back_to_1970(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 60.0 * 2_500_000)], "sensor_id string, TS double")
    found = qa.missing_minutes(df)
    assert found.distinct().count() == found.count() == 2_499_999


def test_energy_between_windows(spark):
    rows = [("a", 10.0, 100.0), ("a", 50.0, 130.0), ("a", 70.0, 135.0), ("a", 300.0, 20.0), ("b", 5.0, 1.0)]
    df = spark.createDataFrame(rows, "sensor_id string, TS double, FwdWh double").selectExpr(
        "*", "TS as TS_RECV", "timestamp_micros(cast(TS * 1e6 as bigint)) as eventTime")
    assert sorted(tuple(r) for r in qa.energy_between_windows(df).collect()) == [
        ("a", 0.0, 60.0, 5.0), ("a", 60.0, 300.0, -115.0)]


def test_duplicates_compare_whole_payloads(spark):
    rows = [("t", "x", 1), ("t", "x", 1), ("t", "y", 1), ("t", None, 2), ("t", None, 2), ("t", "x", 3)]
    df = spark.createDataFrame(rows, "topic string, value string, s long").selectExpr("topic", "value", "timestamp_seconds(s) as timestamp")
    got = {(r.value, r.copies) for r in qa.duplicate_messages(df).collect()}
    assert got == {("x", 2), (None, 2)}


def test_duplicates_compare_nulls_as_equal(spark):
    rows = [(None, "x", 1), (None, "x", 1), ("t", "x", None), ("t", "x", None), ("t", "x", None), (None, None, None), (None, None, None), ("x", None, 1)]
    df = spark.createDataFrame(rows, "topic string, value string, s long").selectExpr("topic", "value", "timestamp_seconds(s) as timestamp")
    got = {(r.topic, r.value, r.timestamp is None): r.copies for r in qa.duplicate_messages(df).collect()}
    assert got == {(None, "x", False): 2, ("t", "x", True): 3, (None, None, True): 2}


def test_location_energy_counts_across_hours_and_resets(spark):
    rows = [("a", 3500.0, 10.0), ("a", 3700.0, 14.0), ("a", 3700.0, 14.0), ("a", 3800.0, 1.0), ("a", 3900.0, 3.0),
            ("b", 3601.0, 5.0), ("b", 3602.0, 6.0), ("b", 3603.0, float("inf")), ("x", 0.0, 7.0)]
    readings = spark.createDataFrame(rows, "sensor_id string, TS double, FwdWh double").selectExpr("*", "TS as TS_RECV")
    registry = spark.createDataFrame([("a", "old", 0), ("a", "hall", 5), ("b", "hall", 1)], "sensor_id string, location string, entry_pos long")
    got = {(r.location, r.TS): (r.energy_Wh, r.meters) for r in qa.location_energy(readings, registry).collect()}
    assert got == {("hall", 0.0): (0.0, 1), ("hall", 3600.0): (7.0, 2), (None, 0.0): (0.0, 1)}
