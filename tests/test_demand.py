"""Load peaks, climate at readings and the hourly table, on cases worked out by hand."""

import os

from wattline.operators.demand import climate_at_reading, energy_load_curve, peak_demand
from wattline.plans import hours
from wattline.sinks import tables

NAN = float("nan")


def test_peaks_need_whole_windows_and_may_cross_midnight(spark):
    load = {m: 10.0 for m in range(1425, 1455)} | {m: 40.0 for m in range(1435, 1445)}  # minutes of two days
    rows = [("a", m * 60.0, w) for m, w in load.items()]
    rows += [("b", m * 60.0, NAN if m == 7 else 5.0) for m in range(16)]  # a missing minute in every window
    rows += [("c", m * 60.0, 5.0) for m in range(20)]  # equal windows: the first counts
    df = spark.createDataFrame(rows, "sensor_id string, TS double, W double")
    got = sorted(tuple(r) for r in peak_demand(df).collect())
    assert got == [("a", 0.0, 30.0, 1430 * 60.0), ("a", 86400.0, (5 * 40.0 + 10 * 10.0) / 15, 86400.0), ("c", 0.0, 5.0, 0.0)]


def test_load_curve_fills_gaps_and_skips_resets(spark):
    rows = [("a", 30.0, 1.0, 100.0), ("a", 30.0, 1.0, 100.0), ("a", 30.0, 2.0, 900.0), ("a", 210.0, 3.0, 118.0),  # 6 Wh a minute
            ("a", 220.0, 4.0, NAN), ("a", 230.0, 5.0, 7.0), ("a", 240.0, 6.0, 9.0),  # a reset, then 2 Wh up to the minute's edge
            ("b", 86_390.0, 1.0, 5.0), ("b", 86_410.0, 2.0, 9.0),  # across midnight
            ("c", 60.0, 1.0, 5.0), ("d", 60.0, 1.0, None),
            ("e", 0.0, 1.0, 0.0), ("e", 90_000_000.0, 2.0, 1_500_000.0)]  # a gap of years
    got = energy_load_curve(spark.createDataFrame(rows, "sensor_id string, TS double, TS_RECV double, FwdWh double")).cache()
    assert sorted(tuple(r) for r in got.where("sensor_id != 'e'").collect()) == [
        ("a", 0.0, 3.0, False), ("a", 60.0, 6.0, True), ("a", 120.0, 6.0, True), ("a", 180.0, 5.0, False), ("a", 240.0, 0.0, False),
        ("b", 86_340.0, 2.0, False), ("b", 86_400.0, 2.0, False), ("c", 60.0, 0.0, False)]
    assert got.where("sensor_id = 'e' and estimated and abs(energy_Wh - 1) < 1e-9").count() == 1_499_999


def test_climate_is_carried_to_later_readings(spark):
    registry = spark.createDataFrame([("m", "old", 0), ("m", "hall", 1), ("c1", "hall", 2), ("c2", "hall", 3), ("c3", "roof", 4)],
                                     "sensor_id string, location string, entry_pos long")
    climate = [("c1", 10.0, 20.0), ("c2", 10.0, 21.0), ("c2", 10.0, 21.0), ("c1", 50.0, 99.0), ("c1", 60.0, NAN), ("c3", 61.0, 9.0), ("x", 62.0, 9.0), ("c1", 5000.0, 23.0)]
    meters = [("m", 9.0, 1.0), ("m", 10.0, None), ("m", 4999.0, NAN), ("m", 4999.0, NAN), ("m", 9999.0, 2.0), ("lost", 70.0, 3.0)]
    stamped = lambda rows, value: spark.createDataFrame(rows, f"sensor_id string, TS double, {value} double").selectExpr("*", "TS as TS_RECV")
    found = climate_at_reading(stamped(meters, "W"), stamped(climate, "temperature"), registry).collect()
    assert sorted((r.sensor_id, r.TS, r.location or "", r.climate_TS or 0.0, r.temperature or 0.0) for r in found) == [
        ("lost", 70.0, "", 0.0, 0.0), ("m", 9.0, "hall", 0.0, 0.0), ("m", 10.0, "hall", 10.0, 21.0),
        ("m", 4999.0, "hall", 10.0, 21.0), ("m", 4999.0, "hall", 10.0, 21.0), ("m", 9999.0, "hall", 5000.0, 23.0)]


def test_only_hours_with_changed_minutes_are_written(spark, scratch):
    minutes, table = os.path.join(scratch, "minutes"), os.path.join(scratch, "hours")
    rows = lambda *r: spark.createDataFrame([(*x, 60.0) for x in r], "sensor_id string, TS double, W double, VA double, data_percent double")
    read = lambda: sorted((r.sensor_id, r.TS, r.minutes, r.W, r.PF, r.max_W, r.data_percent) for r in hours.read_hours(spark, table).collect())
    first = rows(("a", 0.0, 1.0, 2.0), ("a", 60.0, 3.0, 2.0), ("a", 3600.0, 5.0, 0.0), ("b", 0.0, None, 1.0))
    tables.upsert_batch(first, minutes)
    assert hours.update_hours(spark, minutes, table, first.schema) == 1
    assert read() == [("a", 0.0, 2, 2.0, 1.0, 3.0, 2.0), ("a", 3600.0, 1, 5.0, None, 5.0, 1.0), ("b", 0.0, 1, None, None, None, 1.0)]
    tables.write_slice(rows(("a", 120.0, 8.0, 2.0)), 0, minutes)  # a stream writes to the same table
    tables.upsert_batch(rows(("a", 60.0, 6.0, 2.0)), minutes)
    assert hours.update_hours(spark, minutes, table, first.schema) == 2
    assert hours.update_hours(spark, minutes, table, first.schema) == 0
    assert read()[0] == ("a", 0.0, 3, 5.0, 2.5, 8.0, 3.0)
    last = spark.read.parquet(f"{table}/batch_id={tables.BATCH_RUNS + 1}")
    assert [(r.sensor_id, r.TS) for r in last.collect()] == [("a", 0.0)]
