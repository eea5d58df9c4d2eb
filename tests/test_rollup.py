"""Window rollups: hand-computed meter and temperature cases."""

from pyspark.sql import functions as F

from wattline.operators.decode import bad_time
from wattline.operators.rollup import event_time, meter_rollup, temperature_rollup, with_event_time
from wattline.operators.profiles import METER

T0 = 1704067200.0


def _meter_rows(spark, rows):
    cols = ["sensor_id", "TS", "TS_RECV", "srl", "W", "VA", "FwdWh", "FwdVAh"]
    full = []
    for r in rows:
        rec = dict(zip(cols, r))
        full.append(tuple(float(rec[c]) + (T0 if c in ("TS", "TS_RECV") else 0) if c in rec and c != "sensor_id"
                          else (rec["sensor_id"] if c == "sensor_id" else None)
                          for c in METER.schema.fieldNames()))
    return with_event_time(spark.createDataFrame(full, METER.schema))


def test_meter_rollup_hand_case(spark):
    # Rows in arrival order; the first is out of event-time order.
    rows = [
        ("m1", 30, 31, 2, 300, 400, 1002, 2003),
        ("m1", 0, 32, 1, 100, 100, 1000, 2000),
        ("m1", 59.5, 60, 3, 200, 250, 1005, 2007),
        ("m1", 60, 61, 4, 0, 0, 1006, 2008),
        ("m2", 10, 11, 1, 50, 100, 900, 950),
        ("m2", 20, 21, 2, 50, 100, 3, 4),
    ]
    out = {(r["sensor_id"], r["TS"] - T0): r for r in meter_rollup(_meter_rows(spark, rows)).collect()}
    a, b, c = out[("m1", 0)], out[("m1", 60)], out[("m2", 0)]
    assert (a["TS_RECV"] - T0, a["srl"], a["W"], a["PF"]) == (60, 1, 200, 0.8)
    assert (a["FwdWh"], a["FwdVAh"], a["delta_FwdWh"]) == (1005, 2007, 5)
    assert abs(a["data_percent"] - 5.0) < 1e-9
    assert (b["srl"], b["W"], b["PF"], b["delta_FwdWh"]) == (4, 0, None, 0)
    assert abs(b["data_percent"] - 100 / 60) < 1e-9
    assert (c["TS_RECV"] - T0, c["srl"], c["PF"], c["FwdWh"], c["FwdVAh"], c["delta_FwdWh"]) == (21, 1, 0.5, 3, 4, -897)
    compat = {(r["sensor_id"], r["TS"] - T0): r for r in meter_rollup(_meter_rows(spark, rows), compat=True).collect()}
    assert compat[("m1", 0)]["FwdVAh"] == 1005


def test_meter_rollup_columns(spark):
    out = meter_rollup(_meter_rows(spark, [("m1", 0, 1, 1, 1, 1, 1, 1)]))
    assert out.columns == [
        "sensor_id", "srl", "F", "W", "W1", "W2", "W3", "V1", "V2", "V3", "A", "A1", "A2", "A3",
        "VAR", "VAR1", "VAR2", "VAR3", "VA", "VA1", "VA2", "VA3", "PF", "PF1", "PF2", "PF3",
        "TS_RECV", "FwdVAh", "FwdVARhC", "FwdVARhR", "FwdWh", "delta_FwdWh", "data_percent", "TS"]


def test_temperature_rollup_hand_case(spark):
    rows = [("z1", T0 + 1, T0, 2, 1, "lab", 20.0), ("z1", T0 + 31, T0 + 30, 3, 1, "hall", 23.0)]
    df = spark.createDataFrame(rows, "sensor_id string, TS_RECV double, TS double, Zone int, Lane int, "
                                     "room string, temperature double")
    (r,) = temperature_rollup(with_event_time(df)).collect()
    assert (r["TS"] - T0, r["TS_RECV"] - T0, r["Zone"], r["Lane"], r["room"], r["temperature"]) == (0, 31, 2, 1, "lab", 21.5)


def test_times_at_the_edges_of_minutes_and_timestamps(spark):
    below = 59.9999999  # rounds up to the next minute at microsecond precision
    df = spark.createDataFrame([(below, below), (60.0, 60.0), (-1e13, 0.0)], "TS double, TS_RECV double")
    got = df.selectExpr("TS", "TS_RECV").withColumn("bad", bad_time()).withColumn("at", F.unix_micros(event_time())).collect()
    assert [r.bad for r in got] == [False, False, True]
    assert [r["at"] for r in got[:2]] == [59_999_999, 60_000_000]
