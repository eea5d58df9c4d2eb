"""Payload decoding: hand-written boundary cases and an exact round trip."""

from pyspark.sql import functions as F

from wattline.operators import decode as dec
from wattline.operators.profiles import CLIMATE, METER, TEMPERATURE, profile
from wattline.sources.tables import read_table
from support import data_dir

T0 = 1704067200


def _stamped(spark, payloads):
    rows = [("n1", float(i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "sensor_id string, TS_RECV double, value string")


def _by_recv(df):
    return {r["TS_RECV"]: r for r in df.collect()}


def test_climate_payload_cases(spark):
    payloads = [
        f"{T0},3,25.5,40,3.7",
        f"{T0}, 3 ,2.55e1,40,3.7,,",
        f"{T0},3,NaN,40,3.7",
        f"{T0},3,,40,3.7",
        f"{T0},3,hot,40,3.7",
        f"{T0},3,25.5",
        f"{T0},3,25.5,40,3.7,9",
        f"NaN,3,25.5,40,3.7",
        None,
        "",
        f"{T0},3,２５,40,3.7",
        f"{T0},-3,+infinity,-NAN,.5",
    ]
    rows = _by_recv(dec.decode(_stamped(spark, payloads), CLIMATE))
    assert rows[0]["reason"] is None and rows[0]["temperature"] == 25.5 and rows[0]["id"] == 3.0
    assert rows[1]["reason"] is None and rows[1]["temperature"] == 25.5 and rows[1]["battery_voltage"] == 3.7
    assert rows[2]["reason"] is None and rows[2]["temperature"] != rows[2]["temperature"]
    assert [rows[i]["reason"] for i in (3, 4)] == ["bad_value", "bad_value"]
    assert [rows[i]["reason"] for i in (5, 6)] == ["field_count", "field_count"]
    assert rows[7]["reason"] is None and rows[7]["TS"] != rows[7]["TS"]
    assert rows[8]["reason"] == "field_count" and rows[9]["reason"] == "field_count"
    assert rows[10]["reason"] == "bad_value"
    assert rows[11]["reason"] is None and rows[11]["temperature"] == float("inf") and rows[11]["battery_voltage"] == 0.5
    assert rows[3]["temperature"] is None and rows[3]["payload"] == payloads[3]


def test_bad_time_only_for_windowed_jobs(spark):
    decoded = dec.decode(_stamped(spark, ["NaN,3,25.5,40,3.7", f"{T0 + 200},3,25.5,40,3.7"]), CLIMATE)
    assert dec.accepted(decoded).count() == 2
    decoded = decoded.withColumn("TS_RECV", F.lit(float(T0)))
    reasons = sorted(r["reason"] for r in dec.with_time_check(decoded).collect())
    assert reasons == ["bad_time", "bad_time"]


def test_temperature_fields_keep_types_and_text(spark):
    payloads = [f"{T0},2.0,1, Lab  ,20.0", f"{T0},2.5,1,lab,20", f"{T0},2,1e0,,20", f"{T0},2,3000000000,x,20"]
    rows = _by_recv(dec.decode(_stamped(spark, payloads), TEMPERATURE))
    assert (rows[0]["Zone"], rows[0]["Lane"], rows[0]["room"]) == (2, 1, " Lab  ")
    assert rows[1]["reason"] == "bad_value"
    assert rows[2]["reason"] is None and rows[2]["Lane"] == 1 and rows[2]["room"] == ""
    assert rows[3]["reason"] == "bad_value"


def test_meter_payloads_round_trip(spark):
    """Payloads built from stored readings decode back to the same values."""
    readings = read_table(spark, data_dir("sf0.001"), "meter_readings")
    complete = readings.dropna()
    payload = F.concat_ws(",", *[F.col(c).cast("string") for c in METER.field_names])
    stamped = complete.select("sensor_id", "TS_RECV", payload.alias("value"))
    decoded = dec.accepted(dec.decode(stamped, METER))
    assert decoded.count() == complete.count()
    assert decoded.exceptAll(complete.select(*decoded.columns)).count() == 0


def test_accepted_plus_rejected_equal_input(spark):
    from wattline.plans import inputs
    d = data_dir("sf0.001")
    for prof in (METER, TEMPERATURE, CLIMATE):
        decoded = inputs.decoded(spark, d, prof)
        routed = inputs.routed(spark, d).where(F.col("channel") == prof.channel).count()
        assert dec.accepted(decoded).count() + dec.rejected(decoded).count() == routed


def test_strict_mode_fails_on_reject(spark):
    import pytest
    ok = dec.strict(dec.decode(_stamped(spark, [f"{T0},3,25.5,40,3.7"]), CLIMATE))
    assert ok.count() == 1 and "reason" not in ok.columns
    with pytest.raises(Exception, match="rejected payload"):
        dec.strict(dec.decode(_stamped(spark, [f"{T0},3,25.5"]), CLIMATE)).collect()


def test_profile_lookup():
    assert profile("SCH_3") is METER and profile("dht") is CLIMATE
