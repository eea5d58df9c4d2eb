"""The reading store on batches that repeat readings (made up for the test)."""

from wattline.operators.profiles import CLIMATE
from wattline.streaming.readings import read_readings, store_readings, stored_days

NAN = float("nan")


def test_copies_in_any_batch_are_one_reading(spark, scratch):
    def store(batch_id, *rows):
        store_readings(spark.createDataFrame(rows, CLIMATE.schema), batch_id, scratch, CLIMATE)

    assert stored_days(spark, scratch, CLIMATE).count() == 0
    store(0, ("a", 12.0, 10.0, 1.0, NAN, 0.0, 3.0), ("a", 11.0, 10.0, 1.0, NAN, -0.0, 3.0), ("a", 12.0, 10.0, 1.0, 20.0, 0.0, 3.0))
    later = [("a", 9.0, 10.0, 1.0, NAN, 0.0, 3.0), ("a", 90_000.0, 86_400.0, 1.0, 20.0, 0.0, 3.0)]
    store(1, *later)
    store(1, *later)  # replayed after a failure
    want = [("dht", "a", 0.0, 2, 10.0, 10.0, 12.0), ("dht", "a", 86_400.0, 1, 86_400.0, 86_400.0, 90_000.0)]
    assert sorted(tuple(r) for r in stored_days(spark, scratch, CLIMATE).collect()) == want
    one_day = read_readings(spark, scratch, CLIMATE).where("day = 1")
    assert [r.TS for r in one_day.collect()] == [86_400.0]
    assert "(day#" in one_day._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("]")[0]
