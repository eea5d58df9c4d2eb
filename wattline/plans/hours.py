"""An hourly table per meter, kept up to date from the per-minute table.

Every update recomputes only the hours whose minutes changed since the last one.  The
slices of the minute table are its log of changes: once an update has stored its hours, it
notes the slices that it covered beside them.  An update that fails before that is simply
done again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.sinks import tables

KEYS = ("sensor_id", "TS")
HOUR = "sensor_id string, minutes bigint, W double, VA double, PF double, max_W double, data_percent double, TS double"


def hourly(minutes: DataFrame) -> DataFrame:
    """Summary of a minute table per meter and hour.

    Means skip nulls and propagate NaN, as does the highest minute; power factor is a
    ratio of means; ``data_percent`` counts missing minutes as empty.
    """
    return minutes.groupBy("sensor_id", hour_start().alias("hour")).agg(
        F.count("*").alias("minutes"), F.avg("W").alias("W"), F.avg("VA").alias("VA"),
        F.max("W").alias("max_W"), (F.sum("data_percent") / 60).alias("data_percent"),
    ).select("sensor_id", "minutes", "W", "VA", F.try_divide("W", "VA").alias("PF"), "max_W", "data_percent", F.col("hour").alias("TS"))


def hour_start():
    return F.floor(F.col("TS") / 3600) * F.lit(3600.0)


def update_hours(spark: SparkSession, minutes_table: str, hours_table: str, schema: T.StructType) -> int:
    """Bring the hourly table up to date; returns the number of minute slices covered.

    ``schema`` is that of the minute rows.  The minute table is an upsert table; slices of
    streams, batch runs and compactions are all noticed once.  A slice that is written
    again under its id must hold the same rows, as replayed batches do.  Run one update at
    a time.
    """
    note = T.StructType.fromDDL("slice bigint")
    covered = {r.slice for r in tables.read_slices(spark, f"{hours_table}/_covered", note).collect()}  # ids, not rows
    new = sorted(tables.slice_ids(spark, minutes_table) - covered)
    if not new:
        return 0
    slices = spark.read.schema(T.StructType([*schema.fields, T.StructField(tables.BATCH, T.LongType())])).parquet(minutes_table)
    changed = slices.where(F.col(tables.BATCH).isin(new)).select("sensor_id", hour_start().alias("hour")).distinct()
    latest = tables.read_latest(spark, minutes_table, KEYS, schema).withColumn("hour", hour_start())
    run = tables.upsert_batch(hourly(latest.join(changed, ["sensor_id", "hour"], "left_semi")), hours_table)
    tables.write_slice(spark.createDataFrame([(i,) for i in new], note), run, f"{hours_table}/_covered")
    return len(new)


def read_hours(spark: SparkSession, hours_table: str) -> DataFrame:
    """The hourly table as last updated."""
    return tables.read_latest(spark, hours_table, KEYS, T.StructType.fromDDL(HOUR))
