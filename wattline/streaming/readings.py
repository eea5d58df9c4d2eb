"""A store of typed readings, one table per profile, that holds each reading once.

Devices and brokers send messages again, sometimes days later.  Copies inside a
micro-batch are merged before they are written; those of different batches lie in
different slices and are merged when the table is read.  So a batch never reads what is
stored, and no state grows with the history.  Files are split by UTC day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.operators.profiles import Profile
from wattline.sinks import tables

DAY = 86_400


def each_once(readings: DataFrame) -> DataFrame:
    """Readings that agree in all but their receive time, merged into the first received."""
    same = [c for c in readings.columns if c != "TS_RECV"]
    return readings.groupBy(*same).agg(F.min("TS_RECV").alias("TS_RECV")).select(*readings.columns)


def store_readings(readings: DataFrame, batch_id: int, store: str, profile: Profile) -> None:
    """Write a batch's accepted readings to the profile's table; a replayed batch changes nothing."""
    day = F.floor(F.col("TS") / DAY).cast("int")
    tables.write_slice(each_once(readings).withColumn("day", day), batch_id, f"{store}/{profile.type}", ["day"])


def read_readings(spark: SparkSession, store: str, profile: Profile) -> DataFrame:
    """The stored readings of a profile with ``day``, days since 1970.

    A filter on ``day`` reads only the files of those days.
    """
    schema = T.StructType([*profile.schema.fields, T.StructField("day", T.IntegerType())])
    return each_once(tables.read_slices(spark, f"{store}/{profile.type}", schema).select(*schema.names))


def stored_days(spark: SparkSession, store: str, profile: Profile) -> DataFrame:
    """What the store holds of a profile: one row per sensor and UTC day."""
    return read_readings(spark, store, profile).groupBy("sensor_id", "day").agg(
        F.count("*").alias("readings"), F.min("TS").alias("first_TS"), F.max("TS").alias("last_TS"), F.max("TS_RECV").alias("last_received"),
    ).select(F.lit(profile.type).alias("profile"), "sensor_id", (F.col("day") * F.lit(float(DAY))).alias("day"),
             "readings", "first_TS", "last_TS", "last_received")
