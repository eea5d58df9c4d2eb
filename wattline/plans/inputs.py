"""Shared first steps of the jobs: registry topics, routing, stamping, decoding.

Each function takes the session and a data folder (see
:mod:`wattline.sources.tables`) and returns a lazily evaluated DataFrame, so
jobs that combine them let Catalyst plan the whole chain at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import decode as dec
from wattline.operators.profiles import CLIMATE, METER, TEMPERATURE, Profile
from wattline.operators.registry import sensor_topics
from wattline.operators.rollup import with_event_time
from wattline.operators.routing import receive_seconds, route_messages
from wattline.sources.kafka import kafka_envelope, read_kafka
from wattline.sources.messages import read_messages
from wattline.sources.tables import read_table, table_path


def topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_topics(read_table(spark, data_dir, "sensor_registry"))


def messages(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "sensor_messages"), streaming=streaming)


def kafka_records(spark: SparkSession, data_dir: str, streaming: bool = False) -> DataFrame:
    return read_kafka(spark, path=table_path(data_dir, "kafka_records"), streaming=streaming)


def envelope(spark: SparkSession, data_dir: str, source: str = "messages", streaming: bool = False) -> DataFrame:
    """The message envelope from landed broker messages or from Kafka records."""
    if source == "messages":
        return messages(spark, data_dir, streaming)
    if source == "kafka":
        return kafka_envelope(kafka_records(spark, data_dir, streaming)).select("topic", "value", "timestamp")
    raise ValueError(f"unknown message source {source!r}")


def routed(spark: SparkSession, data_dir: str, source: str = "messages", streaming: bool = False) -> DataFrame:
    return route_messages(envelope(spark, data_dir, source, streaming), topics(spark, data_dir))


def stamped(routed_rows: DataFrame, channel: int | None = None) -> DataFrame:
    """``sensor_id, TS_RECV, value`` of routed rows (of one channel if given)."""
    rows = routed_rows if channel is None else routed_rows.where(F.col("channel") == F.lit(channel))
    return rows.select("sensor_id", receive_seconds().alias("TS_RECV"), "value")


def decoded(spark: SparkSession, data_dir: str, profile: Profile, source: str = "messages",
            streaming: bool = False) -> DataFrame:
    """All routed rows of the profile's channel, decoded, with ``reason`` and ``payload``."""
    return dec.decode(stamped(routed(spark, data_dir, source, streaming), profile.channel), profile)


def windowable(decoded_rows: DataFrame) -> DataFrame:
    """Accepted readings with a usable device time, with ``eventTime``."""
    return with_event_time(dec.accepted(dec.with_time_check(decoded_rows)))


def meter_readings(spark: SparkSession, data_dir: str, source: str = "messages") -> DataFrame:
    return windowable(decoded(spark, data_dir, METER, source))


def zone_readings(spark: SparkSession, data_dir: str, source: str = "messages") -> DataFrame:
    return windowable(decoded(spark, data_dir, TEMPERATURE, source))


def climate_readings(spark: SparkSession, data_dir: str, source: str = "messages") -> DataFrame:
    """Accepted climate readings; alert rules never read the device time."""
    return dec.accepted(decoded(spark, data_dir, CLIMATE, source))


def stored_readings(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A typed reading table of the sensor database, time-checked, with ``eventTime``."""
    rows = read_table(spark, data_dir, table)
    return with_event_time(rows.where(~dec.bad_time()))
