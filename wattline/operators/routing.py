"""Attach messages to sensors by topic, and stamp them with the receive time.

Routing is an equi-join of the message envelope ``(topic, value, timestamp)``
with the current sensor topics, one row per registered sensor.  Spark broadcasts
the topics while they are below its own size threshold, so the messages don't
shuffle; beyond it the join is shuffled on topic and adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_messages(messages: DataFrame, topics: DataFrame) -> DataFrame:
    """One row per (message, sensor whose current topic equals the message topic).

    ``messages`` may be a batch or a streaming envelope; ``topics`` is the
    static output of :func:`wattline.operators.registry.sensor_topics`.
    Columns: sensor_id, channel, topic, value, timestamp.
    """
    side = topics.select("topic", "sensor_id", "channel")
    return messages.join(side, "topic", "inner").select("sensor_id", "channel", "topic", "value", "timestamp")


def select_sensors(routed: DataFrame, sensor_ids: Iterable[str]) -> DataFrame:
    """Keep routed rows of the listed sensors (exact match).

    The list is a caller-given parameter, so it is applied as an ``IN`` filter
    that Spark pushes below the join and into the topic side.
    """
    ids = sorted(set(sensor_ids))
    return routed.where(F.col("sensor_id").isin(ids))


def select_sensors_by(routed: DataFrame, sensors: DataFrame) -> DataFrame:
    """As :func:`select_sensors` for a list held in a DataFrame column ``sensor_id``."""
    return routed.join(sensors.select("sensor_id"), "sensor_id", "left_semi")


def receive_seconds(timestamp: str = "timestamp"):
    """Receive time as epoch seconds, truncated to whole milliseconds."""
    return F.unix_millis(F.col(timestamp)) / F.lit(1000.0)


def receive_stamp(routed: DataFrame) -> DataFrame:
    """Prefix each routed message with its sensor and receive time.

    Columns: sensor_id, TS_RECV, value.
    """
    return routed.select("sensor_id", receive_seconds().alias("TS_RECV"), "value")
