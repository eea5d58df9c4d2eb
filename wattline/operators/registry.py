"""Sensor registry: current topic of each sensor, and registry health reports.

The registry is a list of entries ``(entry_pos, sensor_id, location, channel,
mac_id)``; a sensor may be listed more than once, in which case its entry with
the largest position is current.  A sensor's topic is
``data/<location>/<type>/<mac_id>``, with the type taken from the channel.
Text is used verbatim: no trimming and no case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.profiles import CHANNEL_TYPES


def channel_type(channel: Column) -> Column:
    """Topic type of a registry channel; the empty string for unknown channels."""
    pairs = []
    for number, name in sorted(CHANNEL_TYPES.items()):
        pairs += [F.lit(number), F.lit(name)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), channel), F.lit(""))


def topic_of(location: Column, channel: Column, mac_id: Column) -> Column:
    return F.concat(F.lit("data/"), location, F.lit("/"), channel_type(channel), F.lit("/"), mac_id)


def sensor_topics(registry: DataFrame) -> DataFrame:
    """One row per sensor: its current topic and channel (last entry wins).

    Columns: sensor_id, topic, channel.
    """
    current = registry.groupBy("sensor_id").agg(
        F.max_by(F.struct("location", "channel", "mac_id"), "entry_pos").alias("e")
    )
    return current.select(
        "sensor_id",
        topic_of(F.col("e.location"), F.col("e.channel"), F.col("e.mac_id")).alias("topic"),
        F.col("e.channel").alias("channel"),
    )


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Sensors listed more than once: entry count, winning topic, replaced topics.

    Columns: sensor_id, entries, current_topic, earlier_topics (distinct topics
    of the other entries that differ from the current one, sorted).
    """
    entries = registry.select(
        "sensor_id", "entry_pos", topic_of(F.col("location"), F.col("channel"), F.col("mac_id")).alias("topic")
    )
    grouped = entries.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max_by("topic", "entry_pos").alias("current_topic"),
        F.collect_set("topic").alias("topics"),
    )
    return grouped.where(F.col("entries") >= 2).select(
        "sensor_id",
        "entries",
        "current_topic",
        F.array_sort(F.array_remove("topics", F.col("current_topic"))).alias("earlier_topics"),
    )


def shared_topics(topics: DataFrame) -> DataFrame:
    """Topics that are current for two or more sensors.

    Columns: topic, sensors, sensor_ids (sorted).
    """
    grouped = topics.groupBy("topic").agg(F.collect_set("sensor_id").alias("ids"))
    return grouped.where(F.size("ids") >= 2).select(
        "topic", F.size("ids").cast("bigint").alias("sensors"), F.array_sort("ids").alias("sensor_ids")
    )
