"""Kafka records of the sensor topic, and their projection to the envelope.

All sensors publish to one Kafka topic (``data``); a record's key is the
sensor's topic and its value the payload.  With ``bootstrap_servers`` the
records come from Spark's Kafka source, starting at the earliest offsets; with
``path`` they come from files holding the Kafka source's columns (``key,
value, topic, partition, offset, timestamp, timestampType``), which replays a
topic that was landed to storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline import settings
from wattline.sources.messages import stream_glob

KAFKA_RECORD = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])


def read_kafka(spark: SparkSession, *, bootstrap_servers: str | None = None, path: str | None = None,
               topic: str = settings.KAFKA_TOPIC, streaming: bool = False,
               options: dict[str, str] | None = None) -> DataFrame:
    """Records of ``topic`` from a Kafka cluster or from landed record files."""
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        if not streaming:
            reader = reader.option("endingOffsets", "latest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if not path:
        raise ValueError("give bootstrap_servers or path")
    if streaming:
        return spark.readStream.schema(KAFKA_RECORD).parquet(stream_glob(path))
    return spark.read.schema(KAFKA_RECORD).parquet(path)


def kafka_decode(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (nulls kept), with partition and offset."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition", "offset",
    )


def kafka_envelope(records: DataFrame, topic: str = settings.KAFKA_TOPIC) -> DataFrame:
    """Records of ``topic`` as the message envelope, keeping partition and offset.

    The key (the sensor topic) becomes ``topic``; a null key stays null and
    routes nowhere.
    """
    return records.where(F.col("topic") == F.lit(topic)).select(
        F.col("key").cast("string").alias("topic"),
        F.col("value").cast("string").alias("value"),
        "timestamp", "partition", "offset",
    )


def topic_filter(records: DataFrame, sensor_topic: str) -> DataFrame:
    """Payload text of the records whose key equals ``sensor_topic``."""
    return records.where(F.col("key").cast("string") == F.lit(sensor_topic)).select(
        F.col("value").cast("string").alias("value"), "partition", "offset"
    )
