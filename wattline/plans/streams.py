"""Streaming jobs over a telemetry data folder, run to completion.

Each function streams the folder's landed messages or Kafka records (replayed
from files, from the earliest record) through a job of
:mod:`wattline.streaming.jobs` with an ``availableNow`` trigger, waits for it,
and returns the job's output table as read back.  Tables and checkpoints live
in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.operators.alerts import ALERT_COLUMNS, alert_records
from wattline.operators.profiles import CLIMATE, METER, TEMPERATURE, Profile
from wattline.operators.quality import topic_minute_counts as count_topics
from wattline.plans import inputs
from wattline.plans.batch import ALERT_BASE_URL
from wattline.session import run_dir
from wattline.sinks import tables
from wattline.streaming import jobs
from wattline.streaming.notices import NOTICE
from wattline.streaming.readings import stored_days


def _rollup_stream(spark: SparkSession, data_dir: str, profile: Profile, source: str, job: str) -> DataFrame:
    base = run_dir(spark, job)
    envelope = inputs.envelope(spark, data_dir, source, streaming=True)
    queries = jobs.start_rollup(envelope, inputs.topics(spark, data_dir), profile,
                                f"{base}/rollup", f"{base}/rejects", f"{base}/checkpoints",
                                state_partitions=spark.sparkContext.defaultParallelism)
    jobs.await_all(queries)
    rollup, keys = jobs.ROLLUPS[profile]
    schema = rollup(inputs.windowable(inputs.decoded(spark, data_dir, profile, source))).schema
    return tables.read_latest(spark, f"{base}/rollup", keys, schema)


def meter_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages streamed to the per-meter, per-minute rollup table."""
    return _rollup_stream(spark, data_dir, METER, "messages", "meter_rollup_stream")


def temperature_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages streamed to the per-probe, per-minute temperature table."""
    return _rollup_stream(spark, data_dir, TEMPERATURE, "messages", "temperature_rollup_stream")


def climate_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages streamed to the per-node, per-minute climate table."""
    return _rollup_stream(spark, data_dir, CLIMATE, "messages", "climate_rollup_stream")


def kafka_meter_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kafka records streamed through the envelope to the meter rollup table."""
    return _rollup_stream(spark, data_dir, METER, "kafka", "kafka_meter_rollup_stream")


def kafka_temperature_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kafka records streamed through the envelope to the temperature rollup table."""
    return _rollup_stream(spark, data_dir, TEMPERATURE, "kafka", "kafka_temperature_rollup_stream")


def run_alert_stream(spark: SparkSession, data_dir: str, source: str = "messages",
                     sender: Callable[[str], object] | None = None, base_url: str = ALERT_BASE_URL,
                     base: str | None = None) -> str:
    """Run the alert job to completion; returns the folder holding its tables
    (``alerts``, ``deliveries``, ``rejects``, ``checkpoints``)."""
    base = base or run_dir(spark, f"{source}_alert_stream")
    envelope = inputs.envelope(spark, data_dir, source, streaming=True)
    queries = jobs.start_alerts(envelope, inputs.topics(spark, data_dir), f"{base}/alerts", f"{base}/rejects",
                                f"{base}/deliveries", f"{base}/checkpoints", base_url, sender)
    jobs.await_all(queries)
    return base


def _alert_table(spark: SparkSession, data_dir: str, source: str, sender: Callable[[str], object] | None) -> DataFrame:
    base = run_alert_stream(spark, data_dir, source, sender)
    schema = alert_records(inputs.climate_readings(spark, data_dir, source)).schema
    return tables.read_slices(spark, f"{base}/alerts", schema).select(*ALERT_COLUMNS)


def climate_alert_stream(spark: SparkSession, data_dir: str,
                         sender: Callable[[str], object] | None = None) -> DataFrame:
    """Landed climate messages streamed through the alert rules; the alert table.

    ``sender`` gets each alert's request URL once the alert is stored.
    """
    return _alert_table(spark, data_dir, "messages", sender)


def kafka_alert_stream(spark: SparkSession, data_dir: str,
                       sender: Callable[[str], object] | None = None) -> DataFrame:
    """Kafka climate records streamed through the alert rules; the alert table."""
    return _alert_table(spark, data_dir, "kafka", sender)


def debounced_alert_stream(spark: SparkSession, data_dir: str, sender: Callable[[str], object] | None = None,
                           base_url: str = ALERT_BASE_URL) -> DataFrame:
    """Landed climate messages streamed to notices of lasting faults; the notice table.

    The folder holds every message, so none has to be waited for.
    """
    base = run_dir(spark, "debounced_alert_stream")
    jobs.await_all(jobs.start_notices(
        inputs.messages(spark, data_dir, streaming=True), inputs.topics(spark, data_dir), f"{base}/notices", f"{base}/rejects",
        f"{base}/deliveries", f"{base}/checkpoints", base_url, sender, lateness="0 seconds", state_partitions=spark.sparkContext.defaultParallelism))
    schema = T.StructType.fromDDL(f"{NOTICE}, url string")
    return tables.read_slices(spark, f"{base}/notices", schema).drop("url")


def silent_device_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages streamed to the silences of registered sensors, lasting ones included."""
    base = run_dir(spark, "silent_device_stream")
    jobs.await_all([jobs.start_silences(
        inputs.messages(spark, data_dir, streaming=True), inputs.topics(spark, data_dir), f"{base}/silences", f"{base}/checkpoint",
        lateness="0 seconds", state_partitions=spark.sparkContext.defaultParallelism)])
    schema = T.StructType.fromDDL("sensor_id string, topic string, last_received timestamp, resumed timestamp")
    return tables.read_latest(spark, f"{base}/silences", ["sensor_id", "last_received"], schema)


def reading_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed messages streamed to typed reading tables; what they hold per profile, sensor and day."""
    base = run_dir(spark, "reading_store_stream")
    jobs.await_all(jobs.start_reading_store(inputs.messages(spark, data_dir, streaming=True), inputs.topics(spark, data_dir),
                                            f"{base}/readings", f"{base}/rejects", f"{base}/checkpoints"))
    meters, zones, climate = (stored_days(spark, f"{base}/readings", p) for p in (METER, TEMPERATURE, CLIMATE))
    return meters.union(zones).union(climate)


def kafka_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Kafka record archived unparsed as key and value text."""
    base = run_dir(spark, "kafka_raw_archive")
    query = jobs.start_raw_archive(inputs.kafka_records(spark, data_dir, streaming=True),
                                   f"{base}/archive", f"{base}/checkpoint")
    jobs.await_all([query])
    return spark.read.parquet(f"{base}/archive")


def topic_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages per topic and receive-time minute, streamed to a table.

    The stream appends the windows that its watermark has passed.  Those still open
    when the messages end start after the last finished one, so a batch run counts only
    the messages from there on and writes a second table; the result is both.
    """
    base = run_dir(spark, "topic_minute_counts")
    stream = inputs.messages(spark, data_dir, streaming=True)
    jobs.await_all([jobs.start_topic_counts(stream, f"{base}/finished", f"{base}/checkpoint",
                                            state_partitions=spark.sparkContext.defaultParallelism)])
    return add_open_counts(inputs.messages(spark, data_dir), f"{base}/finished", f"{base}/open")


def add_open_counts(messages: DataFrame, finished_path: str, open_path: str) -> DataFrame:
    """The finished windows of a topic count stream with those that it still holds open.

    Messages without a receive time belong to no window.
    """
    spark, schema = messages.sparkSession, count_topics(messages).schema
    finished = spark.read.schema(schema).parquet(finished_path)
    until = finished.agg(F.max("window_end")).first()[0]
    rest = messages if until is None else messages.where(F.col("timestamp") >= F.lit(until))
    count_topics(rest, lateness=None).write.parquet(open_path)
    return finished.union(spark.read.schema(schema).parquet(open_path))
