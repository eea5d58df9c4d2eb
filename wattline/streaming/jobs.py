"""Structured Streaming jobs.

Each ``start_*`` function wires a streaming envelope (landed files or Kafka)
through the same DataFrame functions the batch jobs use and starts one or more
streaming queries, each with its own checkpoint under ``checkpoint``:

* rollups run in update mode with a watermark on event time; every
  micro-batch of changed windows becomes a replaceable slice of an upsert
  table keyed by sensor (for climate, also node) and window start, so a replayed
  batch changes nothing;
* rejected rows go to a reject table from a second, stateless query, or with the
  reading store from the same one;
* alerts are appended to an alert table and only then delivered, one request
  per alert, at least once;
* the raw Kafka archive uses the exactly-once file sink.

Restarting a job with the same checkpoint resumes after the last committed
batch.  The source must be replayable (files or Kafka), since each query reads
it independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattline import settings
from wattline.operators import decode as dec
from wattline.operators.alerts import alert_records, alert_requests, judged_readings, notice_requests
from wattline.operators.profiles import CLIMATE, METER, TEMPERATURE, Profile
from wattline.operators.quality import topic_minute_counts
from wattline.operators.rollup import climate_rollup, meter_rollup, temperature_rollup, with_event_time
from wattline.operators.routing import receive_stamp, route_messages
from wattline.sinks import tables
from wattline.sinks.delivery import deliver
from wattline.sources.kafka import kafka_decode
from wattline.streaming.notices import fault_notices
from wattline.streaming.readings import store_readings
from wattline.streaming.silences import silences

# Each profile's rollup and the keys of its table.
ROLLUPS = {
    METER: (meter_rollup, ("sensor_id", "TS")),
    TEMPERATURE: (temperature_rollup, ("sensor_id", "TS")),
    CLIMATE: (climate_rollup, ("sensor_id", "id", "TS")),
}


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _decoded_rows(routed: DataFrame, profile: Profile) -> DataFrame:
    return dec.decode(receive_stamp(routed.where(F.col("channel") == F.lit(profile.channel))), profile)


def _decoded(envelope: DataFrame, topics: DataFrame, profile: Profile) -> DataFrame:
    return _decoded_rows(route_messages(envelope, topics), profile)


def _start_stateful(writer, spark, state_partitions: int | None) -> StreamingQuery:
    """Start a stateful query with ``state_partitions`` state-store partitions.

    The number is fixed by the checkpoint at the first start; it is set on the
    session only while the query starts (the query keeps its own copy of the
    settings) and then restored.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def start_quarantine(decoded: DataFrame, profile: Profile, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append a profile's rejected rows to the reject table at ``path``."""
    rows = dec.quarantine_rows(decoded, profile.type)
    writer = (rows.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: tables.write_slice(df, batch_id, path)))
    return _trigger(writer, trigger).start()


def start_rollup(envelope: DataFrame, topics: DataFrame, profile: Profile,
                 table: str | Callable[[DataFrame, int], None], rejects: str,
                 checkpoint: str, lateness: str = settings.LATENESS, window: str = settings.WINDOW,
                 lead_tolerance: float = settings.LEAD_TOLERANCE_SECONDS,
                 trigger: dict | None = None, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Per-sensor, per-window rollup of a streaming envelope, upserted into ``table``.

    ``table`` is the path of an upsert table, or a function that upserts a batch's rows
    elsewhere, given the rows and the batch id; it may get a batch twice.
    Rows with an unusable device time are quarantined with the decoding rejects.
    ``state_partitions`` sizes the window state (default: the session's
    shuffle partitions); it cannot change once the checkpoint exists.
    """
    checked = dec.with_time_check(_decoded(envelope, topics, profile), lead_tolerance)
    summarise, _ = ROLLUPS[profile]
    rollup = summarise(with_event_time(dec.accepted(checked)), window=window, lateness=lateness)
    writer = (rollup.writeStream.outputMode("update")
              .option("checkpointLocation", f"{checkpoint}/rollup")
              .foreachBatch(table if callable(table) else lambda df, batch_id: tables.write_slice(df, batch_id, table)))
    rollup_query = _start_stateful(_trigger(writer, trigger), envelope.sparkSession, state_partitions)
    reject_query = start_quarantine(checked, profile, rejects, f"{checkpoint}/rejects", trigger)
    return [rollup_query, reject_query]


def _store_and_deliver(alerts_table: str, deliveries: str, sender: Callable[[str], object] | None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write_slice(batch, batch_id, alerts_table)
        stored = tables.read_slice(batch.sparkSession, alerts_table, batch_id, batch.schema)
        tables.write_slice(deliver(stored, sender), batch_id, deliveries)
    return handle


def start_alerts(envelope: DataFrame, topics: DataFrame, alerts_table: str, rejects: str, deliveries: str,
                 checkpoint: str, base_url: str, sender: Callable[[str], object] | None,
                 trigger: dict | None = None) -> list[StreamingQuery]:
    """Stateless alert job: every climate reading is tested as it arrives.

    Each micro-batch's alerts (with their request URL) are written to the
    alert table, then read back and delivered; the delivered URLs are journaled
    in ``deliveries``.  A batch replayed after a failure is stored again in
    place and delivered again, so delivery is at least once.
    """
    decoded = _decoded(envelope, topics, CLIMATE)
    requests = alert_requests(alert_records(dec.accepted(decoded)), base_url)
    writer = (requests.writeStream.outputMode("append")
              .option("checkpointLocation", f"{checkpoint}/alerts")
              .foreachBatch(_store_and_deliver(alerts_table, deliveries, sender)))
    alert_query = _trigger(writer, trigger).start()
    reject_query = start_quarantine(decoded, CLIMATE, rejects, f"{checkpoint}/rejects", trigger)
    return [alert_query, reject_query]


def start_notices(envelope: DataFrame, topics: DataFrame, notices_table: str, rejects: str, deliveries: str,
                  checkpoint: str, base_url: str, sender: Callable[[str], object] | None,
                  hold_seconds: float = settings.HOLD_SECONDS, lateness: str = settings.LATENESS,
                  trigger: dict | None = None, state_partitions: int | None = None) -> list[StreamingQuery]:
    """Debounced alert job: one notice when a lasting fault starts and one when it ends.

    A change counts once it has lasted ``hold_seconds`` of device time.  Readings wait
    until the watermark, ``lateness`` behind the latest device time, has reached them, so
    the order in which they arrive doesn't matter.  Notices are stored and delivered like
    alerts; the state of running faults lives in the checkpoint.
    """
    decoded = _decoded(envelope, topics, CLIMATE)
    timed = with_event_time(judged_readings(dec.accepted(decoded))).withWatermark("eventTime", lateness)
    requests = notice_requests(fault_notices(timed, hold_seconds), base_url)
    writer = (requests.writeStream.outputMode("append")
              .option("checkpointLocation", f"{checkpoint}/notices")
              .foreachBatch(_store_and_deliver(notices_table, deliveries, sender)))
    notice_query = _start_stateful(_trigger(writer, trigger), envelope.sparkSession, state_partitions)
    return [notice_query, start_quarantine(decoded, CLIMATE, rejects, f"{checkpoint}/rejects", trigger)]


def start_silences(envelope: DataFrame, topics: DataFrame, table: str, checkpoint: str,
                   silence_seconds: float = settings.SILENCE_SECONDS, lateness: str = settings.TOPIC_COUNT_LATENESS,
                   trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Upsert the silences of registered sensors into ``table``, keyed by sensor_id and last_received.

    Any routed message is a sign of life, and any message at all moves time on.
    """
    routed = route_messages(envelope.withWatermark("timestamp", lateness), topics)
    writer = (silences(routed, silence_seconds).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: tables.write_slice(df, batch_id, table)))
    return _start_stateful(_trigger(writer, trigger), envelope.sparkSession, state_partitions)


def start_reading_store(envelope: DataFrame, topics: DataFrame, store: str, rejects: str, checkpoint: str,
                        lead_tolerance: float = settings.LEAD_TOLERANCE_SECONDS,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Store the readings of all profiles in typed tables, each reading once.

    Rejected rows, those with an unusable device time included, go to one table per
    profile under ``rejects``.  One query writes all tables, so that a batch is read and
    routed once and every profile's rows are decoded once.  They wait on the executors'
    disks, not in memory, while their tables are written.
    """
    def store_batch(batch: DataFrame, batch_id: int) -> None:
        routed, checked = batch.persist(StorageLevel.DISK_ONLY), {}
        for profile in ROLLUPS:
            rows = dec.with_time_check(_decoded_rows(routed, profile), lead_tolerance)
            raw = F.when(F.col("reason").isNotNull(), F.col("payload"))  # accepted rows don't need it any more
            checked[profile] = rows.withColumn("payload", raw).persist(StorageLevel.DISK_ONLY)
            tables.write_slice(dec.quarantine_rows(checked[profile], profile.type), batch_id, f"{rejects}/{profile.type}")
        routed.unpersist()  # now that all rows are decoded
        for profile, rows in checked.items():
            store_readings(dec.accepted(rows), batch_id, store, profile)
            rows.unpersist()

    routed = route_messages(envelope, topics).where(F.col("channel").isin([p.channel for p in ROLLUPS])).drop("topic")
    writer = (routed.writeStream.outputMode("append")
              .option("checkpointLocation", f"{checkpoint}/readings")
              .foreachBatch(store_batch))
    return [_trigger(writer, trigger).start()]


def start_raw_archive(records: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Copy every Kafka record, unparsed, to the archive at ``path`` (exactly once)."""
    writer = (kafka_decode(records).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(path)


def start_topic_counts(envelope: DataFrame, path: str, checkpoint: str,
                       lateness: str = settings.TOPIC_COUNT_LATENESS,
                       trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append finished per-topic, per-minute message counts to ``path``."""
    counts = topic_minute_counts(envelope, lateness=lateness)
    writer = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _start_stateful(_trigger(writer, trigger).option("path", path), envelope.sparkSession,
                           state_partitions)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
