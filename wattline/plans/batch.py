"""Batch jobs over a telemetry data folder.

Every function takes ``(spark, data_dir)`` and returns the job's result as a
DataFrame.  Jobs that maintain a table (rollup upserts, reject tables, alert
stores) write it under a fresh folder of the session's checkpoint root and
return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import alerts as al
from wattline.operators import decode as dec
from wattline.operators import demand as de
from wattline.operators import quality as qa
from wattline.operators import registry as reg
from wattline.operators.profiles import CLIMATE, METER, TEMPERATURE
from wattline.operators import rollup as ru
from wattline.operators.rollup import METER_POWER_FACTORS, meter_rollup, temperature_rollup, with_event_time
from wattline.operators.routing import receive_seconds
from wattline.plans import inputs
from wattline.session import run_dir
from wattline.sinks import tables
from wattline.sources.kafka import kafka_decode as _kafka_decode
from wattline.sources.kafka import kafka_envelope as _kafka_envelope
from wattline.sources.tables import read_table

ALERT_BASE_URL = "http://alerts.invalid/alert/generate"


# Registry -----------------------------------------------------------------

def sensor_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered sensor's current topic and channel."""
    return inputs.topics(spark, data_dir)


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors listed more than once, with the winning and the replaced topics."""
    return reg.registry_conflicts(read_table(spark, data_dir, "sensor_registry"))


def shared_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics that feed more than one sensor."""
    return reg.shared_topics(inputs.topics(spark, data_dir))


# Messages -----------------------------------------------------------------

def message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed broker messages with the declared envelope schema."""
    return inputs.messages(spark, data_dir)


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message attached to every sensor whose current topic equals its topic."""
    return inputs.routed(spark, data_dir)


def receive_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed messages prefixed with sensor id and receive time in epoch seconds."""
    return inputs.stamped(inputs.routed(spark, data_dir))


def unrouted_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message topics no current registry entry yields."""
    return qa.unrouted_topics(inputs.messages(spark, data_dir), inputs.topics(spark, data_dir))


def sensor_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered sensor: messages routed to it and the last receive time."""
    return qa.sensor_last_seen(inputs.messages(spark, data_dir), inputs.topics(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once with identical topic, payload and receive time."""
    return qa.duplicate_messages(inputs.messages(spark, data_dir))


# Decoding -----------------------------------------------------------------

def decode_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-meter payloads decoded, rejected rows kept with a reason."""
    return dec.as_decoded(inputs.decoded(spark, data_dir, METER))


def decode_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-temperature payloads decoded, rejected rows kept with a reason."""
    return dec.as_decoded(inputs.decoded(spark, data_dir, TEMPERATURE))


def decode_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate payloads decoded, rejected rows kept with a reason."""
    return dec.as_decoded(inputs.decoded(spark, data_dir, CLIMATE))


def strict_meter_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter payloads decoded; the job fails on the first rejected payload."""
    return dec.strict(inputs.decoded(spark, data_dir, METER))


def _routed_decodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three profiles decoded in one pass over the routed messages."""
    routed = inputs.routed(spark, data_dir)
    stamped = routed.select("sensor_id", "channel", receive_seconds().alias("TS_RECV"), "value")
    return dec.decode_by_channel(stamped, (METER, TEMPERATURE, CLIMATE))


def quarantine(decodes: DataFrame) -> DataFrame:
    """Rejected rows of a multi-profile decode; meter and zone rows also fail on
    an unusable device time.  Layout: sensor_id, profile, reason, TS_RECV, raw."""
    timed = F.col("profile").isin(METER.type, TEMPERATURE.type)
    reason = F.when(F.col("reason").isNull() & timed & dec.bad_time(), F.lit(dec.BAD_TIME)).otherwise(F.col("reason"))
    marked = decodes.withColumn("reason", reason)
    return marked.where(F.col("reason").isNotNull()).select(
        "sensor_id", "profile", "reason", "TS_RECV", F.col("payload").alias("raw")
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every routed message no decoder accepts, written to a reject table and read back."""
    path = run_dir(spark, "message_quarantine") + "/rejects"
    rejects = quarantine(_routed_decodes(spark, data_dir))
    tables.write_slice(rejects, 0, path)
    return tables.read_slices(spark, path, rejects.schema)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per profile and reason, with sensors affected."""
    return qa.reject_reason_counts(quarantine(_routed_decodes(spark, data_dir)))


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, device-time lead over receive time and rows a 60 s tolerance rejects."""
    accepted = _routed_decodes(spark, data_dir).where(F.col("reason").isNull())
    return qa.clock_skew_report(accepted.select("sensor_id", "TS", "TS_RECV"))


# Event time and windows ----------------------------------------------------

def _timed_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dec.accepted(inputs.decoded(spark, data_dir, METER))
    return with_event_time(rows.where(~dec.bad_time(lead_tolerance=None)))


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded meter readings with their event timestamp."""
    return _timed_meter(spark, data_dir).select("sensor_id", "TS", "TS_RECV", "eventTime")


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded meter reading with its one-minute window."""
    return ru.tumbling_window(_timed_meter(spark, data_dir))


# Rollups ------------------------------------------------------------------

def meter_rollup_of_messages(spark: SparkSession, data_dir: str, source: str = "messages",
                             keep_rows: bool = False) -> DataFrame:
    return meter_rollup(inputs.meter_readings(spark, data_dir, source), keep_rows=keep_rows)


def window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and minute: means of frequency, voltages, power and current."""
    return meter_rollup_of_messages(spark, data_dir).select(
        "sensor_id", "F", "V1", "V2", "V3", "W", "W1", "W2", "W3", "A", "A1", "A2", "A3",
        "VAR", "VAR1", "VAR2", "VAR3", "VA", "VA1", "VA2", "VA3", "TS")


def power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and minute: power factor as a ratio of means, overall and per phase."""
    return meter_rollup_of_messages(spark, data_dir).select(
        "sensor_id", *[pf for pf, _, _ in METER_POWER_FACTORS], "TS")


def first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and minute: serial number of the first reading."""
    return meter_rollup_of_messages(spark, data_dir).select("sensor_id", "srl", "TS")


def last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and minute: last receive time and closing energy counters."""
    return meter_rollup_of_messages(spark, data_dir).select(
        "sensor_id", "TS_RECV", "FwdVAh", "FwdVARhC", "FwdVARhR", "FwdWh", "TS")


def energy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and minute: growth of the real-energy counter inside the window."""
    return meter_rollup_of_messages(spark, data_dir).select("sensor_id", "delta_FwdWh", "TS")


def data_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and minute: rows received as a percentage of those expected."""
    return meter_rollup_of_messages(spark, data_dir, keep_rows=True).select(
        "sensor_id", "rows", "data_percent", "TS")


def meter_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter rollup of the stored readings, upserted into a rollup table and read back."""
    rollup = meter_rollup(inputs.stored_readings(spark, data_dir, "meter_readings"))
    path = run_dir(spark, "meter_history_rollup") + "/rollup"
    tables.upsert_batch(rollup, path)
    return tables.read_latest(spark, path, ["sensor_id", "TS"], rollup.schema)


def temperature_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-temperature rollup of the stored readings, upserted and read back."""
    rollup = temperature_rollup(inputs.stored_readings(spark, data_dir, "zone_readings"))
    path = run_dir(spark, "temperature_history_rollup") + "/rollup"
    tables.upsert_batch(rollup, path)
    return tables.read_latest(spark, path, ["sensor_id", "TS"], rollup.schema)


def backfill_meter_rollup(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Recompute the meter rollup over all landed messages, late ones included,
    and upsert it into the rollup table at ``table``; returns the rows written."""
    rollup = meter_rollup(inputs.meter_readings(spark, data_dir))
    tables.upsert_batch(rollup, table)
    return rollup


def meter_rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a rollup table twice (the rerun must not change it) and read back
    the minutes present in the messages."""
    table = run_dir(spark, "meter_rollup_backfill") + "/rollup"
    backfill_meter_rollup(spark, data_dir, table)
    written = backfill_meter_rollup(spark, data_dir, table)
    stored = tables.read_latest(spark, table, ["sensor_id", "TS"], written.schema)
    return stored.join(written.select("sensor_id", "TS"), ["sensor_id", "TS"], "left_semi")


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored meter readings whose real-energy counter fell below the previous one."""
    return qa.counter_resets(read_table(spark, data_dir, "meter_readings"))


def missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter, minutes between its first and last rollup row with no reading."""
    return qa.missing_minutes(meter_rollup_of_messages(spark, data_dir).select("sensor_id", "TS"))


# Alerts -------------------------------------------------------------------

def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised by climate messages, zero to two per reading."""
    return al.alert_records(inputs.climate_readings(spark, data_dir))


def low_battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.alert_records(inputs.climate_readings(spark, data_dir), types=("BatteryVoltage",))


def faulty_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.alert_records(inputs.climate_readings(spark, data_dir), types=("FaultyTemperature",))


def anomalous_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.alert_records(inputs.climate_readings(spark, data_dir), types=("AnomalousTemperature",))


def climate_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rules applied to the stored climate readings."""
    return al.alert_records(read_table(spark, data_dir, "climate_readings"))


def alert_requests(spark: SparkSession, data_dir: str, base: str = ALERT_BASE_URL) -> DataFrame:
    """Each alert with the endpoint URL that reports it."""
    return al.alert_requests(alert_records(spark, data_dir), base)


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per device target and type, with their receive-time range."""
    return al.alert_counts(alert_records(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of lasting faults condensed into one row per fault."""
    return al.alert_episodes(inputs.climate_readings(spark, data_dir))


# Kafka --------------------------------------------------------------------

def kafka_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kafka keys and values as text, with partition and offset."""
    return _kafka_decode(inputs.kafka_records(spark, data_dir))


def kafka_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kafka records of topic ``data`` as the message envelope."""
    return _kafka_envelope(inputs.kafka_records(spark, data_dir))


def energy_between_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter growth from each meter window's last reading to the next window's first."""
    return qa.energy_between_windows(inputs.meter_readings(spark, data_dir))


def temperature_missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone probe, minutes inside its reporting span without a usable reading."""
    return qa.missing_minutes(temperature_rollup(inputs.zone_readings(spark, data_dir)).select("sensor_id", "TS"))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and day, the highest mean load of 15 minutes in a row."""
    return de.peak_demand(meter_rollup_of_messages(spark, data_dir).select("sensor_id", "TS", "W"))


def energy_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy used per meter and minute, gaps filled in, from the stored counters."""
    return de.energy_load_curve(inputs.stored_readings(spark, data_dir, "meter_readings"))


def climate_at_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored meter readings with the temperature last measured in their building part."""
    meters, climate = (inputs.stored_readings(spark, data_dir, t) for t in ("meter_readings", "climate_readings"))
    return de.climate_at_reading(meters, climate, read_table(spark, data_dir, "sensor_registry"))


def location_energy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy used per building part and hour, from the stored meter readings."""
    readings = inputs.stored_readings(spark, data_dir, "meter_readings")
    return qa.location_energy(readings, read_table(spark, data_dir, "sensor_registry"))
